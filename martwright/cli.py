"""Command-line interface. Each subcommand is a function whose parameters define its options."""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from datetime import date
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from martwright.plans.delivered import DeliveredFiles, load_delivered_files
from martwright.plans.dining import audits as dining_audits
from martwright.plans.dining import (
    calls,
    deliveries,
    duplicates,
    load,
    maintenance,
    quarantine,
)
from martwright.plans.dining import publication as dining_publication
from martwright.plans.dining import queries as dining_queries
from martwright.plans.dining import reports as dining_reports
from martwright.plans.dining import schema as dining_schema
from martwright.plans.dining.rebuild import rebuild
from martwright.plans.dining.tables import create_tables, drop_tables
from martwright.plans.viewing import audits as viewing_audits
from martwright.plans.viewing import publication as viewing_publication
from martwright.plans.viewing import queries as viewing_queries
from martwright.plans.viewing import reports as viewing_reports
from martwright.plans.viewing import schema as viewing_schema
from martwright.plans.viewing.dimensions import CALENDAR, Calendar
from martwright.plans.viewing.feeds import Feeds
from martwright.plans.viewing.restatement import restate_fact
from martwright.plans.viewing.star import Star, load_star, merge_delivery
from martwright.schema import Table
from martwright.session import build_session
from martwright.sources.inputs import InputFolder
from martwright.sources.jdbc import Database
from martwright.sources.warehouse import Warehouse
from martwright.streaming import dining as dining_streams
from martwright.streaming import viewing as viewing_streams
from martwright.streaming.batches import read_parquet_stream

logger = logging.getLogger(__name__)

MAX_DISPLAY_ROWS = 50
FILES_PER_BATCH = 1000

QUERIES: dict[str, Callable[[SparkSession, str], DataFrame]] = {
    name: function
    for module in (dining_queries, viewing_queries)
    for name, function in inspect.getmembers(module, inspect.isfunction)
    if function.__module__ == module.__name__ and not name.startswith("_")
}

# Maps each streaming job to its start function and its source tables in the landing folder.
STREAMS: dict[str, tuple[Callable, tuple[Table, ...]]] = {
    "staging": (
        viewing_streams.keep_staging,
        (viewing_schema.STREAMING_TXNS, viewing_schema.CSV_TXNS),
    ),
    "daily-fact": (viewing_streams.keep_daily_fact, (viewing_schema.STREAMING_TXNS,)),
    "weekly-audience": (
        viewing_streams.keep_weekly_audience,
        (viewing_schema.STREAMING_TXNS,),
    ),
    "viewing-spells": (
        viewing_streams.keep_viewing_spells,
        (viewing_schema.STREAMING_TXNS,),
    ),
    "daily-revenue": (dining_streams.keep_daily_revenue, (dining_schema.RAW_VISITS,)),
    "new-visit-calls": (
        dining_streams.apply_new_visit_calls,
        (dining_schema.NEW_VISIT_CALLS,),
    ),
}

OPTIONS = {
    "inputs": {"help": "the folder of raw input tables"},
    "target": {"help": "the folder of the warehouse"},
    "visits": {"help": "the file or folder of the visits extract"},
    "restaurants": {"help": "the file or folder of the restaurant master"},
    "operations": {
        "help": "the SQLite file or files of the six operational viewing tables"
    },
    "feed": {"help": "the file or folder of the CSV feed of viewings"},
    "dining_target": {"help": "the folder of the dining warehouse"},
    "viewing_target": {"help": "the folder of the viewing warehouse"},
    "report": {"help": "the folder to write the report's tables to"},
    "batch_size": {
        "type": int,
        "help": "load this many lines at a time, resuming after a stop",
    },
    "strict": {"action": "store_true", "help": "fail on any invalid line or entity"},
    "state": {"help": "the state of the yearly trend"},
    "recent_years": {
        "type": int,
        "help": "how many of the latest years count as recent",
    },
    "where": {"help": "a SQL condition on the restaurant table"},
    "cutoff": {
        "type": date.fromisoformat,
        "help": "the first day that counts as recent",
    },
    "first_day": {"type": date.fromisoformat, "help": "the first day of the calendar"},
    "last_day": {"type": date.fromisoformat, "help": "the last day of the calendar"},
    "keep_staging": {
        "action": "store_true",
        "help": "keep the transactions, for later merges",
    },
    "job": {"choices": list(STREAMS)},
    "landing": {"help": "the folder in which files arrive, in a subfolder per table"},
    "interval": {
        "help": "keep running, such as every '10 minutes'; else end when caught up"
    },
    "files_per_batch": {
        "type": int,
        "help": "the most files of a table that one batch takes",
    },
    "url": {"help": "the JDBC address of the database"},
    "properties": {
        "type": Path,
        "help": "a file of name=value lines, such as user and password",
    },
    "tables": {"nargs": "+", "help": "the names of stored tables"},
    "name": {
        "choices": sorted(QUERIES),
        "metavar": "NAME",
        "help": "one of: %(choices)s",
    },
    "output": {"help": "a new folder to write the result to, as Parquet"},
}


def load_delivered(
    spark: SparkSession,
    visits: str,
    restaurants: str,
    operations: str,
    feed: str,
    dining_target: str,
    viewing_target: str,
) -> DataFrame:
    """Load both warehouses from CSV and SQLite files, using their original file names."""
    targets = Warehouse(spark, dining_target), Warehouse(spark, viewing_target)
    return load_delivered_files(
        DeliveredFiles(visits, restaurants, operations, feed), *targets
    )


def dining_rebuild(
    spark: SparkSession, inputs: str, target: str, report: str
) -> DataFrame:
    """Reset, load, validate and extend the dining warehouse, then write its report."""
    return rebuild(
        Warehouse(spark, target), Warehouse(spark, report), _open(spark, inputs)
    )


def dining_create(spark: SparkSession, target: str) -> None:
    """Create the nine dining tables if they do not exist, and seed meals and payment types."""
    create_tables(Warehouse(spark, target))


def dining_drop(spark: SparkSession, target: str) -> None:
    """Drop the dining tables."""
    drop_tables(Warehouse(spark, target))


def dining_load(
    spark: SparkSession,
    inputs: str,
    target: str,
    batch_size: int | None = None,
    strict: bool = False,
) -> DataFrame:
    """Load the visits extract, and reconcile the tables with it."""
    warehouse = Warehouse(spark, target)
    tables = _open(spark, inputs)
    if strict:
        quarantine.require_valid(tables)
    if batch_size is None:
        load.load(warehouse, tables)
    else:
        load.load_in_batches(warehouse, tables, batch_size)
    return dining_audits.reconcile_load(warehouse, tables["raw_visits"])


def dining_append(spark: SparkSession, inputs: str, target: str) -> None:
    """Append an incremental visits extract to the loaded tables."""
    deliveries.append_extract(Warehouse(spark, target), _open(spark, inputs))


def dining_add_visits(spark: SparkSession, inputs: str, target: str) -> DataFrame:
    """Insert visits from `visit_calls`, which reference existing entities by id."""
    results = calls.store_visits(
        Warehouse(spark, target), _open(spark, inputs)["visit_calls"]
    )
    return results.groupBy("accepted").count()


def dining_add_new_visits(spark: SparkSession, inputs: str, target: str) -> DataFrame:
    """Insert visits from `new_visit_calls`, creating any missing entities."""
    new_calls = _open(spark, inputs)["new_visit_calls"]
    return (
        calls.store_new_visits(Warehouse(spark, target), new_calls)
        .groupBy("outcome")
        .count()
    )


def dining_delete_restaurants(
    spark: SparkSession, target: str, where: str
) -> DataFrame:
    """Delete restaurants with their server links, visits, orders and payments."""
    deleted_rows = maintenance.delete_restaurants(Warehouse(spark, target), where)
    return deleted_rows.groupBy("table_name").count()


def dining_delete_people(spark: SparkSession, target: str, cutoff: date) -> DataFrame:
    """Delete former servers and inactive customers, retaining their visits."""
    visits = maintenance.delete_inactive_people(Warehouse(spark, target), cutoff)
    return visits.groupBy("server_cleared", "customer_cleared").count()


def dining_merge_duplicates(spark: SparkSession, target: str) -> DataFrame:
    """Merge restaurants and customers that differ only in case, accents or padding."""
    id_mapping = duplicates.merge_duplicates(Warehouse(spark, target))
    return id_mapping.filter("old_id != kept_id").groupBy("entity").count()


def dining_audit(spark: SparkSession, target: str) -> DataFrame:
    """Validate the stored dining tables against all declared constraints and keys."""
    return dining_audits.constraint_breaches(Warehouse(spark, target).read).orderBy(
        "passed"
    )


def dining_report(
    spark: SparkSession,
    target: str,
    report: str,
    state: str = dining_reports.DEFAULT_STATE,
    recent_years: int = dining_reports.DEFAULT_RECENT_YEARS,
) -> DataFrame:
    """Write the revenue report."""
    warehouses = Warehouse(spark, target), Warehouse(spark, report)
    return dining_reports.publish_revenue_report(*warehouses, state, recent_years)


def dining_publish(
    spark: SparkSession, target: str, url: str, properties: Path | None = None
) -> DataFrame:
    """Copy the nine dining tables into a relational database, with types, keys and constraints."""
    database = _load_database_config(url, properties)
    return dining_publication.publish(Warehouse(spark, target), database).describe()


def dining_database_report(
    spark: SparkSession,
    url: str,
    report: str,
    properties: Path | None = None,
    state: str = dining_reports.DEFAULT_STATE,
    recent_years: int = dining_reports.DEFAULT_RECENT_YEARS,
) -> DataFrame:
    """Write the revenue report from the tables in a relational database."""
    source = dining_publication.tables_in(spark, _load_database_config(url, properties))
    report_warehouse = Warehouse(spark, report)
    return dining_reports.publish_revenue_report(
        source, report_warehouse, state, recent_years
    )


def viewing_load(
    spark: SparkSession,
    inputs: str,
    target: str,
    first_day: date = CALENDAR.first,
    last_day: date = CALENDAR.last,
    keep_staging: bool = False,
) -> DataFrame:
    """Truncate and reload the viewing star schema, and validate its fact table."""
    tables = _open(spark, inputs)
    star = load_star(
        Warehouse(spark, target), tables, Calendar(first_day, last_day), keep_staging
    )
    return viewing_audits.check_star(star)


def viewing_merge(spark: SparkSession, inputs: str, target: str) -> DataFrame:
    """Merge a `csv_txns` batch into a star schema that was loaded with --keep-staging."""
    tables = _open(spark, inputs)
    fact_rows = merge_delivery(
        Star(Warehouse(spark, target)), tables, tables["csv_txns"]
    )
    return fact_rows.groupBy("merge_action").count()


def viewing_restate(spark: SparkSession, inputs: str, target: str) -> DataFrame:
    """Restate historical viewing facts using current asset sports and subscriber countries."""
    feeds = Feeds(_open(spark, inputs))
    star = Star(Warehouse(spark, target))
    fact_rows = restate_fact(star, feeds.asset_sports, feeds.user_countries)
    return fact_rows.groupBy("action").count()


def viewing_report(spark: SparkSession, target: str, report: str) -> DataFrame:
    """Write the audience report."""
    star = Star(Warehouse(spark, target))
    return viewing_reports.publish_audience_report(star, Warehouse(spark, report))


def viewing_publish(
    spark: SparkSession, target: str, url: str, properties: Path | None = None
) -> None:
    """Copy the star schema into a relational database, with its types and keys."""
    viewing_publication.publish(
        Star(Warehouse(spark, target)), _load_database_config(url, properties)
    )


def viewing_database_report(
    spark: SparkSession, url: str, report: str, properties: Path | None = None
) -> DataFrame:
    """Write the fact checks and audience report from the star schema in a relational database."""
    database = _load_database_config(url, properties)
    return viewing_publication.check_and_report(
        spark, database, Warehouse(spark, report)
    )


def stream(
    spark: SparkSession,
    job: str,
    landing: str,
    target: str,
    inputs: str | None = None,
    interval: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> None:
    """Run a streaming job. daily-fact also needs --inputs, for subscribers, places and assets."""
    start_job, tables = STREAMS[job]
    sources = [
        read_parquet_stream(spark, f"{landing}/{t.name}", t, files_per_batch)
        for t in tables
    ]
    if start_job is viewing_streams.keep_daily_fact:
        sources.append(_open(spark, inputs or landing))
    start_job(Warehouse(spark, target), *sources, interval=interval).awaitTermination()


def publish(
    spark: SparkSession,
    target: str,
    url: str,
    tables: Sequence[str],
    properties: Path | None = None,
) -> None:
    """Copy stored tables into a relational database, overwriting existing rows."""
    database = _load_database_config(url, properties)
    warehouse = Warehouse(spark, target)
    for name in tables:
        logger.info(
            "Published %d rows of %s",
            database.publish(name, warehouse.read(name)),
            name,
        )


def query(
    spark: SparkSession, name: str, inputs: str, output: str | None = None
) -> DataFrame:
    """Run a query directly on the raw inputs."""
    result = QUERIES[name](spark, inputs)
    if output is None:
        return result
    result.write.parquet(output)
    return spark.read.parquet(output)


def show(spark: SparkSession, target: str, tables: Sequence[str] = ()) -> None:
    """Print the first rows of stored tables, or list the tables if --tables is omitted."""
    warehouse = Warehouse(spark, target)
    for name in tables or warehouse.table_names:
        print(name)
        if tables:
            warehouse.read(name).show(MAX_DISPLAY_ROWS, truncate=False)


def compact(spark: SparkSession, target: str, tables: Sequence[str]) -> None:
    """Compact the small files that repeated appends leave in stored tables."""
    Warehouse(spark, target).compact(*tables)


def unused_folders(spark: SparkSession, target: str) -> None:
    """List folders no longer referenced by any table, for a retention job to remove."""
    for folder in Warehouse(spark, target).unused_folders():
        print(folder)


COMMANDS = (
    load_delivered,
    dining_rebuild,
    dining_create,
    dining_drop,
    dining_load,
    dining_append,
    dining_add_visits,
    dining_add_new_visits,
    dining_delete_restaurants,
    dining_delete_people,
    dining_merge_duplicates,
    dining_audit,
    dining_report,
    dining_publish,
    dining_database_report,
    viewing_load,
    viewing_merge,
    viewing_restate,
    viewing_report,
    viewing_publish,
    viewing_database_report,
    stream,
    publish,
    query,
    show,
    compact,
    unused_folders,
)


def build_parser() -> argparse.ArgumentParser:
    """Build a parser with one subcommand per function. Parameters with no default are required."""
    parser = argparse.ArgumentParser(
        "martwright", description="Warehouse jobs on Spark."
    )
    parser.add_argument(
        "--master", help="the Spark master; by default that of spark-submit"
    )
    subparsers = parser.add_subparsers(metavar="COMMAND", required=True)
    for command in COMMANDS:
        name = command.__name__.replace("_", "-")
        summary = command.__doc__
        subparser = subparsers.add_parser(name, help=summary, description=summary)
        subparser.set_defaults(command=command)
        for parameter in list(inspect.signature(command).parameters.values())[1:]:
            is_required = parameter.default is parameter.empty
            subparser.add_argument(
                f"--{parameter.name.replace('_', '-')}",
                required=is_required,
                default=None if is_required else parameter.default,
                **OPTIONS[parameter.name],
            )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command, and print the first rows of its result."""
    options = vars(build_parser().parse_args(argv))
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("martwright").setLevel(logging.INFO)
    command = options.pop("command")
    spark = build_session(options.pop("master"))
    result = command(spark, **options)
    if result is not None:
        result.show(MAX_DISPLAY_ROWS, truncate=False)


def _load_database_config(url: str, properties: Path | None) -> Database:
    lines = properties.read_text().splitlines() if properties else []
    return Database(url, dict(line.split("=", 1) for line in lines if "=" in line))


def _open(spark: SparkSession, inputs: str) -> InputFolder:
    return InputFolder(spark, inputs, (*dining_schema.INPUTS, *viewing_schema.INPUTS))
