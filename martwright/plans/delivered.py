"""Load the dining and viewing warehouses directly from the delivered source files."""

from __future__ import annotations

import logging
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martwright.concurrency import run_concurrently
from martwright.functions.measures import sum_or_zero
from martwright.operators.joins import union_all
from martwright.plans.dining import load
from martwright.plans.dining import schema as dining
from martwright.plans.viewing import schema as viewing
from martwright.plans.viewing.star import load_star
from martwright.schema import BIGINT, TEXT, Field, Table
from martwright.sources.inputs import InputFiles, Inputs
from martwright.sources.literals import create_literal_df
from martwright.sources.scratch import materialize, outside_scopes
from martwright.sources.warehouse import Warehouse

logger = logging.getLogger(__name__)

# Quarantine table for the raw text of CSV records that could not be parsed.
MALFORMED_RECORD = Table(
    "malformed_record",
    (
        Field("file", TEXT),
        Field("record_no", BIGINT),
        Field("fault", TEXT),
        Field("text", TEXT),
    ),
)

# Expressions summed to reconcile a load against its source or another load.
_CONTROL_TOTALS = {
    dining.VISIT: "rest_id",
    dining.ORDER: "food_bill + alcohol_bill",
    dining.PAYMENT: "tip",
    viewing.FACT: "streaming_time_sec",
}


class DeliveredFiles(NamedTuple):
    """The path of each source: a file, or a directory of arbitrarily named files."""

    visits: str
    master: str
    operations: str
    feed: str


def load_delivered_files(
    files: DeliveredFiles, dining_target: Warehouse, viewing_target: Warehouse
) -> DataFrame:
    """Load the nine dining tables and the star schema; return their row counts and control totals.

    All sources are read first, so a missing file, table or column fails before anything is written.
    Malformed CSV records are logged and written to their warehouse's `malformed_record` table.
    """
    viewing_files = dict.fromkeys(viewing.INPUTS, files.operations) | {
        viewing.CSV_TXNS: files.feed
    }
    dining_inputs, dining_malformed = _read(
        dining_target,
        {dining.RAW_VISITS: files.visits, dining.RESTAURANT_MASTER: files.master},
    )
    viewing_inputs, viewing_malformed = _read(viewing_target, viewing_files)
    load.load(dining_target, dining_inputs)
    dining_target.save({MALFORMED_RECORD.name: dining_malformed})
    load_star(viewing_target, viewing_inputs)
    viewing_target.save({MALFORMED_RECORD.name: viewing_malformed})

    star_tables = (
        viewing.DIM_COUNTRY,
        viewing.DIM_SPORT,
        viewing.DIM_DATE,
        viewing.FACT,
    )
    return union_all(
        [
            *(_compute_control_totals(dining_target, table) for table in dining.TABLES),
            *(_compute_control_totals(viewing_target, table) for table in star_tables),
        ]
    )


def _read(target: Warehouse, paths: dict[Table, str]) -> tuple[Inputs, DataFrame]:
    """Read the input tables and return them along with their malformed records."""
    malformed = [create_literal_df(target.spark, [], MALFORMED_RECORD.schema)]

    def quarantine_records(records: DataFrame) -> None:
        with outside_scopes():
            malformed.append(materialize(records))
        logger.warning("Malformed records for %s: %d", target.location, records.count())

    paths_by_name = {table.name: path for table, path in paths.items()}
    inputs = InputFiles(target.spark, paths_by_name, paths, quarantine_records)
    run_concurrently(target.spark, *(lambda name=name: inputs[name] for name in inputs))
    return inputs, union_all(malformed)


def _compute_control_totals(warehouse: Warehouse, table: Table) -> DataFrame:
    total = F.lit(None)
    if table in _CONTROL_TOTALS:
        total = sum_or_zero(F.expr(_CONTROL_TOTALS[table]).cast("decimal(28, 2)"))
    return warehouse.read(table).agg(
        F.lit("fact" if table is viewing.FACT else table.name).alias("table_name"),
        F.count("*").alias("stored_rows"),
        total.cast("decimal(38, 2)").alias("control_total"),
    )
