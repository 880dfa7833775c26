"""Load the visits extract into the warehouse, in one transaction or in resumable batches."""

from __future__ import annotations

import logging
from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import asdict, dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martwright.concurrency import run_concurrently
from martwright.operators.numbering import NumberingResult, number_rows
from martwright.plans.dining import cleaning, entities, schema
from martwright.plans.dining.extract import (
    NATURAL_KEYS,
    Extract,
    number_lines,
    with_surrogate_keys,
)
from martwright.plans.dining.quarantine import replace_rejected_entities
from martwright.plans.dining.tables import (
    LOAD_PROGRESS_KEY,
    row_counts,
    reset_for_full_load,
)
from martwright.schema import Table
from martwright.sources.inputs import Inputs
from martwright.sources.scratch import materialize, scratch_scope
from martwright.sources.warehouse import Transaction, Warehouse

logger = logging.getLogger(__name__)

# The columns a load requires from each cleaned line.
LINE_COLUMNS = (
    *(column for key in NATURAL_KEYS.values() for column in key),
    *(field.name for field in schema.VISIT_DETAILS),
    "refusal",
)


@dataclass(frozen=True)
class _LoadProgress:
    """Checkpoint for a batched load: the extract size and the last committed line numbers."""

    line_count: int
    last_line: int | None
    batches: int = 0
    visits_through: int | None = None
    bills_through: int | None = None


def load(warehouse: Warehouse, inputs: Inputs) -> dict[str, int]:
    """Overwrite the dining tables from the extract and return their row counts.

    Rejected lines and entities go to quarantine tables with their reasons. Visits added by calls
    are also overwritten, and the call history is cleared.
    """
    extract = Extract(inputs)
    with scratch_scope(), warehouse.change() as txn:
        reset_for_full_load(txn)

        def write_entities() -> dict[str, DataFrame]:
            replace_entities(txn, extract)
            replace_rejected_entities(txn, extract)
            return extract.directories(*NATURAL_KEYS)

        def write_bills() -> NumberingResult:
            numbered = number_lines(extract.raw, LINE_COLUMNS)
            _append_bills_and_rejects(txn, numbered)
            return numbered

        lookups, lines = run_concurrently(extract.spark, write_entities, write_bills)
        _append_visits(txn, lines, lookups)
    counts = row_counts(warehouse)
    logger.info("Loaded rows: %s", counts)
    return counts


def load_in_batches(
    warehouse: Warehouse,
    inputs: Inputs,
    batch_size: int,
    on_commit: Callable[[str], None] = logger.info,
) -> None:
    """Run the equivalent of `load` in batches of consecutive lines, resuming from any checkpoint.

    Entities are written first. Each batch then writes its visits, followed by its orders,
    payments and rejected lines. Each step commits the checkpoint together with its rows and then
    calls `on_commit`. The batch size can change between runs without affecting the assigned ids.
    """
    if batch_size < 1:
        raise ValueError("A batch must hold at least one line.")
    extract = Extract(inputs)
    extract_size = tuple(extract.raw.agg(F.count("*"), F.max("line_no")).first())
    if LOAD_PROGRESS_KEY not in warehouse.notes:
        with scratch_scope(), warehouse.change() as txn:
            reset_for_full_load(txn)
            replace_entities(txn, extract)
            replace_rejected_entities(txn, extract)
            txn.notes[LOAD_PROGRESS_KEY] = asdict(_LoadProgress(*extract_size))
        on_commit("Stored the entities")

    progress = _LoadProgress(**warehouse.notes[LOAD_PROGRESS_KEY])
    if extract_size != (progress.line_count, progress.last_line):
        raise ValueError(
            f"{warehouse.location} holds another extract. Drop its tables first."
        )
    if progress.bills_through == progress.last_line:
        return
    with scratch_scope():
        lookups = {
            "rest_id": warehouse.read(schema.RESTAURANT),
            "server_id": warehouse.read(schema.EMPLOYEE_SERVER),
            "cust_id": materialize(
                entities.build_customer_lookup(warehouse.read(schema.CUSTOMER))
            ),
        }
        for last_line in _remaining_batch_ends(extract.raw, progress, batch_size):
            with scratch_scope():
                _load_batch(warehouse, extract.raw, last_line, lookups, on_commit)


def replace_entities(
    txn: Transaction,
    extract: Extract,
    entity_tables: Sequence[Table] = schema.ENTITY_TABLES,
) -> None:
    """Overwrite the given entity tables from the extract, including the link tables for servers."""
    builders = {
        schema.RESTAURANT: lambda: extract.restaurants,
        schema.SERVER: lambda: extract.employees,
        schema.CUSTOMER: lambda: extract.kept_customers,
    }
    run_concurrently(extract.spark, *(builders[table] for table in entity_tables))
    if schema.CUSTOMER in entity_tables:
        customers, max_id = extract.kept_customers
        txn.replace(schema.CUSTOMER, customers, highest_key=max_id)
    if schema.SERVER in entity_tables:
        txn.replace(
            schema.SERVER, extract.servers, highest_key=extract.server_records.highest
        )
        txn.replace(schema.EMPLOYEE_SERVER, extract.employees)
        txn.replace(schema.SERVER_RECORD, extract.servers_as_written)
        txn.replace(schema.RESTAURANT_SERVER, extract.restaurant_servers)
    if schema.RESTAURANT in entity_tables:
        max_id = extract.restaurant_records.highest
        txn.replace(schema.RESTAURANT, extract.restaurants, highest_key=max_id)


def _append_visits(
    txn: Transaction, lines: NumberingResult, lookups: Mapping[str, DataFrame]
) -> None:
    visits = with_surrogate_keys(lines.rows.filter("is_accepted"), lookups)
    txn.append(schema.VISIT, visits, lines.highest)


def _append_bills_and_rejects(txn: Transaction, lines: NumberingResult) -> None:
    """Append one order and payment per visit, reusing its id, and quarantine rejected lines."""
    visits = lines.rows.filter("is_accepted")
    bills = visits.selectExpr("*", "visit_id AS order_id", "visit_id AS pay_id")
    txn.append(schema.ORDER, bills, lines.highest)
    txn.append(schema.PAYMENT, bills, lines.highest)
    txn.append(schema.REJECTED_LINE, cleaning.filter_rejected_lines(lines.rows))


def _filter_lines_after(lines: DataFrame, line_no: int | None) -> DataFrame:
    return lines if line_no is None else lines.filter(F.col("line_no") > line_no)


def _remaining_batch_ends(
    lines: DataFrame, progress: _LoadProgress, batch_size: int
) -> Iterator[int]:
    """Yield the last line number of any partially committed batch, then of each pending batch."""
    high_watermark = progress.visits_through
    if high_watermark != progress.bills_through:
        yield high_watermark
    ranked, count = number_rows(
        _filter_lines_after(lines, high_watermark).select("line_no"),
        ["line_no"],
        "place",
    )
    batch_ends = materialize(
        ranked.filter(f"place % {batch_size} = 0 OR place = {count}")
    )
    for offset in range(0, count, batch_size):
        yield batch_ends.filter(
            F.col("place") == min(offset + batch_size, count)
        ).first().line_no


def _load_batch(
    warehouse: Warehouse,
    raw_visits: DataFrame,
    last_line: int,
    lookups: Mapping[str, DataFrame],
    on_commit: Callable[[str], None],
) -> None:
    progress = _LoadProgress(**warehouse.notes[LOAD_PROGRESS_KEY])
    batch_no = progress.batches + 1
    batch = _filter_lines_after(raw_visits, progress.bills_through).filter(
        F.col("line_no") <= last_line
    )
    # Orders commit last, so continuing from the highest order id reproduces a partial batch's ids.
    lines = number_lines(batch, LINE_COLUMNS, after=warehouse.highest_key(schema.ORDER))

    if progress.visits_through != last_line:
        progress = replace(progress, visits_through=last_line)
        with warehouse.change() as txn:
            _append_visits(txn, lines, lookups)
            txn.notes[LOAD_PROGRESS_KEY] = asdict(progress)
        on_commit(f"Stored the visits of batch {batch_no}")

    progress = replace(progress, batches=batch_no, bills_through=last_line)
    with warehouse.change() as txn:
        _append_bills_and_rejects(txn, lines)
        txn.notes[LOAD_PROGRESS_KEY] = asdict(progress)
    on_commit(f"Finished batch {batch_no}")
