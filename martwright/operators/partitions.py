"""Incremental updates to partitioned warehouse tables that minimize the data read and rewritten.

Tables are partitioned by year or month, so the partition count does not grow with data volume.
"""

from __future__ import annotations

from collections.abc import Mapping
from itertools import accumulate

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martwright.functions.dates import is_pre_gregorian
from martwright.operators.joins import prefilter_by_key_hash, union_all
from martwright.schema import Table
from martwright.sources.scratch import materialize
from martwright.sources.warehouse import Transaction, rebalance_by_partition

# Maximum number of key hashes (8 bytes each) broadcast to prefilter existing partitions.
MAX_SIFTED_KEYS = 1_000_000
# Maximum number of added rows shuffled solely to avoid writing many small files.
MAX_GATHERED_ROWS = 1_000_000


def count_rows_by_partition(table: Table, rows: DataFrame) -> dict[int, int]:
    """Return the row count for each partition of `table` that appears in `rows`."""
    return dict(rows.groupBy(table.partition_by).count().collect())


def read_conflict_candidates(
    txn: Transaction, table: Table, incoming_df: DataFrame
) -> DataFrame:
    """Read a superset of the existing rows that share a key with `incoming_df`.

    The key must determine the partition. A batch has most of its rows in a few partitions, with
    late-arriving rows spread over many. Those sparse partitions are prefiltered on read, so only
    the dense ones are shuffled in full. If the table is sorted by a date, only each partition's
    incoming date range is read.
    """
    sort_date = F.col(table.sort_by) if table.sort_by else F.lit(None).cast("date")
    date_bounds = (F.min(sort_date).cast("string"), F.max(sort_date).cast("string"))
    stats = (
        incoming_df.groupBy(table.partition_by)
        .agg(F.count("*"), *date_bounds)
        .collect()
    )
    predicates = (
        f"`{table.sort_by}` BETWEEN DATE '{start}' AND DATE '{end}'"
        for *_, start, end in stats
        if start
    )
    date_filter = (
        sort_date.isNull()
        | is_pre_gregorian(sort_date)
        | F.expr(" OR ".join(predicates) or "false")
    )

    counts = {partition: count for partition, count, *_ in stats}
    sparse, dense = _split_sparse_and_dense(counts, MAX_SIFTED_KEYS)
    late_df = incoming_df.filter(F.col(table.partition_by).isin(sparse))
    prefiltered_df = txn.read(
        table, sparse, lambda rows: prefilter_by_key_hash(rows, late_df, table.key)
    )
    return txn.read(table, dense).union(prefiltered_df).filter(date_filter)


def replace_rows(
    txn: Transaction, table: Table, removed: DataFrame, added: DataFrame
) -> None:
    """Permanently delete the full rows in `removed` and append `added`, writing only those rows.

    Partitions with the fewest added rows are rebalanced to avoid small files. The rest have enough
    rows to fill files without a shuffle. `added` is scanned several times.
    """
    txn.retract(table, rebalance_by_partition(table, removed))
    _, dense = _split_sparse_and_dense(
        count_rows_by_partition(table, added), MAX_GATHERED_ROWS
    )
    if dense:
        is_dense = F.col(table.partition_by).isin(dense).eqNullSafe(True)
        sort_cols = filter(None, (table.partition_by, table.sort_by))
        txn.append(table, added.filter(is_dense).sortWithinPartitions(*sort_cols))
        added = added.filter(~is_dense)
    txn.append(table, rebalance_by_partition(table, added))


def add_to_totals(
    txn: Transaction, table: Table, deltas_df: DataFrame, count: str
) -> None:
    """Add `deltas_df` to the existing totals by key, rewriting only the affected partitions.

    Deltas may be negative. A row is deleted when its `count` of contributing rows reaches zero.
    """
    deltas_df = materialize(deltas_df)
    partitions = count_rows_by_partition(table, deltas_df)
    keys = dict.fromkeys([table.partition_by, *table.key])
    measures = [field for field in table.fields if field.name not in keys]
    totals_df = (
        union_all([txn.warehouse.read(table, partitions), deltas_df])
        .groupBy(*keys)
        .agg(*(F.sum(m.name).cast(m.type).alias(m.name) for m in measures))
    )
    txn.replace(
        table,
        rebalance_by_partition(table, totals_df.filter(F.col(count) != 0)),
        partitions,
    )


def _split_sparse_and_dense(
    counts: Mapping[int, int], max_rows: int
) -> tuple[list[int], list[int]]:
    """Split partitions into the smallest ones, totalling at most `max_rows` rows, and the rest."""
    partitions_by_size = sorted(counts, key=counts.get)
    num_sparse = sum(
        total <= max_rows for total in accumulate(map(counts.get, partitions_by_size))
    )
    return partitions_by_size[:num_sparse], partitions_by_size[num_sparse:]
