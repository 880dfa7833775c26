"""Streaming jobs that update staging, the daily fact, weekly audiences and viewing sessions.

The results do not depend on micro-batch boundaries or on the order in which feed records arrive.
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from martwright.functions.dates import is_pre_gregorian, monday_week
from martwright.operators.joins import prefilter_if_broadcastable, union_all
from martwright.operators.partitions import (
    add_to_totals,
    read_conflict_candidates,
    replace_rows,
)
from martwright.operators.periods import with_spell_numbers
from martwright.operators.upsert import resolve_upsert
from martwright.plans.viewing import staging
from martwright.plans.viewing.dimensions import CALENDAR, Calendar
from martwright.plans.viewing.feeds import fact_cells
from martwright.plans.viewing.schema import FACT, FACT_GRAIN, MEASURES, STAGING
from martwright.plans.viewing.star import with_stored_sports
from martwright.schema import BIGINT, DATE, INT, TEXT, Field, Table
from martwright.sources.inputs import Inputs
from martwright.sources.scratch import materialize
from martwright.sources.warehouse import Transaction, Warehouse, rebalance_by_partition
from martwright.streaming.batches import prepare_sink_tables, start, start_deduplicated

# Maximum number of days between consecutive viewings in the same session.
SESSION_GAP_DAYS = 7

COUNTED_TRANSACTION = replace(STAGING, name="counted_transaction")
DAILY_FACT = Table(
    "daily_fact", FACT.attributes, key=FACT_GRAIN, partition_by="streaming_year"
)
WEEKLY_AUDIENCE = Table(
    "weekly_audience",
    (
        Field("year", INT),
        Field("week_number", INT),
        *(Field(name, BIGINT) for name in ("total_events", "viewers", "active_days")),
    ),
    key=("year", "week_number"),
    partition_by="year",
)
VIEWING_DAY = Table(
    "viewing_day",
    (Field("user_id", TEXT), Field("day", DATE), Field("year", INT)),
    key=("user_id", "day"),
    partition_by="year",
    sort_by="day",
)
VIEWING_SESSION = Table(
    "viewing_spell",
    (
        Field("user_id", TEXT),
        Field("first_day", DATE),
        Field("last_day", DATE),
        Field("active_days", BIGINT),
        Field("last_year", INT),
    ),
    key=("user_id", "first_day"),
    partition_by="last_year",
    sort_by="last_day",
)


def keep_staging(
    warehouse: Warehouse,
    streaming_txns: DataFrame,
    csv_txns: DataFrame,
    interval: str | None = None,
) -> StreamingQuery:
    """Upsert both feeds into staging. A higher-priority record replaces the entire existing row."""
    prepare_sink_tables(warehouse, STAGING)
    feeds = [
        staging.operational_candidates(streaming_txns),
        staging.csv_candidates(csv_txns),
    ]
    return start("staging", union_all(feeds), warehouse, _upsert, interval)


def keep_daily_fact(
    warehouse: Warehouse,
    streaming_txns: DataFrame,
    inputs: Inputs,
    calendar: Calendar = CALENDAR,
    interval: str | None = None,
) -> StreamingQuery:
    """Incrementally update the daily fact. `inputs` provides subscribers, locations and assets.

    The job tracks which record it counted for each transaction. If an earlier record arrives late,
    the counted one is subtracted from the totals, so `inputs` must not change for transactions
    that are already stored.
    """
    prepare_sink_tables(warehouse, COUNTED_TRANSACTION, DAILY_FACT)
    with warehouse.change() as change:
        feeds = with_stored_sports(change, inputs, calendar)
    feeds.store_lookups()

    def process_batch(change: Transaction, batch_df: DataFrame) -> None:
        changes_df = _upsert(change, batch_df, COUNTED_TRANSACTION)
        signed_df = changes_df.selectExpr(
            "stack(2, 1, winner, -1, beaten) AS (sign, copy)"
        )
        viewings_df = feeds.viewings(
            "country_pk", "sport_pk", of=signed_df.select("sign", "copy.*")
        )
        increments_df = viewings_df.withColumns(
            {name: F.col(name) * F.col("sign") for name in MEASURES}
        )
        add_to_totals(
            change, DAILY_FACT, fact_cells(increments_df), count="streaming_event_count"
        )

    candidates_df = staging.operational_candidates(streaming_txns).filter(
        calendar.holds("streaming_date")
    )
    return start("daily_fact", candidates_df, warehouse, process_batch, interval)


def keep_weekly_audience(
    warehouse: Warehouse,
    streaming_txns: DataFrame,
    calendar: Calendar = CALENDAR,
    interval: str | None = None,
) -> StreamingQuery:
    """Maintain exact distinct counts of transactions, viewers and active days per week.

    The state store tracks the values seen for each week and measure. It is partitioned by value
    rather than by week alone, to spread the load across tasks. Each batch adds the counts of its
    new values to the weekly totals.
    """
    prepare_sink_tables(warehouse, WEEKLY_AUDIENCE)
    events_df = streaming_txns.filter("user_id IS NOT NULL")
    events_df = events_df.filter(calendar.holds("streaming_date"))
    measure_values_df = events_df.select(
        F.year("streaming_date").alias("year"),
        monday_week(F.col("streaming_date")).alias("week_number"),
        F.expr("""stack(3,
                'total_events', transaction_id, asset_id, streaming_date,
                'viewers', user_id, NULL, NULL,
                'active_days', NULL, NULL, streaming_date
            ) AS (measure, id, asset_id, day)"""),
    )
    count_exprs = [
        F.count_if(F.col("measure") == field.name).alias(field.name)
        for field in WEEKLY_AUDIENCE.attributes
    ]

    def process_batch(change: Transaction, batch_df: DataFrame) -> None:
        increments_df = batch_df.groupBy(*WEEKLY_AUDIENCE.key).agg(*count_exprs)
        add_to_totals(change, WEEKLY_AUDIENCE, increments_df, count="total_events")

    return start_deduplicated(
        "weekly_audience", measure_values_df, warehouse, process_batch, interval
    )


def keep_viewing_spells(
    warehouse: Warehouse,
    streaming_txns: DataFrame,
    gap_days: int = SESSION_GAP_DAYS,
    interval: str | None = None,
) -> StreamingQuery:
    """Sessionize each user's viewing days. Late-arriving data can extend or merge sessions."""
    prepare_sink_tables(warehouse, VIEWING_DAY, VIEWING_SESSION)

    def process_batch(change: Transaction, batch_df: DataFrame) -> None:
        existing_df = read_conflict_candidates(change, VIEWING_DAY, batch_df)
        new_days_df = materialize(
            batch_df.distinct().join(existing_df, VIEWING_DAY.columns, "left_anti")
        )
        change.append(VIEWING_DAY, rebalance_by_partition(VIEWING_DAY, new_days_df))
        _merge_sessions(change, new_days_df, gap_days)

    days_df = streaming_txns.selectExpr(
        "user_id", "streaming_date AS day", "year(streaming_date) AS year"
    )
    return start("viewing_spells", days_df.dropna(), warehouse, process_batch, interval)


def _upsert(
    change: Transaction, candidates: DataFrame, table: Table = STAGING
) -> DataFrame:
    """Upsert new or higher-priority candidates and return the changes from `resolve_upsert`."""
    incoming_df = staging.with_month(candidates)
    existing_df = read_conflict_candidates(change, table, incoming_df)
    changes_df = resolve_upsert(
        incoming_df, existing_df, table.key, staging.dedup_order()
    )
    superseded_df = changes_df.filter("beaten IS NOT NULL").select("beaten.*")
    replace_rows(
        change, table, removed=superseded_df, added=changes_df.select("winner.*")
    )
    return changes_df


def _merge_sessions(change: Transaction, new_days_df: DataFrame, gap_days: int) -> None:
    """Merge new viewing days into sessions, replacing only the affected sessions.

    Each day is counted in exactly one input interval, so `active_days` can be summed.
    """
    (cutoff_epoch_day,) = new_days_df.agg(F.unix_date(F.min("day")) - gap_days).first()
    if cutoff_epoch_day is None:
        return
    cutoff_sql = f"date_from_unix_date({cutoff_epoch_day})"
    is_recent = F.expr(f"last_day >= {cutoff_sql}") | is_pre_gregorian(
        F.col("last_day")
    )
    is_candidate = F.expr(f"last_year >= year({cutoff_sql})") & is_recent
    sessions_df = change.read(
        VIEWING_SESSION,
        narrow=lambda df: prefilter_if_broadcastable(
            df.filter(is_candidate), new_days_df, ["user_id"]
        ),
    )
    new_intervals_df = new_days_df.selectExpr(
        "user_id",
        "day AS first_day",
        "day AS last_day",
        "1L AS active_days",
        "true AS is_new",
    )
    intervals_df = with_spell_numbers(
        union_all([sessions_df, new_intervals_df]), "user_id", gap_days
    )

    session_window = Window.partitionBy("user_id", "spell_no")
    merged_session = F.struct(
        "user_id",
        F.min("first_day").over(session_window).alias("first_day"),
        F.max("last_day").over(session_window).alias("last_day"),
        F.sum("active_days").over(session_window).alias("active_days"),
    )
    affected_df = intervals_df.withColumns(
        {"grown": merged_session, "is_touched": F.max("is_new").over(session_window)}
    )
    affected_df = materialize(affected_df.filter("is_touched"))
    merged_df = affected_df.filter("first_day = grown.first_day").selectExpr(
        "grown.*", "year(grown.last_day) AS last_year"
    )
    replace_rows(
        change,
        VIEWING_SESSION,
        removed=affected_df.filter("is_new IS NULL"),
        added=merged_df,
    )
