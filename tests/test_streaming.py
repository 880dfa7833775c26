"""Tests that streaming matches batch results regardless of batching, order, restarts or replays."""

import shutil
from collections import Counter
from datetime import date
from functools import partial
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from martwright.plans.dining import calls, load
from martwright.plans.dining.schema import (
    NORMALIZED_CUSTOMER,
    NEW_VISIT_CALL_LOG,
    TABLES,
)
from martwright.plans.statements import load_statement
from martwright.plans.viewing.schema import STAGING
from martwright.sources.inputs import InputFolder
from martwright.sources.warehouse import Warehouse
from martwright.streaming import dining, viewing
from martwright.streaming.batches import CheckpointMismatch, read_parquet_stream
from tests import samples
from tests.samples import INPUTS, make_input_table
from tests.support import assert_matches_sql, connect_duckdb, rows

# Start and end of each micro-batch, as fractions of a table's row count. The edge-case tables are
# stored in random order, so their rows arrive unsorted by date or row number.
BATCH_FRACTION_RANGES = [(0.0, 0.5), (0.5, 0.55), (0.55, 1.0)]


@pytest.fixture
def inputs(spark, awkward_dir):
    return InputFolder(spark, awkward_dir, INPUTS.values())


@pytest.fixture
def deliver(spark, warehouse, awkward_dir, tmp_path):
    """Stream tables in micro-batches, restarting the job for each and replaying the second."""

    def run(job, *table_names, sort_by=None):
        for batch_id, (start, end) in enumerate(BATCH_FRACTION_RANGES):
            for name in table_names:
                table = pq.read_table(f"{awkward_dir}/{name}.parquet")
                table = table.sort_by(sort_by) if sort_by else table
                (tmp_path / name).mkdir(exist_ok=True)
                batch = table[int(start * len(table)) : int(end * len(table))]
                pq.write_table(batch, tmp_path / name / f"{batch_id}.parquet")
            streams = [
                read_parquet_stream(spark, str(tmp_path / name), INPUTS[name])
                for name in table_names
            ]
            job(warehouse, *streams).awaitTermination()
            if batch_id == 1:
                remove_checkpoint_commit(warehouse, batch_id)
                job(warehouse, *streams).awaitTermination()
        warehouse.refresh()

    return run


@pytest.fixture
def arrive(spark, warehouse, tmp_path):
    """Add a batch to the first input, run a job and return the number of rows written per table."""

    def run(job, row_overrides, *table_names, target=warehouse):
        for name in table_names:
            (tmp_path / name).mkdir(exist_ok=True)
        landing_dir = tmp_path / table_names[0]
        file_index = len(list(landing_dir.iterdir()))
        pq.write_table(
            make_input_table(table_names[0], row_overrides),
            landing_dir / f"{file_index}.parquet",
        )
        files_before = set(Path(target.location).rglob("*.parquet"))
        streams = [
            read_parquet_stream(spark, str(tmp_path / name), INPUTS[name])
            for name in table_names
        ]
        job(target, *streams).awaitTermination()
        target.refresh()
        rows_written = Counter()
        for file in set(Path(target.location).rglob("*.parquet")) - files_before:
            rows_written[
                file.relative_to(target.location).parts[0]
            ] += pq.read_metadata(file).num_rows
        return +rows_written

    return run


def remove_checkpoint_commit(warehouse, batch_id):
    """Delete a batch's checkpoint commit to simulate a crash just after its rows were published."""
    (commits_dir,) = Path(warehouse.location).glob("_streams/*/commits")
    for name in (str(batch_id), f".{batch_id}.crc"):
        (commits_dir / name).unlink()


def test_staging_keeps_highest_priority_duplicate(deliver, warehouse, awkward_dir):
    deliver(viewing.keep_staging, "streaming_txns", "csv_txns")
    stored_df = warehouse.read(STAGING).drop("streaming_month")
    assert_matches_sql(stored_df, load_statement("stage_transactions"), awkward_dir)


def test_daily_fact_retracts_superseded_duplicates(
    deliver, inputs, warehouse, awkward_dir
):
    deliver(partial(viewing.keep_daily_fact, inputs=inputs), "streaming_txns")
    stored_df = warehouse.read(viewing.DAILY_FACT).drop("streaming_year")
    assert_matches_sql(stored_df, load_statement("operational_fact"), awkward_dir)


def test_weekly_audience_counts_are_exact(deliver, warehouse, awkward_dir):
    deliver(viewing.keep_weekly_audience, "streaming_txns")
    stored_df = warehouse.read(viewing.WEEKLY_AUDIENCE)
    assert_matches_sql(stored_df, load_statement("weekly_audience"), awkward_dir)


def test_late_events_merge_sessions(deliver, warehouse, awkward_dir):
    deliver(viewing.keep_viewing_spells, "streaming_txns")
    stored_df = warehouse.read(viewing.VIEWING_SESSION).drop("last_year")
    assert_matches_sql(stored_df, load_statement("viewing_spells"), awkward_dir)


def test_daily_revenue_counts_or_rejects_each_line_exactly_once(
    deliver, warehouse, awkward_dir
):
    deliver(dining.keep_daily_revenue, "raw_visits")
    stored_df = warehouse.read(dining.DAILY_REVENUE).drop("year")
    assert_matches_sql(stored_df, load_statement("daily_revenue"), awkward_dir)

    rejected_sql = f"SELECT DISTINCT line_no FROM ({load_statement('quarantine_visits')}) ORDER BY line_no"
    expected = connect_duckdb(awkward_dir).execute(rejected_sql).fetchall()
    assert rows(warehouse.read(dining.REJECTED_ARRIVAL), "line_no") == expected


def test_streamed_calls_match_batch_result(spark, deliver, inputs, warehouse):
    small_inputs = {
        **inputs,
        "raw_visits": inputs["raw_visits"].orderBy("line_no").limit(25),
    }
    batch_warehouse = Warehouse.temporary(spark)
    for target in (warehouse, batch_warehouse):
        load.load(target, small_inputs)
    calls.store_new_visits(batch_warehouse, inputs["new_visit_calls"])

    deliver(dining.apply_new_visit_calls, "new_visit_calls", sort_by="call_no")
    for table in (*TABLES, NEW_VISIT_CALL_LOG):
        assert rows(warehouse.read(table)) == rows(batch_warehouse.read(table))


def test_staging_upsert_writes_only_changed_rows(arrive, warehouse):
    initial_rows = [
        {
            "row_no": 100 + n,
            "transaction_id": f"T{n}",
            "streaming_date": date(2024, n % 6 + 1, 1),
        }
        for n in range(600)
    ]
    updates = [
        {**row, "row_no": n, "minutes_streamed": 1}
        for n, row in enumerate(initial_rows[:6])
    ]
    arrive(viewing.keep_staging, initial_rows, "streaming_txns", "csv_txns")
    rows_written = arrive(viewing.keep_staging, updates, "streaming_txns", "csv_txns")
    assert rows_written == {"staged_transaction": 6, "staged_transaction_retracted": 6}
    assert rows(warehouse.read(STAGING).groupBy("minutes_streamed").count()) == [
        (1, 6),
        (30, 594),
    ]


def test_late_event_merges_two_sessions_without_rewriting_others(arrive, warehouse):
    other_events = [
        {"user_id": f"V{n}", "streaming_date": date(2025, 1, 2)} for n in range(300)
    ]
    days = [date(2024, 12, 17), date(2024, 12, 25), date(2025, 1, 8), date(2025, 1, 8)]
    user_events = [{"streaming_date": day} for day in days]
    arrive(viewing.keep_viewing_spells, user_events + other_events, "streaming_txns")
    late_events = [{"streaming_date": date(2025, 1, 1)}, user_events[0]]
    rows_written = arrive(viewing.keep_viewing_spells, late_events, "streaming_txns")
    assert rows_written == {
        "viewing_day": 1,
        "viewing_spell": 1,
        "viewing_spell_retracted": 2,
    }
    assert rows(warehouse.read(viewing.VIEWING_SESSION).filter("user_id = 'U1'")) == [
        ("U1", days[0], days[0], 1, 2024),
        ("U1", days[1], days[2], 3, 2025),
    ]


def test_duplicate_with_lower_row_number_moves_event_to_another_fact_row(
    spark, arrive, warehouse
):
    job = partial(viewing.keep_daily_fact, inputs=samples.inputs(spark))
    arrive(
        job,
        [{"row_no": 5, "device_type": "phone"}, {"transaction_id": "T2"}],
        "streaming_txns",
    )
    arrive(
        job,
        [{"minutes_streamed": 10}, {"user_id": None, "asset_id": "A2"}],
        "streaming_txns",
    )
    assert rows(warehouse.read(viewing.DAILY_FACT)) == [
        (2024, 20240506, 1, 1, "tv", 2400, 2)
    ]


def test_week_zero_counts_distinct_viewers_and_days_across_batches(arrive, warehouse):
    sunday, monday = ({"streaming_date": date(2025, 1, day)} for day in (5, 6))
    arrive(viewing.keep_weekly_audience, [sunday, monday], "streaming_txns")
    new_user_event = {"streaming_date": date(2025, 1, 1), "user_id": "U2"}
    late_events = [sunday, {**sunday, "asset_id": "A2"}, new_user_event]
    arrive(viewing.keep_weekly_audience, late_events, "streaming_txns")
    assert rows(warehouse.read(viewing.WEEKLY_AUDIENCE)) == [
        (2025, 0, 3, 2, 2),
        (2025, 1, 1, 1, 1),
    ]


def test_stored_customers_are_normalized_only_once(spark, arrive, warehouse):
    visits = [{"customer_name": f"Zoé {n}", "customer_phone": None} for n in range(200)]
    load.load(warehouse, samples.inputs(spark, raw_visits=visits))
    normalized_counts = []
    for call_no, name in enumerate(["New", "NEW", "zoe 7"]):
        call = {"call_no": call_no, "cust_name": name, "cust_phone": None}
        rows_written = arrive(dining.apply_new_visit_calls, [call], "new_visit_calls")
        normalized_counts.append(rows_written[NORMALIZED_CUSTOMER.name])
    assert normalized_counts == [200, 1, 0]
    logged_calls = rows(warehouse.read(NEW_VISIT_CALL_LOG), "call_no", "cust_id")
    assert logged_calls == [(0, 201), (1, 201), (2, 8)]


def test_checkpoint_out_of_sync_with_tables_is_rejected(
    spark, arrive, warehouse, tmp_path
):
    for _ in range(2):
        arrive(dining.keep_daily_revenue, [{}, {"food_bill": "-1"}], "raw_visits")
    stored_rows = rows(warehouse.read(dining.DAILY_REVENUE))
    assert stored_rows == [("Oak", date(2024, 5, 6), 2, 4, 90, 16, 2024)]

    def copy_warehouse_without(pattern):
        copy_dir = tmp_path / f"without {pattern}"
        shutil.copytree(
            warehouse.location, copy_dir, ignore=shutil.ignore_patterns(pattern)
        )
        return Warehouse(spark, str(copy_dir))

    with pytest.raises(CheckpointMismatch):
        arrive(
            dining.keep_daily_revenue,
            [{}],
            "raw_visits",
            target=copy_warehouse_without("_streams"),
        )
    stale_warehouse = copy_warehouse_without(f"{warehouse.version:010d}.json")
    with pytest.raises(StreamingQueryException, match="does not match the stored rows"):
        arrive(dining.keep_daily_revenue, [{}], "raw_visits", target=stale_warehouse)
