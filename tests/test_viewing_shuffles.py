"""Tests that the viewing jobs avoid shuffling transactions unnecessarily."""

from pyspark.sql import functions as F

from martwright.operators import partitions
from martwright.plans.viewing import schema
from martwright.plans.viewing.staging import append_delivery
from martwright.streaming import viewing
from martwright.streaming.batches import read_parquet_stream
from tests import samples
from tests.support import rows, shuffle_meter

TRANSACTION_COUNT = 10_000
# IDs this long dominate the row size, so shuffle bytes show how many times full rows are shuffled.
ID_BYTES = 256


def make_transactions_df(spark):
    return spark.range(0, TRANSACTION_COUNT, numPartitions=2).selectExpr(
        "id AS row_no",
        "sha2(string(id), 512) || sha2(string(-id - 1), 512) AS transaction_id",
        "'A' || (id % 100) AS asset_id",
        "DATE '2024-05-06' AS streaming_date",
        "'U' || (id % 50) AS user_id",
        "1 AS minutes_streamed",
        "'tv' AS device_type",
    )


def read_transaction_arrivals(spark, landing_dir):
    make_transactions_df(spark).write.parquet(str(landing_dir))
    return read_parquet_stream(spark, str(landing_dir), schema.STREAMING_TXNS)


def test_stream_staging_shuffles_unique_transactions_once(spark, warehouse, tmp_path):
    (tmp_path / "csv").mkdir()
    csv_txns_df = read_parquet_stream(spark, str(tmp_path / "csv"), schema.CSV_TXNS)
    with shuffle_meter(spark) as shuffle_metrics:
        viewing.keep_staging(
            warehouse, read_transaction_arrivals(spark, tmp_path / "feed"), csv_txns_df
        ).awaitTermination()
    warehouse.refresh()
    assert warehouse.read(schema.STAGING).count() == TRANSACTION_COUNT
    assert 0 < shuffle_metrics.bytes < 1.6 * TRANSACTION_COUNT * ID_BYTES


def test_daily_fact_shuffles_unique_transactions_once(spark, warehouse, tmp_path):
    stream_df = read_transaction_arrivals(spark, tmp_path / "feed")
    with shuffle_meter(spark) as shuffle_metrics:
        viewing.keep_daily_fact(
            warehouse, stream_df, samples.inputs(spark)
        ).awaitTermination()
    warehouse.refresh()
    stored_df = warehouse.read(viewing.DAILY_FACT)
    assert rows(stored_df, "streaming_event_count") == [
        (100,),
        (100,),
        (TRANSACTION_COUNT - 200,),
    ]
    assert 0 < shuffle_metrics.bytes < 1.6 * TRANSACTION_COUNT * ID_BYTES


def test_daily_fact_skips_shuffle_for_large_partition(
    spark, warehouse, tmp_path, monkeypatch
):
    monkeypatch.setattr(
        partitions, "MAX_GATHERED_ROWS", TRANSACTION_COUNT // 10, raising=False
    )
    is_late = F.col("row_no") < 50
    event_date = F.when(is_late, F.expr("DATE '2023-01-02'")).otherwise(
        F.col("streaming_date")
    )
    make_transactions_df(spark).withColumn("streaming_date", event_date).write.parquet(
        str(tmp_path / "feed")
    )
    stream_df = read_parquet_stream(
        spark, str(tmp_path / "feed"), schema.STREAMING_TXNS
    )
    with shuffle_meter(spark) as shuffle_metrics:
        viewing.keep_daily_fact(
            warehouse, stream_df, samples.inputs(spark)
        ).awaitTermination()
    warehouse.refresh()
    monthly_counts_df = (
        warehouse.read(viewing.COUNTED_TRANSACTION).groupBy("streaming_month").count()
    )
    assert rows(monthly_counts_df) == [(202301, 50), (202405, TRANSACTION_COUNT - 50)]
    daily_counts_df = (
        warehouse.read(viewing.DAILY_FACT)
        .groupBy("date_pk")
        .sum("streaming_event_count")
    )
    assert rows(daily_counts_df) == [(20230102, 50), (20240506, TRANSACTION_COUNT - 50)]
    assert 0 < shuffle_metrics.bytes < 0.3 * TRANSACTION_COUNT * ID_BYTES
