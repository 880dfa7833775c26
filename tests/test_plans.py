"""Tests for the physical plan properties that determine performance at scale."""

import re

import pytest
from pyspark.sql import DataFrameWriter

from martwright.cli import QUERIES
from martwright.operators import joins
from martwright.operators.matching import find_nearest_texts
from martwright.plans.dining import load
from tests import samples
from tests.support import plan, rows


def find_scan_node(physical_plan, table):
    return next(
        node for node in physical_plan.split("\n\n") if f"/{table}.parquet]" in node
    )


def count_shuffles(physical_plan):
    return len(re.findall(r"^\(\d+\) Exchange$", physical_plan, re.MULTILINE))


@pytest.fixture
def written(monkeypatch, configure):
    """Capture every DataFrame written to Parquet, including scratch tables."""
    configure({"spark.sql.maxMetadataStringLength": "1000"})
    written_dfs = []
    original_parquet = DataFrameWriter.parquet

    def record_write(writer, *args):
        written_dfs.append(writer._df)
        original_parquet(writer, *args)

    monkeypatch.setattr(DataFrameWriter, "parquet", record_write)
    return written_dfs


@pytest.mark.parametrize(
    ("name", "expected"),
    [
        ("clean_visit_dates", 0),
        ("clean_visit_values", 0),
        ("stage_transactions", 1),
    ],
)
def test_number_of_shuffles(spark, sample_dir, name, expected):
    assert count_shuffles(plan(QUERIES[name](spark, sample_dir))) == expected


@pytest.mark.parametrize(
    "name",
    ["revenue_rollup", "viewing_cube"],
)
def test_plan_has_no_cross_joins_python_udfs_or_unchecked_broadcasts(
    spark, sample_dir, as_if_large, name
):
    physical_plan = plan(QUERIES[name](spark, sample_dir))
    assert not re.search("Cartesian|NestedLoop|Python|InArrow", physical_plan)
    broadcast_keys = re.findall(
        r"BroadcastHashJoin\n.*\nRight keys \S+ \[(\w+)", physical_plan
    )
    assert set(broadcast_keys) <= {"_hot_key"}


def test_dining_report_parses_each_value_once(spark, sample_dir, configure):
    configure({"spark.sql.maxMetadataStringLength": "1000"})
    physical_plan = plan(QUERIES["meal_payment_mix"](spark, sample_dir))
    assert physical_plan.count("RLIKE(food_bill") == 1
    assert "customer_name" not in find_scan_node(physical_plan, "raw_visits")


def test_batched_load_aggregates_customers_and_directory_once(
    spark, warehouse, written
):
    load.load_in_batches(
        warehouse, samples.inputs(spark, raw_visits=[{}] * 3), batch_size=1
    )
    plans = list(map(plan, written))
    assert sum("partial_max(cust_id" in text for text in plans) == 1
    assert (
        sum(
            "partial_min(line_no" in text and "AS loyalty_member" in text
            for text in plans
        )
        == 1
    )


@pytest.mark.parametrize("name", ["store_new_visits", "recommend_assets"])
def test_hot_key_detection_does_not_recompute_joins_or_aggregates(
    spark, sample_dir, configure, monkeypatch, name
):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    sampled_plans = []
    monkeypatch.setattr(
        joins, "_hot_keys", lambda df, on: sampled_plans.append((on, plan(df)))
    )
    QUERIES[name](spark, sample_dir)
    assert sampled_plans and not [
        on for on, text in sampled_plans if re.search("Join|Aggregate", text)
    ]


def test_variants_of_repeated_character_text_are_deduplicated(spark, written):
    texts_df = spark.sql("SELECT repeat('x', 100) AS text")
    candidates_df = spark.sql("SELECT repeat('x', 98) AS text, 1 AS entry")
    assert rows(find_nearest_texts(texts_df, candidates_df, 2), "edit_distance") == [
        (2,)
    ]
    assert [df.count() for df in written] == [3, 3]
