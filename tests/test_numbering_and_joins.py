"""Tests for global row numbering, skew-resistant lookup joins and ranking."""

import random
import re
import statistics

import pytest
from pyspark.sql import functions as F

from martwright.operators import joins, ranking
from martwright.operators.numbering import (
    range_partition_by_key,
    number_rows,
    with_prefix_sum,
)
from martwright.sources.scratch import materialize
from tests.support import plan, rows


def make_shuffled_df(spark, num_rows, num_partitions):
    """Return the IDs 0, 3, 6, ... shuffled across partitions by hash."""
    return spark.range(0, 3 * num_rows, 3).repartition(num_partitions, F.xxhash64("id"))


@pytest.mark.parametrize("partitions", [1, 13])
def test_row_numbers_are_independent_of_partitioning(spark, as_if_large, partitions):
    numbered_df, max_number = number_rows(
        make_shuffled_df(spark, 5000, partitions), ["id"], "n", after=2**40
    )
    assert rows(numbered_df) == [(2**40 + 1 + i, 3 * i) for i in range(5000)]
    assert max_number == 2**40 + 5000
    assert len(numbered_df.inputFiles()) > 1


def test_only_rows_matching_predicate_are_numbered(spark, as_if_large):
    numbered_df, max_number = number_rows(
        make_shuffled_df(spark, 1000, 5),
        [F.desc("id")],
        "n",
        only=F.col("is_even"),
        prepare=lambda df: df.withColumn(
            "is_even", F.expr("nullif(id % 2 = 0, false)")
        ),
    )
    even_ids = list(range(2994, -1, -6))
    assert rows(numbered_df.dropna(), "n", "id") == list(enumerate(even_ids, start=1))
    assert (max_number, numbered_df.count()) == (500, 1000)


@pytest.mark.parametrize("least_rows, ranges", [(1, 8), (1000, 5), (9000, 1)])
def test_range_partitions_are_ordered_and_roughly_balanced(spark, least_rows, ranges):
    partitioned_df = range_partition_by_key(
        make_shuffled_df(spark, 5000, 13), "id", least_rows
    )
    partition_ids = [
        pid for _, pid in rows(partitioned_df, "id", F.spark_partition_id())
    ]
    assert partition_ids == sorted(partition_ids)
    assert all(
        partition_ids.count(pid) == pytest.approx(5000 / ranges, 0.35)
        for pid in range(ranges)
    )
    numbered_df, _ = number_rows(partitioned_df, ["id"], "n", in_ranges=True)
    assert rows(numbered_df) == [(1 + i, 3 * i) for i in range(5000)]


@pytest.mark.parametrize(
    "keys", [[], [None] * 9, [None, -(2**63), -(2**63), 0, 0, 0, 2**63 - 1]]
)
def test_range_partitioning_handles_edge_case_keys_and_reads_only_key_column(
    spark, keys
):
    keys_df = spark.createDataFrame(list(zip(keys)), "id bigint")
    partitioned_df = range_partition_by_key(
        keys_df.withColumn("unread", F.raise_error("It was read.")), "id", 1
    )
    assignments = rows(partitioned_df, F.spark_partition_id(), "id")
    assert [key for _, key in assignments] == keys


def test_number_rows_handles_empty_input(spark):
    numbered_df, max_number = number_rows(spark.range(0), ["id"], "n", after=7)
    assert (rows(numbered_df), max_number) == ([], 7)


def test_prefix_sum_spans_partitions(spark, as_if_large):
    prefix_sum_df, total = with_prefix_sum(
        make_shuffled_df(spark, 400, 5), ["id"], "id", "before"
    )
    values = list(range(0, 1200, 3))
    assert rows(prefix_sum_df) == [
        (value, sum(values[:i])) for i, value in enumerate(values)
    ]
    assert total == sum(values)


def make_skewed_df(spark, num_rows):
    """Return a DataFrame where a third of the rows have key 7 and a third have a null key."""
    key_expr = (
        "CASE id % 3 WHEN 0 THEN 7 WHEN 1 THEN NULL ELSE int(id % 5000) END AS key"
    )
    return spark.range(num_rows, numPartitions=4).selectExpr("id", key_expr)


@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
@pytest.mark.parametrize("null_safe", [False, True])
def test_salted_lookup_matches_unsalted_join(spark, as_if_large, how, null_safe):
    facts_df = make_skewed_df(spark, 9000)
    lookup_df = spark.range(-1, 3000).selectExpr(
        "nullif(id, -1) AS key", "id * 2 AS value"
    )
    salted_df = joins.lookup_join(
        facts_df, lookup_df, ["key"], how, null_safe=null_safe
    )
    expected_df = joins.join_on(facts_df, lookup_df, ["key"], how, null_safe)
    assert "_salt" in plan(salted_df)
    assert rows(salted_df, *expected_df.columns) == rows(expected_df)


def test_lookup_distributes_hot_and_null_keys_across_partitions(spark, as_if_large):
    lookup_df = spark.range(5000).selectExpr("int(id) AS key", "id AS value")
    joined_df = joins.lookup_join(
        make_skewed_df(spark, 300_000), lookup_df, ["key"], spread_by="id"
    )
    partition_counts = (
        joined_df.groupBy(F.spark_partition_id())
        .agg(F.count("*"), F.count("value"))
        .collect()
    )
    assert max(row[1] for row in partition_counts) < 300_000 / 4


def test_lookup_chain_uses_sort_merge_join_only_if_table_exceeds_task_memory(
    spark, as_if_large
):
    facts_df = make_skewed_df(spark, 3000)

    def get_chain_plan(num_keys):
        lookups = {
            "key": spark.range(num_keys).selectExpr("int(id) AS key", "id AS value")
        }
        return plan(
            joins.lookup_chain(facts_df, lookups, spread_by="id", sample_from=facts_df)
        )

    assert "Sort" not in get_chain_plan(2000)
    assert "SortMergeJoin" in get_chain_plan(10**9)


@pytest.mark.parametrize("size_limit", ["-1", "2000", "10m"])
def test_lookup_chain_result_is_independent_of_broadcast_threshold(
    spark, configure, size_limit
):
    configure({"spark.sql.autoBroadcastJoinThreshold": size_limit})
    facts_df = make_skewed_df(spark, 3000)
    kinds_df = spark.range(2000).selectExpr("int(id) AS key", "id % 12 AS kind")
    names_df = spark.range(10).selectExpr("id AS kind", "'kind ' || id AS name")
    lookups = {"key": kinds_df, "kind": names_df}
    chained_df = joins.lookup_chain(
        facts_df, lookups, spread_by="id", sample_from=facts_df
    )
    expected_df = facts_df.join(kinds_df, "key", "left").join(names_df, "kind", "left")
    assert rows(chained_df, *expected_df.columns) == rows(expected_df)


def test_broadcasts_only_tables_within_threshold(spark):
    facts_df = spark.range(10)
    assert "BroadcastHashJoin" in plan(
        joins.lookup_join(facts_df, spark.range(1000), ["id"])
    )
    assert not joins.fits_broadcast(spark.range(10**9))
    assert (
        joins.prefilter_if_broadcastable(facts_df, spark.range(10**9), ["id"])
        is facts_df
    )
    assert rows(
        joins.prefilter_if_broadcastable(facts_df, spark.range(8, 20), ["id"])
    ) == [(8,), (9,)]


def test_highly_compressed_table_is_not_broadcast_and_prefilter_deduplicates_keys(
    spark,
):
    compressed_df = materialize(
        spark.range(5_000_000).selectExpr("id DIV 100000 AS id")
    )
    assert not joins.fits_broadcast(compressed_df)
    prefilter_plan = plan(
        joins.prefilter_by_key_hash(spark.range(10), compressed_df, ["id"])
    )
    assert re.search(r"BroadcastExchange \(\d+\)\s+\+- HashAggregate", prefilter_plan)


def test_large_lookup_table_is_pruned_to_batch_keys(spark, configure):
    configure({"spark.sql.autoBroadcastJoinThreshold": "1000"})
    batch_df = spark.sql("VALUES 3, 3, -1, NULL AS t (id)")
    small_df = spark.range(10)
    assert rows(joins.prune_lookup_table(spark.range(5000), batch_df, "id")) == [(3,)]
    assert joins.prune_lookup_table(small_df, batch_df, "id") is small_df


def test_find_orphan_keys_handles_null_and_duplicate_keys(spark):
    child_df = spark.sql("VALUES 1, 2, 2, NULL AS t (k)")
    parent_df = spark.sql("VALUES 1, 1, NULL AS t (k)")
    assert rows(joins.find_orphan_keys(child_df, parent_df, "k")) == [(2, 2)]


def test_first_per_group_limits_before_shuffle(spark):
    first_rows_df = ranking.first_per_group(
        make_skewed_df(spark, 9), ["key"], [F.desc("id")]
    )
    assert "Partial" in plan(first_rows_df)
    assert rows(first_rows_df, "key", "id") == [
        (None, 7),
        (2, 2),
        (5, 5),
        (7, 6),
        (8, 8),
    ]


def test_quantile_scores_count_strictly_lower_rows(spark, as_if_large):
    rng = random.Random(3)
    records = [
        (key, rng.choice([1, 1, 1, 2, 9]), rng.randrange(40)) for key in range(103)
    ]
    df = spark.createDataFrame(records, "key int, a int, b int")
    scored_df = ranking.quantile_scores(df, {"by_a": F.col("a"), "by_b": F.col("b")}, 5)

    def score(record, column):
        return 1 + 5 * sum(other[column] < record[column] for other in records) // len(
            records
        )

    assert rows(scored_df) == [
        (*record, score(record, 1), score(record, 2)) for record in records
    ]


def test_median_from_histogram(spark):
    groups = {1: [5], 2: [1, 2], 3: [4, 4, 4, 9], 4: [0, 0, 7, 8, None], 5: [1, 3, 8]}
    records = [(key, value) for key, values in groups.items() for value in values]
    histogram_df = (
        spark.createDataFrame(records, "key int, value int")
        .groupBy("key", "value")
        .count()
    )
    contributions_df = ranking.with_median_contribution(
        histogram_df, ["key"], "value", "count", "share"
    )
    expected = [
        (k, statistics.median(v for v in vs if v is not None))
        for k, vs in groups.items()
    ]
    assert rows(contributions_df.groupBy("key").sum("share")) == expected


def test_ties_share_a_rank_and_nulls_are_unranked(spark):
    df = spark.sql("VALUES (1, 9), (1, 9), (1, 4), (1, NULL), (2, 1) AS t (g, v)")
    ranked_df = ranking.with_rank(df, ["g"], "v", "rank")
    assert rows(ranked_df) == [
        (1, None, None),
        (1, 4, 3),
        (1, 9, 1),
        (1, 9, 1),
        (2, 1, 1),
    ]
