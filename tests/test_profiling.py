"""Tests for exact functional dependency strengths, computed without shuffling every value pair."""

import random
from collections import Counter, defaultdict
from itertools import permutations

from martwright.operators.profiling import compute_dependency_strengths
from martwright.plans.dining.schema import EXTRACT_COLUMNS
from tests.support import rows


def test_dependency_strengths_match_brute_force_for_rare_and_frequent_values(spark):
    # Synthetic values that could collide when concatenated into a single string.
    edge_cases = [
        None,
        "",
        "~",
        "~~",
        ",",
        "~.",
        "~,",
        "a,b",
        "a~.b",
        "a",
        "A",
        "a ",
        "\n",
    ]
    value_pools = [
        edge_cases[:3],
        edge_cases,
        edge_cases + [f"v{n}" for n in range(300)] + ["a"] * 200,
    ]
    value_pools.append(edge_cases + [f"v{n}," for n in range(600)])
    sample_value = random.Random(1).choice
    records = [tuple(map(sample_value, value_pools)) for _ in range(2000)]
    records += records[:300]

    expected = []
    for (i, determinant), (j, dependent) in permutations(enumerate("abcd"), 2):
        value_counts = defaultdict(Counter)
        for record in records:
            value_counts[record[i]][record[j]] += 1
        value_counts.pop(None, None)
        num_checked = sum(counts.total() for counts in value_counts.values())
        num_violations = num_checked - sum(
            max(counts.values()) for counts in value_counts.values()
        )
        expected.append(
            (determinant, dependent, num_checked, num_violations, num_violations == 0)
        )
    df = spark.createDataFrame(records, "a string, b string, c string, d string")
    assert rows(compute_dependency_strengths(df, list("dbac"))) == expected
