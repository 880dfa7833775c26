"""Test that fingerprint collision rates match the generalised Jaccard similarity."""

import random
import re
from collections import Counter
from math import sqrt
from statistics import mean

import pytest
from pyspark.sql import functions as F

from martwright.llm.fingerprints import compute_fingerprints, fingerprint_similarity
from martwright.llm.tables import read_table
from tests.llm.texts import documents
from tests.support import plan, rows

TRIALS, SAMPLES = 250, 64

# Term weights for pairs of texts over a shared vocabulary.
WEIGHTS = {
    "disjoint": ([1, 5, 0, 0], [0, 0, 2, 1]),
    "unweighted": ([1, 1, 1, 0], [0, 1, 1, 1]),
    "once_and_twice": ([1], [2]),
    "neighbouring_weights": ([9], [10]),
    "far_apart": ([3], [200]),
    "swapped": ([1, 7], [7, 1]),
    "mixed": ([40, 2, 1, 1, 0, 3], [25, 1, 4, 0, 2, 3]),
}


@pytest.fixture(scope="module")
def agreement(spark):
    def make_text(trial, weights):
        terms = [
            f"t{trial}x{term}"
            for term, weight in enumerate(weights)
            for _ in range(weight)
        ]
        return " ".join(random.Random(trial).sample(terms, len(terms)))

    texts = [
        (case, trial, side, make_text(trial, weights))
        for case, pair in WEIGHTS.items()
        for trial in range(TRIALS)
        for side, weights in enumerate(pair)
    ]
    keys = ["kind", "trial", "side"]
    fingerprints_df = compute_fingerprints(
        spark.createDataFrame(texts, [*keys, "text"]), keys, SAMPLES
    )
    similarity = fingerprint_similarity(F.min("fingerprint"), F.max("fingerprint"))
    return rows(fingerprints_df.groupBy("kind", "trial").agg(similarity))


@pytest.mark.parametrize("case", WEIGHTS)
def test_collision_rate_matches_jaccard_similarity(agreement, case):
    similarity = sum(map(min, *WEIGHTS[case])) / sum(map(max, *WEIGHTS[case]))
    collision_rates = [rate for kind, _, rate in agreement if kind == case]
    expected_std = sqrt(similarity * (1 - similarity) / SAMPLES)
    assert mean(collision_rates) == pytest.approx(
        similarity, abs=4 * expected_std / sqrt(TRIALS)
    )
    # Correlated samples would have a higher variance.
    assert (
        sqrt(mean((rate - similarity) ** 2 for rate in collision_rates))
        <= 1.2 * expected_std
    )


def test_fingerprints_depend_only_on_terms_and_weights(spark):
    texts = [
        None,
        "",
        " \n",
        "a b b",
        "B\ta  b ",
        "a b",
        (6, "a b"),
        (6, "a b"),
        (6, "c"),
    ]
    fingerprints = rows(compute_fingerprints(documents(spark, texts), samples=16))
    assert [doc_id for doc_id, _ in fingerprints] == [0, 1, 2, 3, 4, 5, 6, 6]
    assert sorted(Counter(fingerprint for _, fingerprint in fingerprints).values()) == [
        1,
        2,
        2,
        3,
    ]
    assert (
        fingerprints[0][1] == fingerprints[2][1]
        and fingerprints[3][1] == fingerprints[4][1]
    )
    assert (
        rows(compute_fingerprints(documents(spark, texts), samples=16, seed=1))
        != fingerprints
    )


def test_plan_has_no_python_udfs_and_one_shuffle(spark, sample_dir):
    physical_plan = plan(
        compute_fingerprints(read_table(spark, sample_dir, "documents"), samples=2)
    )
    assert not re.search("Python|Arrow|Pandas", physical_plan)
    assert physical_plan.count(") Exchange") == 1 and physical_plan.count("split(") == 1
