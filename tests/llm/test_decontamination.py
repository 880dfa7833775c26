"""Test SimHash and its index against brute force, and detection of injected benchmark passages."""

import random
import re
from math import log

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from martwright.llm import decontamination, queries
from martwright.llm.decontamination import drop_contaminated, with_benchmark_matches
from martwright.llm.simhash import HammingIndex, window_fingerprints
from martwright.sources.scratch import materialize
from tests.llm.texts import documents, prose
from tests.support import plan, rows


def items(spark, texts):
    return documents(spark, texts).withColumnRenamed("doc_id", "item_id")


def find_benchmark_matches(spark, texts, benchmark):
    matches_df = with_benchmark_matches(
        documents(spark, texts), items(spark, benchmark)
    )
    return [
        list(map(tuple, matches))
        for _, matches in rows(matches_df, "doc_id", "matches")
    ]


@pytest.mark.parametrize("sizes", [[1, 3, 255], [13, 301], [6000]])
def test_window_fingerprints_match_bitwise_majority_vote(sizes):
    features = np.random.default_rng(1).integers(0, 2**64, 5000, np.uint64)
    features[1000:1600] = 2**64 - 1
    bits = np.unpackbits(features.view(np.uint8)).reshape(-1, 64)
    for size, fingerprints in zip(
        sizes, window_fingerprints(features, sizes), strict=True
    ):
        starts = range(len(features) - size + 1)
        votes = [2 * bits[start : start + size].sum(axis=0) > size for start in starts]
        assert fingerprints.tobytes() == np.packbits(np.array(votes, bool)).tobytes()


@pytest.mark.parametrize("radius", [0, 3, 6, 11])
def test_hamming_index_matches_brute_force_radius_search(radius):
    rng = random.Random(radius)
    fingerprints = np.array([rng.getrandbits(64) for _ in range(200)] * 2, np.uint64)
    flip_masks = [
        sum(1 << bit for bit in rng.sample(range(64), n % 15)) for n in range(4000)
    ]
    probes = np.resize(fingerprints, 4000) ^ np.array(flip_masks, np.uint64)
    expected = np.nonzero(np.bitwise_count(probes[:, None] ^ fingerprints) <= radius)
    np.testing.assert_array_equal(
        HammingIndex(fingerprints, radius).near(probes), expected
    )


def test_locates_quoted_items_of_varying_length(spark):
    benchmark = [prose(n, length) for n, length in enumerate([*range(5, 70), 400])]
    prefixes = [
        f"{prose(-n, n % 4 * 900)}\n" * (n % 4 > 0)
        for n in range(1, len(benchmark) + 1)
    ]
    quotes = [item.upper().replace(" ", ",  ") for item in benchmark]
    suffixes = [prose(f"after {n}", n % 3 * 9) for n in range(len(benchmark))]
    texts = [
        f"{a.replace('a', 'ä')}{b} {c}" for a, b, c in zip(prefixes, quotes, suffixes)
    ]
    assert find_benchmark_matches(spark, texts, benchmark) == [
        [(len(a), len(a) + len(b), n, 1.0)]
        for n, (a, b) in enumerate(zip(prefixes, quotes))
    ]


def test_finds_edited_passages_with_exact_similarity_scores(spark):
    rng = random.Random(5)
    benchmark = [prose(n, 52 + n % 40) for n in range(200)]
    texts = []
    for item in benchmark:
        words = item.split()
        for position in rng.sample(range(len(words)), rng.choice([1, 1, 2, 4])):
            words[position] = "changed"
        texts.append(f"{'intro ' * 100}{' '.join(words)}{' outro' * 100}")

    def compute_max_similarity(item, text):
        item_ngrams, text_ngrams = (
            list(zip(*(t.split()[n:] for n in range(5)))) for t in (item, text)
        )
        overlap = max(
            len(set(item_ngrams) & set(text_ngrams[n : n + len(item_ngrams)]))
            for n in range(90, 110)
        )
        return overlap / len(item_ngrams)

    expected = {
        n: s
        for n, s in enumerate(map(compute_max_similarity, benchmark, texts))
        if s >= 0.8
    }
    actual = {
        match[2]: match[3]
        for matches in find_benchmark_matches(spark, texts, benchmark)
        for match in matches
    }
    assert actual == pytest.approx({n: expected[n] for n in actual})
    assert len(actual) >= 0.98 * len(expected) > 90


def test_downweights_shared_boilerplate_regardless_of_shard_count(spark, monkeypatch):
    boilerplate = prose("lead", 60)
    questions = [prose(n, 6) for n in range(30)]
    benchmark = [f"{boilerplate} {question}" for question in questions]
    edited_item = f"other {boilerplate.split(' ', 1)[1]} {questions[4]}"
    texts = [boilerplate, f"{edited_item} and more"]
    common_idf, rare_idf = log(2), log(31)
    similarity = (55 * common_idf + 6 * rare_idf) / (56 * common_idf + 6 * rare_idf)
    expected = [[], [(0, len(edited_item), 4, pytest.approx(similarity))]]
    assert find_benchmark_matches(spark, texts, benchmark) == expected
    monkeypatch.setattr(decontamination, "SHARD_BYTES", 250_000)
    assert find_benchmark_matches(spark, texts, benchmark) == expected


@pytest.mark.parametrize("broadcast_limit", ["10MB", "-1"])
def test_additional_shards_materialize_matches_without_text(
    spark, monkeypatch, configure, broadcast_limit
):
    benchmark = [prose(n, 20) for n in range(12)]
    duplicates = [(n, f"as in {benchmark[n % 2]}") for n in range(300)]
    edge_cases = [
        (None, " ".join(benchmark)),
        (1, None),
        (1, ""),
        (2, "clean"),
        duplicates[0],
    ]
    conflicting_cols = {
        "digest": F.lit(1),
        "row": F.create_map(F.lit(1), F.lit(2)),
        "matches": F.lit(""),
    }
    docs_df = documents(spark, duplicates + edge_cases).withColumns(conflicting_cols)

    def collect_matches():
        return sorted(
            map(str, with_benchmark_matches(docs_df, items(spark, benchmark)).collect())
        )

    def materialize_spy(df):
        materialized.append(materialize(df))
        return materialized[-1]

    expected, materialized = collect_matches(), []
    configure({"spark.sql.autoBroadcastJoinThreshold": broadcast_limit})
    monkeypatch.setattr(decontamination, "SHARD_BYTES", 50_000)
    monkeypatch.setattr(decontamination, "materialize", materialize_spy)
    assert collect_matches() == expected
    assert len(materialized) > 2 and all(
        "text" not in df.columns and df.count() <= 14 for df in materialized
    )


def test_handles_short_empty_and_duplicate_items_and_passages(spark):
    item = prose(1, 20)
    midpoint = len(item) // 2
    benchmark = [
        (1, item),
        (1, item),
        (None, "Yes, sir"),
        (3, None),
        (4, ""),
        (5, "?!"),
    ]
    texts = [
        f"{item} {item}",
        "YES SIR!",
        "Yes sir, he said",
        None,
        "?!",
        item[:midpoint],
        item[midpoint:],
    ]
    repeated_matches = [
        (0, len(item), 1, 1.0),
        (len(item) + 1, 2 * len(item) + 1, 1, 1.0),
    ]
    assert find_benchmark_matches(spark, texts, benchmark) == [
        repeated_matches,
        [(0, 7, None, 1.0)],
        [],
        [],
        [],
        [],
        [],
    ]
    clean_df = drop_contaminated(documents(spark, texts), items(spark, benchmark))
    assert rows(clean_df) == list(enumerate(texts))[2:]
    assert find_benchmark_matches(spark, texts[:1], []) == [[]]


def test_query_flags_only_contaminated_documents_without_shuffle(spark, sample_dir):
    def read_normalized_texts(table_name):
        arrow_table = pq.read_table(f"{sample_dir}/{table_name}.parquet")
        texts = (
            " ".join(re.findall(r"\w+", text.lower()))
            for text in arrow_table["text"].to_pylist()
        )
        return sorted(zip(arrow_table[0].to_pylist(), texts))

    flagged_df = queries.benchmark_contamination(spark, sample_dir)
    benchmark = read_normalized_texts("benchmark")
    assert (
        "Exchange" not in plan(flagged_df)
        and plan(flagged_df).count(") ArrowEvalPython") == 1
    )
    assert rows(flagged_df, "doc_id", "contaminated") == [
        (doc_id, any(item in text for _, item in benchmark))
        for doc_id, text in read_normalized_texts("documents")
    ]
