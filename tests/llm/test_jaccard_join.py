"""Test the filtered Jaccard similarity join against a brute-force all-pairs comparison."""

import random
import re
import string
from itertools import combinations

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from martwright.llm import jaccard_join, queries, shingle_sets
from martwright.llm.jaccard_join import (
    drop_near_duplicates,
    near_duplicate_groups,
    find_similar_pairs,
    suffix_overlap_bound,
)
from martwright.llm.statements import NEAR_DUPLICATE_GROUPS_SQL
from tests.llm.texts import EDGE_CASE_TEXTS, documents, prose
from tests.support import assert_matches_sql, rows
from tests.test_task_failures import dying_once

TO_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def shingle_set(text, width):
    words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(TO_LOWER))
    starts = range(max(len(words) - width + 1, min(len(words), 1)))
    return frozenset(tuple(words[start : start + width]) for start in starts)


def brute_force_jaccard(texts, width=5, percent=80):
    """Return the shingle sets, the similarity of each matching pair, and the component IDs."""
    sets = [shingle_set(text, width) for text in texts]
    edges = {
        (i, j): len(a & b) / len(a | b)
        for (i, a), (j, b) in combinations(enumerate(sets), 2)
        if a and 100 * len(a & b) >= percent * len(a | b)
    }
    components = list(range(len(texts)))
    for edge in edges:
        low, high = sorted(components[node] for node in edge)
        components = [
            low if component == high else component for component in components
        ]
    return sets, edges, components


def make_near_duplicates(seed):
    """Generate clusters of texts differing by small edits, so many pairs are near the threshold."""
    rng, texts = random.Random(seed), list(EDGE_CASE_TEXTS)
    footer = prose("footer", 40).split()
    for cluster in range(14):
        original = prose(cluster, rng.choice([3, 8, 30, 60, 120])).split()
        versions = [original + footer * (cluster % 2)]
        for _ in range(22):
            words = list(rng.choice(versions))
            pos = rng.choice([0, -1, rng.randrange(len(words))])
            replacement = prose(rng.random(), 3)
            words[pos : pos + rng.randint(0, 2)] = replacement.split()[
                : rng.randint(0, 3)
            ]
            versions.append(words or ["gone"])
        texts += map(" ".join, versions)
    texts += [text.upper().replace(" ", "\t\n") for text in texts[20::25]]
    rng.shuffle(texts)
    return texts


@pytest.mark.parametrize(
    ("seed", "width", "percent"), [(1, 5, 80), (2, 2, 55), (3, 5, 93)]
)
def test_components_and_pairs_are_exact(
    spark, as_if_large, monkeypatch, seed, width, percent
):
    monkeypatch.setattr(jaccard_join, "TILE", 7)
    monkeypatch.setattr(shingle_sets, "BLOCK_BYTES", 15_000)
    texts = make_near_duplicates(seed)
    sets, edges, components = brute_force_jaccard(texts, width, percent)
    docs = documents(spark, texts)
    groups = near_duplicate_groups(docs, width, percent)
    assert rows(groups) == list(zip(range(len(texts)), map(len, sets), components))

    canonical_ids = [
        sets.index(shingles) if shingles else n for n, shingles in enumerate(sets)
    ]
    pairs, members = find_similar_pairs(docs, width, percent)
    assert rows(members) == [
        (n, min_id) for n, min_id in enumerate(canonical_ids) if n != min_id
    ]
    assert rows(pairs) == [
        (i, j, s) for (i, j), s in edges.items() if {i, j} <= set(canonical_ids)
    ]


def test_handles_threshold_boundary_short_texts_and_letter_case(spark):
    words = prose(1, 14).split()
    texts = [
        *(" ".join(words[:count]) for count in (14, 12, 10)),
        *("a b", "A\x0bB", "a b c", "é b", "É b", "a\xa0b"),
        *("", " ", None, "x x x x x x x", "x " * 5),
    ]
    groups = rows(near_duplicate_groups(dying_once(documents(spark, texts))))
    assert [size for _, size, _ in groups] == [
        10,
        8,
        6,
        1,
        1,
        1,
        1,
        1,
        1,
        0,
        0,
        0,
        1,
        1,
    ]
    assert [component for *_, component in groups] == [
        0,
        0,
        2,
        3,
        3,
        5,
        6,
        7,
        8,
        9,
        10,
        11,
        12,
        12,
    ]


def test_handles_null_and_duplicate_ids(spark):
    a, b = prose(1, 30), prose(2, 30)
    records = [(None, a), (None, a), (5, a), (7, a), (7, b), (9, b), (3, ""), (3, "")]
    docs = documents(spark, records)
    assert rows(near_duplicate_groups(docs), "doc_id", "component_id") == [
        (None, None),
        (None, None),
        (3, 3),
        (3, 3),
        (5, 5),
        (7, 5),
        (7, 5),
        (9, 5),
    ]
    assert rows(drop_near_duplicates(docs)) == [(None, a), (None, a), (3, ""), (5, a)]


def test_heavily_duplicated_row_does_not_skew_blocks(spark, monkeypatch):
    monkeypatch.setattr(shingle_sets, "BLOCK_BYTES", 20_000)
    text = prose(1, 40)
    docs = documents(
        spark, [*[(7, text)] * 2000, (3, f"{text} more"), (9, prose(2, 40))]
    )
    blocks, num_blocks = shingle_sets._assign_blocks(docs)
    assert (
        max(size for _, size in rows(blocks.groupBy("block").count()))
        < 2 * 2000 / num_blocks
    )
    groups = near_duplicate_groups(docs).groupBy("doc_id", "component_id").count()
    assert rows(groups) == [(3, 3, 1), (7, 3, 2000), (9, 9, 1)]


def test_disjoint_texts_produce_no_pairs(spark):
    pairs, members = find_similar_pairs(documents(spark, [prose(1, 9), prose(2, 9)]))
    assert (rows(pairs), rows(members)) == ([], [])


def test_candidate_count_is_linear_in_group_size(spark, monkeypatch):
    original_verify = jaccard_join._JaccardJoin.verify
    candidate_counts = []

    def verify_spy(join, candidates):
        candidate_counts.append(candidates.count())
        return original_verify(join, candidates)

    monkeypatch.setattr(jaccard_join._JaccardJoin, "verify", verify_spy)
    base = prose(1, 150).split()
    template = prose(2, 130)
    similar = [
        " ".join([*base[: n % 150], f"edit{n}", *base[n % 150 + 1 :]])
        for n in range(1500)
    ]
    templated = [
        f"{template} {' '.join(f'{n}x{k}' for k in range(20))}" for n in range(1500)
    ]
    groups = near_duplicate_groups(
        documents(spark, [*similar, *[prose(3, 50)] * 1500, *templated])
    )
    components = [component for _, component in rows(groups, "doc_id", "component_id")]
    assert components == [*[0] * 1500, *[1500] * 1500, *range(3000, 4500)]
    assert sum(candidate_counts) < 10 * 1500


@given(*[st.sets(st.integers(0, 200), min_size=1, max_size=120)] * 2)
def test_suffix_bound_never_underestimates_overlap(left, right):
    bound = suffix_overlap_bound(
        *(np.array(sorted(side), np.uint64) for side in (left, right))
    )
    assert len(left & right) <= bound <= min(len(left), len(right))


def test_suffix_bound_is_small_for_disjoint_token_ranges():
    assert suffix_overlap_bound(np.arange(160), np.arange(1000, 1160)) <= 11


def test_query_matches_reference_sql(spark, sample_dir):
    groups = queries.near_duplicates(spark, sample_dir)
    assert_matches_sql(groups, NEAR_DUPLICATE_GROUPS_SQL, sample_dir)
