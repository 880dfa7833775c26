"""Test join-based name matching against brute-force pairwise comparison."""

import random

from martwright.operators.matching import (
    CONTAINED,
    EQUAL,
    NO_MATCH,
    match_names,
    find_nearest_texts,
)
from tests.support import rows


def make_random_texts(seed, count, alphabet, max_length):
    rng = random.Random(seed)
    return [
        "".join(rng.choices(alphabet, k=rng.randint(0, max_length)))
        for _ in range(count)
    ]


def edit_distance(source, target):
    costs = list(range(len(target) + 1))
    for i, a in enumerate(source, start=1):
        prev_costs, costs = costs, [i]
        for j, b in enumerate(target):
            costs.append(
                min(prev_costs[j] + (a != b), prev_costs[j + 1] + 1, costs[j] + 1)
            )
    return costs[-1]


def get_match_rows(spark, names, master_names):
    names_df = spark.createDataFrame(zip(names), "name string")
    master_df = spark.createDataFrame(
        enumerate(master_names), "row_no long, rname string"
    )
    matched_df = match_names(
        names_df, "name", master_df, "rname", "row_no", max_length=10
    )
    return rows(matched_df, "name", "match_tier", "master.row_no")


def test_exact_match_takes_precedence_over_earlier_substring_match(spark):
    assert get_match_rows(spark, ["Oak"], ["The Oak Room", None, " OAK", "oak"]) == [
        ("Oak", EQUAL, 2)
    ]


def test_wildcard_and_regex_characters_match_literally(spark):
    expected = [("A%", NO_MATCH, None), ("A.B", NO_MATCH, None), ("b (", CONTAINED, 0)]
    assert get_match_rows(spark, ["A.B", "A%", "b ("], ["AxB (Cafe)"]) == expected


def test_substring_matches_at_end_of_long_name(spark):
    assert get_match_rows(spark, ["Oak"], ["elm " * 500 + "oak"]) == [
        ("Oak", CONTAINED, 0)
    ]


def test_match_tiers_equal_brute_force_search(spark, as_if_large):
    names = sorted(set(make_random_texts(1, 200, "aAbé \t", 5)) - {""})
    master = make_random_texts(2, 40, "aBbÉ ", 9)

    def find_best_match(name):
        matches = [
            (EQUAL, i)
            for i, m in enumerate(master)
            if m.lower().strip() == name.lower().strip()
        ]
        matches += [
            (CONTAINED, i) for i, m in enumerate(master) if name.lower() in m.lower()
        ]
        return min(matches, default=(NO_MATCH, None))

    assert get_match_rows(spark, names, master) == [
        (name, *find_best_match(name)) for name in names
    ]


def test_nearest_texts_match_brute_force_search(spark, as_if_large):
    texts = sorted(set(make_random_texts(3, 150, "abcé😀", 9)))
    candidates = make_random_texts(4, 60, "abcè😀", 9)
    nearest_df = find_nearest_texts(
        spark.createDataFrame(zip(texts), "text string"),
        spark.createDataFrame(
            [*enumerate(candidates), (99, None)], "entry long, text string"
        ),
        max_edits=2,
    )
    best_matches = [
        (t, *min((edit_distance(t, c), i) for i, c in enumerate(candidates)))
        for t in texts
    ]
    assert rows(nearest_df) == [match for match in best_matches if match[1] <= 2]
