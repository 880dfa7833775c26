"""An exact Jaccard self-join on word shingles, based on PPJoin+ (Xiao et al., 2008).

Texts are split on ASCII whitespace, with A-Z lower-cased. A document's set contains its distinct
shingles of `width` words, or a single shingle of all its words if it has fewer. Two documents match
if the Jaccard similarity of their sets is at least `percent` percent. Shingles are compared by
hashes of at least 56 bits.

Identical sets are deduplicated before the join. Candidate pairs share a token in their rarest-first
prefixes, and must pass the length, positional and suffix filters before their overlap is computed,
once per pair.

Null, empty and blank texts have empty sets and never match, nor do rows with a null id. Rows with
the same id are compared individually, and a match on any of them counts for that id.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martwright.llm.ragged import RaggedArray
from martwright.llm.shingle_sets import build_ranked_sets
from martwright.llm.tasks import limit_arrow_batch_size
from martwright.operators.graph import build_edges_by_shared_key, with_component_ids
from martwright.operators.joins import lookup_join, prefilter_if_broadcastable
from martwright.operators.ranking import first_per_group
from martwright.sources.literals import create_literal_df
from martwright.sources.scratch import materialize, releasing_shuffles

# A token's postings are compared in tiles of at most roughly this many rows per side.
TILE = 1000

_SUFFIX_PARTS = 16
_PAIR_COLUMNS = ["a_member", "b_member"]
_POSTING_COLUMNS = ("member", "size", "rest")
_VERIFIED_PAIRS_SCHEMA = (
    "a_member long, b_member long, a_id long, b_id long, overlap long, total long"
)


class SimilarPairs(NamedTuple):
    """Similar `pairs` of representative documents, and the `members` each one represents."""

    pairs: DataFrame
    members: DataFrame


def near_duplicate_groups(
    docs: DataFrame, width: int = 5, percent: int = 80
) -> DataFrame:
    """Return each row's `doc_id`, `n_shingles` and `component_id` (its component's lowest id).

    A large near-duplicate group has too many pairs to enumerate, so each set is first compared
    with only one pivot set per prefix token. The full join then covers just the pairs that the
    first pass has not already connected, which keeps the connected components exact.
    """
    with releasing_shuffles(docs.sparkSession):
        join = _JaccardJoin(docs, width, percent)
        pivot_pairs = join.verify(join.pairs_with_pivots())
        doc_ids = join.prefixes.select("doc_id").distinct()
        groups = materialize(
            with_component_ids(doc_ids, "doc_id", join.edges(pivot_pairs), "group")
        )
        edges = join.copies().union(groups.filter("doc_id != group"))

        cross_group_postings = join.contested_postings(
            join.prefixes.join(groups, "doc_id")
        )
        if cross_group_postings is not None:
            unverified_pairs = join.pairs_across_groups(cross_group_postings).join(
                pivot_pairs, _PAIR_COLUMNS, "left_anti"
            )
            edges = edges.union(join.edges(join.verify(unverified_pairs)))
        sizes = join.sets.select("doc_id", F.col("size").alias("n_shingles"))
        return with_component_ids(sizes, "doc_id", edges, "component_id")


def find_similar_pairs(
    docs: DataFrame, width: int = 5, percent: int = 80
) -> SimilarPairs:
    """Return all matching pairs of distinct sets, representing each set by its lowest id.

    `pairs` has `left_id`, a higher `right_id` and their `similarity`. `members` maps each `doc_id`
    to its `representative`, excluding ids that represent themselves.
    """
    with releasing_shuffles(docs.sparkSession):
        join = _JaccardJoin(docs, width, percent)
        cross_group_postings = join.contested_postings(
            join.prefixes.withColumn("group", F.col("doc_id"))
        )
        if cross_group_postings is None:
            matches = create_literal_df(docs.sparkSession, [], _VERIFIED_PAIRS_SCHEMA)
        else:
            matches = join.links(
                join.verify(join.pairs_across_groups(cross_group_postings))
            )
    pair_keys = [
        F.least("a_id", "b_id").alias("left_id"),
        F.greatest("a_id", "b_id").alias("right_id"),
    ]
    pairs = matches.groupBy(*pair_keys).agg(
        F.max(F.expr("overlap / total")).alias("similarity")
    )
    return SimilarPairs(
        pairs, join.copies().toDF("doc_id", "representative").distinct()
    )


def drop_near_duplicates(
    docs: DataFrame, width: int = 5, percent: int = 80
) -> DataFrame:
    """Keep the row with the lowest id in each connected component, preserving all columns.

    If that id is duplicated, one of its rows is chosen deterministically. Rows with a null id are
    all kept. Full rows are ranked only if a check on the ids alone finds a duplicate.
    """
    groups = near_duplicate_groups(docs, width, percent).dropna(subset=["doc_id"])
    id_counts = groups.groupBy("doc_id", "component_id").count()
    duplicates = materialize(id_counts.filter("doc_id != component_id OR count > 1"))
    keyed_rows = docs.filter("doc_id IS NOT NULL").select(
        "doc_id", F.struct("*").alias("row")
    )
    if not duplicates.filter("count > 1").isEmpty():
        keyed_rows = first_per_group(
            keyed_rows, ["doc_id"], [F.xxhash64(F.to_json("row"))]
        )
    ids_to_drop = duplicates.filter("doc_id != component_id").select("doc_id")
    deduplicated = keyed_rows.join(ids_to_drop, "doc_id", "left_anti").select("row.*")
    return deduplicated.union(docs.filter("doc_id IS NULL"))


class _JaccardJoin:
    """The stages of the Jaccard self-join.

    `member` identifies a document id and its set. `rest` is the number of tokens from a posting's
    token to the end of the set, inclusive.
    """

    def __init__(self, docs: DataFrame, width: int, percent: int) -> None:
        if width < 1 or not 0 < percent <= 100:
            raise ValueError(
                "The width must be positive, and the percentage from 1 to 100."
            )
        limit_arrow_batch_size(docs.sparkSession)
        self.percent = percent
        sets = materialize(build_ranked_sets(docs, width, percent))
        self.sets = sets.withColumn("member", F.xxhash64("doc_id", "set_key"))
        candidate_sets = self.sets.filter("n_shared IS NOT NULL")
        self.lists = candidate_sets.select(
            "member", F.col("doc_id").alias("id"), "size", "shared"
        )
        representatives = first_per_group(
            candidate_sets.drop("shared"), ["set_key"], ["doc_id"]
        )
        self.prefixes = materialize(representatives.drop("set_key"))

    def copies(self) -> DataFrame:
        """Return an edge from each document to the lowest id with an identical set."""
        return build_edges_by_shared_key(self.sets, "doc_id", ["set_key"])

    def pairs_with_pivots(self) -> DataFrame:
        """Return candidate pairs between each token's postings and its pivot.

        The pivot is the posting whose set has the fewest rarer tokens.
        """
        postings = _build_postings(self.prefixes)
        pivot_expr = F.min(
            F.struct(F.expr("size - rest AS before"), *_POSTING_COLUMNS)
        ).alias("b")
        pivots = postings.groupBy("token").agg(
            pivot_expr, F.count("*").alias("holders")
        )
        pivots = materialize(pivots.filter("holders > 1").select("token", "b"))
        joined = lookup_join(postings, pivots, ["token"], "inner", spread_by="member")
        return self._candidates(
            joined.select(F.struct(*_POSTING_COLUMNS).alias("a"), "b")
        )

    def contested_postings(self, grouped_prefixes: DataFrame) -> DataFrame | None:
        """Return postings for tokens that could match across groups, or None if there are none.

        In the smaller set of a matching pair, the first common token falls in a shorter indexing
        prefix, flagged by `is_indexed`. Each posting is joined with its token's counts, both
        overall and for the token's largest group (`main`).
        """
        is_indexed = F.col("rest") * (100 + self.percent) >= 2 * self.percent * F.col(
            "size"
        )
        postings = _build_postings(grouped_prefixes).withColumn(
            "is_indexed", is_indexed
        )
        group_counts = postings.groupBy("token", "group").agg(
            F.count("*").alias("holders"), F.count_if("is_indexed").alias("indexers")
        )
        token_counts = group_counts.groupBy("token").agg(
            F.max(F.struct("holders", "indexers", "group")).alias("main"),
            *(F.sum(name).alias(name) for name in ("holders", "indexers")),
        )
        token_counts = materialize(
            token_counts.filter("holders > main.holders AND indexers > 0")
        )
        if token_counts.isEmpty():
            return None
        ungrouped_postings = _build_postings(self.prefixes)
        joined = lookup_join(
            postings,
            token_counts,
            ["token"],
            "inner",
            spread_by="member",
            sample_from=ungrouped_postings,
        )
        return materialize(joined)

    def pairs_across_groups(self, postings: DataFrame) -> DataFrame:
        """Return all candidate pairs whose sets are in different groups.

        A token's largest group is never joined with itself: it gets its own value of the `lane`
        join key, which only other groups probe. To handle skew, each lane is salted into a grid of
        tiles, so a frequent token is spread across many tasks.
        """
        x_tiles = F.expr(
            f"ceil(if(lane, main.indexers, indexers - main.indexers) / {TILE})"
        )
        y_tiles = F.expr(f"ceil(if(lane, holders - main.holders, holders) / {TILE})")

        def assign_tiles(
            df: DataFrame, alias: str, axis: str, n_tiles: Column, n_replicas: Column
        ) -> DataFrame:
            return df.select(
                "token",
                "lane",
                F.pmod("member", n_tiles).alias(axis),
                F.explode(F.sequence(F.lit(0), n_replicas - 1)).alias(
                    "y" if axis == "x" else "x"
                ),
                F.struct(*_POSTING_COLUMNS, "group").alias(alias),
            )

        index_side = postings.filter("is_indexed").withColumn(
            "lane", F.expr("group = main.group")
        )
        lane_expr = F.expr(
            "explode(if(group = main.group, array(false), array(false, true)))"
        )
        probe_side = postings.withColumn("lane", lane_expr).filter(x_tiles > 0)
        joined = assign_tiles(index_side, "a", "x", x_tiles, y_tiles).join(
            assign_tiles(probe_side, "b", "y", y_tiles, x_tiles).hint("merge"),
            ["token", "lane", "x", "y"],
        )
        return self._candidates(
            joined.filter("a.group != b.group AND a.size <= b.size")
        )

    def verify(self, candidates: DataFrame) -> DataFrame:
        """Apply the suffix filter and compute each pair's `overlap` and union size (`total`)."""
        candidates = pairs = materialize(candidates)
        for side in "ab":
            join_keys = [f"{side}_member"]
            token_lists = self.lists.toDF(
                *(f"{side}_{name}" for name in self.lists.columns)
            )
            filtered_lists = prefilter_if_broadcastable(
                token_lists, candidates, join_keys
            )
            other_key = "b_member" if side == "a" else "a_member"
            pairs = lookup_join(
                pairs,
                filtered_lists,
                join_keys,
                "inner",
                spread_by=other_key,
                sample_from=candidates,
            )
        return materialize(
            pairs.mapInArrow(
                partial(_compute_overlaps, percent=self.percent), _VERIFIED_PAIRS_SCHEMA
            )
        )

    def links(self, verified: DataFrame) -> DataFrame:
        """Return the verified pairs that meet the similarity threshold."""
        return verified.filter(100 * F.col("overlap") >= self.percent * F.col("total"))

    def edges(self, verified: DataFrame) -> DataFrame:
        """Return the matching pairs as an edge list of document ids."""
        return self.links(verified).select("a_id", "b_id")

    def _candidates(self, posting_pairs: DataFrame) -> DataFrame:
        """Filter postings `a` and `b` by length and position; keep each pair's earliest token."""
        threshold = self.percent
        length_filter = (
            f"100 * least(a.size, b.size) >= {threshold} * greatest(a.size, b.size)"
        )
        positional_filter = f"{100 + threshold} * least(a.rest, b.rest) >= {threshold} * (a.size + b.size)"
        ordered_pairs = posting_pairs.filter(
            f"a.member != b.member AND {length_filter} AND {positional_filter}"
        ).selectExpr(
            "least(a.member, b.member) AS a_member",
            "greatest(a.member, b.member) AS b_member",
            "if(a.member < b.member, a.rest, b.rest) AS a_rest",
            "if(a.member < b.member, b.rest, a.rest) AS b_rest",
        )
        max_suffix_lengths = (F.max(name).alias(name) for name in ("a_rest", "b_rest"))
        return ordered_pairs.groupBy(*_PAIR_COLUMNS).agg(*max_suffix_lengths)


def suffix_overlap_bound(left: np.ndarray, right: np.ndarray) -> int:
    """Return an upper bound on the overlap of two ascending arrays, using a few binary searches.

    Pivots from `left` partition both arrays. A partition's overlap cannot exceed its shorter side.
    """
    pivots = left[:: len(left) // _SUFFIX_PARTS + 1]
    partition_sizes = (
        np.diff([0, *side.searchsorted(pivots).tolist(), len(side)])
        for side in (left, right)
    )
    return int(np.minimum(*partition_sizes).sum())


def _build_postings(prefixes: DataFrame) -> DataFrame:
    exploded = prefixes.select("*", F.posexplode("prefix").alias("place", "token"))
    suffix_length = F.expr("n_shared - place")
    return exploded.withColumn("rest", suffix_length).drop(
        "prefix", "n_shared", "place"
    )


def _compute_overlaps(
    batches: Iterator[pa.RecordBatch], percent: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        token_lists = (
            RaggedArray.from_binary(batch[f"{side}_shared"], "<u8") for side in "ab"
        )
        suffix_lengths = (batch[f"{side}_rest"].to_pylist() for side in "ab")
        size_sums = batch["a_size"].to_numpy() + batch["b_size"].to_numpy()
        overlaps = np.full(len(batch), -1)
        for row, (a, b, a_suffix_len, b_suffix_len) in enumerate(
            zip(*token_lists, *suffix_lengths)
        ):
            if (100 + percent) * suffix_overlap_bound(
                a[-a_suffix_len:], b[-b_suffix_len:]
            ) >= percent * size_sums[row]:
                overlaps[row] = np.count_nonzero(
                    b.take(b.searchsorted(a), mode="clip") == a
                )
        pairs = batch.select([*_PAIR_COLUMNS, "a_id", "b_id"]).append_column(
            "overlap", pa.array(overlaps)
        )
        yield pairs.append_column("total", pa.array(size_sums - overlaps)).filter(
            overlaps >= 0
        )
