"""Detect exact and near-duplicate occurrences of benchmark items in documents.

Each text is scanned with sliding windows of roughly an item's length. When the SimHash of a
window's word bigrams is close to that of an item's window, the item is aligned with the text at
that position. Similarity is the weighted fraction of the item's shingles found in the aligned
span. Case, punctuation and whitespace are ignored.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Callable, Iterator, Sequence
from functools import cache, partial
from math import ceil, log
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from martwright.llm.ragged import RaggedArray
from martwright.llm.simhash import HammingIndex, window_fingerprints
from martwright.llm.tasks import broadcast_cached_factory, apply_text_udf
from martwright.llm.words import WordTokenizer, pad_words, hash_ngrams, hash_shingles
from martwright.operators.joins import lookup_join, union_all
from martwright.sources.scratch import materialize

# Items are broadcast in shards of about this size, including their index entries.
# Each shard takes a separate pass over the documents, so no worker holds more than one in memory.
SHARD_BYTES = 32 << 20
_INDEX_BYTES_PER_ITEM = 7000
_MEMORY_PER_TEXT_BYTE = 32

_WORD_CHARACTERS = r"\p{L}\p{M}\p{N}"
_WORDS_PER_FEATURE = 2
_MATCHES_TYPE = pa.list_(
    pa.struct(
        {
            "start": pa.int32(),
            "end": pa.int32(),
            "item_id": pa.int64(),
            "similarity": pa.float64(),
        }
    )
)


class DecontaminationConfig(NamedTuple):
    """Shingle width in words, minimum similarity, and maximum fingerprint Hamming distance."""

    width: int = 5
    threshold: float = 0.8
    radius: int = 11


def with_benchmark_matches(
    docs: DataFrame,
    benchmark: DataFrame,
    config: DecontaminationConfig = DecontaminationConfig(),
) -> DataFrame:
    """Add `matches` and `contaminated` columns by matching against `benchmark` (`item_id`, `text`).

    Each match has `start` and `end` offsets in code points, an `item_id` and a `similarity`. When
    an item's matches overlap, the highest-scoring one is kept, with ties going to the earliest.
    Shingles are weighted by inverse document frequency across items, which downweights question
    boilerplate. Verbatim occurrences are always found, as is any window within the Hamming radius.

    Texts and items that are null or have no words never match. An item shorter than a shingle only
    matches a text of exactly its words. Items are deduplicated, and their ids may be null. Matching
    depends only on a document's text, so document ids may be null or duplicated.

    A single shard of items requires no shuffle. Each additional shard materializes only its
    matches, which are joined back to the documents in a single join.
    """
    if config.width < _WORDS_PER_FEATURE or not 0 <= config.radius < 16:
        raise ValueError(
            "A shingle needs two words or more, and the radius must be from 0 to 15."
        )
    if not 0 < config.threshold <= 1:
        raise ValueError("The threshold must be above 0 and at most 1.")
    shard_cols = _matches_by_shard(benchmark, config)
    first_col = next(shard_cols)
    match_dfs = [_materialise_matches(docs, matches) for matches in shard_cols]
    if match_dfs:
        annotated = _join_matches(docs, union_all(match_dfs))
        annotated = annotated.withColumn(
            "matches", F.sort_array(F.concat("matches", first_col))
        )
    else:
        annotated = docs.withColumn("matches", F.sort_array(first_col))
    return annotated.withColumn("contaminated", F.size("matches") > 0)


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    config: DecontaminationConfig = DecontaminationConfig(),
) -> DataFrame:
    """Return the rows with no benchmark match, preserving the input columns."""
    wrapped = docs.select("doc_id", "text", F.struct("*").alias("row"))
    annotated = with_benchmark_matches(wrapped, benchmark, config)
    return annotated.where("NOT contaminated").select("row.*")


def _text_digest() -> Column:
    return F.unhex(F.sha2(F.col("text").cast("string"), 256)).alias("digest")


def _materialise_matches(docs: DataFrame, matches: Column) -> DataFrame:
    """Materialize one row per distinct (text digest, match) pair."""
    return materialize(
        docs.select(_text_digest(), F.explode(matches).alias("match")).distinct()
    )


def _join_matches(docs: DataFrame, match_df: DataFrame) -> DataFrame:
    by_text = materialize(
        match_df.groupBy("digest").agg(F.collect_list("match").alias("matches"))
    )
    wrapped = docs.select("doc_id", _text_digest(), F.struct("*").alias("row"))
    joined = lookup_join(wrapped, by_text, ["digest"], spread_by="doc_id")
    row = F.col("row").withField("matches", F.coalesce("matches", F.array()))
    return joined.select(row.alias("row")).select("row.*")


def _matches_by_shard(
    benchmark: DataFrame, config: DecontaminationConfig
) -> Iterator[Column]:
    items = (
        benchmark.where("text != ''")
        .select(F.col("item_id").cast("bigint"), "text")
        .distinct()
    )
    size = _INDEX_BYTES_PER_ITEM + _MEMORY_PER_TEXT_BYTE * F.octet_length("text").cast(
        "bigint"
    )
    n_items, n_bytes = items.agg(F.count("*"), F.sum(size)).first()
    n_shards = max(ceil((n_bytes or 0) / SHARD_BYTES), 1)
    items = items.withColumn("shard", F.pmod(F.xxhash64("item_id", "text"), n_shards))
    common_shingles = _common_shingles(items, config.width)
    for shard in range(n_shards):
        in_shard = F.col("shard") == shard
        shard_items = list(
            map(tuple, items.where(in_shard).select("item_id", "text").collect())
        )
        doc_freqs = dict(
            common_shingles.where(in_shard).select("shingle", "holders").collect()
        )
        build_matcher = partial(
            BenchmarkMatcher, shard_items, doc_freqs, n_items, config
        )
        yield _build_matches_column(
            broadcast_cached_factory(benchmark.sparkSession, build_matcher)
        )


def _build_matches_column(get_matcher: Callable[[], BenchmarkMatcher]) -> Column:
    return apply_text_udf(
        lambda texts: get_matcher()(texts), from_arrow_type(_MATCHES_TYPE)
    )


def _common_shingles(items: DataFrame, width: int) -> DataFrame:
    """Return shingles shared by multiple items, with item counts, once per shard they occur in."""
    get_tokenizer = broadcast_cached_factory(
        items.sparkSession, partial(WordTokenizer, _WORD_CHARACTERS)
    )

    def to_shingles(texts: pa.Array) -> pa.Array:
        hashes = hash_shingles(get_tokenizer()(texts).hashes, width)
        return pa.ListArray.from_arrays(hashes.bounds, hashes.values.view(np.int64))

    shingles = items.select(
        "shard",
        F.explode(F.array_distinct(apply_text_udf(to_shingles, "array<bigint>"))),
    )
    shingle_counts = shingles.groupBy(F.col("col").alias("shingle")).agg(
        F.count("*").alias("holders"), F.collect_set("shard").alias("shards")
    )
    return shingle_counts.where("holders > 1").withColumn("shard", F.explode("shards"))


class BenchmarkMatcher:
    """Matcher that indexes items by the fingerprints of their first, middle and last windows.

    Window sizes grow by about a third at each step, and each item uses the largest that fits in it.
    A few passes over a text therefore cover items of every length.
    """

    def __init__(
        self,
        items: Sequence[tuple[int | None, str]],
        doc_freqs: dict[int, int],
        n_items: int,
        config: DecontaminationConfig,
    ) -> None:
        self._settings = config
        self._find = WordTokenizer(_WORD_CHARACTERS)
        self._ids = [item_id for item_id, _ in items]
        texts = pa.array([text for _, text in items], pa.string())
        self._items = pad_words(self._find(texts).hashes, config.width)
        self._shingles = [self._count_shingles(words) for words in self._items]
        self._rare_weight = log(1 + n_items)
        self._weights = {
            shingle: log(1 + n_items / count) for shingle, count in doc_freqs.items()
        }

        windows = defaultdict(list)
        for item, words in enumerate(self._items):
            if len(features := hash_ngrams(words, _WORDS_PER_FEATURE)):
                size = _window_size(len(features))
                (simhashes,) = window_fingerprints(features, [size])
                offsets = sorted({0, len(simhashes) // 2, len(simhashes) - 1})
                windows[size] += [
                    (simhashes[offset], item, offset) for offset in offsets
                ]
        self._windows = {}
        for size, entries in windows.items():
            simhashes, item_indices, offsets = map(np.array, zip(*entries))
            self._windows[size] = (
                HammingIndex(simhashes, config.radius),
                item_indices,
                offsets,
            )

    def __call__(self, texts: pa.Array) -> pa.Array:
        """Return the benchmark matches for each text."""
        words = self._find(texts)
        hashes = pad_words(words.hashes, self._settings.width)

        @cache
        def similarity(row: int, item: int, start: int) -> float:
            end = max(start + len(self._items[item]), 0)
            return self._similarity(item, hashes[row][max(start, 0) : end])

        # A SimHash hit can be off by a few words, so try nearby offsets for promising candidates.
        width, threshold, _ = self._settings
        alignments = {
            (row, item, start + shift)
            for row, item, start in self._candidates(hashes)
            if similarity(row, item, start) >= threshold / 2
            for shift in range(-width, width + 1)
        }
        above_threshold = [
            (-similarity(*a), *a) for a in alignments if similarity(*a) >= threshold
        ]

        matches = [[] for _ in range(len(texts))]
        covered = defaultdict(set)
        for neg_similarity, row, item, start in sorted(above_threshold):
            first, end = max(start, 0), min(
                start + len(self._items[item]), len(words.hashes[row])
            )
            if covered[row, item].isdisjoint(range(first, end)):
                covered[row, item].update(range(first, end))
                word_offset = words.hashes.bounds[row]
                text_offset = words.texts.bounds[row]
                span = (
                    words.starts[word_offset + first] - text_offset,
                    words.ends[word_offset + end - 1] - text_offset,
                )
                matches[row].append((*span, self._ids[item], -neg_similarity))
        return pa.array(matches, _MATCHES_TYPE)

    def _candidates(self, words: RaggedArray) -> set[tuple[int, int, int]]:
        """Return (row, item index, start word) candidates for windows within the Hamming radius."""
        features = hash_ngrams(words.values, _WORDS_PER_FEATURE)
        candidates = set()
        for size, simhashes in zip(
            self._windows, window_fingerprints(features, list(self._windows))
        ):
            index, item_indices, offsets = self._windows[size]
            positions, entries = index.near(simhashes)
            rows = np.searchsorted(words.bounds, positions + size // 2, "right") - 1
            starts = positions - offsets[entries] - words.bounds[rows]
            candidates.update(
                zip(rows.tolist(), item_indices[entries].tolist(), starts.tolist())
            )
        return candidates

    def _similarity(self, item: int, window: np.ndarray) -> float:
        shingles = self._shingles[item]
        matched_weight, total_weight = (
            sum(
                count * self._weights.get(shingle, self._rare_weight)
                for shingle, count in counts
            )
            for counts in (
                (shingles & self._count_shingles(window)).items(),
                shingles.items(),
            )
        )
        return round(matched_weight / total_weight, 9)

    def _count_shingles(self, words: np.ndarray) -> Counter:
        return Counter(hash_ngrams(words, self._settings.width).view(np.int64).tolist())


def _window_size(n_features: int) -> int:
    """Return the largest window size that fits. Sizes are odd so SimHash bit votes cannot tie."""
    size = 1
    while (next_size := max(size + 2, size * 4 // 3 | 1)) <= n_features:
        size = next_size
    return size
