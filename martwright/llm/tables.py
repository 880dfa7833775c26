"""Corpus table readers, the holdout split, and bounded sampling of labelled texts."""

from __future__ import annotations

import os
from collections.abc import Hashable
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from martwright.operators.ranking import top_per_group

# Maximum number of distinct labels a model can be trained on.
MAX_LABELS = 256


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read the Parquet file or directory `<name>.parquet` from `folder`."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def tokenizer_file(name: str, folder: str | None = None) -> Path:
    """Return the path of a vocabulary file in `folder`, which defaults to `$TOKENIZER_DIR`."""
    folder = folder or os.environ.get("TOKENIZER_DIR")
    if not folder:
        raise RuntimeError(f"Set TOKENIZER_DIR to the folder that holds {name}.")
    return Path(folder) / name


def is_held_out() -> Column:
    """Return whether `doc_id` is in the fixed 25% excluded from training. False for null ids."""
    return (F.crc32(F.col("doc_id").cast("string")) % 4).eqNullSafe(2)


def sample_texts_by_label(
    docs: DataFrame, labels: DataFrame | Column, rows_per_label: int, chars_per_row: int
) -> dict[Hashable, list[str]]:
    """Return a deterministic training sample of distinct texts, stratified by label.

    `labels` is a column of `docs`, or a DataFrame with `doc_id` and one label column. Rows missing
    an id, label or text are ignored. At most `rows_per_label` texts are returned per label. Longer
    texts are cropped to `chars_per_row` characters at a pseudorandom offset. Only ids are shuffled
    to select the sample, and only the few pre-sampled ids when `labels` is a column.
    """
    labelled_ids = _labelled_ids(docs, labels)
    counts_df = labelled_ids.groupBy("label").agg(F.approx_count_distinct("doc_id"))
    counts = dict(counts_df.limit(MAX_LABELS + 1).collect())
    if len(counts) > MAX_LABELS:
        raise ValueError(f"There are more than {MAX_LABELS} different labels.")
    if not counts:
        return {}

    # Downsample to about twice the target size before shuffling by label.
    fractions = [
        F.lit(item)
        for label, n in counts.items()
        for item in (label, 2 * rows_per_label / n)
    ]
    sample_key = F.pmod(F.xxhash64("doc_id"), 2**52) / 2**52
    candidate_ids = labelled_ids.filter(
        sample_key < F.create_map(*fractions)[F.col("label")]
    ).distinct()
    sampled_ids = top_per_group(
        candidate_ids, ["label"], [sample_key, "doc_id"], rows_per_label, "place"
    )

    max_offset = F.greatest(F.length("text") - chars_per_row, F.lit(0))
    excerpt = F.substring(
        "text", F.pmod(F.hash("text"), max_offset + 1) + 1, chars_per_row
    )
    texts = (
        docs.select("doc_id", "text")
        .filter("text != ''")
        .join(F.broadcast(sampled_ids), "doc_id")
    )
    deduplicated = texts.groupBy("label", "place").agg(F.min(excerpt))
    sample: dict[Hashable, dict[str, None]] = {}
    for label, _, text in sorted(deduplicated.collect()):
        sample.setdefault(label, {})[text] = None
    return {label: list(texts) for label, texts in sample.items()}


def _labelled_ids(docs: DataFrame, labels: DataFrame | Column) -> DataFrame:
    if isinstance(labels, Column):
        return docs.select("doc_id", labels.alias("label")).dropna()
    (label_col,) = (name for name in labels.columns if name != "doc_id")
    labelled_ids = (
        labels.select("doc_id", F.col(label_col).alias("label")).dropna().distinct()
    )
    return labelled_ids.join(docs.select("doc_id").distinct(), "doc_id", "left_semi")
