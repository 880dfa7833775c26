"""A quality classifier that scores a text by whether good or bad examples compress it better."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace
from functools import partial
from math import log

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martwright.llm.tables import sample_texts_by_label
from martwright.llm.tasks import broadcast_cached_factory, with_text_udf_columns

# Compress in blocks, or a long text would mostly match against itself instead of the dictionary.
BLOCK_BYTES = 2048
# Short texts carry little signal, so smooth each score with this many bytes of typical good text.
PRIOR_BYTES = 80
# Savings beyond roughly this fraction of a text's size are near conclusive, so they saturate.
_SAVINGS_SCALE = 0.1

# Match tables large enough to index a whole dictionary, and a minimum match longer than a syllable.
_COMPRESSION_PARAMS = {
    "window_log": 21,
    "hash_log": 20,
    "chain_log": 20,
    "search_log": 4,
    "min_match": 5,
    "target_length": 8,
    "strategy": zstandard.STRATEGY_LAZY,
}
_NUM_FOLDS = 4


@dataclass(frozen=True)
class QualityModel:
    """The good and bad compression dictionaries, and the score calibration parameters."""

    good: bytes = b""
    bad: bytes = b""
    typical_saving: float = 0.0
    slope: float = 0.0
    intercept: float = 0.0

    def scores(self, savings: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        """Return P(good), given the bytes that the good dictionary saves over the bad one."""
        normalised_savings = _normalise_savings(savings, sizes, self.typical_saving)
        return np.where(
            sizes > 0, _sigmoid(self.slope * normalised_savings + self.intercept), 0.0
        )


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    *,
    rows_per_label: int = 1000,
    chars_per_row: int = 8000,
    dictionary_bytes: int = 1_000_000,
) -> QualityModel:
    """Build both dictionaries from a bounded sample of the labelled rows, and calibrate the scores.

    `labels` has `doc_id` and `quality`, 1 for good and 0 for bad. Other values are ignored, and a
    document with both labels is used in both classes. Calibration uses only out-of-fold savings,
    and corrects for the class priors of the full label set.

    With fewer than two examples of either label, the model gives every text the same score: the
    fraction of good examples, with add-one smoothing.
    """
    valid_labels_df = labels.select("doc_id", "quality").filter("quality IN (0, 1)")
    sample = sample_texts_by_label(docs, valid_labels_df, rows_per_label, chars_per_row)
    good, bad = ([text.encode() for text in sample.get(label, [])] for label in (1, 0))
    if min(len(good), len(bad)) < 2:
        return QualityModel(intercept=log((len(good) + 1) / (len(bad) + 1)))

    fold_results, is_good = [], []
    for fold in range(_NUM_FOLDS):
        train_sets = (
            [t for i, t in enumerate(texts) if i % _NUM_FOLDS != fold]
            for texts in (good, bad)
        )
        scorer = CompressionScorer(
            *(_build_dictionary(texts, dictionary_bytes) for texts in train_sets)
        )
        for label, texts in (
            (True, good[fold::_NUM_FOLDS]),
            (False, bad[fold::_NUM_FOLDS]),
        ):
            fold_results.append(scorer(texts))
            is_good += [label] * len(texts)
    savings, sizes = np.concatenate(fold_results, axis=1)
    typical_saving = float(np.median((savings / sizes)[is_good]))
    slope, intercept = _fit_platt_scaling(
        _normalise_savings(savings, sizes, typical_saving), np.array(is_good)
    )
    (good_prior,) = valid_labels_df.dropna().agg(F.avg("quality")).first()
    intercept += log(good_prior / (1 - good_prior)) - log(len(good) / len(bad))
    dictionaries = (_build_dictionary(texts, dictionary_bytes) for texts in (good, bad))
    return QualityModel(*dictionaries, typical_saving, slope, intercept)


def with_quality(
    docs: DataFrame, model: QualityModel, threshold: float = 0.7
) -> DataFrame:
    """Add each full text's `score`, from 0 to 1, and `predicted`: 1 if `score >= threshold`.

    Null and empty texts score 0. The result depends only on the text, so null ids and duplicate
    rows are allowed. Requires no shuffle.
    """
    get_scorer = broadcast_cached_factory(
        docs.sparkSession, partial(CompressionScorer, model.good, model.bad)
    )
    calibrator = replace(model, good=b"", bad=b"")

    def score_batch(texts: pa.Array) -> list[np.ndarray]:
        scores = calibrator.scores(
            *get_scorer()(texts.cast(pa.large_binary()).to_pylist())
        )
        return [scores, (scores >= threshold).astype(np.int32)]

    return with_text_udf_columns(docs, score_batch, "score double, predicted int")


def drop_low_quality(
    docs: DataFrame, model: QualityModel, threshold: float = 0.7
) -> DataFrame:
    """Return the rows that score at least `threshold`, with their columns unchanged."""
    scored_df = with_quality(
        docs.select("text", F.struct("*").alias("row")), model, threshold
    )
    return scored_df.filter("predicted = 1").select("row.*")


class CompressionScorer:
    """Compares the compressed size of texts under the good and bad dictionaries."""

    def __init__(self, good: bytes, bad: bytes) -> None:
        self._good = _build_compressor(good)
        self._bad = _build_compressor(bad)

    def __call__(self, texts: Sequence[bytes]) -> np.ndarray:
        """Return a (2, n) array of the bytes saved by the good dictionary and the raw text sizes."""
        return np.array([list(map(self._saving, texts)), list(map(len, texts))], float)

    def _saving(self, text: bytes) -> int:
        blocks = (
            text[start : start + BLOCK_BYTES]
            for start in range(0, len(text), BLOCK_BYTES)
        )
        return sum(
            len(self._bad.compress(b)) - len(self._good.compress(b)) for b in blocks
        )


def _build_compressor(content: bytes) -> zstandard.ZstdCompressor:
    dictionary = zstandard.ZstdCompressionDict(content, zstandard.DICT_TYPE_RAWCONTENT)
    params = zstandard.ZstdCompressionParameters(**_COMPRESSION_PARAMS)
    dictionary.precompute_compress(compression_params=params)
    return zstandard.ZstdCompressor(dict_data=dictionary, compression_params=params)


def _build_dictionary(texts: Sequence[bytes], size: int) -> bytes:
    """Concatenate the middle of each text, dividing a budget of `size` bytes equally among them.

    Budget unused by short texts is redistributed. The texts keep their random order, because the
    end of a dictionary has the most influence.
    """
    lengths = np.sort(list(map(len, texts)))
    quota = np.max(
        (size - np.cumsum(lengths) + lengths) // np.arange(len(texts), 0, -1)
    )
    return b"".join(text[max(len(text) - quota, 0) // 2 :][:quota] for text in texts)


def _normalise_savings(
    savings: np.ndarray, sizes: np.ndarray, typical_saving: float
) -> np.ndarray:
    return np.tanh(
        (savings + PRIOR_BYTES * typical_saving)
        / (sizes + PRIOR_BYTES)
        / _SAVINGS_SCALE
    )


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -values))


def _fit_platt_scaling(values: np.ndarray, is_good: np.ndarray) -> list[float]:
    """Fit a logistic slope and intercept. Smoothed targets keep them finite (Platt, 1999)."""
    targets = np.where(is_good, 1 - 1 / (is_good.sum() + 2), 1 / ((~is_good).sum() + 2))
    features = np.column_stack([values, np.ones(len(values))])

    def log_loss(weights: np.ndarray) -> float:
        return np.sum(
            np.logaddexp(0, features @ weights) - targets * (features @ weights)
        )

    weights = np.zeros(2)
    for _ in range(50):
        probs = _sigmoid(features @ weights)
        hessian = (features.T * probs * (1 - probs)) @ features + 1e-9 * np.eye(2)
        step = np.linalg.solve(hessian, features.T @ (probs - targets))
        weights = min(
            (weights - step / 2**halvings for halvings in range(8)), key=log_loss
        )
    return weights.tolist()
