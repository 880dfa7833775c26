"""Word-level language identification with a linear-chain conditional random field (CRF).

A word's features are its prefixes, suffixes, character n-grams and membership in each language's
lexicon. Learned transitions resolve ambiguous words from context, so a mixed-language text is
segmented into spans.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martwright.llm import crf
from martwright.llm.ragged import RaggedArray, concat_ranges, is_run_start
from martwright.llm.tables import sample_texts_by_label
from martwright.llm.tasks import broadcast_cached_factory, with_text_udf_columns
from martwright.llm.words import WordTokenizer, Words, mix64

UNDETERMINED = "und"

_WORD_CHARACTERS = r"\p{L}"
_LONGEST_GRAM, _LONGEST_AFFIX = 3, 4
_NUM_HASHED_FEATURES = 1 << 18
_CHUNK_CELLS = 8 << 20

# Approximate words per span of spliced training text, and spans per training sequence.
_SPAN_WORDS, _SPANS_PER_SEQUENCE = 16, 4
_STEP_SIZE, _DECAY = 0.2, 1e-6

_RESULT_SCHEMA = "lang_pred string, score double, spans array<struct<start int, end int, lang string>>"


class Lexicon(NamedTuple):
    """Sorted word hashes and a word-by-language membership matrix."""

    words: np.ndarray
    is_listed: np.ndarray


class Features(NamedTuple):
    """Sparse (distinct word, feature) index pairs, and the distinct word index at each position."""

    owners: np.ndarray
    indexes: np.ndarray
    word_at: np.ndarray


@dataclass(frozen=True)
class LanguageModel:
    """A fitted CRF. `weights` has one row per language and one column per feature."""

    languages: list[str]
    lexicon: Lexicon
    weights: np.ndarray
    transitions: np.ndarray


def fit_language_model(
    docs: DataFrame,
    *,
    rows_per_label: int = 400,
    chars_per_row: int = 1200,
    steps: int = 30,
) -> LanguageModel | None:
    """Fit a model on a bounded sample of rows with a `lang`, or return None if none has a word.

    Labels are per document, so word-level training sequences are built by splicing spans from
    different documents. Half of the sample builds the lexicons and the other half the sequences,
    so the training data has the same out-of-vocabulary rate as unseen text.
    """
    sample = sample_texts_by_label(docs, F.col("lang"), rows_per_label, chars_per_row)
    texts_by_lang = {
        lang: [text for text in texts if any(map(str.isalpha, text))]
        for lang, texts in sample.items()
    }
    languages = sorted(lang for lang, texts in texts_by_lang.items() if texts)
    if not languages:
        return None
    tokenizer = WordTokenizer(_WORD_CHARACTERS)
    lexicon_words = (
        tokenizer(pa.array(texts_by_lang[lang][1::2], pa.string()))
        for lang in languages
    )
    lexicon = _build_lexicon([words.hashes.values for words in lexicon_words])

    examples = [
        (label, text)
        for label, lang in enumerate(languages)
        for text in texts_by_lang[lang][::2]
    ]
    words = tokenizer(pa.array([text for _, text in examples]))
    labels = np.array([label for label, _ in examples])[words.hashes.owners()]
    order, is_sequence_start = _splice(words.hashes)
    features = _extract_features(words, lexicon)
    features = features._replace(word_at=features.word_at[order])
    parameters = _fit_crf(
        features, labels[order], is_sequence_start, len(languages), steps
    )
    return LanguageModel(languages, lexicon, *parameters)


def with_languages(docs: DataFrame, model: LanguageModel | None) -> DataFrame:
    """Add `lang_pred`, `score` and `spans` columns, computed over each full text.

    `lang_pred` is the language with the highest expected fraction of words, with ties broken
    alphabetically, and `score` is that fraction. A span is a run of words with the same most likely
    language, covering the code points in `[start, end)`.

    Null texts and texts without letters get `und`, a score of 0 and no spans, as do all texts if
    `model` is None. Only the text is used, so null ids and duplicate rows are allowed. No shuffle
    is required.
    """
    get_resources = broadcast_cached_factory(
        docs.sparkSession, lambda: (WordTokenizer(_WORD_CHARACTERS), model)
    )
    chunk_size = _CHUNK_CELLS // max(len(model.languages) if model else 0, 4)
    return with_text_udf_columns(
        docs,
        lambda texts: _predict_languages(texts, *get_resources()),
        _RESULT_SCHEMA,
        chunk_size,
    )


def _predict_languages(
    texts: pa.Array, tokenizer: WordTokenizer, model: LanguageModel | None
) -> list:
    words = tokenizer(texts if model else pa.repeat("", len(texts)))
    bounds = words.hashes.bounds
    text_indices = words.hashes.owners()
    is_sequence_start = is_run_start(text_indices)
    marginals = np.zeros((0, 1))
    if len(text_indices):
        emissions = _compute_emissions(
            _extract_features(words, model.lexicon), model.weights
        )
        marginals = crf.compute_marginals(
            emissions, is_sequence_start, model.transitions
        )

    languages = pa.array([*(model.languages if model else []), UNDETERMINED])
    scores = (
        RaggedArray(marginals, bounds).sums()
        / np.maximum(words.hashes.lengths, 1)[:, None]
    )
    scores = scores.round(9)
    text_labels = np.where(
        words.hashes.lengths > 0, scores.argmax(axis=1), len(languages) - 1
    )

    word_labels = marginals.argmax(axis=1)
    is_span_start = is_sequence_start | is_run_start(word_labels)
    first_words = np.flatnonzero(is_span_start)
    last_words = np.flatnonzero(np.roll(is_span_start, -1))
    offsets = (
        np.array([words.starts[first_words], words.ends[last_words]])
        - words.texts.bounds[text_indices[first_words]]
    )
    spans = pa.StructArray.from_arrays(
        [*offsets.astype(np.int32), languages.take(word_labels[first_words])],
        ["start", "end", "lang"],
    )
    spans_by_text = pa.ListArray.from_arrays(
        np.searchsorted(first_words, bounds), spans
    )
    return [languages.take(text_labels), scores.max(axis=1), spans_by_text]


def _build_lexicon(words_by_language: Sequence[np.ndarray]) -> Lexicon:
    # Append the maximum hash as a sentinel so that a binary search never goes out of bounds.
    words = np.unique(np.concatenate([*words_by_language, [np.uint64(2**64 - 1)]]))
    return Lexicon(
        words, np.column_stack([np.isin(words, vocab) for vocab in words_by_language])
    )


def _extract_features(words: Words, lexicon: Lexicon) -> Features:
    encoded = pa.array(words.hashes.values).dictionary_encode()
    word_indices = encoded.indices.to_numpy()
    hashes = encoded.dictionary.to_numpy()
    occurrences = np.empty(len(hashes), np.int64)
    occurrences[word_indices] = np.arange(len(word_indices))
    lengths = (words.ends - words.starts)[occurrences]
    chars = words.texts.values[
        concat_ranges(words.starts[occurrences], lengths)
    ].astype(np.uint64)
    char_to_word = np.repeat(np.arange(len(hashes)), lengths)
    offsets = concat_ranges(0, lengths)
    remaining = lengths[char_to_word] - offsets

    feature_pairs = []
    ngram_hashes = np.zeros_like(chars)
    for size in range(1, _LONGEST_AFFIX + 1):
        ngram_hashes = mix64(ngram_hashes + np.roll(chars, 1 - size))
        is_ngram = (remaining >= size) & (size <= _LONGEST_GRAM)
        is_prefix = (remaining >= size) & (offsets == 0)
        is_suffix = remaining == size
        for feature_type, mask in enumerate((is_ngram, is_prefix, is_suffix)):
            buckets = (ngram_hashes[mask] >> 20 * feature_type) & (
                _NUM_HASHED_FEATURES - 1
            )
            feature_pairs.append((char_to_word[mask], buckets.view(np.int64)))

    entries = np.searchsorted(lexicon.words, hashes)
    in_lexicon = (
        lexicon.is_listed[entries] & (lexicon.words[entries] == hashes)[:, None]
    )
    matched_words, languages = np.nonzero(in_lexicon)
    feature_pairs.append((matched_words, _NUM_HASHED_FEATURES + languages))
    return Features(*map(np.concatenate, zip(*feature_pairs)), word_indices)


def _compute_emissions(features: Features, weights: np.ndarray) -> np.ndarray:
    word_scores = [
        np.bincount(features.owners, row[features.indexes]) for row in weights
    ]
    return np.array(word_scores).take(features.word_at, axis=1).T


def _splice(words: RaggedArray) -> tuple[np.ndarray, np.ndarray]:
    """Splice random spans into sequences. Return the word order and a mask of sequence starts."""
    rng = np.random.default_rng(0)
    split_points = np.flatnonzero(rng.random(len(words.values)) < 1 / _SPAN_WORDS)
    spans = RaggedArray(
        np.arange(len(words.values)), np.union1d(split_points, words.bounds)
    )
    spliced = spans.take(rng.permutation(len(spans)))
    return spliced.values, is_run_start(spliced.owners() // _SPANS_PER_SEQUENCE)


def _fit_crf(
    features: Features,
    labels: np.ndarray,
    is_sequence_start: np.ndarray,
    n_languages: int,
    steps: int,
) -> list[np.ndarray]:
    """Fit the weights and transitions by maximising the conditional log-likelihood with AdaGrad."""
    targets = np.eye(n_languages)[labels]
    transition_positions = np.flatnonzero(~is_sequence_start)
    observed_transitions = (
        targets[transition_positions - 1].T @ targets[transition_positions]
    )
    n_features = _NUM_HASHED_FEATURES + n_languages
    weights, transitions = parameters = [
        np.zeros((n_languages, size)) for size in (n_features, n_languages)
    ]
    accumulators = [np.ones_like(param) for param in parameters]
    for _ in range(steps):
        marginals, expected_transitions = crf.compute_expectations(
            _compute_emissions(features, weights), is_sequence_start, transitions
        )
        word_errors = (
            np.bincount(features.word_at, errors) for errors in (targets - marginals).T
        )
        weight_grads = [
            np.bincount(features.indexes, e[features.owners], n_features)
            for e in word_errors
        ]
        for param, accumulator, likelihood_grad in zip(
            parameters,
            accumulators,
            (weight_grads, observed_transitions - expected_transitions),
        ):
            gradient = likelihood_grad - _DECAY * len(labels) * param
            accumulator += gradient**2
            param += _STEP_SIZE * gradient / np.sqrt(accumulator)
    return parameters
