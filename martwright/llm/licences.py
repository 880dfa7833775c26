"""Licence notice detection with a paragraph classifier that uses only built-in Spark functions.

A sparse multinomial logistic regression over unigrams and bigrams predicts each paragraph's licence
family. Its margin over the "unknown" class is calibrated on held-out paragraphs. A notice is
confirmed if it also contains nearly all n-grams of one of that family's templates.
"""

from __future__ import annotations

from collections import defaultdict
from dataclasses import dataclass, replace

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizerModel, VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martwright.llm.expressions import typed_literal, extract_matches, let
from martwright.llm.licence_notices import (
    LICENCE_FAMILIES,
    UNKNOWN,
    generate_labelled_paragraphs,
    templates,
)
from martwright.llm.tables import sample_texts_by_label
from martwright.sources.literals import create_literal_df

# A line break ends a paragraph, unless it comes in the middle of a sentence.
_PARAGRAPH_BREAK = r"\n(?<![\p{L}\p{N},]\r?\n)"
# Corpus paragraphs that match this pattern are excluded from the "unknown" examples.
_NOTICE_CANDIDATE_PATTERN = (
    r"(?i)licen[cs]|copyright|rights|droits|rechte|derechos|domain|commons|gpl|\bcc\b"
)

_CLASSES = (UNKNOWN, *LICENCE_FAMILIES)
_HOLDOUT_INTERVAL = 5


@dataclass(frozen=True)
class LicenceModel:
    """Model parameters, for "unknown" and then each family. The built-in notices bound its size."""

    weights: dict[str, list[float]]
    intercepts: list[float]
    templates: dict[str, list[list[str]]]
    slope: float = 1.0
    shift: float = 0.0


def fit_licence_model(
    docs: DataFrame, *, background_rows: int = 200, chars_per_row: int = 1000
) -> LicenceModel:
    """Fit on the built-in notices, plus a bounded sample of `docs` as extra "unknown" examples."""
    spark = docs.sparkSession
    background = sample_texts_by_label(
        docs, F.lit(UNKNOWN), background_rows, chars_per_row
    )
    background_df = create_literal_df(
        spark, zip(background.get(UNKNOWN, [])), "text string"
    ).select(F.lit(UNKNOWN), F.explode(F.split("text", _PARAGRAPH_BREAK)).alias("text"))
    labelled_df = create_literal_df(
        spark, generate_labelled_paragraphs(), "family string, text string"
    )
    examples_df = labelled_df.union(
        background_df.filter(~F.col("text").rlike(_NOTICE_CANDIDATE_PATTERN))
    ).select(
        (F.array_position(F.lit(list(_CLASSES)), F.col("family")) - 1).alias("label"),
        F.array_distinct(_extract_ngrams(F.col("text"))).alias("grams"),
        (F.crc32("text") % _HOLDOUT_INTERVAL == 0).alias("held_out"),
    )
    train_df = examples_df.filter("NOT held_out").coalesce(1)
    notice_ngrams_df = (
        train_df.filter("label > 0").select(F.explode("grams")).distinct()
    )
    vocabulary = sorted(ngram for (ngram,) in notice_ngrams_df.collect())
    vectorizer = CountVectorizerModel.from_vocabulary(vocabulary, "grams", "features")
    lr_model = LogisticRegression(
        family="multinomial",
        regParam=2e-4,
        elasticNetParam=0.9,
        standardization=False,
        maxIter=60,
    ).fit(vectorizer.transform(train_df))

    coefficients = lr_model.coefficientMatrix.toArray().T.round(6).tolist()
    template_ngrams = defaultdict(list)
    templates_df = create_literal_df(spark, templates(), "family string, text string")
    for family, ngrams in templates_df.select(
        "family", F.array_distinct(_extract_ngrams(F.col("text")))
    ).collect():
        template_ngrams[family].append(ngrams)
    model = LicenceModel(
        {
            ngram: weights
            for ngram, weights in zip(vocabulary, coefficients)
            if any(weights)
        },
        lr_model.interceptVector.toArray().round(6).tolist(),
        dict(template_ngrams),
    )
    return _calibrate(model, examples_df.filter("held_out").coalesce(1))


def with_licences(
    docs: DataFrame,
    model: LicenceModel,
    least_chance: float = 0.5,
    min_template_share: float = 0.85,
) -> DataFrame:
    """Add the `notices` found in each full text, and `licence`, its most likely confirmed family.

    A notice is a `paragraph` (zero-based index) whose `probability` of belonging to its `family` is
    at least `least_chance`. `template_share` is the largest fraction of a template's unigrams and
    bigrams found in the paragraph, and the notice is `confirmed` if that is at least
    `min_template_share`. Ties resolve to the first match.

    `licence` is "unknown" if no notice is confirmed, including for null and empty texts. The result
    depends only on the text, so null ids and duplicate rows are allowed. Requires no shuffle.
    """
    template_ngrams = typed_literal(
        model.templates, "map<string, array<array<string>>>"
    )

    def build_notice(paragraph_index: Column, ngrams: Column, scores: Column) -> Column:
        family = typed_literal(list(LICENCE_FAMILIES), "array<string>")[
            F.array_position(_family_scores(scores), _best_family_score(scores)) - 1
        ]
        licence_prob = 1 / (
            1 + F.exp(-model.slope * _score_margin(scores) - model.shift)
        )
        softmax_denom = F.aggregate(
            _family_scores(scores),
            F.lit(0.0),
            lambda acc, s: acc + F.exp(s - _best_family_score(scores)),
        )
        template_shares = F.transform(
            template_ngrams[family],
            lambda t: F.size(F.array_intersect(ngrams, t)) / F.size(t),
        )
        notice = F.struct(
            paragraph_index.alias("paragraph"),
            family.alias("family"),
            (licence_prob / softmax_denom).alias("probability"),
            F.array_max(template_shares).alias("template_share"),
            (F.array_max(template_shares) >= min_template_share).alias("confirmed"),
        )
        return F.when(
            (licence_prob >= least_chance)
            & (licence_prob / softmax_denom >= least_chance),
            notice,
        )

    def classify_paragraph(text: Column, index: Column) -> Column:
        return let(
            _extract_ngrams(text),
            lambda g: let(_class_scores(g, model), lambda s: build_notice(index, g, s)),
        )

    paragraphs = F.split(F.coalesce(F.col("text"), F.lit("")), _PARAGRAPH_BREAK)
    notices_df = docs.withColumn(
        "notices", F.array_compact(F.transform(paragraphs, classify_paragraph))
    )
    sort_keys = F.transform(
        F.filter("notices", lambda notice: notice.confirmed),
        lambda notice: F.struct(
            -notice.probability, notice.paragraph, notice.family.alias("family")
        ),
    )
    return notices_df.withColumn(
        "licence", F.coalesce(F.array_min(sort_keys).family, F.lit(UNKNOWN))
    )


def _calibrate(model: LicenceModel, holdout_df: DataFrame) -> LicenceModel:
    margins_df = holdout_df.select(
        (F.col("label") > 0).cast("double").alias("label"),
        let(_class_scores(F.col("grams"), model), _score_margin).alias("lead"),
    )
    features_df = VectorAssembler(inputCols=["lead"], outputCol="features").transform(
        margins_df
    )
    calibrator = LogisticRegression(regParam=1e-3, maxIter=15).fit(features_df)
    return replace(
        model,
        slope=float(calibrator.coefficients[0]),
        shift=float(calibrator.intercept),
    )


def _extract_ngrams(text: Column) -> Column:
    """Return the word unigrams and bigrams of a paragraph."""

    def append_bigrams(words: Column) -> Column:
        next_words = F.slice(words, 2, F.size(words))
        return F.concat(
            words,
            F.transform(next_words, lambda word, i: F.concat_ws(" ", words[i], word)),
        )

    normalised = F.replace(F.lower(text), F.lit("licence"), F.lit("license"))
    return let(extract_matches(normalised, r"[\p{L}\p{N}]+"), append_bigrams)


def _class_scores(ngrams: Column, model: LicenceModel) -> Column:
    weights = typed_literal(model.weights, "map<string, array<double>>")
    known_ngrams = F.array_distinct(
        F.filter(ngrams, lambda ngram: ngram.isin(list(model.weights)))
    )
    return F.aggregate(
        known_ngrams,
        typed_literal(model.intercepts, "array<double>"),
        lambda scores, ngram: F.zip_with(scores, weights[ngram], lambda a, b: a + b),
    )


def _family_scores(scores: Column) -> Column:
    return F.slice(scores, 2, len(LICENCE_FAMILIES))


def _best_family_score(scores: Column) -> Column:
    return F.array_max(_family_scores(scores))


def _score_margin(scores: Column) -> Column:
    return _best_family_score(scores) - scores[0]
