"""Test forward-backward against brute force, and language identification on held-out text."""

from itertools import pairwise, product

import numpy as np
import pytest
from pyspark.sql import functions as F

from martwright.llm import crf, queries
from martwright.llm.language import fit_language_model, with_languages
from martwright.llm.tables import is_held_out, sample_texts_by_label, read_table
from tests.llm.texts import documents, prose
from tests.support import rows

# Three synthetic languages. The first two share the syllables "ta" and "ri".
SYLLABLES = {
    "aa": "ka lo mi nu ta ri",
    "bb": "sch ung eit öb ta ri",
    "cc": "да ны ко ве ст ор",
}


def make_language_text(lang, seed, num_words):
    return prose(seed, num_words, SYLLABLES[lang])


@pytest.fixture(scope="module")
def model(spark):
    labelled = [
        (make_language_text(lang, n, 60), lang) for lang in SYLLABLES for n in range(30)
    ]
    labelled += [
        (None, "aa"),
        ("123", "digits"),
        (make_language_text("aa", 99, 60), None),
    ]
    records = [(n, *pair) for n, pair in enumerate(labelled)]
    return fit_language_model(
        spark.createDataFrame(records, ["doc_id", "text", "lang"])
    )


@pytest.mark.parametrize("strip", [1, 2, 128])
def test_marginals_and_expected_transitions_match_brute_force(monkeypatch, strip):
    monkeypatch.setattr(crf, "_STRIP", strip)
    rng = np.random.default_rng(3)
    bounds = [0, 1, 8, 10, 15]
    emissions = rng.normal(size=(15, 3))
    transitions = 3 * rng.normal(size=(3, 3))
    marginals = np.zeros((15, 3))
    transition_counts = np.zeros((3, 3))
    for start, end in pairwise(bounds):
        paths = np.array(list(product(range(3), repeat=end - start)))
        scores = emissions[np.arange(start, end), paths].sum(axis=1)
        weights = np.exp(scores + transitions[paths[:, :-1], paths[:, 1:]].sum(axis=1))
        for path, weight in zip(paths, weights / weights.sum()):
            marginals[np.arange(start, end), path] += weight
            np.add.at(transition_counts, (path[:-1], path[1:]), weight)

    is_first = np.isin(np.arange(15), bounds)
    np.testing.assert_allclose(
        crf.compute_marginals(emissions, is_first, transitions), marginals
    )
    np.testing.assert_allclose(
        crf.compute_expectations(emissions, is_first, transitions)[1], transition_counts
    )


def test_mixed_language_text_is_split_into_spans(spark, model):
    parts = [
        f"kalo {make_language_text('aa', 200, 12)} minu",
        make_language_text("cc", 201, 30).upper(),
        "schung eitöb ungsch",
    ]
    text = f"😀 {parts[0]}, 42: {parts[1]}\n{parts[2]}!"
    (row,) = with_languages(documents(spark, [text]), model).collect()
    spans = [(span.lang, text[span.start : span.end]) for span in row.spans]
    assert spans == list(zip(["aa", "cc", "bb"], parts))
    assert (row.lang_pred, row.score) == ("cc", pytest.approx(30 / 47, abs=0.02))


def test_context_resolves_ambiguous_word(spark, model):
    texts = ["kalo minu tarita lomi kanu", "schung eitöb tarita ungsch öbeit"]
    labelled = with_languages(documents(spark, texts), model)
    assert rows(labelled.select("doc_id", "spans.lang")) == [(0, ["aa"]), (1, ["bb"])]
    assert (np.diag(model.transitions) == model.transitions.max(axis=1)).all()


def test_language_is_undetermined_without_letters_or_training_labels(spark, model):
    assert model.languages == ["aa", "bb", "cc"]
    texts = [None, "", "12 ½ Ⅷ _ ́ 😀", "ko" * 50_000, "漢"]
    *no_letters, long, unseen = rows(
        with_languages(documents(spark, texts), model).drop("text")
    )
    assert no_letters == [(n, "und", 0.0, []) for n in range(3)]
    assert {long[1], unseen[1]} <= set(model.languages) and 0 < unseen[2] <= 1

    unlabelled = documents(spark, ["kalo"]).withColumn(
        "lang", F.lit(None).cast("string")
    )
    labelled = with_languages(unlabelled, fit_language_model(unlabelled))
    assert rows(labelled, "lang_pred", "score") == [("und", 0.0)]


def test_prediction_uses_full_text_and_is_independent_of_batching(spark, model):
    mostly_bb_text = (
        f"{make_language_text('aa', 1, 20_000)} {make_language_text('bb', 2, 30_000)}"
    )
    docs = documents(spark, ["tari", mostly_bb_text, "rita tari"])
    single_batch = rows(
        with_languages(docs.coalesce(1), model), "doc_id", "lang_pred", "score"
    )
    assert single_batch[1][1:] == ("bb", pytest.approx(0.6, abs=0.01))
    assert (
        rows(with_languages(docs, model), "doc_id", "lang_pred", "score")
        == single_batch
    )


def test_sample_is_bounded_and_independent_of_partitioning(spark):
    docs = documents(spark, [prose(n, 50) for n in range(600)])
    labels = docs.selectExpr("doc_id", "if(doc_id < 3, 'rare', 'hot') AS lang")
    sample = sample_texts_by_label(docs.union(docs), labels, 20, 100)
    assert {label: list(map(len, texts)) for label, texts in sample.items()} == {
        "hot": [100] * 20,
        "rare": [100] * 3,
    }
    assert sample_texts_by_label(docs.repartition(7), labels, 20, 100) == sample


def test_held_out_predictions_are_accurate_without_label_leakage(
    spark, sample_dir, tmp_path
):
    docs = read_table(spark, sample_dir, "documents")
    masked = docs.withColumn(
        "lang", F.when(is_held_out(), "zz").otherwise(F.col("lang"))
    )
    masked.write.parquet(str(tmp_path / "documents.parquet"))
    predictions = queries.document_languages(spark, str(tmp_path)).filter("held_out")
    results = rows(predictions.join(docs, "doc_id"), "lang_pred", "lang")
    assert (
        sum(predicted == expected for predicted, expected in results)
        >= 0.97 * len(results)
        > 30
    )
    assert "zz" not in dict(results)
