"""Test the compression-based quality classifier on held-out rows. Junk texts are synthetic."""

import numpy as np
import pytest

from martwright.llm import quality, queries
from martwright.llm.quality import drop_low_quality, fit_quality_model, with_quality
from martwright.llm.tables import is_held_out, read_table
from tests.llm.texts import documents, prose
from tests.support import rows


def junk(seed, words):
    return prose(seed, words).upper().replace(" ", " $$$ ")


def make_labels_df(spark, records):
    return spark.createDataFrame(records, "doc_id long, quality int")


@pytest.fixture(scope="module")
def model(spark):
    docs = documents(
        spark, [(prose if n % 3 else junk)(n, 20 + 3 * n) for n in range(90)]
    )
    edge_cases = [(None, 1), (1, None), (1, 1), (2, 7), (1000, 0)]
    return fit_quality_model(
        docs,
        make_labels_df(spark, [(n, int(n % 3 > 0)) for n in range(90)] + edge_cases),
    )


def test_classifies_unseen_documents_using_full_text(spark, model):
    text_with_junk_suffix = f"{prose(102, 2000)} {junk(103, 20_000)}"
    texts = [
        prose(100, 80),
        prose(101, 30_000),
        junk(100, 80),
        text_with_junk_suffix,
        "",
        None,
    ]
    docs = documents(spark, texts)
    scored = rows(with_quality(docs, model), "doc_id", "score", "predicted")
    assert [predicted for *_, predicted in scored] == [1, 1, 0, 0, 0, 0]
    assert [score for _, score, _ in scored[4:]] == [0.0, 0.0]
    assert rows(drop_low_quality(docs, model)) == list(enumerate(texts[:2]))


@pytest.mark.parametrize(
    ("given", "score"), [([], 0.5), ([1, 1, 1], 0.8), ([0, 0, 1], 0.4)]
)
def test_falls_back_to_smoothed_prior_with_too_few_examples(spark, given, score):
    docs = documents(spark, [prose(n, 30) for n in range(4)])
    fitted = fit_quality_model(docs, make_labels_df(spark, list(enumerate(given))))
    assert rows(with_quality(docs, fitted).select("score").distinct()) == [
        (pytest.approx(score),)
    ]


def test_platt_scaling_recovers_known_coefficients_and_stays_finite():
    rng = np.random.default_rng(4)
    scores = rng.normal(0, 0.05, 20_000)
    labels = rng.random(len(scores)) < 1 / (1 + np.exp(-40 * scores + 0.5))
    assert quality._fit_platt_scaling(scores, labels) == pytest.approx(
        [40, -0.5], rel=0.1
    )
    assert np.isfinite(quality._fit_platt_scaling(scores, scores > 0)).all()
    assert quality._fit_platt_scaling(np.zeros(4), np.array([True, False] * 2)) == [
        0,
        0,
    ]


def test_held_out_predictions_are_accurate(spark, data_root):
    data_dir = str(data_root / "sf0.1")
    scored = queries.quality_scores(spark, data_dir).filter("held_out")
    labelled = scored.join(read_table(spark, data_dir, "labels"), "doc_id")
    labels, predicted, scores = np.array(
        rows(labelled, "quality", "predicted", "score")
    ).T
    assert predicted[labels == 1].mean() > 0.98 and predicted[labels == 0].mean() < 0.05
    assert np.mean((scores - labels) ** 2) < 0.015


def test_held_out_labels_are_excluded_from_training(spark, sample_dir, tmp_path):
    docs, labels = (
        read_table(spark, sample_dir, name) for name in ("documents", "labels")
    )
    labels.filter(~is_held_out()).write.parquet(str(tmp_path / "labels.parquet"))
    assert queries.quality_model(docs, str(tmp_path)) == queries.quality_model(
        docs, sample_dir
    )
