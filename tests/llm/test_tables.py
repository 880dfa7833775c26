"""Test that stratified text samples are deterministic and filled up to the per-label limit."""

import pytest
from pyspark.sql import functions as F

from martwright.llm.tables import MAX_LABELS, sample_texts_by_label


@pytest.fixture(scope="module")
def docs(spark):
    return spark.range(3000).selectExpr(
        "id AS doc_id",
        "'text ' || id AS text",
        "CASE WHEN id < 3 THEN 'rare' WHEN id % 2 = 0 THEN 'common' END AS lang",
    )


def test_label_column_and_label_table_produce_same_sample(docs):
    sample = sample_texts_by_label(docs, F.col("lang"), 50, 100)
    assert {lang: len(texts) for lang, texts in sample.items()} == {
        "common": 50,
        "rare": 3,
    }
    assert (
        sample_texts_by_label(
            docs.repartition(5), docs.select("doc_id", "lang"), 50, 100
        )
        == sample
    )


def test_heavily_duplicated_row_does_not_change_sample(spark, docs):
    duplicates = spark.range(100_000).selectExpr("4L", "'text 4'", "'common'")
    sample = sample_texts_by_label(docs.union(duplicates), F.col("lang"), 50, 100)
    assert sample == sample_texts_by_label(docs, F.col("lang"), 50, 100)


def test_rejects_too_many_distinct_labels(docs):
    with pytest.raises(ValueError, match="different labels"):
        sample_texts_by_label(docs, F.col("doc_id") % (MAX_LABELS + 1), 50, 100)
