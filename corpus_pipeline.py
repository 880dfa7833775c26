"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes the session, the previous stage's output, and the directory containing the
`labels` and `benchmark` tables. Every stage except the last preserves its input columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martwright.llm.decontamination import drop_contaminated
from martwright.llm.jaccard_join import drop_near_duplicates
from martwright.llm.pseudonyms import with_pseudonyms
from martwright.llm.quality import drop_low_quality
from martwright.llm.queries import pseudonym_key, quality_model, training_pieces
from martwright.llm.tables import read_table
from martwright.sources.files import TemporaryFolder
from martwright.sources.scratch import scratch_scope, get_shared_folder


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents rejected by the quality classifier, including null and empty texts."""
    return drop_low_quality(docs, quality_model(docs, sf_dir))


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate near-identical texts and repeated ids, keeping the lowest-id row per group.

    Texts with no words and rows with a null id are not grouped and are retained.
    """
    return drop_near_duplicates(docs)


def keep_uncontaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark item. Null and empty texts are retained."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def pseudonymise(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII with pseudonyms and update `n_chars` for changed texts. No rows are dropped."""
    wrapped = docs.select("text", F.struct("*").alias("row"))
    row = F.col("row").withField("text", F.col("text"))
    if "n_chars" in docs.columns:
        length = F.when(F.size("replaced") > 0, F.length("text")).otherwise(
            F.col("row.n_chars")
        )
        row = row.withField("n_chars", length)
    return (
        with_pseudonyms(wrapped, pseudonym_key(spark))
        .select(row.alias("row"))
        .select("row.*")
    )


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize documents and pack them into 2,048-token sequences, treating null text as empty."""
    return training_pieces(docs)


STAGES = [
    ("quality", keep_good),
    ("near_duplicates", keep_one_of_each_group),
    ("decontamination", keep_uncontaminated),
    ("pii", pseudonymise),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on `documents`, materializing each output in the shared folder.

    A stage's output is deleted once the next one is written, so at most two exist at a time.
    """
    docs = read_table(spark, sf_dir, "documents")
    prev_folder = None
    for _, stage in STAGES:
        folder = TemporaryFolder(spark, get_shared_folder(spark))
        with scratch_scope():
            result = stage(spark, docs, sf_dir)
            result.write.mode("append").parquet(folder.location)
        if prev_folder is not None:
            prev_folder.remove()
        docs = spark.read.schema(result.schema).parquet(folder.location)
        prev_folder = folder
    return docs
