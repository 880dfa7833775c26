"""Queries that apply the corpus operators to a folder of tables, using production settings."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martwright.llm.decontamination import with_benchmark_matches
from martwright.llm.jaccard_join import near_duplicate_groups
from martwright.llm.language import fit_language_model, with_languages
from martwright.llm.licences import fit_licence_model, with_licences
from martwright.llm.packing import pack_documents
from martwright.llm.pseudonyms import with_pseudonyms
from martwright.llm.quality import QualityModel, fit_quality_model, with_quality
from martwright.llm.tables import is_held_out, read_table, tokenizer_file
from martwright.llm.token_counts import with_token_counts
from martwright.llm.token_files import read_token_files, write_token_files
from martwright.sources.scratch import create_scratch_folder

PSEUDONYM_KEY_SETTING = "spark.martwright.pseudonym.secret"
_INSECURE_DEFAULT_KEY = "for trials only"

_log = logging.getLogger(__name__)


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Fit on the training split, then return each document's language and language span count."""
    docs = read_table(spark, folder, "documents")
    predictions_df = with_languages(
        docs, fit_language_model(docs.filter(~is_held_out()))
    )
    n_spans = F.size("spans").alias("n_spans")
    return predictions_df.select(
        "doc_id", is_held_out().alias("held_out"), "lang_pred", "score", n_spans
    )


def token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Count each document's bytes and tokens, and flag those exceeding a 4,096-token context."""
    docs = read_table(spark, folder, "documents")
    counts_df = with_token_counts(docs, tokenizer_file("piece_bpe_32k.model"))
    return counts_df.select("doc_id", "n_bytes", "n_tokens", "over_limit")


def licence_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's licence, confirmed licence families and notice counts."""
    docs = read_table(spark, folder, "documents")
    confirmed = F.filter("notices", lambda notice: notice.confirmed)
    return with_licences(docs, fit_licence_model(docs)).select(
        "doc_id",
        "licence",
        F.array_max(confirmed.probability).alias("probability"),
        F.array_join(F.sort_array(F.array_distinct(confirmed.family)), ",").alias(
            "families"
        ),
        F.size("notices").alias("n_notices"),
        F.size(confirmed).alias("n_confirmed"),
    )


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's probability of good quality and its prediction at threshold 0.7."""
    docs = read_table(spark, folder, "documents")
    scored_df = with_quality(docs, quality_model(docs, folder))
    return scored_df.select(
        "doc_id", is_held_out().alias("held_out"), "score", "predicted"
    )


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's shingle count and the lowest id in its near-duplicate component."""
    return near_duplicate_groups(read_table(spark, folder, "documents"))


def pseudonymised_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Return each text with its PII pseudonymised, plus the count and types of replaced values."""
    pseudonymised_df = with_pseudonyms(
        read_table(spark, folder, "documents"), pseudonym_key(spark)
    )
    pii_types = F.array_join(F.sort_array(F.array_distinct("replaced")), ",").alias(
        "kinds"
    )
    return pseudonymised_df.select(
        "doc_id", "text", F.size("replaced").alias("n_replaced"), pii_types
    )


def stored_token_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Write the corpus as token files, then read back each document's offset and checksum."""
    docs = read_table(spark, folder, "documents")
    output_path = create_scratch_folder(spark)
    write_token_files(docs, output_path, tokenizer_file("word_bpe_49k.json"), end_id=2)
    stored_df = read_token_files(spark, output_path)
    return stored_df.select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's contamination flag, match count and most similar benchmark item."""
    docs, benchmark = (
        read_table(spark, folder, name) for name in ("documents", "benchmark")
    )
    max_similarity = F.array_max("matches.similarity")
    best_matches = F.filter("matches", lambda match: match.similarity == max_similarity)
    return with_benchmark_matches(docs, benchmark).select(
        "doc_id",
        "contaminated",
        F.size("matches").alias("n_matches"),
        F.array_min(best_matches.item_id).alias("item_id"),
        F.coalesce(max_similarity, F.lit(0.0)).alias("similarity"),
    )


def packed_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document piece's position in the training sequences, with its checksum."""
    return training_pieces(read_table(spark, folder, "documents")).drop("ids")


def training_pieces(docs: DataFrame) -> DataFrame:
    """Pack documents into 2,048-token sequences, returning pieces with token ids and checksums."""
    pieces_df = pack_documents(docs, tokenizer_file("byte_bpe_50k.json"), end_id=1)
    checksum = F.crc32("ids").alias("ids_crc32")
    return pieces_df.select(
        "doc_id",
        "start",
        "length",
        checksum,
        "doc_tokens",
        "sequence_id",
        "offset",
        "ids",
    )


def quality_model(docs: DataFrame, folder: str) -> QualityModel:
    """Fit the quality classifier on `docs` and the folder's labels, excluding held-out rows."""
    labels = read_table(docs.sparkSession, folder, "labels")
    return fit_quality_model(docs, labels.filter(~is_held_out()))


def pseudonym_key(spark: SparkSession) -> str:
    """Return the session's key, falling back to a public default that offers no protection."""
    key = spark.conf.get(PSEUDONYM_KEY_SETTING, None)
    if not key:
        _log.warning(
            "Anyone can reverse these pseudonyms: set %s.", PSEUDONYM_KEY_SETTING
        )
    return key or _INSECURE_DEFAULT_KEY
