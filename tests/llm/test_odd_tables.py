"""Test every operator and stage on edge-case rows, conflicting column names and empty input."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

from corpus_pipeline import STAGES
from martwright.llm.decontamination import with_benchmark_matches
from martwright.llm.fingerprints import compute_fingerprints
from martwright.llm.jaccard_join import near_duplicate_groups
from martwright.llm.language import fit_language_model, with_languages
from martwright.llm.licences import fit_licence_model, with_licences
from martwright.llm.packing import pack_documents
from martwright.llm.pseudonyms import with_pseudonyms
from martwright.llm.quality import fit_quality_model, with_quality
from martwright.llm.tables import tokenizer_file
from martwright.llm.token_counts import with_token_counts
from martwright.llm.token_files import read_token_files, write_token_files
from martwright.sources.scratch import materialize, create_scratch_folder
from tests.llm.texts import documents, make_edge_case_rows, prose

# Names of the operators' output and intermediate columns.
CONFLICTING_COLUMN_NAMES = (
    "score predicted spans lang_pred n_tokens n_bytes notices licence replaced matches "
    "contaminated row block size group label place draw start length ids fingerprint term "
    "component_id key_0"
).split()


def stored_ids(docs):
    output_dir = create_scratch_folder(docs.sparkSession)
    write_token_files(docs, output_dir, tokenizer_file("word_bpe_49k.json"), 2)
    return read_token_files(docs.sparkSession, output_dir)


OPERATORS = {
    "languages": lambda docs: with_languages(docs, fit_language_model(docs, steps=2)),
    "token_counts": lambda docs: with_token_counts(
        docs, tokenizer_file("piece_bpe_32k.model")
    ),
    "fingerprints": lambda docs: compute_fingerprints(docs, samples=4),
    "licences": lambda docs: with_licences(docs, fit_licence_model(docs)),
    "quality": lambda docs: with_quality(
        docs,
        fit_quality_model(docs, docs.selectExpr("doc_id", "doc_id % 2 AS quality")),
    ),
    "near_duplicates": near_duplicate_groups,
    "pseudonyms": lambda docs: with_pseudonyms(docs, "key"),
    "token_files": stored_ids,
    "decontamination": lambda docs: with_benchmark_matches(
        docs,
        docs.filter("length(text) < 999 OR text IS NULL").withColumn(
            "item_id", F.lit(None)
        ),
    ),
    "packing": lambda docs: pack_documents(
        docs, tokenizer_file("byte_bpe_50k.json"), 1
    ).filter("start = 0"),
}


@pytest.fixture(scope="module")
def odd_docs(spark):
    docs = documents(spark, [*make_edge_case_rows(), (50, prose(1, 90))]).withColumns(
        {
            "lang": F.expr("get(array('aa', 'bb'), int(doc_id % 3))"),
            "source": F.lit(None).cast("string"),
            "n_chars": F.expr("if(doc_id % 2 = 0, bigint(length(text)), NULL)"),
            "dotted.name": F.expr("map('k', doc_id)"),
        }
    )
    return materialize(
        docs.withColumns({name: F.lit("clash") for name in CONFLICTING_COLUMN_NAMES})
    )


@pytest.mark.parametrize("name", OPERATORS)
def test_operator_returns_result_for_every_edge_case_row(odd_docs, name):
    expected = (
        set(make_edge_case_rows()) if name == "fingerprints" else make_edge_case_rows()
    )
    id_counts = Counter(row.doc_id for row in OPERATORS[name](odd_docs).collect())
    assert id_counts == Counter([50, *(doc_id for doc_id, _ in expected)])


@pytest.mark.parametrize("name", OPERATORS)
def test_operator_returns_no_rows_for_empty_input(odd_docs, name):
    assert OPERATORS[name](materialize(odd_docs.limit(0))).collect() == []


@pytest.mark.parametrize(("name", "stage"), STAGES)
def test_stage_handles_edge_case_rows_and_empty_input(
    spark, odd_docs, sample_dir, name, stage
):
    assert stage(spark, materialize(odd_docs.limit(0)), sample_dir).collect() == []
    result = stage(spark, odd_docs, sample_dir)
    output_rows = result.collect()
    assert output_rows
    if name != "packing":
        input_rows = odd_docs.collect()
        assert result.dtypes == odd_docs.dtypes
        assert all(row in input_rows for row in output_rows)
