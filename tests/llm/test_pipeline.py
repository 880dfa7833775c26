"""End-to-end pipeline tests with known cases per stage. Low-quality text and PII are synthetic."""

import re
from collections import defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from martwright.llm.tables import read_table, tokenizer_file
from martwright.sources.files import Folder
from martwright.sources.scratch import materialize, get_shared_folder
from tests.llm.texts import documents, prose
from tests.support import plan, rows

CLEAN_DOCS = {n: prose(n, 150) for n in range(60)}
LOW_QUALITY_DOCS = {
    n: prose(n, 150).upper().replace(" ", " ### ") for n in range(60, 90)
}
DUPLICATE_DOCS = {100: CLEAN_DOCS[1], 101: f"{CLEAN_DOCS[2]} one more line"}
CONTAMINATED_DOCS = {110: f"{prose(110, 90)} {prose('item', 25)} {prose(111, 90)}"}
PII_DOCS = {n: f"{prose(n, 150)} ann@example.com 1/2/1990" for n in (120, 121)}


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    corpus_dir = tmp_path_factory.mktemp("corpus")
    texts = {
        **CLEAN_DOCS,
        **LOW_QUALITY_DOCS,
        90: None,
        91: "",
        **DUPLICATE_DOCS,
        **CONTAMINATED_DOCS,
        **PII_DOCS,
    }
    docs = documents(spark, list(texts.items())).selectExpr(
        "*", "'xx' AS lang", "'web' AS source", "bigint(length(text)) AS n_chars"
    )
    docs.write.parquet(f"{corpus_dir}/documents.parquet")
    labels = spark.range(90).selectExpr("id AS doc_id", "int(id < 60) AS quality")
    labels.write.parquet(f"{corpus_dir}/labels.parquet")
    benchmark = documents(spark, [prose("item", 25)]).toDF("item_id", "text")
    benchmark.write.parquet(f"{corpus_dir}/benchmark.parquet")
    return str(corpus_dir)


def test_each_stage_drops_only_expected_documents(spark, folder):
    docs, dropped = read_table(spark, folder, "documents"), {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        before, docs = docs, materialize(stage(spark, docs, folder))
        assert docs.dtypes == before.dtypes
        dropped[name] = {
            row.doc_id for row in before.join(docs, "doc_id", "left_anti").collect()
        }
    assert dropped == {
        "quality": {*LOW_QUALITY_DOCS, 90, 91},
        "near_duplicates": set(DUPLICATE_DOCS),
        "decontamination": set(CONTAMINATED_DOCS),
        "pii": set(),
    }
    assert docs.filter("n_chars != length(text)").isEmpty()


def test_sequences_decode_to_filtered_and_pseudonymized_texts(spark, folder):
    token_ids = defaultdict(list)
    for doc_id, _, piece in rows(
        corpus_pipeline.run(spark, folder), "doc_id", "start", "ids"
    ):
        token_ids[doc_id] += np.frombuffer(piece, "<u4").tolist()
    tokenizer = Tokenizer.from_file(str(tokenizer_file("byte_bpe_50k.json")))
    texts = {doc_id: tokenizer.decode(ids[:-1]) for doc_id, ids in token_ids.items()}

    (suffix,) = {
        texts.pop(doc_id).removeprefix(prose(doc_id, 150)) for doc_id in PII_DOCS
    }
    assert re.fullmatch(
        r" (?!ann)[a-z]{3}@example\.com (?!1/2/1990)\d+/\d+/\d{4}", suffix
    )
    assert texts == CLEAN_DOCS


def test_deduplication_avoids_shuffle_with_unique_ids_and_few_duplicates(spark, folder):
    docs = read_table(spark, folder, "documents")
    query_plan = plan(corpus_pipeline.keep_one_of_each_group(spark, docs, folder))
    assert "hashpartitioning" not in query_plan and "Window" not in query_plan


def test_only_final_output_remains_in_shared_folder(spark, folder):
    shared_dir = Folder(spark, get_shared_folder(spark))
    before = set(shared_dir.names())
    pieces = corpus_pipeline.run(spark, folder)
    (output_name,) = set(shared_dir.names()) - before
    assert pieces.count() and all(output_name in file for file in pieces.inputFiles())
