"""Test the corpus pipeline end to end, using synthetic documents that target each stage."""

from __future__ import annotations

import re
from collections import defaultdict

import corpus_pipeline
from foresift.runtime import materialize_columns
from tests.llm.built import (
    DOCUMENT_SCHEMA,
    as_bytes,
    replace_random_words,
    reference_token_ids,
    generate_text,
)

# Fake token for testing; not a real credential.
TOKEN = "3f9c1be07a5d48e2b6c0917d54aa38fe2c71d90b"


def make_pipeline_documents() -> list[tuple]:
    texts = {
        doc_id: f"Welcome to our site\n{generate_text(doc_id, 200)}"
        for doc_id in range(10)
    }
    texts[10] = "too short"
    texts[11] = "spam and eggs " * 40
    texts[12] = generate_text(0, 200).replace(" ", "  ")
    texts[13] = replace_random_words(generate_text(1, 200), 2, seed=1)
    texts[14] = f'{generate_text(14, 900)} token = "{TOKEN}"'
    return [(doc_id, text, "en", "web", len(text)) for doc_id, text in texts.items()]


def test_cleaning_stages_drop_expected_documents_without_python_udfs(
    spark, table, tmp_path, capsys
):
    docs, dropped_ids = table(make_pipeline_documents(), DOCUMENT_SCHEMA), {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        result = stage(spark, docs, str(tmp_path))
        result.explain()
        assert not re.search("Python|Arrow|Pandas|Cartesian", capsys.readouterr().out)
        assert result.dtypes == docs.dtypes
        result = materialize_columns(result, name)
        dropped_ids[name] = sorted(
            row.doc_id for row in docs.join(result, "doc_id", "left_anti").collect()
        )
        docs = result
    assert dropped_ids == {
        "quality_rules": [10, 11],
        "exact_dedup": [12],
        "ngram_jaccard_join": [13],
        "secret_scans": [],
    }
    assert docs.where("n_chars != length(text)").isEmpty()


def test_packed_token_ids_match_cleaned_documents(spark, table, tmp_path):
    table(make_pipeline_documents(), DOCUMENT_SCHEMA).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    packed = defaultdict(bytes)
    for piece in sorted(corpus_pipeline.run(spark, str(tmp_path)).collect()):
        packed[piece.doc_id] += piece.ids
    texts = {doc_id: generate_text(doc_id, 200) for doc_id in range(10)} | {
        14: f'{generate_text(14, 900)} token = "[SECRET]"'
    }
    assert packed == dict(
        zip(texts, map(as_bytes, reference_token_ids(list(texts.values()))))
    )


def test_all_stages_handle_edge_case_rows_and_empty_input(
    spark, odd_docs, no_docs, tmp_path
):
    for docs, expected in ((odd_docs, {1, 8, 9, None}), (no_docs, set())):
        for name, stage in corpus_pipeline.STAGES:
            docs = materialize_columns(stage(spark, docs, str(tmp_path)), name)
        assert {row.doc_id for row in docs.select("doc_id").collect()} == expected
