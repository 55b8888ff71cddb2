"""Test the quality rules against hand-computed examples and the reference DuckDB query."""

from __future__ import annotations

from collections import Counter

import pytest
from pyspark.sql import functions as F

from foresift.llm.quality_rules import QualityRules, text_metrics
from foresift.llm.queries import quality_verdicts
from foresift.llm.sql import QUALITY_VERDICTS_SQL
from tests.llm.built import (
    CONFLICTING_COLUMNS,
    DOCUMENT_SCHEMA,
    make_edge_case_documents,
    generate_text,
    split_words,
)
from tests.support import assert_same_rows, run_sql, sample_folder

EXPECTED_METRICS = {
    "": (0, 0, 0, 0, 0),
    "a a a": (3, 3, 0, 0, 0),
    "a a a a": (4, 4, 0, 0, 4),
    "a b c x a b c": (7, 7, 0, 0, 6),
    "a b\nc d a\tb c d e": (9, 9, 0, 0, 8),
    "ab c d a bc d A b c": (9, 11, 0, 0, 0),
    "x\n\n \nx\n \nx \nx": (4, 4, 0, 2, 4),
    "#*$%&|<>!? 😀\u00a0é": (2, 13, 8, 0, 0),
}


def test_text_metrics_match_hand_computed_values(table):
    rows = (
        table(zip(EXPECTED_METRICS), "text string")
        .select("text", text_metrics(F.col("text")))
        .collect()
    )
    assert {text: tuple(metrics) for text, metrics in rows} == EXPECTED_METRICS


def test_removes_lines_above_both_thresholds_and_drops_mostly_boilerplate_documents(
    table, either_strategy
):
    notice = generate_text(100, 60)
    rare_line = "only on two pages"
    texts = {
        1: ("shop", f"Page 1 of the SHOP\n{generate_text(1, 60)}\n\n{rare_line}"),
        2: (
            "shop",
            f"{generate_text(2, 60)}\n page 22  of the shop\n{rare_line}\n{rare_line}",
        ),
        3: ("shop", f"{notice}\n{generate_text(3, 65)}\nPage 3 of the shop"),
        4: ("shop", f"{notice}\n{generate_text(4, 59)}"),
        5: ("shop", f"{generate_text(5, 90)}\n{notice}"),
        6: ("blog", f"{notice}\nPage 1 of the shop"),
        **{doc_id: (None, generate_text(7, 60)) for doc_id in (7, 8, 9, 10)},
    }
    docs = table(
        [(doc_id, text, "en", host, -1) for doc_id, (host, text) in texts.items()],
        DOCUMENT_SCHEMA,
    )
    rules = QualityRules(max_line_documents=2)

    report = {
        row.doc_id: (row.removed_lines, row.n_removed_words, row.kept)
        for row in rules.report(docs).collect()
    }
    expected_changes = {
        1: ([0], 5, True),
        2: ([1], 5, True),
        3: ([0, 2], 65, True),
        4: ([0], 60, False),
        5: ([1], 60, True),
    }
    assert report == dict.fromkeys(texts, ([], 0, True)) | expected_changes

    cleaned = {
        row.doc_id: (row.text, row.n_chars) for row in rules.apply(docs).collect()
    }
    assert cleaned.keys() == texts.keys() - {4} and cleaned[6] == (texts[6][1], -1)
    assert cleaned[1][0] == f"{generate_text(1, 60)}\n\n{rare_line}" and cleaned[3] == (
        generate_text(3, 65),
        len(generate_text(3, 65)),
    )
    assert (
        QualityRules(max_line_documents=2, max_line_share=0.6)
        .boilerplate(docs)
        .isEmpty()
    )


def test_evaluates_all_edge_case_rows_and_preserves_columns(odd_docs):
    word_counts = [
        (row, len(split_words(row[1]))) for row in make_edge_case_documents()
    ]
    report = (
        QualityRules().report(odd_docs).select("doc_id", "n_words", "kept").collect()
    )
    assert Counter(map(tuple, report)) == Counter(
        (row[0], count, count >= 50) for row, count in word_counts
    )
    filtered_df = QualityRules().apply(odd_docs)
    assert filtered_df.columns == odd_docs.columns
    assert Counter(map(tuple, filtered_df.collect())) == Counter(
        (*row, *CONFLICTING_COLUMNS) for row, count in word_counts if count >= 50
    )


def test_empty_input_returns_no_rows(no_docs):
    assert (
        QualityRules().report(no_docs).collect()
        == QualityRules().apply(no_docs).collect()
        == []
    )


@pytest.mark.parametrize("sample", ["sf0.001", "odd"])
def test_quality_verdicts_match_reference_sql(spark, sample):
    folder = sample_folder(sample)
    assert_same_rows(
        quality_verdicts(spark, folder), run_sql(QUALITY_VERDICTS_SQL, folder)
    )
