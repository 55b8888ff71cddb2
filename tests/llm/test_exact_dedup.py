"""Test exact deduplication: Misra-Gries error bounds, the heavy-hitter and regular paths, and edge cases."""

from __future__ import annotations

import hashlib
import random
import re
from collections import Counter, defaultdict

import pytest

from foresift.llm.exact_dedup import ExactDeduplicator, misra_gries
from foresift.llm.queries import exact_duplicate_groups
from foresift.llm.sql import EXACT_DUPLICATE_GROUPS_SQL
from foresift.runtime import materialize
from tests.llm.built import CONFLICTING_COLUMNS, TEXT_SCHEMA, make_edge_case_documents
from tests.support import assert_same_rows, run_sql, sample_folder


def reference_dedup_report(rows: list[tuple]) -> Counter:
    groups = defaultdict(list)
    for doc_id, text, *_ in sorted(rows, key=lambda row: (row[0] is None, row[0])):
        groups[
            hashlib.sha256(
                re.sub(r"[\x20\x09-\x0D]+", " ", text or "").encode()
            ).digest()
        ].append(doc_id)
    return Counter(
        (doc_id, ids[0], len(ids), i == 0, digest)
        for digest, ids in groups.items()
        for i, doc_id in enumerate(ids)
    )


@pytest.mark.parametrize("partitions", [1, 40])
def test_misra_gries_estimates_are_within_error_bound(table, partitions):
    rng = random.Random(partitions)
    values = [int(rng.paretovariate(0.7)) for _ in range(3_000)]
    df = materialize(table(zip(values), "value bigint").repartition(partitions))
    estimates = dict(misra_gries(df, "value", 19).collect())
    max_error = len(values) / 20
    assert len(estimates) <= 19
    assert all(
        count - max_error <= estimates.get(value, 0) <= count
        for value, count in Counter(values).items()
    )


@pytest.mark.parametrize(("counters", "heavy"), [(1, 0), (4, 1), (1_000, 101)])
def test_heavy_hitter_split_does_not_change_results(table, counters, heavy):
    rows = [
        (900 - i, "hot  text" if i % 3 == 0 else f"text {i % 100}") for i in range(900)
    ]
    rows += [rows[-3], (None, "hot\ntext")]
    deduplicator = ExactDeduplicator(table(rows, TEXT_SCHEMA), counters)
    expected = reference_dedup_report(rows)
    assert deduplicator.heavy_hitters.count() == heavy
    assert Counter(map(tuple, deduplicator.report().collect())) == expected
    assert sorted(row.doc_id for row in deduplicator.apply().collect()) == sorted(
        row[0] for row in expected if row[3]
    )


def test_case_leading_whitespace_and_non_breaking_spaces_are_significant(table):
    docs = table(
        enumerate(["a b", "a \r\n\v\fb", " a b", "\t a b", "A b", "a\u00a0b"]),
        TEXT_SCHEMA,
    )
    assert [
        row.keep_id for row in sorted(ExactDeduplicator(docs).report().collect())
    ] == [0, 0, 2, 2, 4, 5]


def test_deduplicates_edge_case_rows_and_preserves_columns(odd_docs):
    deduplicator = ExactDeduplicator(odd_docs)
    rows = make_edge_case_documents()
    assert Counter(
        map(tuple, deduplicator.report().collect())
    ) == reference_dedup_report(rows)
    retained_rows = [row for i, row in enumerate(rows) if i not in (1, 2, 4, 11)]
    assert Counter(map(tuple, deduplicator.apply().collect())) == Counter(
        (*row, *CONFLICTING_COLUMNS) for row in retained_rows
    )


def test_empty_input_returns_no_rows(no_docs):
    deduplicator = ExactDeduplicator(no_docs)
    assert deduplicator.report().collect() == deduplicator.apply().collect() == []


@pytest.mark.parametrize("sample", ["sf0.001", "odd"])
def test_duplicate_groups_match_reference_sql(spark, sample):
    folder = sample_folder(sample)
    assert_same_rows(
        exact_duplicate_groups(spark, folder),
        run_sql(EXACT_DUPLICATE_GROUPS_SQL, folder),
    )
