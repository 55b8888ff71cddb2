"""Tests for secret scanning: redaction, false positives, and parity between the SQL and the random forest.

All credentials in this file are fake and grant no access.
"""

from __future__ import annotations

import random
import string

import pytest
from pyspark.ml.functions import array_to_vector
from pyspark.sql import functions as F

from foresift.llm.corpus import load_documents
from foresift.llm.queries import document_secrets
from foresift.llm.secret_examples import generate_synthetic_findings
from foresift.llm.secret_scan import (
    SecretScanner,
    finding_features,
    fit_forest,
    forest_to_sql,
)
from tests.llm.built import (
    CONFLICTING_COLUMNS,
    DOCUMENT_SCHEMA,
    make_edge_case_documents,
    generate_text,
)
from tests.support import sample_folder

HEX = "0123456789abcdef"
BASE32 = string.ascii_uppercase + "234567"
BASE62 = string.ascii_letters + string.digits


@pytest.fixture(scope="module")
def forest(spark):
    return fit_forest(generate_synthetic_findings(spark))


@pytest.fixture(scope="module")
def scanner(forest):
    return SecretScanner(forest_to_sql(forest, "x"))


def random_string(seed: int, alphabet: str, length: int) -> str:
    return "".join(random.Random(seed).choices(alphabet, k=length))


def make_secret_cases(seed: int) -> list[tuple[str, str]]:
    """Return (text template, fake credential) pairs."""
    key_block = f"-----BEGIN RSA PRIVATE KEY-----\n{random_string(seed, BASE62, 64)}\n-----END RSA PRIVATE KEY-----"
    return [
        ("{}", "AKIA" + random_string(seed, BASE32, 16)),
        ("({})", "ghp_" + random_string(seed, BASE62, 36)),
        ("password={}", random_string(seed, HEX, 18)),
        ('token = "{}"', random_string(seed, HEX, 40)),
        ('TOKEN = "{}"!!', random_string(seed, HEX, 40).upper()),
        ("AWS_SECRET_ACCESS_KEY={}", random_string(seed, BASE62 + "/", 40)),
        ("mysql://app:{}@db.internal/shop", random_string(seed, BASE62, 20)),
        ("\n{}\n", key_block),
    ]


def make_non_secret_texts(seed: int) -> list[str]:
    return [
        f"commit {random_string(seed, HEX, 40)}",
        f'sha256 = "{random_string(seed, HEX, 64)}"',
        f"card 4{random_string(seed, string.digits, 15)}",
        "-".join(random_string(seed, HEX, length) for length in (8, 4, 4, 4, 12)),
        'api_key = "your_api_key_here"',
        "password=${DATABASE_PASSWORD}",
        "token: xxxxxxxxxxxxxxxxxxxx",
        "DefaultRequestHandlerFactory2 in https://example.org/docs/v2/index.html, by a.34@mail7.example.com",
    ]


def make_documents_df(table, texts: list[str], source: str = "web"):
    return table(
        [(doc_id, text, "en", source, len(text)) for doc_id, text in enumerate(texts)],
        DOCUMENT_SCHEMA,
    )


def test_locates_and_redacts_injected_credentials(table, scanner):
    cases = [
        (f"é😀 {generate_text(seed, 9)} {template} {generate_text(-seed, 5)}", secret)
        for seed in range(25)
        for template, secret in make_secret_cases(seed)
    ]
    for row in scanner.report(
        make_documents_df(
            table, [template.format(secret) for template, secret in cases]
        )
    ).collect():
        template, secret = cases[row.doc_id]
        assert row.text == template.format("[SECRET]")
        assert [(finding.start, finding.length) for finding in row.secrets] == [
            (template.index("{"), len(secret))
        ]


def test_forest_rejects_false_positive_candidates(table, scanner):
    texts = [
        f"{generate_text(seed, 9)} {text} {generate_text(-seed, 5)}"
        for seed in range(25)
        for text in make_non_secret_texts(seed)
    ]
    for row in scanner.report(make_documents_df(table, texts)).collect():
        assert row.n_candidates and (row.n_secrets, row.text) == (0, texts[row.doc_id])


def test_short_password_classification_depends_on_path(table, scanner):
    paths = ("deploy/.env", "tests/test_login.py")
    reports = (
        scanner.report(make_documents_df(table, ["password=k9#Tq2!xWz"], path)).first()
        for path in paths
    )
    assert [report.n_secrets for report in reports] == [1, 0]


def test_scans_long_text_in_full(table, scanner):
    lines = [
        f"commit {random_string(seed, HEX, 40)} token={random_string(-seed, HEX, 32)}\n"
        for seed in range(2_000)
    ]
    docs_df = make_documents_df(table, ["".join(lines)])
    assert [finding.start for finding in scanner.report(docs_df).first().secrets] == [
        54 + 87 * line for line in range(2_000)
    ]
    assert scanner.apply(docs_df).first().n_chars == 2_000 * (87 - 32 + len("[SECRET]"))


def test_sql_matches_tree_votes_and_is_accurate_on_holdout(spark, forest, scanner):
    holdout_df = (
        generate_synthetic_findings(spark, 200)
        .subtract(generate_synthetic_findings(spark))
        .withColumn("x", finding_features())
    )
    rows = holdout_df.select(
        "is_secret",
        array_to_vector("x").alias("x"),
        F.expr(scanner.votes).alias("share"),
    ).collect()
    trees = forest.trees
    assert all(
        row.share == sum(tree.predict(row.x) for tree in trees) / len(trees)
        for row in rows[::50]
    )
    assert (
        sum((row.share > 0.5) == row.is_secret for row in rows)
        >= 0.98 * len(rows)
        > 900
    )


def test_fit_forest_rejects_single_class_data(spark):
    with pytest.raises(ValueError, match="both secrets and false alarms"):
        fit_forest(generate_synthetic_findings(spark, 2).filter("is_secret"))


def test_edge_case_and_empty_inputs_are_unchanged(scanner, odd_docs, no_docs):
    assert scanner.apply(odd_docs).collect() == [
        (*row, *CONFLICTING_COLUMNS) for row in make_edge_case_documents()
    ]
    assert scanner.report(odd_docs).collect() == [
        (row[0], 0, 0, [], row[1]) for row in make_edge_case_documents()
    ]
    assert scanner.report(no_docs).collect() == scanner.apply(no_docs).collect() == []


def test_redacts_only_token_assignments_in_sample_data(spark):
    data_dir = sample_folder("sf0.01")
    redacted_text = F.regexp_replace(
        "text", '(?i)(?<=token = ")[0-9a-f]{40}', "[SECRET]"
    ).alias("expected")
    joined_df = document_secrets(spark, data_dir).join(
        load_documents(spark, data_dir).select("doc_id", redacted_text), "doc_id"
    )
    assert tuple(
        joined_df.selectExpr("count_if(text = expected)", "sum(n_secrets) > 0").first()
    ) == (1_000, True)
