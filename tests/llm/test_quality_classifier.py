"""Test the k-NN quality classifier: weighted voting against a brute-force search, held-out recall, and edge cases."""

from __future__ import annotations

from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from foresift.llm.corpus import LABELS, in_fold, load_documents
from foresift.llm.quality_classifier import (
    QualityModel,
    fit_quality_model,
    score_quality,
)
from foresift.llm.queries import quality_scores
from tests.llm.built import make_edge_case_documents
from tests.support import assert_same_rows, sample_folder

QUALITY_SCHEMA = "doc_id bigint, quality int"


def make_knn_model(vectors, labels, neighbours: int) -> QualityModel:
    return QualityModel(
        None, None, np.array(vectors, np.float32), np.array(labels, float), neighbours
    )


def test_votes_match_brute_force_knn():
    rng = np.random.default_rng(0)
    vectors = rng.random((300, 8))
    labels = rng.integers(0, 2, 300)
    queries = rng.random((40, 8), np.float32)
    for query, score in zip(queries, make_knn_model(vectors, labels, 7).vote(queries)):
        nearest = np.argsort(-(vectors @ query))[:7]
        assert score == pytest.approx(
            np.average(labels[nearest], weights=vectors[nearest] @ query), abs=1e-5
        )


def test_vote_includes_tied_neighbours_and_ignores_non_positive_similarities():
    model = make_knn_model([[1, 0], [1, 0], [1, 0], [0, 1]], [1, 1, 0, 1], neighbours=1)
    assert model.vote(np.array([[1, 0], [-1, 0], [0, 0]], np.float32)) == pytest.approx(
        [2 / 3, 3 / 4, 3 / 4]
    )


def test_held_out_recall_meets_threshold_without_label_leakage(spark, tmp_path):
    folder = sample_folder("sf0.01")
    labels = LABELS.load(spark, folder)
    scores = quality_scores(spark, folder)
    held_out_by_label = (
        scores.join(labels, "doc_id").filter("held_out").groupBy("quality")
    )
    recall = dict(
        held_out_by_label.agg(F.expr("avg(int(predicted = quality))")).collect()
    )
    assert recall[0] >= 0.85 and recall[1] >= 0.97

    flipped_label = F.when(in_fold(2, 4), 1 - F.col("quality")).otherwise(
        F.col("quality")
    )
    labels.withColumn("quality", flipped_label).write.parquet(
        f"{tmp_path}/labels.parquet"
    )
    masked_docs = load_documents(spark, folder).withColumns(
        {"lang": F.lit("xx"), "source": F.lit("other")}
    )
    masked_docs.write.parquet(f"{tmp_path}/documents.parquet")
    assert_same_rows(quality_scores(spark, str(tmp_path)), scores, tolerance=1e-4)


def test_scores_all_edge_case_rows_and_caps_training_set_size(table, odd_docs):
    labels = table(
        [(1, 1), (1, 0), (3, 0), (8, 1), (9, 1), (6, None), (7, 5), (None, 1), (77, 0)],
        QUALITY_SCHEMA,
    )
    model = fit_quality_model(odd_docs, labels, neighbours=1)
    assert sorted(model.labels) == [0, 0.5, 1, 1]
    rows = score_quality(odd_docs, model).collect()
    assert Counter(row.doc_id for row in rows) == Counter(
        row[0] for row in make_edge_case_documents()
    )
    assert all(0 <= row.score <= 1 for row in rows)
    assert [dict(rows)[doc_id] for doc_id in (1, 2, 3, 4, 5, 8)] == [
        0.5,
        0.5,
        0,
        0,
        0,
        1,
    ]
    assert len(fit_quality_model(odd_docs, labels, max_labelled=2).labels) == 2


def test_score_defaults_to_one_half_with_empty_training_set(table, odd_docs, no_docs):
    model = fit_quality_model(no_docs, table([], QUALITY_SCHEMA))
    assert {row.score for row in score_quality(odd_docs, model).collect()} == {0.5}
    assert score_quality(no_docs, model).collect() == []
