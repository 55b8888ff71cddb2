"""Tests for gradient boosting on pre-binned training sets, including parity with MLlib."""

from __future__ import annotations

from contextlib import contextmanager
from dataclasses import replace

import numpy as np
import pytest

from foresift.limits import BOOSTING_ROWS
from foresift.ml import boosting, training
from foresift.ml.binning import compute_bin_edges
from foresift.ml.ensembles import BoostedClassifier
from foresift.ml.learners import BoostingLearner, fit_all, score_all
from foresift.ml.training import TrainingSet
from tests.support import to_pandas, limits

EXAMPLE_SCHEMA = "id bigint, label int, vector array<double>"


@contextmanager
def as_if_large(spark):
    """Force the large-input code path and yield a list that records the number of boosters in each pass."""
    boosters_per_pass = []
    original_pass = boosting._pass

    def fail_on_fit(*_):
        raise AssertionError("A booster made its own copy of the rows")

    def record_pass(states, recent, requests, cells):
        boosters_per_pass.append(len(requests))
        return original_pass(states, recent, requests, cells)

    with limits(spark, {BOOSTING_ROWS: 0}), pytest.MonkeyPatch.context() as patch:
        patch.setattr(BoostedClassifier, "fit", fail_on_fit)
        patch.setattr(boosting, "_pass", record_pass)
        yield boosters_per_pass


def make_noisy_examples(table, num_classes):
    rng = np.random.default_rng(num_classes)
    features = rng.integers(0, [9, 2, 1, 20, 3, 12, 5], (3_000, 7)).astype(float)
    signal = (
        features[:, 0] * features[:, 1] / 4
        + features[:, 3] / 10
        - features[:, 5] / 8
        + rng.normal(size=len(features))
    )
    labels = np.digitize(signal, [2.0, 2.8][: num_classes - 1])
    df = table(
        zip(range(len(features)), labels.tolist(), features.tolist()), EXAMPLE_SCHEMA
    )
    return df.selectExpr("*", "id >= 2700 AS stopping")


def assert_same_models(df, actual, expected, tolerance):
    actual_scores, expected_scores = (
        to_pandas(score_all(df, models).orderBy("id")) for models in (actual, expected)
    )
    for name, model in expected.items():
        assert actual[name].rounds == model.rounds
        assert (
            np.abs(
                np.stack(actual_scores[name]) - np.stack(expected_scores[name])
            ).max()
            <= tolerance
        )
        assert (
            np.abs(actual[name].importances() - model.importances()).max() <= tolerance
        )


def test_boosters_share_data_passes_and_match_mllib(spark, table):
    df = make_noisy_examples(table, 2)
    training_set = TrainingSet.of(df, 2)
    boosters = {
        "plain": BoostingLearner(5, 0.3, 3, 100),
        "balanced": BoostingLearner(4, 0.2, 2, 400, balanced=True),
        "stopped": BoostingLearner(
            20, 0.3, 2, 100, balanced=True, stopping_share=0.1, stopping_gain=0.02
        ),
    }
    with as_if_large(spark) as boosters_per_pass:
        actual = fit_all(training_set, boosters)
    assert (len(boosters_per_pass), boosters_per_pass[0]) == (15, 3) and 1 < actual[
        "stopped"
    ].rounds < 7
    assert_same_models(df, actual, fit_all(training_set, boosters), 1e-4)


def test_subsampled_booster_is_independent_of_partitioning(spark, table, monkeypatch):
    df = make_noisy_examples(table, 2)
    booster = BoostingLearner(4, 0.3, 2, 5, row_share=0.6, feature_share=0.5, bins=8)
    training_set = TrainingSet.of(df, 2)
    with as_if_large(spark):
        baselines = fit_all(
            training_set,
            {"all_rows": replace(booster, row_share=1.0), "sampled": booster},
        )
        size_overrides = {"BLOCK_ROWS": 250, "_FEWEST_CELLS_PER_TASK": 1, "_FAN_IN": 3}
        for name, value in {
            **size_overrides,
            "_REFRESH_PASSES": 3,
            "_RESTART_PASSES": 6,
        }.items():
            monkeypatch.setattr(boosting, name, value)
        partitioned_model = booster.fit(training_set)
    assert_same_models(
        df, {"sampled": partitioned_model}, {"sampled": baselines["sampled"]}, 0
    )
    sampled_gain, full_gain = (
        baselines[name].grown[0].gain.sum() for name in ("sampled", "all_rows")
    )
    assert sampled_gain / full_gain == pytest.approx(0.6, abs=0.15)


def test_bin_edges_preserve_rare_values_and_approximate_quantiles(spark):
    vector_expr = "array(double(xxhash64(id)), double(IF(id < 7, id, 7)), IF(id % 2 = 0, 0D, double(id))) AS vector"
    training_set = TrainingSet.of(
        spark.range(8_000).selectExpr("id", "0 AS label", vector_expr), 2
    )
    features = np.stack([row.features.toArray() for row in training_set.rows.collect()])
    uniform_edges, discrete_edges, sparse_edges = compute_bin_edges(
        training_set.rows, 3, 8, steps=64
    )
    assert (features[:, :1] <= uniform_edges).mean(0) == pytest.approx(
        np.arange(1, 8) / 8, abs=1 / 64
    )
    assert discrete_edges.tolist() == list(range(7)) and sparse_edges[0] == 0


@pytest.mark.parametrize("ordered", [True, False])
def test_multiclass_scores_and_feature_importances_match_mllib(spark, table, ordered):
    df = make_noisy_examples(table, 3)
    boosters = {
        "boosted": BoostingLearner(3, 0.3, 2, 100, balanced=True, ordered=ordered)
    }
    training_set = TrainingSet.of(df, 3)
    with as_if_large(spark):
        actual = fit_all(training_set, boosters)
    assert_same_models(df, actual, fit_all(training_set, boosters), 1e-4)
