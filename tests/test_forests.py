"""Tests for distributed training of random forests that are too large for the driver."""

from __future__ import annotations

import numpy as np
import pytest

from foresift.limits import FOREST_LEAVES, SUBTREE_BYTES
from foresift.ml.ensembles import ForestClassifier, ForestRegressor
from foresift.ml.learners import ForestLearner, score_all
from foresift.ml.subtrees import TreeGrower, BinnedRows
from foresift.ml.training import TrainingSet
from foresift.runtime import materialize
from tests.support import to_pandas, limits

EXAMPLES = "id bigint, label int, vector array<double>"


@pytest.fixture(scope="module", autouse=True)
def no_forest_on_the_driver(spark):
    def fail_on_fit(*_):
        raise AssertionError("A forest was brought to the driver")

    with limits(spark, {FOREST_LEAVES: 0}), pytest.MonkeyPatch.context() as patch:
        for estimator in (ForestClassifier, ForestRegressor):
            patch.setattr(estimator, "fit", fail_on_fit)
        yield


def test_each_split_maximizes_gain_over_candidate_features():
    rng = np.random.default_rng(0)
    grower = TreeGrower(2, 30, 2, 3, 200, 1, 6, 4)
    codes = rng.integers(0, 9, (3000, 6), np.uint8)
    rows = BinnedRows(
        np.arange(3000),
        (codes[:, 0] // 3 + rng.integers(0, 2, 3000)).astype(np.uint8),
        codes,
    )
    weights = rng.integers(1, 3, 3000, np.uint8)
    tree, gains = grower.grow(0, 1, rows, weights)
    predicted = tree.predict(codes)
    stack = [(0, 1, rows.ids)]

    def impurity(row_ids):
        counts = np.bincount(rows.labels[row_ids], weights[row_ids])
        return counts.sum() - counts @ counts / counts.sum()

    def gain(row_ids, feature, threshold):
        sides = (
            row_ids[codes[row_ids, feature] <= threshold],
            row_ids[codes[row_ids, feature] > threshold],
        )
        return (
            impurity(row_ids) - sum(map(impurity, sides))
            if min(weights[side].sum() for side in sides) >= 2
            else 0
        )

    while stack:
        node, heap_index, row_ids = stack.pop()
        candidates = grower.candidates(0, np.array([heap_index]))[:, 0]
        best_gain = max(
            gain(row_ids, feature, threshold)
            for feature in candidates
            for threshold in range(9)
        )
        assert len(set(candidates)) == 3 and gain(
            row_ids, tree.feature[node], tree.cut[node]
        ) == pytest.approx(best_gain)
        if tree.left[node] == node:
            assert np.allclose(
                predicted[row_ids],
                np.bincount(rows.labels[row_ids], weights[row_ids], 4)
                / weights[row_ids].sum(),
            )
            continue
        gains[tree.feature[node]] -= best_gain
        is_right = codes[row_ids, tree.feature[node]] > tree.cut[node]
        stack += [
            (tree.left[node] + side, 2 * heap_index + side, row_ids[is_right == side])
            for side in (0, 1)
        ]
    assert gains == pytest.approx(0, abs=1e-8)


def test_forest_is_unchanged_when_rows_exceed_subtree_memory_limit(spark, table):
    points = np.random.default_rng(1).normal(size=(900, 4))
    labels = (points[:, 2] > 0) * (1 + (points[:, 0] > 0))
    df = table(zip(range(900), labels.tolist(), points.tolist()), EXAMPLES)
    training_set = TrainingSet.of(df.where("id < 700"), 3)
    learner = ForestLearner(20)
    with limits(spark, {SUBTREE_BYTES: 4_000}):
        split_model = learner.fit(training_set)
    whole_model = learner.fit(training_set)
    scored = to_pandas(
        score_all(df.where("id >= 700"), {"whole": whole_model, "split": split_model})
    )
    assert (
        split_model.table.top.splits
        and split_model.table.top.leaves
        and not whole_model.table.top.splits
    )
    assert len(scored) == 200 and np.stack(scored.split) == pytest.approx(
        np.stack(scored.whole)
    )
    assert (np.stack(scored.split).argmax(1) == scored.label).mean() > 0.9
    assert (
        split_model.importances() == pytest.approx(whole_model.importances())
        and whole_model.importances().argmax() == 2
    )
    assert score_all(df.limit(0), {"chances": whole_model}).count() == 0


def test_rare_values_get_separate_bins_and_duplicate_rows_are_scored(table):
    values = [0] * 900 + list(range(1, 17)) * 10
    df = table(
        ((i, value % 2, [float(value)]) for i, value in enumerate(values)), EXAMPLES
    )
    scored = to_pandas(
        score_all(
            df.union(df),
            {"chances": ForestLearner(5, bins=17).fit(TrainingSet.of(df, 2))},
        )
    )
    assert (
        len(scored) == 2 * len(values)
        and (np.stack(scored.chances).argmax(1) == scored.label).all()
    )


@pytest.fixture
def no_copy_of_the_rows(monkeypatch):
    monkeypatch.setattr(
        "foresift.ml.training.laid_out", lambda *_: pytest.fail("The rows were copied")
    )


@pytest.mark.parametrize("tried", [3, 6])
def test_histograms_follow_candidate_feature_order_per_node(tried):
    rng = np.random.default_rng(4)
    grower = TreeGrower(1, 5, 1, tried, 9, 1, 6, 2)
    rows = BinnedRows(
        np.arange(500),
        rng.integers(0, 2, 500, np.uint8),
        rng.integers(0, 9, (500, 6), np.uint8),
    )
    weights = rng.integers(1, 4, 500)
    row_nodes = rng.integers(0, 4, 500)
    candidates = grower.candidates(0, np.arange(4, 8))
    expected = np.zeros((9, 2, tried, 4))
    for (_, label, codes), weight, node in zip(zip(*rows), weights, row_nodes):
        expected[codes[candidates[:, node]], label, np.arange(tried), node] += weight
    assert (grower.count(rows, weights, row_nodes, candidates) == expected).all()
