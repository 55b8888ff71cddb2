"""Tests for encoders and models, using NumPy reference results and synthetic data with a known signal."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F
from foresift.ml.clustering import kmeans_elbow
from foresift.ml.components import PrincipalComponents
from foresift.ml.encoding import ALL_ROWS, FeatureEncoder, Preprocessor
from foresift.ml.learners import (
    BoostingLearner,
    ForestLearner,
    LogisticLearner,
    bagged_trees,
    decision_tree,
    fit_all,
    score_all,
)
from foresift.ml.regression import ElasticNetPenalty, PolynomialModels
from foresift.ml.training import TrainingSet
from foresift.ml.validation import sample_param_grid
from tests.support import to_pandas

POINTS = np.random.default_rng(0).normal(size=(600, 4))


@pytest.fixture(scope="module")
def examples(table):
    def build(points, labels):
        rows = zip(
            range(len(points)), np.asarray(labels, int).tolist(), points.tolist()
        )
        return table(rows, "id bigint, label int, vector array<double>")

    return build


def test_encoding_matches_expected_values(table):
    schema = "x double, flat int, empty double, town string"
    train_df = table(
        [(10.0, 7, None, "b"), (None, 7, None, "a"), (14.0, 7, None, None)], schema
    )
    encoder = Preprocessor(
        ["x", "flat", "empty"], ["town"], standardize=True, flag_missing=True
    ).fit(train_df)
    test_df = table(
        [(14.0, 9, 3.0, "b"), (None, None, None, None), (10.0, 7, None, "unseen")],
        schema,
    )
    assert encoder.names == ["empty", "flat", "town=a", "town=b", "x", "x_missing"]
    assert [
        row[0]
        for row in test_df.select(
            FeatureEncoder.from_json(encoder.to_json()).array()
        ).collect()
    ] == [
        pytest.approx([0, 0, 0, 1, 1.5**0.5, -(0.5**0.5)]),
        pytest.approx([0, 0, 1, 0, 0, 2**0.5]),
        pytest.approx([0, 0, 0, 0, -(1.5**0.5), -(0.5**0.5)]),
    ]
    assert Preprocessor(["x", "empty"], drop_empty=True).fit(train_df).names == ["x"]


def test_fold_encoders_are_fit_without_held_out_rows(spark, either_strategy):
    df = spark.range(90).selectExpr(
        "int(id / 30) + 1 AS fold",
        "IF(id % 4 = 0, NULL, id) AS x",
        "string(int(id / 20)) AS kind",
    )
    preprocessor = Preprocessor(["x"], ["kind"])
    encoders = preprocessor.fit_folds(df, 3)
    assert encoders[1] == preprocessor.fit(df.where("fold != 1"))
    assert encoders[ALL_ROWS] == preprocessor.fit(df) != encoders[1]


def test_logistic_regression_minimizes_regularized_loss(examples):
    labels = (POINTS[:, 0] + POINTS[:, 1] ** 2 > 2).astype(int)
    model = (
        LogisticLearner(c=0.03, balanced=True, tolerance=1e-10)
        .fit(TrainingSet.of(examples(POINTS, labels), 2))
        .model
    )
    weights = model.coefficients.toArray()
    residuals = (1 / (1 + np.exp(-POINTS @ weights - model.intercept)) - labels) * (
        300 / np.bincount(labels)
    )[labels]
    assert [residuals.sum(), *(weights + 0.03 * POINTS.T @ residuals)] == pytest.approx(
        [0] * 5, abs=1e-3
    )


@pytest.mark.parametrize(
    "edges", [[0.5], [-0.5, 0.5]], ids=["two classes", "three classes"]
)
def test_tree_models_identify_informative_feature(examples, edges):
    learners = {
        "tree": decision_tree(3),
        "bagging": bagged_trees(5, 3),
        "forest": ForestLearner(20, 4),
        "boosting": BoostingLearner(3, 0.3, 2, balanced=True),
        "ordinal": BoostingLearner(3, 0.3, 3, ordered=True),
    }
    df = examples(POINTS, np.digitize(POINTS[:, 2], edges))
    models = fit_all(TrainingSet.of(df.where("id < 400"), len(edges) + 1), learners)
    scored = to_pandas(score_all(df.where("id >= 400"), models))
    for name, model in models.items():
        probabilities = np.stack(scored[name])
        assert probabilities.min() >= 0 and probabilities.sum(1) == pytest.approx(1)
        assert (probabilities.argmax(1) == scored.label).mean() > 0.9
        assert (
            model.importances().argmax(),
            model.importances().sum(),
        ) == pytest.approx((2, 1))


def test_boosting_stops_early_on_noise(examples):
    training_set = TrainingSet.of(
        examples(POINTS, np.random.default_rng(1).integers(0, 2, 600)), 2
    )
    assert (
        len(
            BoostingLearner(50, 0.5, 5, stopping_share=0.3)
            .fit(training_set)
            .model.trees
        )
        < 50
    )


def test_boosting_uses_validation_rows_only_for_early_stopping(examples):
    df = examples(POINTS, (POINTS[:, 0] > 0) != (np.arange(600) >= 200)).withColumn(
        "stopping", F.col("id") >= 200
    )
    model = BoostingLearner(20, 0.3, 1, stopping_share=0.1).fit(TrainingSet.of(df, 2))
    scored = to_pandas(score_all(df.where("NOT stopping"), {"chances": model}))
    assert (
        model.rounds == 1
        and (np.stack(scored.chances).argmax(1) == scored.label).mean() > 0.9
    )


def test_condensed_booster_preserves_rounds_times_learning_rate():
    condensed = BoostingLearner(1600, 0.02, 4).condensed()
    assert (condensed.rounds, condensed.rounds * condensed.rate) == (
        107,
        pytest.approx(32),
    )
    assert BoostingLearner(10, 0.5, 4).condensed() == BoostingLearner(10, 0.5, 4)


def test_truncated_shared_booster_matches_standalone_fit(examples):
    df = examples(
        POINTS, np.digitize(POINTS[:, 0] * POINTS[:, 1] + POINTS[:, 2], [-0.5, 0.5])
    )
    short_learner, long_learner = (
        BoostingLearner(rounds, 0.3, 3, row_share=0.8, ordered=True)
        for rounds in (2, 4)
    )
    training_set = TrainingSet.of(df, 3)
    models = fit_all(training_set, {"short": short_learner, "long": long_learner})
    scored = to_pandas(
        score_all(
            df, {"shared": models["short"], "alone": short_learner.fit(training_set)}
        )
    )
    assert models["short"].above.model is models["long"].above.model
    assert np.stack(scored.shared) == pytest.approx(np.stack(scored.alone))


def test_single_class_training_set_yields_constant_predictions(examples):
    df = examples(POINTS[:5], [1] * 5)
    models = fit_all(
        TrainingSet.of(df, 3),
        {"linear": LogisticLearner(), "boosted": BoostingLearner(5, 0.1, 3)},
    )
    assert score_all(df, models).select(*models).distinct().collect() == [
        ([0, 1, 0], [0, 1, 0])
    ]


def test_param_grid_samples_are_distinct_and_deterministic():
    grid = {"a": [1, 2, 3], "b": "xy"}
    assert (
        sample_param_grid(grid, 4)
        == sample_param_grid(grid, 4)
        != sample_param_grid(grid, 4, seed=1)
    )
    assert len({tuple(params.values()) for params in sample_param_grid(grid, 99)}) == 6


def test_pca_matches_numpy_eigendecomposition(spark, examples):
    points = np.column_stack(
        [POINTS @ np.triu(np.ones((4, 4))) + 50, np.full(600, 0.1)]
    )
    df = examples(points, [0] * 600)
    components = PrincipalComponents.fit(df, "vector", 5)
    scaled = np.column_stack(
        [(points[:, :4] - points[:, :4].mean(0)) / points[:, :4].std(0), np.zeros(600)]
    )
    variances, axes = (
        part[..., ::-1] for part in np.linalg.eigh(scaled.T @ scaled / 600)
    )
    axes = axes[:, :2] * np.sign(axes[np.abs(axes[:, :2]).argmax(0), [0, 1]])
    projected = to_pandas(
        df.withColumn("point", components.project("vector", 2)).orderBy("id")
    )
    profile = to_pandas(components.variance_profile(spark, 0.9))
    assert np.stack(projected.point) == pytest.approx(scaled @ axes)
    assert to_pandas(components.loadings(spark, 2)).to_numpy()[:, 1:] == pytest.approx(
        axes
    )
    assert components.without_scaling().variances == pytest.approx(
        np.linalg.eigvalsh(np.cov(points.T, ddof=0))[::-1]
    )
    assert profile.eigenvalue.tolist() == pytest.approx(variances)
    assert profile.reconstruction_mse[1] == pytest.approx(
        np.mean((scaled - scaled @ axes @ axes.T) ** 2)
    )
    assert (
        profile.needed.tolist()
        == (profile.cumulative_share.shift(fill_value=0) <= 0.9).tolist()
    )


def test_kmeans_costs_match_returned_centroids(examples):
    points = POINTS + 20 * (np.arange(600) % 3)[:, None]
    elbow = to_pandas(
        kmeans_elbow(examples(points, [0] * 600), [2, 3]).orderBy("cluster_no")
    )
    for k, clusters in elbow.groupby("cluster_count"):
        squared_distances = np.square(points[:, None] - np.stack(clusters.centre)).sum(
            2
        )
        assert (
            clusters.row_count.tolist()
            == np.bincount(squared_distances.argmin(1)).tolist()
        )
        assert clusters.total_cost.tolist() == pytest.approx(
            [squared_distances.min(1).sum()] * k
        )
        assert k == 2 or set(clusters.row_count) == {200}


def test_kmeans_returns_empty_clusters_when_k_exceeds_distinct_points(examples):
    assert sorted(
        to_pandas(kmeans_elbow(examples(np.ones((4, 64)), [0] * 4), [3])).row_count
    ) == [0, 0, 4]


def test_penalized_regressions_satisfy_optimality_conditions(spark, table):
    features = POINTS[:, :2] * [3, 50]
    target = 5 * (POINTS[:, 0] + POINTS[:, 0] * POINTS[:, 1] + 0.3 * POINTS[:, 2])
    penalties = {
        "plain": ElasticNetPenalty(),
        "ridge": ElasticNetPenalty(squared=0.2),
        "lasso": ElasticNetPenalty(absolute=0.4),
    }
    df = table(
        np.column_stack([features, target]).tolist(), "a double, b double, y double"
    )
    models = PolynomialModels.fit(df, ["a", "b"], "y", 2, penalties)
    a, b = ((features - features.mean(0)) / features.std(0)).T
    terms = np.column_stack([a, b, a * a, a * b, b * b])
    for name, penalty in penalties.items():
        intercept = models.fits[name][0]
        weights = np.array(models.fits[name][1])
        gradient = (
            terms.T @ (terms @ weights + intercept - target) / 600
            + 2 * penalty.squared * weights
        )
        assert gradient[weights != 0] == pytest.approx(
            -penalty.absolute * np.sign(weights[weights != 0]), abs=1e-5
        )
        assert (np.abs(gradient[weights == 0]) <= penalty.absolute).all()
    lasso = models.coefficients(spark).where("model = 'lasso' AND coefficient != 0")
    assert {row.term for row in lasso.collect()} == {"intercept", "a", "a*b"}


def variational_bound(
    documents: list[list[int]], topics: np.ndarray, prior: float
) -> float:
    """Compute the LDA evidence lower bound from term indices and one row of Dirichlet parameters per topic."""
    log_gamma = np.vectorize(math.lgamma)

    def expected_log(weights):
        def digamma(x):
            return (log_gamma(x * (1 + 1e-6)) - log_gamma(x * (1 - 1e-6))) / (2e-6 * x)

        return digamma(weights) - digamma(weights.sum(-1, keepdims=True))

    def negative_kl_divergence(weights):
        contributions = (
            (prior - weights) * expected_log(weights)
            + log_gamma(weights)
            - log_gamma(prior)
        )
        return (
            contributions.sum()
            + (log_gamma(prior * weights.shape[-1]) - log_gamma(weights.sum(-1))).sum()
        )

    bound = negative_kl_divergence(topics)
    term_weights = np.exp(expected_log(topics))
    for terms in documents:
        doc_topics = np.ones(len(topics))
        for _ in range(20):
            joint = np.exp(expected_log(doc_topics))[:, None] * term_weights[:, terms]
            doc_topics = prior + (joint / joint.sum(0)).sum(1)
        bound += np.log(
            np.exp(expected_log(doc_topics)) @ term_weights[:, terms]
        ).sum() + negative_kl_divergence(doc_topics)
    return bound
