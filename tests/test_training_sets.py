"""Tests for resource usage when fitting multiple models on large training sets."""

from __future__ import annotations

import threading
import time
from pathlib import Path
from urllib.parse import urlparse

import numpy as np
import pytest
from pyspark.sql import functions as F

from foresift.limits import TRAINING_CELLS
from foresift.ml.encoding import Preprocessor
from foresift.ml.learners import (
    BoostingLearner,
    Learner,
    LogisticLearner,
    fit_all,
    score_all,
)
from foresift.ml.training import TrainingSet
from foresift.runtime import run_concurrently
from tests.support import to_pandas, limits


class StubEstimator(Learner):
    def __init__(self, fit_fn):
        self.script = fit_fn

    def _fit(self, data):
        return self.script()


@pytest.fixture(scope="module")
def counters(spark):
    vector_expr = "transform(sequence(1, 200), feature -> double(pmod(xxhash64(id, feature), 4))) AS vector"
    return spark.range(1_500).selectExpr("id", "int(id % 2) AS label", vector_expr)


def test_large_training_set_compresses_to_under_one_byte_per_value(spark, counters):
    with limits(spark, {TRAINING_CELLS: 1}):
        df = TrainingSet.of(counters, 2).rows
    assert (
        0
        < sum(Path(urlparse(uri).path).stat().st_size for uri in df.inputFiles())
        < 1_500 * 200
    )
    assert df.collect() == TrainingSet.of(counters, 2).rows.collect()
    assert df.schema["features"].metadata["ml_attr"]["num_attrs"] == 200


def test_large_fits_run_serially_and_small_fits_run_concurrently(spark, counters):
    training_set = TrainingSet.of(counters, 2)
    active_fits = []

    def count_active_fits():
        active_fits.append(None)
        time.sleep(0.1)
        active_count = len(active_fits)
        active_fits.pop()
        return active_count

    with limits(spark, {TRAINING_CELLS: 1}):
        assert run_concurrently(
            spark, StubEstimator(count_active_fits).fit, [training_set] * 3
        ) == [1, 1, 1]
    assert sorted(
        run_concurrently(
            spark,
            StubEstimator(threading.Barrier(3, timeout=30).wait).fit,
            [training_set] * 3,
        )
    ) == [0, 1, 2]


def test_failed_fit_releases_lock(spark, counters):
    with limits(spark, {TRAINING_CELLS: 1}):
        training_set = TrainingSet.of(counters, 2)
        with pytest.raises(ZeroDivisionError):
            StubEstimator(lambda: 1 / 0).fit(training_set)
        assert StubEstimator(lambda: "fitted").fit(training_set) == "fitted"


def test_training_set_compression_does_not_change_predictions(spark, counters):
    learners = {
        "linear": LogisticLearner(balanced=True, passes=5),
        "boosted": BoostingLearner(2, 0.3, 2, stopping_share=0.1),
    }
    df = counters.selectExpr(
        "id",
        "int(vector[0] + vector[1] > 3) AS label",
        "vector",
        "id >= 1200 AS stopping",
    )
    with limits(spark, {TRAINING_CELLS: 1}):
        compressed_scores = to_pandas(
            score_all(df, fit_all(TrainingSet.of(df, 2), learners))
        )
    uncompressed_scores = to_pandas(
        score_all(df, fit_all(TrainingSet.of(df, 2), learners))
    )
    for name in learners:
        assert np.stack(compressed_scores[name]) == pytest.approx(
            np.stack(uncompressed_scores[name])
        )


def test_sparsity_preserving_encoding_does_not_change_linear_predictions(spark):
    sparse_features = {
        f"count_{n}": f"IF(id % 11 = {n}, NULL, greatest(pmod(xxhash64(id, {n}), 20) - 15, 0))"
        for n in range(5)
    }
    df = spark.range(1_000).withColumns(
        {name: F.expr(sql) for name, sql in sparse_features.items()}
    )
    base_encoder = Preprocessor(
        list(sparse_features), standardize=True, flag_missing=True
    ).fit(df)
    label = F.expr("int(coalesce(count_0, 0) + id % 3 > 1) AS label")
    densities = []
    probabilities = []
    for encoder in (base_encoder, base_encoder.for_intercept()):
        train_df = df.select("id", label, encoder.array().alias("vector"))
        model = LogisticLearner(c=0.03, balanced=True).fit(TrainingSet.of(train_df, 2))
        densities.append((np.stack(to_pandas(train_df).vector) != 0).mean())
        probabilities.append(
            np.stack(to_pandas(score_all(train_df, {"chances": model})).chances)
        )
    assert (
        densities[0] == 1
        and densities[1] < 0.2
        and probabilities[1] == pytest.approx(probabilities[0], abs=1e-9)
    )
