"""Holdout evaluation, cross-validation and hyperparameter sampling."""

from __future__ import annotations

import random
from collections.abc import Iterable, Mapping
from itertools import product

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from foresift.ml.learners import Learner, fit_all, score_all, build_training_set
from foresift.operators.reshape import stack, union_all
from foresift.runtime import SEED, run_concurrently, materialize


def fit_and_score(
    train_df: DataFrame,
    test_df: DataFrame,
    learners: Mapping[str, Learner],
    num_classes: int,
    concurrency: int = 1,
) -> DataFrame:
    """Fit each learner on ``train_df`` and score ``test_df``.

    Returns one row per test row and ``model``, with class probabilities in ``chances``. Both inputs must have
    ``id``, ``vector`` and ``label``. ``concurrency`` is the number of concurrent calls to this function.
    """
    models = fit_all(
        build_training_set(
            train_df, num_classes, learners.values(), concurrency * len(learners)
        ),
        learners,
    )
    columns = {name: f"_model_{index}" for index, name in enumerate(models)}
    scored_df = score_all(
        test_df, {columns[name]: model for name, model in models.items()}
    )
    unpivoted_scores = stack(
        {name: F.col(column) for name, column in columns.items()}, "model", "chances"
    )
    return materialize(
        scored_df.select(*test_df.drop("vector").columns, unpivoted_scores)
    )


def cross_validate(
    folds: Mapping[int, DataFrame], learners: Mapping[str, Learner], num_classes: int
) -> DataFrame:
    """Return out-of-fold predictions in the same format as :func:`fit_and_score`.

    ``folds`` maps each fold to the full dataset, with a ``fold`` column and a ``vector`` column whose
    preprocessing was fitted without that fold.
    """

    def score_fold(fold: int) -> DataFrame:
        is_test = F.col("fold") == fold
        return fit_and_score(
            folds[fold].filter(~is_test),
            folds[fold].filter(is_test),
            learners,
            num_classes,
            len(folds),
        )

    return union_all(
        run_concurrently(next(iter(folds.values())).sparkSession, score_fold, folds)
    )


def sample_param_grid(
    grid: Mapping[str, Iterable], num_samples: int, seed: int = SEED
) -> list[dict]:
    """Sample up to ``num_samples`` parameter combinations without replacement. Deterministic for a given seed."""
    combinations = [dict(zip(grid, values)) for values in product(*grid.values())]
    return random.Random(seed).sample(combinations, min(num_samples, len(combinations)))
