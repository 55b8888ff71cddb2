"""MLlib tree ensembles whose models load individual trees from the JVM lazily.

When listing a new model's parameters, PySpark builds a Python wrapper for each of the model's trees.
For a forest with hundreds of trees, this takes longer than training on a moderately sized dataset.
"""

from __future__ import annotations

from pyspark.ml import classification, regression


class _LazyTreesMixin:
    @property
    def trees(self) -> list:
        return super().trees


class ForestClassifier(classification.RandomForestClassifier):
    class Model(_LazyTreesMixin, classification.RandomForestClassificationModel):
        """A fitted random forest classifier."""

    _create_model = Model


class ForestRegressor(regression.RandomForestRegressor):
    class Model(_LazyTreesMixin, regression.RandomForestRegressionModel):
        """A fitted random forest regressor."""

    _create_model = Model


class BoostedClassifier(classification.GBTClassifier):
    class Model(_LazyTreesMixin, classification.GBTClassificationModel):
        """A fitted gradient-boosted tree classifier."""

    _create_model = Model


class BoostedRegressor(regression.GBTRegressor):
    class Model(_LazyTreesMixin, regression.GBTRegressionModel):
        """A fitted gradient-boosted tree regressor."""

    _create_model = Model
