"""Standardization and principal component analysis (PCA) for array columns."""

from __future__ import annotations

from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.ml.functions import array_to_vector
from pyspark.ml.stat import Correlation, Summarizer
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from foresift.functions.arrays import constant
from foresift.operators.reshape import collect_categories
from foresift.operators.tiles import as_lists, as_matrix
from foresift.runtime import small_table

# Eigenvalues and weights below this are rounding noise.
_EPSILON = 1e-9


@dataclass(frozen=True)
class Scaler:
    """The mean and population standard deviation of each element of an array column."""

    mean: np.ndarray
    deviation: np.ndarray
    divides: bool = True

    def centre_only(self) -> Scaler:
        """Return a copy that subtracts the mean without scaling to unit variance."""
        return replace(self, divides=False)

    @property
    def factors(self) -> np.ndarray:
        """The scale factor applied to each element after centring."""
        inverse = np.divide(
            1, self.deviation, out=np.zeros_like(self.mean), where=self.deviation > 0
        )
        return inverse if self.divides else np.ones_like(inverse)

    @property
    def steps(self) -> list[list[float]]:
        return np.column_stack([self.mean, self.factors]).tolist()

    def apply(self, values: Column | str) -> Column:
        """Standardize an array. Elements that were constant become 0."""
        return _standardize(values, constant(self.steps, "array<array<double>>"))


def _standardize(values: Column | str, scaling_params: Column | str) -> Column:
    return F.zip_with(
        values,
        scaling_params,
        lambda value, params: (value - params[0]) * params[1] + 0.0,
    )


def scale_by_group(
    df: DataFrame, column: str, group_col: str, scalers: dict[int, Scaler]
) -> DataFrame:
    """Standardize ``column`` with the scaler for each row's group. Rows without a scaler are dropped."""
    rows = ((key, scaler.steps) for key, scaler in scalers.items())
    params_df = small_table(
        df.sparkSession, rows, f"`{group_col}` int, _steps array<array<double>>"
    )
    return (
        df.join(F.broadcast(params_df), group_col)
        .withColumn(column, _standardize(column, "_steps"))
        .drop("_steps")
    )


def fit_scalers(df: DataFrame, column: str, group_col: Column) -> dict[int, Scaler]:
    """Fit one scaler per value of ``group_col`` in a single pass."""
    summary = Summarizer.metrics("count", "mean", "variance", "min", "max").summary(
        array_to_vector(column)
    )
    stats_df = (
        df.select(group_col.alias("key"), column)
        .groupBy("key")
        .agg(summary.alias("summary"))
    )
    scalers = {}
    for key, (count, *vectors) in collect_categories(stats_df):
        mean, variance, mins, maxs = (vector.toArray() for vector in vectors)
        scalers[key] = Scaler(
            np.where(mins < maxs, mean, mins),
            np.sqrt(variance * (count - 1) / count) * (mins < maxs),
        )
    return scalers


def fit_scaler(df: DataFrame, column: str, num_features: int) -> Scaler:
    """Fit a scaler on all rows. If ``df`` is empty, all features are treated as constant."""
    return fit_scalers(df, column, F.lit(0)).get(0) or Scaler(
        np.zeros(num_features), np.zeros(num_features)
    )


@dataclass(frozen=True)
class PrincipalComponents:
    """Principal components sorted by descending ``variances``; column ``i`` of ``weights`` is component ``i``.

    Each component's sign is chosen so that its largest-magnitude weight is positive.
    """

    scaler: Scaler
    correlation: np.ndarray
    variances: np.ndarray
    weights: np.ndarray

    @classmethod
    def fit(cls, df: DataFrame, column: str, num_features: int) -> PrincipalComponents:
        """Fit PCA on the standardized ``column``. The result can be reused for any number of components.

        Spark computes the correlation matrix. It is decomposed with NumPy because the solver bundled with
        MLlib's ``PCA`` fails when several folds call it concurrently.
        """
        scaler = fit_scaler(df, column, num_features)
        correlation = np.eye(num_features)
        if scaler.deviation.any():
            vectors_df = df.select(array_to_vector(column).alias("features"))
            correlation = np.nan_to_num(
                Correlation.corr(vectors_df, "features").first()[0].toArray()
            )
        return cls._decompose(scaler, correlation)

    @classmethod
    def _decompose(cls, scaler: Scaler, correlation: np.ndarray) -> PrincipalComponents:
        stddevs = scaler.deviation * scaler.factors
        variances, weights = (
            array[..., ::-1]
            for array in np.linalg.eigh(correlation * np.outer(stddevs, stddevs))
        )
        weights = weights * np.sign(
            weights[np.abs(weights).round(12).argmax(0), np.arange(len(weights))]
        )
        thresholded = (
            np.where(np.abs(array) < _EPSILON, 0.0, array)
            for array in (variances, weights)
        )
        return cls(scaler, correlation, *thresholded)

    def without_scaling(self) -> PrincipalComponents:
        """Return the components of the centred but unscaled data, without another pass over it."""
        return self._decompose(self.scaler.centre_only(), self.correlation)

    def count_for(self, variance_ratio: float) -> int:
        """Return how many components are needed to exceed the explained ``variance_ratio``; 0 for constant data."""
        exceeds_threshold = (
            self.variances.cumsum() > variance_ratio * self.variances.sum()
        )
        return int(exceeds_threshold.argmax()) + 1 if exceeds_threshold.any() else 0

    def project(self, values: Column | str, num_components: int) -> Column:
        """Project each array onto the first ``num_components`` components, using one matrix product per batch."""
        mean = self.scaler.mean
        projection = self.scaler.factors[:, None] * self.weights[:, :num_components]

        @F.arrow_udf("array<double>")
        def project_batch(batch: pa.Array) -> pa.Array:
            return as_lists((as_matrix(batch) - mean) @ projection)

        return project_batch(values)

    def variance_profile(self, spark: SparkSession, variance_ratio: float) -> DataFrame:
        """Return each component's explained variance and the reconstruction MSE when truncating after it.

        ``needed`` marks the components required to exceed ``variance_ratio``.
        """
        num_features = len(self.variances)
        rows = (
            (
                i,
                variance,
                float(self.variances[:i].sum()),
                float(self.variances[i:].sum()),
            )
            for i, variance in enumerate(self.variances.tolist(), 1)
        )
        return small_table(
            spark, rows, "component_no int, eigenvalue double, kept double, lost double"
        ).selectExpr(
            "component_no",
            "eigenvalue",
            "try_divide(eigenvalue, kept + lost) AS variance_share",
            "try_divide(kept, kept + lost) AS cumulative_share",
            f"lost / {num_features} AS reconstruction_mse",
            f"component_no <= {self.count_for(variance_ratio)} AS needed",
        )

    def loadings(self, spark: SparkSession, num_components: int) -> DataFrame:
        """Return the leading components' loadings (``pc<i>_weight``) for each zero-based array ``position``."""
        weight_schema = ", ".join(
            f"pc{i}_weight double" for i in range(1, num_components + 1)
        )
        rows = (
            (position, *weights)
            for position, weights in enumerate(
                self.weights[:, :num_components].tolist()
            )
        )
        return small_table(spark, rows, f"position int, {weight_schema}")
