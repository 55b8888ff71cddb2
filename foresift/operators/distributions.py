"""Exact per-group statistics for a numeric column: quantiles, box plots, histograms and densities.

All statistics are computed from value counts, so even a very frequent value takes up a single row.
Unlike Spark's exact ``percentile``, none of them collects a group's values in a single task.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from foresift.operators.joins import join_group_aggregates
from foresift.operators.ordering import with_running_sums
from foresift.runtime import materialize

MEDIAN = {"median": 0.5}
QUARTILES = {"q1": 0.25, "median": 0.5, "q3": 0.75}

_WHISKER_IQR_MULTIPLIER = 1.5
_MIN_DENSITY = 1e-12


def _quantile(probability: float) -> Column:
    """Return an aggregate for the linearly interpolated value at zero-based position ``probability * (n - 1)``."""
    position = f"{probability!r}D * (total - 1)"
    lower = f"min(IF(reached > floor({position}), value, NULL))"
    upper = f"min(IF(reached > ceil({position}), value, NULL))"
    weight = f"max({position} - floor({position}))"
    return F.expr(
        f"IF({lower} = {upper}, {lower}, {lower} * (1 - {weight}) + {upper} * {weight})"
    )


class Distribution:
    """Frequency table of non-null values per group, with the ``by`` columns, ``value`` and its count, ``copies``."""

    def __init__(self, counts: DataFrame, by: Sequence[str]):
        self.counts, self.by = counts, list(by)

    @classmethod
    def of(cls, df: DataFrame, column: str, by: Sequence[str] = ()) -> Distribution:
        """Build a distribution from the value counts of ``column``. This is the only pass over ``df``."""
        values = df.select(*by, F.col(column).cast("double").alias("value"))
        counts = values.groupBy(*by, "value").agg(F.count("value").alias("copies"))
        return cls(materialize(counts.filter("copies > 0")), by)

    def pooled(self) -> Distribution:
        """Return the combined distribution of all groups."""
        return Distribution(
            materialize(
                self.counts.groupBy("value").agg(F.sum("copies").alias("copies"))
            ),
            [],
        )

    def quantiles(self, probabilities: Mapping[str, float] = QUARTILES) -> DataFrame:
        """Return ``value_count``, ``min_value``, one column per named quantile, and ``max_value`` for each group."""
        frequency = F.col("copies")
        ranked = with_running_sums(
            self.counts,
            self.by,
            ["value"],
            {"reached": frequency},
            {"total": frequency},
        )
        return ranked.groupBy(*self.by).agg(
            F.sum("copies").alias("value_count"),
            F.min("value").alias("min_value"),
            *(
                _quantile(probability).alias(name)
                for name, probability in probabilities.items()
            ),
            F.max("value").alias("max_value"),
        )

    def moments(self) -> DataFrame:
        """Return ``value_count``, ``mean``, the sum of ``squared_deviations`` and the sample ``std`` for each group."""
        mean_sql = (
            "IF(count(*) = 1, min(value), sum(value * copies) / sum(copies)) AS mean"
        )
        with_mean = join_group_aggregates(
            self.counts, self.counts.groupBy(*self.by).agg(F.expr(mean_sql)), self.by
        )
        sums = with_mean.groupBy(*self.by).agg(
            F.sum("copies").alias("value_count"),
            F.min("mean").alias("mean"),
            F.expr("sum(copies * pow(value - mean, 2)) AS squared_deviations"),
        )
        return sums.selectExpr(
            "*", "sqrt(try_divide(squared_deviations, value_count - 1)) AS std"
        )

    def box_stats(self) -> DataFrame:
        """Return each group's quartiles, whiskers (most extreme values within 1.5 IQR of the box) and outlier count."""
        quartiles = self.quantiles().drop("min_value", "max_value")
        margin = _WHISKER_IQR_MULTIPLIER * (F.col("q3") - F.col("q1"))
        is_inlier = F.col("value").between(
            F.round(F.col("q1") - margin, 6), F.round(F.col("q3") + margin, 6)
        )
        return (
            join_group_aggregates(self.counts, quartiles, self.by)
            .groupBy(*quartiles.columns)
            .agg(
                F.min(F.when(is_inlier, F.col("value"))).alias("whisker_low"),
                F.max(F.when(is_inlier, F.col("value"))).alias("whisker_high"),
                F.sum(F.when(is_inlier, 0).otherwise(F.col("copies"))).alias(
                    "outlier_count"
                ),
            )
        )

    def histogram(self, bins: int) -> DataFrame:
        """Return ``value_count`` per group and bin, including empty bins. All groups share the same equal-width bins.

        Each bin includes its lower edge; the last bin also includes its upper edge.
        """
        low, high = self._range()
        if low == high:
            low, high = low - 0.5, high + 0.5

        def bin_edge(index: Column) -> Column:
            return F.when(index == bins, high).otherwise(
                low + (high - low) * index / bins
            )

        value = F.col("value")
        estimate = F.floor((value - low) * bins / (high - low)).cast("int")
        # Floating-point rounding can put the estimate off by one bin, so correct it against the reported edges.
        bin_index = (
            estimate
            + (value >= bin_edge(estimate + 1)).cast("int")
            - (value < bin_edge(estimate)).cast("int")
        )
        binned = self.counts.select(
            *self.by, F.least(bin_index + 1, F.lit(bins)).alias("bin_no"), "copies"
        )
        groups = self.counts.select(*self.by).distinct()
        empty_bins = groups.selectExpr(
            "*", f"explode(sequence(1, {bins})) AS bin_no", "0L AS copies"
        )
        counts = (
            binned.unionByName(empty_bins)
            .groupBy(*self.by, "bin_no")
            .agg(F.sum("copies").alias("value_count"))
        )
        bin_no = F.col("bin_no")
        edges = bin_edge(bin_no - 1).alias("bin_low"), bin_edge(bin_no).alias(
            "bin_high"
        )
        return counts.select(*self.by, "bin_no", *edges, "value_count")

    def density(self, points: int) -> DataFrame:
        """Estimate the Gaussian kernel ``density`` per group and grid point, using Scott's rule for ``bandwidth``.

        The grid spans the values of all groups. Groups with only one distinct value are omitted.
        """
        low, high = self._range()
        bandwidths = (
            self.moments()
            .filter("std > 0")
            .select(
                *self.by,
                "value_count",
                F.expr("std * pow(value_count, -0.2D) AS bandwidth"),
            )
        )
        point_no = F.col("point_no")
        grid_value = F.when(point_no == points, high).otherwise(
            low + (high - low) * (point_no - 1) / (points - 1)
        )
        distance = (grid_value - F.col("value")) / F.col("bandwidth")
        kernels = join_group_aggregates(self.counts, bandwidths, self.by)
        kernel_grid = kernels.selectExpr(
            "*", f"explode(sequence(1, {points})) AS point_no"
        )
        sums = kernel_grid.groupBy(*bandwidths.columns, "point_no").agg(
            F.sum(F.col("copies") * F.exp(distance * distance * -0.5)).alias("mass")
        )
        density = F.col("mass") / (
            F.col("value_count") * F.col("bandwidth") * math.sqrt(2 * math.pi)
        )
        density = F.when(density < _MIN_DENSITY, 0.0).otherwise(density)
        return sums.select(
            *self.by,
            "point_no",
            grid_value.alias("grid_value"),
            "bandwidth",
            density.alias("density"),
        )

    def _range(self) -> tuple[float, float]:
        low, high = self.counts.agg(F.min("value"), F.max("value")).first()
        return (0.0, 0.0) if low is None else (low, high)
