"""Forecast blending and backtesting against a holdout period.

Each method's forecasts are a DataFrame with the series keys, ``step`` and ``forecast``.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from foresift.operators.reshape import union_tagged
from foresift.runtime import materialize
from foresift.timeseries.frames import Series
from foresift.timeseries.transforms import MONTHS_PER_YEAR


def blend_forecasts(
    forecasts: Mapping[str, DataFrame],
    join_keys: Sequence[str],
    weights: Mapping[str, float],
) -> DataFrame:
    """Left-join all methods onto the first as ``<method>_forecast`` columns and add their weighted sum ``forecast``.

    The sum is null where a weighted method has no forecast.
    """
    renamed_dfs = (
        df.select(*join_keys, F.col("forecast").alias(f"{method}_forecast"))
        for method, df in forecasts.items()
    )
    joined_df = reduce(
        lambda left, right: left.join(right, list(join_keys), "left"), renamed_dfs
    )
    weighted_sum = sum(
        weight * F.col(f"{method}_forecast") for method, weight in weights.items()
    )
    return joined_df.withColumn("forecast", weighted_sum)


@dataclass(frozen=True)
class Backtest:
    """A split of each series into training data (``past``) and a one-year holdout (``held_back``)."""

    series: Series
    past: DataFrame
    held_back: DataFrame

    @classmethod
    def of(cls, df: DataFrame, series: Series, column: str) -> Backtest:
        """Create a backtest that holds out the last twelve months of each series."""
        step = (
            F.row_number().over(series.in_order)
            - F.count("*").over(series.whole)
            + MONTHS_PER_YEAR
        )
        indexed_df = materialize(
            df.withColumns(
                {
                    "step": step.cast("int"),
                    "year_before": series.lag(column, MONTHS_PER_YEAR),
                }
            )
        )
        actuals_df = indexed_df.select(
            *series.keys, "step", F.col(column).alias("outcome"), "year_before"
        )
        return cls(
            series,
            indexed_df.filter("step < 1").select(df.columns),
            actuals_df.filter("step >= 1"),
        )

    def errors(self, forecasts: Mapping[str, DataFrame]) -> DataFrame:
        """Compute holdout error metrics and the number of ``months`` evaluated per series and ``method``.

        ``relative_error`` is the sum of absolute errors divided by the sum of absolute actuals (WAPE). ``skill`` is
        the relative reduction in absolute error over a seasonal naive forecast; it is negative if the method is worse.
        """
        join_keys = [*self.series.keys, "step"]
        combined_df = union_tagged(
            {name: df.select(*join_keys, "forecast") for name, df in forecasts.items()},
            "method",
        )
        actual = F.when(F.col("forecast").isNotNull(), F.col("outcome"))
        error = F.col("forecast") - actual
        naive_error = F.col("year_before") - actual
        return (
            combined_df.join(self.held_back, join_keys)
            .groupBy(*self.series.keys, "method")
            .agg(
                F.count(error).alias("months"),
                F.avg(error).alias("bias"),
                F.avg(F.abs(error)).alias("mae"),
                F.sqrt(F.avg(error * error)).alias("rmse"),
                F.try_divide(F.sum(F.abs(error)), F.sum(F.abs(actual))).alias(
                    "relative_error"
                ),
                (
                    1 - F.try_divide(F.sum(F.abs(error)), F.sum(F.abs(naive_error)))
                ).alias("skill"),
            )
        )
