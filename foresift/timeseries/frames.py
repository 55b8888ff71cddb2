"""Monthly resampling and window functions for time series."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Series:
    """The key columns and time column of a series table. Series must have no missing months."""

    keys: tuple[str, ...]
    time: str

    @property
    def whole(self) -> WindowSpec:
        return Window.partitionBy(*self.keys)

    @property
    def in_order(self) -> WindowSpec:
        return self.whole.orderBy(self.time)

    def lag(self, value: Column | str, months: int) -> Column:
        """Return ``value`` lagged by ``months``, or null if that falls outside the series."""
        return F.lag(value, months).over(self.in_order)

    def difference(self, column: str, months: int = 1) -> Column:
        """Return the difference between ``column`` and its value ``months`` earlier."""
        return F.col(column) - self.lag(column, months)

    def rolling_mean(self, column: str, months: int) -> Column:
        """Return the mean of the last ``months`` values, including the current row; null unless all are present."""
        trailing_window = self.in_order.rowsBetween(1 - months, 0)
        return F.when(
            F.count(column).over(trailing_window) == months,
            F.avg(column).over(trailing_window),
        )

    def pack(self, df: DataFrame, columns: Sequence[str]) -> DataFrame:
        """Collect the time column and each of ``columns`` into time-ordered arrays, with one row per series."""
        grouped_df = df.groupBy(*self.keys).agg(
            F.sort_array(F.collect_list(F.struct(self.time, *columns))).alias("_rows")
        )
        return grouped_df.select(
            *self.keys,
            *(F.col("_rows")[name].alias(name) for name in (self.time, *columns)),
        )


def resample_monthly(
    df: DataFrame, series: Series, date_col: str, aggregates: Mapping[str, Column]
) -> DataFrame:
    """Resample each series to month-end frequency, from its first month to its last.

    Missing months are filled with nulls. Partial aggregation before the shuffle keeps large series from causing skew.
    """
    month = F.col(series.time)
    monthly_df = (
        df.dropna(subset=[date_col])
        .groupBy(*series.keys, F.last_day(date_col).alias(series.time))
        .agg(*(agg_expr.alias(name) for name, agg_expr in aggregates.items()))
    )
    # Fill gaps by exploding each month into itself and the missing months that follow it.
    months_to_next = F.coalesce(
        F.months_between(F.lead(month).over(series.in_order), month).cast("int"),
        F.lit(1),
    )
    exploded_df = monthly_df.withColumn("_span", months_to_next).withColumn(
        "_after", F.expr("explode(sequence(0, _span - 1))")
    )
    return exploded_df.select(
        *series.keys,
        F.last_day(F.add_months(month, "_after")).alias(series.time),
        *(F.when(F.col("_after") == 0, F.col(name)).alias(name) for name in aggregates),
    )


def explode_forecast_steps(df: DataFrame, horizon: int) -> DataFrame:
    """Repeat each row for ``step`` 1 to ``horizon``."""
    return df.withColumn("step", F.explode(F.sequence(F.lit(1), F.lit(horizon))))
