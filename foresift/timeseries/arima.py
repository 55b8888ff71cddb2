"""Seasonal ARIMA with exogenous regressors for many time series.

Differencing, partitioning, model scoring and selection, and the forecast recursion all run in Spark.
Only the least-squares fit of each series runs in Python.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from foresift.functions.arrays import array_sum
from foresift.operators.ordering import dedupe_first
from foresift.runtime import register_module_by_value, task_count
from foresift.timeseries.frames import Series
from foresift.timeseries.least_squares import fit_orders

register_module_by_value(__name__)

_FIT_ARRAYS = ("ar", "ma", "seasonal_ar", "seasonal_ma", "regression", "residuals")


class Order(NamedTuple):
    """The orders (p, q, P, Q) of the non-seasonal and seasonal AR and MA lag polynomials."""

    ar_order: int
    ma_order: int
    seasonal_ar_order: int = 0
    seasonal_ma_order: int = 0


def _fit_series(
    orders: np.ndarray, period: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Fit every order to each series, yielding the input row once per order with the fit results appended."""
    for batch in batches:
        for row_index in range(len(batch)):
            diffs = np.array(batch["changes"][row_index].as_py(), float)
            regressors = np.array(
                batch["regressor_changes"][row_index].as_py(), float
            ).reshape(-1, len(diffs))
            fits = fit_orders(diffs, regressors, orders, period)
            output_batch = batch.take([row_index] * len(orders))
            for name, order_values in zip(Order._fields, orders.T):
                output_batch = output_batch.append_column(
                    name, pa.array(order_values, pa.int32())
                )
            for name in _FIT_ARRAYS:
                arrays = pa.array(
                    [fit[name] if fit else None for fit in fits], pa.list_(pa.float64())
                )
                output_batch = output_batch.append_column(name, arrays)
            yield output_batch


def _difference(values: Column, lags: Sequence[int]) -> Column:
    """Difference an array column at each of ``lags`` in turn."""
    for lag in lags:
        length = F.greatest(F.size(values) - lag, F.lit(0))
        values = F.zip_with(
            F.slice(values, lag + 1, length),
            F.slice(values, 1, length),
            lambda curr, prev: curr - prev,
        )
    return values


def _invert_difference(
    diffs: Column, history: Column, lag: int, horizon: int
) -> Column:
    """Reconstruct the ``horizon`` values that follow ``history`` from their differences at ``lag``."""

    def append_next_value(acc: Column, diff: Column) -> Column:
        return F.array_append(acc, F.element_at(acc, -lag) + diff)

    return F.slice(
        F.aggregate(diffs, F.slice(history, -lag, lag), append_next_value),
        -horizon,
        horizon,
    )


def _add_weighted(weight: Column, total: Column, value: Column) -> Column:
    return total + weight * value


def aic_sort_order() -> list[Column | str]:
    """Return sort keys that rank fits by ascending AIC, then by model order, with failed fits last."""
    return [F.asc_nulls_last("aic"), *Order._fields]


@dataclass(frozen=True)
class Arima:
    """Candidate models that regress ``value`` on ``regressors`` with seasonal ARIMA errors.

    ``differences`` lists the lags at which the series is differenced, such as ``(12, 1)``. No intercept is fitted.
    """

    series: Series
    value: str
    orders: Sequence[Order]
    differences: Sequence[int] = (1,)
    regressors: Sequence[str] = ()
    period: int = 12

    def fit(self, df: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
        """Fit all candidate models and return one row per series and order.

        Each row has the coefficient arrays, ``residuals``, log-likelihood, noise variance and ``aic``, which are
        null if the fit fails. The series' columns and the ``keep`` columns are included as arrays.
        Series too short to difference are dropped.
        """
        repartitioned_df = df.repartition(
            task_count(df.sparkSession), *self.series.keys
        )
        packed_df = self.series.pack(
            repartitioned_df, [self.value, *self.regressors, *keep]
        )
        regressor_diffs = F.array(
            *(_difference(F.col(name), self.differences) for name in self.regressors)
        )
        differenced_df = packed_df.filter(
            F.size(self.value) > sum(self.differences)
        ).withColumns(
            {
                "changes": _difference(F.col(self.value), self.differences),
                "regressor_changes": regressor_diffs.cast("array<array<double>>"),
            }
        )
        fit_fields = [f"{name} int" for name in Order._fields] + [
            f"{name} array<double>" for name in _FIT_ARRAYS
        ]
        schema = ", ".join(
            [
                *(f"`{name}` {dtype}" for name, dtype in differenced_df.dtypes),
                *fit_fields,
            ]
        )
        fits_df = differenced_df.mapInArrow(
            partial(_fit_series, np.array(self.orders), self.period), schema
        )

        n_obs = F.size("changes")
        variance = (
            array_sum(F.transform("residuals", lambda residual: residual * residual))
            / n_obs
        )
        n_params = F.expr(" + ".join(Order._fields)) + len(self.regressors) + 1
        return (
            fits_df.withColumn("noise_variance", variance)
            .withColumn(
                "log_likelihood",
                -n_obs / 2 * (F.log(2 * math.pi * F.col("noise_variance")) + 1),
            )
            .withColumn("aic", 2 * n_params - 2 * F.col("log_likelihood"))
        )

    def best(self, fits: DataFrame) -> DataFrame:
        """Select the lowest-AIC fit per series, preferring lower orders on ties. Failed fits rank last."""
        return dedupe_first(fits, self.series.keys, aic_sort_order())

    def one_step(self, models: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
        """Return the one-step-ahead ``fitted`` value and ``residual`` per model and month left after differencing."""
        start = sum(self.differences) + 1
        array_cols = [self.series.time, self.value, *keep]
        aligned_df = models.withColumns(
            {name: F.slice(name, start, F.size(name)) for name in array_cols}
        )
        null_residuals = F.array_repeat(F.lit(None).cast("double"), F.size("changes"))
        aligned_df = aligned_df.withColumn(
            "residual", F.coalesce("residuals", null_residuals)
        )
        other_cols = [name for name in models.columns if name not in array_cols]
        exploded_df = aligned_df.select(
            *other_cols, F.inline(F.arrays_zip(*array_cols, "residual"))
        )
        return exploded_df.withColumn("fitted", F.col(self.value) - F.col("residual"))

    def forecast(
        self, models: DataFrame, horizon: int, future_regressors: Sequence[Column] = ()
    ) -> DataFrame:
        """Return one row per model and ``step``, with the ``forecast`` and the series' ``last_time``.

        ``future_regressors`` holds an array of ``horizon`` values for each regressor.
        """
        # Each differenced value, past or future, is a regression component plus an ARMA error.
        regression_component = F.array_repeat(F.lit(0.0), F.size("changes") + horizon)
        for index, (name, future_values) in enumerate(
            zip(self.regressors, future_regressors, strict=True)
        ):
            diffs = _difference(F.concat(name, future_values), self.differences)
            weight = F.col("regression")[index]
            regression_component = F.zip_with(
                regression_component, diffs, partial(_add_weighted, weight)
            )
        steps = F.sequence(F.lit(1), F.lit(horizon))
        past_errors = F.transform(
            "changes", lambda diff, t: diff - F.col("_explained")[t]
        )
        errors = F.aggregate(
            steps,
            past_errors,
            lambda acc, _: F.array_append(acc, self._next_error(acc)),
        )

        future_values = F.slice(
            F.zip_with(errors, "_explained", lambda error, effect: error + effect),
            -horizon,
            horizon,
        )
        for diff_index in reversed(range(len(self.differences))):
            history = _difference(F.col(self.value), self.differences[:diff_index])
            future_values = _invert_difference(
                future_values, history, self.differences[diff_index], horizon
            )
        forecasts_df = (
            models.withColumn("_explained", regression_component)
            .withColumn("forecast", future_values)
            .withColumn("step", steps)
        )
        last_time = F.element_at(self.series.time, -1).alias("last_time")
        return forecasts_df.select(
            *models.columns, last_time, F.inline(F.arrays_zip("step", "forecast"))
        )

    def _next_error(self, errors: Column) -> Column:
        """Predict the ARMA error for the month after ``errors``, assuming future innovations are zero."""
        t = F.size(errors)
        return self._lagged_sum(F.col("residuals"), t, "ma", 1) - self._lagged_sum(
            errors, t, "ar", -1
        )

    def _lagged_sum(
        self, values: Column, t: Column, component: str, sign: int
    ) -> Column:
        """Apply the product of the non-seasonal and seasonal lag polynomials to ``values`` at index ``t``.

        ``component`` is ``"ar"`` or ``"ma"``. Null and out-of-range values are treated as 0.
        """
        nonseasonal_poly, seasonal_poly = (
            F.expr(
                f"array_prepend(transform({name}, coefficient -> {sign} * coefficient), 1D)"
            )
            for name in (component, f"seasonal_{component}")
        )

        def compute_seasonal_term(
            seasonal_coef: Column, seasonal_lag: Column
        ) -> Column:
            base_index = t - seasonal_lag * self.period
            terms = F.transform(
                nonseasonal_poly,
                lambda coef, lag: coef
                * F.nvl(F.get(values, base_index - lag), F.lit(0.0)),
            )
            return seasonal_coef * array_sum(terms)

        return array_sum(F.transform(seasonal_poly, compute_seasonal_term))
