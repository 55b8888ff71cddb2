"""Autocorrelation, unit-root and residual diagnostics for many time series."""

from __future__ import annotations

import math
from collections.abc import Sequence

import numpy as np
import pandas as pd
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from foresift.functions.arrays import array_sum
from foresift.functions.numeric import two_sided_t_pvalue
from foresift.operators.reshape import stack
from foresift.runtime import register_module_by_value, task_count
from foresift.timeseries.frames import Series

register_module_by_value(__name__)

_NORMAL_95 = 1.959964

# MacKinnon's (1994) response surface for the Dickey-Fuller statistic with a constant: polynomial coefficients
# in ascending degree for small and large statistics, the threshold between them, and the valid range.
_ADF_SMALL_P_COEFFICIENTS = (2.1659, 1.4412, 0.038269)
_ADF_LARGE_P_COEFFICIENTS = (1.7339, 0.93202, -0.12745, -0.010368)
_SWITCH, _LOWEST, _HIGHEST = -1.61, -18.83, 2.74

# A regressor is treated as collinear if earlier regressors explain all but this fraction of its norm.
_DEGENERACY_TOLERANCE = 1e-10

# The Durbin-Levinson recursion over the array of autocorrelations, keeping each order's last coefficient.
_PACF_SQL = """
    aggregate(
        acf,
        named_struct('phi', CAST(array() AS ARRAY<DOUBLE>), 'noise', 1D, 'found', CAST(array() AS ARRAY<DOUBLE>)),
        (state, r) -> aggregate(
            transform(state.phi, (weight, j) -> weight * acf[size(state.phi) - 1 - j]),
            r / state.noise,
            (last, explained) -> last - explained / state.noise,
            last -> named_struct(
                'phi', concat(zip_with(state.phi, reverse(state.phi), (a, b) -> a - last * b), array(last)),
                'noise', nullif(state.noise * (1 - last * last), 0D),
                'found', concat(state.found, array(last))
            )
        ),
        state -> state.found
    )
"""


def autocorrelations(
    df: DataFrame, series: Series, column: str, max_lag: int = 48
) -> DataFrame:
    """Compute ``acf`` and Yule-Walker ``pacf`` per series and ``lag_no``, with 95% confidence bands around zero.

    Nulls and constant series are dropped. Lags are limited to less than half the series length.
    """
    packed_df = series.pack(df.dropna(subset=[column]), [column]).withColumnRenamed(
        column, "x"
    )
    valid_df = packed_df.where("size(x) >= 4 AND array_min(x) < array_max(x)")
    mean_sql = "aggregate(x, 0D, (total, value) -> total + value) / size(x)"
    centered_df = valid_df.withColumn(
        "x",
        F.expr(
            f"zip_with(x, array_repeat({mean_sql}, size(x)), (value, m) -> value - m)"
        ),
    )
    lag_product_sum_sql = "aggregate(sequence(lag, size(x) - 1), 0D, (total, t) -> total + x[t] * x[t - lag])"
    lags_sql = f"sequence(0, least({max_lag}, int(size(x) / 2) - 1))"
    correlations_df = (
        centered_df.withColumn(
            "sums", F.expr(f"transform({lags_sql}, lag -> {lag_product_sum_sql})")
        )
        .withColumn(
            "acf",
            F.expr("transform(slice(sums, 2, size(sums)), total -> total / sums[0])"),
        )
        .selectExpr(*series.keys, "size(x) AS n", "acf", f"{_PACF_SQL} AS pacf")
    )
    bartlett_sum_sql = (
        "aggregate(slice(acf, 1, lag_no - 1), 0D, (total, r) -> total + r * r)"
    )
    return correlations_df.selectExpr(
        "*", "explode(sequence(1, size(acf))) AS lag_no"
    ).selectExpr(
        *series.keys,
        "lag_no",
        "acf[lag_no - 1] AS acf",
        f"{_NORMAL_95}D * sqrt((1 + 2 * {bartlett_sum_sql}) / n) AS acf_band",
        "pacf[lag_no - 1] AS pacf",
        f"{_NORMAL_95}D / sqrt(n) AS pacf_band",
    )


def _adf_r_factor(values: np.ndarray, lags: int) -> np.ndarray | None:
    """Return the R factor of [constant, lagged level, lagged differences, difference], or None if rank-deficient."""
    diffs = sliding_window_view(np.diff(values), lags + 1)
    level = values[lags:-1]
    design = np.column_stack(
        [
            np.ones(len(level)),
            level - level.mean(),
            diffs[:, -2::-1][:, :lags],
            diffs[:, -1],
        ]
    )
    r_factor = np.linalg.qr(design, mode="r")
    is_full_rank = len(design) >= design.shape[1] and np.all(
        np.abs(np.diag(r_factor))
        > _DEGENERACY_TOLERANCE * np.linalg.norm(design, axis=0)
    )
    return r_factor if is_full_rank else None


def _dickey_fuller(
    values: np.ndarray | None,
) -> tuple[int | None, float | None, float | None]:
    n_obs = 0 if values is None else len(values)
    max_lag = min(math.ceil(12 * (n_obs / 100) ** 0.25), n_obs // 2 - 2)
    max_lag_r_factor = _adf_r_factor(values, max_lag) if max_lag >= 0 else None
    if max_lag_r_factor is None:
        return None, None, None
    # A single QR factorization gives the residual sums of squares of all the nested regressions.
    rss = np.cumsum(max_lag_r_factor[::-1, -1] ** 2)[::-1][2:]
    lags = int(
        np.argmin((n_obs - 1 - max_lag) * np.log(rss) + 2 * np.arange(max_lag + 1))
    )
    r_factor = _adf_r_factor(values, lags)
    if r_factor is None:
        return None, None, None
    level_row = np.linalg.inv(r_factor[:-1, :-1])[1]
    residual_std = abs(r_factor[-1, -1]) / math.sqrt(n_obs - 3 - 2 * lags)
    statistic = float(
        level_row @ r_factor[:-1, -1] / (residual_std * np.linalg.norm(level_row))
    )
    if not _LOWEST <= statistic <= _HIGHEST:
        return lags, statistic, float(statistic > _HIGHEST)
    z_score = np.polynomial.polynomial.polyval(
        statistic,
        (
            _ADF_SMALL_P_COEFFICIENTS
            if statistic <= _SWITCH
            else _ADF_LARGE_P_COEFFICIENTS
        ),
    )
    return lags, statistic, math.erfc(-z_score / math.sqrt(2)) / 2


def dickey_fuller(values: Column | str) -> Column:
    """Run the augmented Dickey-Fuller test on an array column, with a constant and the lag selected by AIC.

    Returns a struct of ``used_lag``, ``adf_statistic`` and ``p_value``, all null for a singular or perfect fit.
    """

    @F.pandas_udf("used_lag int, adf_statistic double, p_value double")
    def adf_udf(batch: pd.Series) -> pd.DataFrame:
        return pd.DataFrame(
            [_dickey_fuller(x) for x in batch],
            columns=["used_lag", "adf_statistic", "p_value"],
        )

    return adf_udf(values)


def stationarity_tests(
    df: DataFrame, series: Series, columns: Sequence[str]
) -> DataFrame:
    """Run the augmented Dickey-Fuller test on the non-null values of each series and column.

    ``stage`` holds the column name and ``value_count`` the number of values tested.
    """
    packed_df = series.pack(df, columns).repartition(
        task_count(df.sparkSession), *series.keys
    )
    unpivoted_df = packed_df.select(
        *series.keys,
        stack({name: F.array_compact(name) for name in columns}, "stage", "values"),
    )
    results_df = unpivoted_df.withColumns(
        {"value_count": F.size("values"), "test": dickey_fuller("values")}
    )
    return results_df.select(*series.keys, "stage", "value_count", "test.*")


def with_residual_tests(models: DataFrame, residuals_col: str) -> DataFrame:
    """Test an array of residuals for zero mean (``t_statistic``, ``t_p_value``) and a unit root (``adf_p_value``)."""
    n_obs = F.size(residuals_col)
    mean = array_sum(residuals_col) / n_obs
    mean_square = array_sum(F.transform(residuals_col, lambda e: e * e)) / n_obs
    results_df = models.withColumn(
        "t_statistic",
        F.try_divide(mean * F.sqrt(n_obs - 1), F.sqrt(mean_square - mean * mean)),
    )
    return results_df.withColumns(
        {
            "t_p_value": two_sided_t_pvalue(F.col("t_statistic"), n_obs - 1),
            "adf_p_value": dickey_fuller(residuals_col)["p_value"],
        }
    )
