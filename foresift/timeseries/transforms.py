"""Stabilizing, decomposing and extrapolating series, in built-in expressions."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from foresift.functions.numeric import boxcox, snap_to_zero
from foresift.timeseries.frames import Series, explode_forecast_steps

MONTHS_PER_YEAR = 12

# Box-Cox powers are searched in thousandths, from -2 to 2.
_POWER_UNIT, _POWER_LIMIT = 1_000, 2_000


def _boxcox_variance_sql(power: str) -> str:
    """SQL: the variance of the transformed series, once it is divided by its geometric mean.

    The Box-Cox likelihood is highest where this is lowest.
    """
    value = f"IF({power} = 0, x, expm1({power} / {_POWER_UNIT} * x) / ({power} / {_POWER_UNIT}))"
    return (
        f"aggregate(transform(_logs, x -> {value}), array(0D, 0D), (s, y) -> array(s[0] + y, s[1] + y * y),"
        " s -> s[1] - s[0] * s[0] / size(_logs))"
    )


def fit_boxcox(
    df: DataFrame, series: Series, column: str, shift: float = 0
) -> DataFrame:
    """The series with its maximum-likelihood ``boxcox_lambda`` and its ``transformed`` values.

    What is transformed is the column plus ``shift``, which must be positive.
    The likelihood is concave in the power (Kouider and Chen, 1995), so bisection on its slope finds the best
    of the 4,001 candidates in twelve steps.
    """
    packed = series.pack(df, [column]).withColumn(
        "_logs", F.transform(column, lambda value: F.log(value + shift))
    )
    mean = "aggregate(_logs, 0D, (total, x) -> total + x) / size(_logs)"
    centred = packed.withColumn(
        "_logs",
        F.expr(f"zip_with(_logs, array_repeat({mean}, size(_logs)), (x, m) -> x - m)"),
    )
    steps = ", ".join(
        str(1 << bit) for bit in reversed(range((2 * _POWER_LIMIT).bit_length()))
    )
    improves = f"best + step <= {_POWER_LIMIT} AND {_boxcox_variance_sql('(best + step)')} < {_boxcox_variance_sql('(best + step - 1)')}"
    search = f"aggregate(array({steps}), -{_POWER_LIMIT}, (best, step) -> IF({improves}, best + step, best))"
    fitted = centred.withColumn("boxcox_lambda", F.expr(f"{search} / {_POWER_UNIT}"))
    rows = fitted.select(
        *series.keys, F.inline(F.arrays_zip(series.time, column)), "boxcox_lambda"
    )
    return rows.withColumn(
        "transformed", boxcox(F.col(column) + shift, F.col("boxcox_lambda"))
    )


def seasonal_decompose(df: DataFrame, series: Series, column: str) -> DataFrame:
    """Add the additive parts ``trend`` (a centred yearly mean), ``seasonal`` and ``residual``.

    The trend, and so the residual, is null in the first and last six months.
    """
    value, half = F.col(column), MONTHS_PER_YEAR // 2
    inner = F.sum(value).over(series.in_order.rowsBetween(1 - half, half - 1))
    ends = series.lag(value, half) + series.lag(value, -half)
    detrended = df.withColumn("trend", (inner + ends / 2) / MONTHS_PER_YEAR)

    same_month = Window.partitionBy(*series.keys, F.month(series.time))
    effects = detrended.withColumns(
        {
            "_effect": F.avg(value - F.col("trend")).over(same_month),
            "_years": F.count("*").over(same_month),
        }
    )
    mean_effect = (
        F.sum(F.col("_effect") / F.col("_years")).over(series.whole) / MONTHS_PER_YEAR
    )
    parts = effects.withColumn("seasonal", F.col("_effect") - mean_effect)
    trend = F.col("trend")
    seasonal = F.col("seasonal")
    named = {"trend": trend, "seasonal": seasonal, "residual": value - trend - seasonal}
    return parts.select(
        *df.columns, *(snap_to_zero(part).alias(name) for name, part in named.items())
    )


def trend_forecast(
    df: DataFrame, series: Series, column: str, horizon: int
) -> DataFrame:
    """Per series and ``step``: the ``forecast`` on the least-squares line over month positions 0, 1, ...

    Also returns the line's ``slope`` and ``intercept``, and the series' ``last_time``.
    """
    numbered = df.withColumn("_position", F.row_number().over(series.in_order) - 1)
    lines = numbered.groupBy(*series.keys).agg(
        F.max(series.time).alias("last_time"),
        F.max("_position").alias("_position"),
        F.coalesce(F.regr_slope(column, "_position"), F.lit(0.0)).alias("slope"),
        F.coalesce(F.regr_intercept(column, "_position"), F.avg(column)).alias(
            "intercept"
        ),
    )
    slope = F.col("slope")
    intercept = F.col("intercept")
    named = {
        "slope": slope,
        "intercept": intercept,
        "forecast": intercept + slope * F.expr("_position + step"),
    }
    return explode_forecast_steps(lines, horizon).select(
        *series.keys,
        "step",
        "last_time",
        *(snap_to_zero(value).alias(name) for name, value in named.items()),
    )
