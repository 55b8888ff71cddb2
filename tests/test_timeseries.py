"""Tests for time series operators against reference implementations and series generated from known models."""

from __future__ import annotations

import math
from datetime import date

import numpy as np
import pytest
from pyspark.sql import functions as F
from foresift.timeseries.arima import Arima, Order
from foresift.timeseries.diagnostics import (
    autocorrelations,
    stationarity_tests,
    with_residual_tests,
)
from foresift.timeseries.evaluation import blend_forecasts
from foresift.timeseries.frames import Series, resample_monthly
from foresift.timeseries.least_squares import fit_orders
from foresift.timeseries.transforms import (
    fit_boxcox,
    seasonal_decompose,
    trend_forecast,
)
from tests.support import to_pandas

SERIES = Series(("key",), "month")


@pytest.fixture(scope="module")
def monthly(table):
    """Return a factory that builds monthly series from ``x`` values or ``(x, z)`` pairs, starting in January 1950."""

    def build(series):
        rows = (
            (
                key,
                date(1950 + t // 12, t % 12 + 1, 1),
                *np.resize(np.asarray(value, float), 2).tolist(),
            )
            for key, values in series.items()
            for t, value in enumerate(values)
        )
        return table(rows, "key string, month date, x double, z double")

    return build


def lag_polynomials(ar, ma, seasonal_ar, seasonal_ma):
    def multiply_polynomials(nonseasonal, seasonal, sign):
        seasonal_poly = np.zeros(12 * len(seasonal) + 1)
        seasonal_poly[::12] = [1, *(sign * np.array(seasonal))]
        return np.convolve([1, *(sign * np.array(nonseasonal))], seasonal_poly)

    return multiply_polynomials(ar, seasonal_ar, -1), multiply_polynomials(
        ma, seasonal_ma, 1
    )


def run_filter(numerator, denominator, inputs):
    """Apply the linear filter ``denominator(B) output = numerator(B) input`` with zero initial conditions."""
    outputs = np.convolve(numerator, inputs)[: len(inputs)]
    for t in range(len(inputs)):
        outputs[t] -= sum(
            denominator[lag] * outputs[t - lag]
            for lag in range(1, min(t + 1, len(denominator)))
        )
    return outputs


def test_resampling_inserts_missing_months(table):
    days = [date(2023, 12, 31), date(2024, 3, 1), date(2024, 3, 31), None]
    df = table((("a", day) for day in days), "key string, day date")
    resampled_df = resample_monthly(df, SERIES, "day", {"n": F.count("*")})
    assert {row.month: row.n for row in resampled_df.collect()} == {
        date(2023, 12, 31): 1,
        date(2024, 1, 31): None,
        date(2024, 2, 29): None,
        date(2024, 3, 31): 2,
    }


def test_trend_forecast_extrapolates_linear_and_single_point_series(monthly):
    forecast_df = trend_forecast(
        monthly({"line": [1, 3, 5], "single": [4]}), SERIES, "x", 2
    ).orderBy("key", "step")
    assert [row.forecast for row in forecast_df.collect()] == pytest.approx(
        [7, 9, 4, 4]
    )


def test_decomposition_recovers_known_seasonality(monthly):
    seasonal = np.resize(np.arange(12) - 5.5, 41)
    components = to_pandas(
        seasonal_decompose(
            monthly({"a": 3 * np.arange(41) + seasonal}), SERIES, "x"
        ).orderBy("month")
    )
    assert components.seasonal.tolist() == pytest.approx(seasonal)
    assert components.trend.isna().tolist() == [True] * 6 + [False] * 29 + [True] * 6
    assert set(components.residual.dropna()) == {0}


def test_boxcox_bisection_matches_grid_search(monthly):
    rng = np.random.default_rng(1)
    series = {
        "lognormal": rng.lognormal(1, 1, 80),
        "squares": rng.uniform(1, 3, 70) ** 2,
        "beyond_the_top": 10 - rng.exponential(0.3, 60),
        "beyond_the_bottom": 10 + rng.exponential(0.3, 60),
    }
    actual = dict(
        fit_boxcox(monthly(series), SERIES, "x")
        .select("key", "boxcox_lambda")
        .distinct()
        .collect()
    )
    for key, x in series.items():
        variances = {
            p: np.var((x**p - 1) / p if p else np.log(x))
            for p in np.arange(-2000, 2001) / 1000
        }
        log_likelihoods = {
            p: (p - 1) * np.log(x).sum() - len(x) / 2 * np.log(var)
            for p, var in variances.items()
        }
        assert actual[key] == max(log_likelihoods, key=log_likelihoods.get)


def test_correlogram_solves_the_yule_walker_equations(monthly):
    x = run_filter([1], [1, -0.6, 0.2], np.random.default_rng(2).normal(size=61))
    series_df = monthly({"a": x, "flat": [2] * 30, "short": [1, 2, 4]})
    actual = to_pandas(autocorrelations(series_df, SERIES, "x").orderBy("lag_no"))
    covariances = np.correlate(x - x.mean(), x - x.mean(), "full")[60:90]
    acf = covariances / covariances[0]
    pacf = [
        np.linalg.solve(
            acf[abs(np.subtract.outer(range(k), range(k)))], acf[1 : k + 1]
        )[-1]
        for k in range(1, 30)
    ]
    assert set(actual.key) == {"a"}
    assert actual.acf.tolist() == pytest.approx(acf[1:])
    assert actual.pacf.tolist() == pytest.approx(pacf)
    assert actual.acf_band.tolist() == pytest.approx(
        1.959964 * np.sqrt((2 * np.cumsum(acf[:-1] ** 2) - 1) / 61)
    )


def dickey_fuller_by_separate_regressions(x):
    def fit_ols(lags, start):
        diffs, rows = np.diff(x), range(start, len(x) - 1)
        design = np.array(
            [[1, x[t], *(diffs[t - lag] for lag in range(1, lags + 1))] for t in rows]
        )
        coefficients, (rss,), *_ = np.linalg.lstsq(design, diffs[start:])
        std_error = math.sqrt(
            rss / (len(rows) - lags - 2) * np.linalg.inv(design.T @ design)[1, 1]
        )
        return len(rows) * math.log(rss) + 2 * lags, coefficients[1] / std_error

    max_lags = min(math.ceil(12 * (len(x) / 100) ** 0.25), len(x) // 2 - 2)
    lags = min(range(max_lags + 1), key=lambda num_lags: fit_ols(num_lags, max_lags)[0])
    return lags, fit_ols(lags, lags)[1]


def test_unit_root_tests_match_separate_regressions(monthly):
    noise = np.random.default_rng(3).normal(size=200)
    ar_series = run_filter([1], [1, -0.5, 0.1, 0.4], noise)
    testable = {
        "noise": noise,
        "walk": noise.cumsum(),
        "lagged": ar_series,
        "short": noise[:9],
    }
    degenerate = {"flat": [3] * 40, "line": np.arange(40), "tiny": [1, 5, 2]}
    actual = {
        row.key: row
        for row in stationarity_tests(
            monthly(testable | degenerate), SERIES, ["x"]
        ).collect()
    }
    for key, x in testable.items():
        expected = dickey_fuller_by_separate_regressions(x)
        assert (actual[key].used_lag, actual[key].adf_statistic) == pytest.approx(
            expected
        )
    assert actual["noise"].p_value < 0.001 < 0.05 < actual["walk"].p_value
    assert all(actual[key][3:] == (None, None, None) for key in degenerate)


def test_residual_tests_detect_bias(table):
    noise = np.random.default_rng(4).normal(size=100)
    residuals = [(noise - noise.mean()).tolist(), (noise + 1).tolist(), None]
    models_df = table(enumerate(residuals), "key int, e array<double>")
    unbiased, biased, missing = (
        with_residual_tests(models_df, "e").orderBy("key").collect()
    )
    assert unbiased.t_p_value == pytest.approx(1)
    assert biased.t_statistic == pytest.approx(
        (noise.mean() + 1) / noise.std(ddof=1) * 10
    )
    assert biased.t_p_value < 1e-9
    assert missing[2:] == (None, None, None)


def test_least_squares_converges_near_true_coefficients():
    true_params = {
        "ar": [0.5, -0.3],
        "ma": [0.4],
        "seasonal_ar": [0.3],
        "seasonal_ma": [-0.7],
    }
    x = run_filter(
        *reversed(lag_polynomials(**true_params)),
        np.random.default_rng(5).normal(size=6_000),
    )
    fit, _ = fit_orders(
        x, np.empty((0, len(x))), np.array([[2, 1, 1, 1], [3, 2, 0, 0]]), 12
    )
    fitted_params = {name: fit[name] for name in true_params}
    assert fit["residuals"] == pytest.approx(
        run_filter(*lag_polynomials(**fitted_params), x), abs=1e-8
    )
    for name in true_params:
        assert fitted_params[name] == pytest.approx(true_params[name], abs=0.1)
        for delta in (-0.01, 0.01):
            perturbed_residuals = run_filter(
                *lag_polynomials(**fitted_params | {name: fitted_params[name] + delta}),
                x,
            )
            assert (
                np.square(perturbed_residuals).sum() > np.square(fit["residuals"]).sum()
            )


def test_seasonal_forecast_assumes_zero_future_innovations(monthly):
    noise = np.random.default_rng(6).normal(size=150)
    diffs = run_filter(*reversed(lag_polynomials([0.5], [0.3], [], [-0.6])), noise)
    differencing = np.convolve([1, -1], [1, *[0] * 11, -1])
    x = run_filter([1], differencing, diffs)
    arima = Arima(SERIES, "x", [Order(0, 0), Order(1, 1, 1, 1)], differences=(12, 1))
    best_models = arima.best(
        arima.fit(monthly({"a": x, "flat": [1] * 40, "used_up": x[:13]}))
    )
    forecasts = to_pandas(arima.forecast(best_models, 30).orderBy("step"))
    assert forecasts[forecasts.key == "flat"].forecast.isna().tolist() == [True] * 30
    model = (forecasts := forecasts[forecasts.key != "flat"]).iloc[0]
    extended_diffs = np.convolve([*x, *forecasts.forecast], differencing, "valid")
    innovations = run_filter(
        *lag_polynomials(model.ar, model.ma, model.seasonal_ar, model.seasonal_ma),
        extended_diffs,
    )
    assert model.ar_order == 1
    assert innovations == pytest.approx([*model.residuals, *[0] * 30], abs=1e-7)
    assert model.aic == pytest.approx(
        137 * (math.log(2 * math.pi * np.mean(innovations[:137] ** 2)) + 1) + 10
    )


def test_exogenous_regressors_are_fitted_and_used_in_forecast(monthly):
    rng = np.random.default_rng(7)
    planned = rng.uniform(1e6, 5e6, 60)
    spent = 1.2 * planned + rng.normal(0, 1e3, 60)
    series = {
        "a": np.column_stack([spent, planned]),
        "constant": np.column_stack([planned, [7] * 60]),
    }
    arima = Arima(SERIES, "x", [Order(2, 1)], regressors=["z"])
    forecasts = to_pandas(
        arima.forecast(arima.fit(monthly(series)), 12, [F.slice("z", -12, 12)]).orderBy(
            "step"
        )
    )
    assert forecasts[forecasts.key == "a"].forecast.tolist() == pytest.approx(
        1.2 * planned[-12:], rel=0.01
    )
    assert forecasts[forecasts.key == "constant"].regression.iloc[0] == [0]


def test_blend_requires_forecasts_from_all_weighted_methods(table):
    forecasts = {
        "shown": [(1, 7.0), (2, 7.0)],
        "a": [(1, 10.0), (2, 10.0), (3, 10.0)],
        "b": [(1, 20.0)],
    }
    forecast_dfs = {
        name: table(rows, "step int, forecast double")
        for name, rows in forecasts.items()
    }
    blended_df = blend_forecasts(forecast_dfs, ["step"], {"a": 0.75, "b": 0.25})
    assert blended_df.orderBy("step").collect() == [
        (1, 7, 10, 20, 12.5),
        (2, 7, 10, None, None),
    ]
