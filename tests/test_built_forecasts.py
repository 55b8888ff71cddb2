"""Tests for forecasting jobs on synthetic series with known future values, mixed with series that cannot be fitted."""

from __future__ import annotations

import numpy as np
import pytest
from foresift.plans.salaries.forecast import SalaryForecast
from tests import built
from tests.support import to_pandas

pytestmark = pytest.mark.slow


@pytest.fixture(scope="module")
def salaries(spark):
    return SalaryForecast(built.salary_reports(spark), horizon=12)


def test_salary_forecasts_recover_trend_and_seasonal_bonus(salaries):
    statuses = to_pandas(salaries.series_status.orderBy("series_id")).status
    assert statuses.tolist() == ["fitted"] * 3 + ["not_fitted"] + ["unusable"] * 5
    assert salaries.rejected.count() == 4
    forecasts = to_pandas(salaries.forecast.orderBy("step")).groupby("series_id")
    for series_id in (1, 2, 3):
        expected = [built.true_salary(series_id, month) for month in range(120, 132)]
        assert forecasts.get_group(series_id).forecast.tolist() == pytest.approx(
            expected, rel=0.04
        )
    assert forecasts.get_group(4)[["ar_order", "forecast"]].isna().all(axis=None)
    errors = to_pandas(salaries.backtest).set_index("series_id").sort_index()
    assert errors.months.tolist() == [12, 12, 12, 0]
    assert errors.relative_error.max() < 0.03 and errors.skill.min() > 0.5


def test_salary_diagnostics_are_consistent(salaries):
    order_search = to_pandas(salaries.order_search)
    assert order_search.groupby("series_id").is_best.agg(
        ["size", "sum"]
    ).to_numpy().tolist() == [[48, 1]] * 3 + [[48, 0]]
    best_fit = order_search[order_search.is_best & (order_search.series_id == 1)].iloc[
        0
    ]
    residuals_pdf = to_pandas(
        salaries.residuals.where("series_id = 1").orderBy("month_start")
    )
    residuals = residuals_pdf.residual.to_numpy()
    assert (len(residuals), np.mean(residuals**2)) == pytest.approx(
        (107, best_fit.noise_variance)
    )
    assert residuals_pdf.t_statistic[0] == pytest.approx(
        residuals.mean() / residuals.std(ddof=1) * np.sqrt(107)
    )

    differences = (
        to_pandas(salaries.differences.where("series_id = 1").orderBy("month_start"))
        .both_diff.dropna()
        .to_numpy()
    )
    for values, correlogram in (
        (residuals, salaries.residual_autocorrelation),
        (differences, salaries.autocorrelation),
    ):
        lag_products = np.correlate(
            values - values.mean(), values - values.mean(), "full"
        )[106:155]
        actual = to_pandas(correlogram.orderBy("lag_no"))
        assert set(actual.series_id) == {1, 2, 3}
        assert actual[actual.series_id == 1].acf.tolist() == pytest.approx(
            lag_products[1:] / lag_products[0]
        )
    p_values = to_pandas(salaries.stationarity).pivot(
        index="series_id", columns="stage", values="p_value"
    )
    assert (
        p_values.both_diff.max() < 0.05 < p_values.salary.min()
        and p_values.loc[4].isna().all()
    )
