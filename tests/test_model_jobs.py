"""Tests for the salary forecast, cost regression and digit jobs, evaluated on held-out sample data."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest
from foresift.plans.budgets.overruns import CostRegression
from foresift.plans.digits.structure import DigitStructure
from foresift.plans.salaries.forecast import SalaryForecast
from foresift.plans.salaries.series import monthly_salaries
from foresift.sources.tables import SALARY_REPORTS
from tests.support import to_pandas, sample_folder

pytestmark = pytest.mark.slow


@pytest.fixture(scope="module")
def folder():
    return sample_folder("sf0.01")


def test_salary_forecast_is_accurate_on_holdout_year(spark, folder):
    reports = SALARY_REPORTS.load(spark, folder)
    job = SalaryForecast(reports.where("month_text NOT LIKE '%2025%'"))
    holdout = to_pandas(
        job.forecast.join(monthly_salaries(reports), ["series_id", "month_start"])
    )
    assert len(holdout) > 100
    assert (holdout.forecast / holdout.salary - 1).abs().quantile(0.9) < 0.1

    search = to_pandas(job.order_search)
    models = to_pandas(job.models).set_index("series_id").sort_index()
    assert set(search.groupby("series_id").size()) == {48}
    assert search[search.is_best].sort_values(
        "series_id"
    ).aic.tolist() == pytest.approx(models.aic.tolist())
    assert models.aic.tolist() == pytest.approx(
        search.groupby("series_id").aic.min().tolist()
    )
    assert (
        job.forecast.count()
        == 36 * len(models)
        == 36 * job.series_status.where("status = 'fitted'").count()
    )

    residuals = to_pandas(job.residuals)
    residual_acf = to_pandas(job.residual_autocorrelation)
    assert (residuals.fitted_salary / residuals.salary - 1).abs().mean() < 0.03
    assert residuals.adf_p_value.median() < 0.01 < residuals.t_p_value.median()
    assert (residual_acf.acf.abs() < residual_acf.acf_band).mean() > 0.93
    p_value_by_stage = to_pandas(job.stationarity).groupby("stage").p_value.median()
    assert p_value_by_stage["both_diff"] < 0.01 and p_value_by_stage["salary"] > 0.5
    assert to_pandas(job.autocorrelation).groupby("lag_no").acf.mean().idxmin() == 12


def test_cost_regression_generalizes_to_latest_year(spark, folder):
    job = CostRegression.load(spark, folder)
    metrics = to_pandas(job.quality).set_index("model").sort_index()
    expected_mae = (
        to_pandas(job.test_residuals)
        .groupby("model")
        .residual.agg(lambda residual: residual.abs().mean())
    )
    assert metrics.train_rmse.idxmin() == "linear"
    assert metrics.test_r2.min() > 0.9
    assert metrics.test_mae.tolist() == pytest.approx(expected_mae.tolist())
    assert job.coefficients.count() == 30


def test_pca_loses_accuracy_with_two_components_but_not_at_95_percent_variance(
    spark, folder
):
    job = DigitStructure.load(spark, folder)
    accuracy = to_pandas(job.classifier_comparison).groupby("model").accuracy.mean()
    assert accuracy["pca_2"] < 0.8 < 0.9 < min(accuracy["pca_95"], accuracy["full"])
    points = to_pandas(job.projection.where("scaling = 'standard'"))
    profile = to_pandas(job.variance_profile)
    assert points[["pc1", "pc2"]].var(ddof=0).tolist() == pytest.approx(
        profile.eigenvalue[:2].tolist()
    )
    assert points.centre_pc1.tolist() == pytest.approx(
        points.groupby("label").pc1.transform("mean").tolist()
    )
    assert (
        to_pandas(job.clusters)
        .groupby("cluster_count")
        .total_cost.max()[[2, 6, 12]]
        .is_monotonic_decreasing
    )
