"""Box-Jenkins pipeline for usable salary series: transformation, diagnostics, model selection and forecasting."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property
from itertools import product

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from foresift.functions.numeric import inverse_boxcox
from foresift.plans.job import Job, output
from foresift.plans.salaries.series import (
    SALARIES,
    find_invalid_reports,
    monthly_salaries,
)
from foresift.runtime import materialize, task_count
from foresift.sources.tables import SALARY_REPORTS
from foresift.timeseries.arima import Arima, Order, aic_sort_order
from foresift.timeseries.diagnostics import (
    autocorrelations,
    stationarity_tests,
    with_residual_tests,
)
from foresift.timeseries.evaluation import Backtest
from foresift.timeseries.transforms import (
    MONTHS_PER_YEAR,
    fit_boxcox,
    seasonal_decompose,
)

CANDIDATE_ORDERS = tuple(
    Order(*orders) for orders in product(range(3, 7), range(3), range(2), range(2))
)


def _stabilize_variance(salaries_df: DataFrame) -> DataFrame:
    # Partition by series once; all downstream steps reuse this partitioning.
    partitioned_df = salaries_df.repartition(
        task_count(salaries_df.sparkSession), *SALARIES.keys
    )
    return fit_boxcox(partitioned_df, SALARIES, "salary")


@dataclass
class SalaryForecast(Job):
    """Forecast each usable series independently, using the seasonal ARIMA candidate with the lowest AIC."""

    inputs = (SALARY_REPORTS,)
    reports: DataFrame
    horizon: int = 36
    candidates: Sequence[Order] = CANDIDATE_ORDERS

    @output
    def forecast(self) -> DataFrame:
        """Salary forecasts rounded to whole numbers; null if no model fits or the inverse Box-Cox is undefined."""
        return self._ahead(self._winners, self.horizon)

    @output
    def backtest(self) -> DataFrame:
        """Holdout errors on each series' last year; Box-Cox lambda, orders and coefficients use only earlier months."""
        split = Backtest.of(self._usable, SALARIES, "salary")
        return split.errors(
            {
                "arima": self._ahead(
                    self._choose(_stabilize_variance(split.past)), MONTHS_PER_YEAR
                )
            }
        ).drop("method")

    @output
    def models(self) -> DataFrame:
        """Orders, coefficients and AIC of the best model for each series."""
        coefficient_cols = ("ar", "ma", "seasonal_ar", "seasonal_ma")
        fitted_df = self._winners.filter("aic IS NOT NULL")
        return fitted_df.select(
            "series_id",
            "boxcox_lambda",
            *Order._fields,
            *coefficient_cols,
            "noise_variance",
            "aic",
        )

    @output
    def series_status(self) -> DataFrame:
        """Every reported series with its ``status``: ``fitted``, ``not_fitted`` or ``unusable``."""
        status_df = self._winners.selectExpr(
            "series_id", "IF(aic IS NULL, 'not_fitted', 'fitted') AS status"
        )
        return (
            self.reports.select("series_id")
            .distinct()
            .join(status_df, "series_id", "left")
            .fillna("unusable")
        )

    @output
    def rejected(self) -> DataFrame:
        """Report rows that failed validation, with the rejection reason."""
        return find_invalid_reports(self.reports)

    @output
    def seasons(self) -> DataFrame:
        """Decomposition of each series into trend, annual seasonality and residual."""
        return seasonal_decompose(self._usable, SALARIES, "salary")

    @output
    def differences(self) -> DataFrame:
        """Box-Cox transformed values with their first, seasonal and combined differences."""
        lags = {"first_diff": 1, "seasonal_diff": MONTHS_PER_YEAR}
        diff_cols = {
            name: SALARIES.difference("transformed", lag) for name, lag in lags.items()
        }
        return self._transformed.withColumns(diff_cols).withColumn(
            "both_diff", SALARIES.difference("seasonal_diff")
        )

    @output
    def stationarity(self) -> DataFrame:
        """Unit-root test results for the raw series and after each transformation."""
        return stationarity_tests(
            self.differences,
            SALARIES,
            ["salary", "transformed", "seasonal_diff", "both_diff"],
        )

    @output
    def autocorrelation(self) -> DataFrame:
        """ACF and PACF of the fully differenced series."""
        return autocorrelations(self.differences, SALARIES, "both_diff")

    @output
    def order_search(self) -> DataFrame:
        """Log-likelihood and AIC per candidate (null if the fit failed), with each series' best model flagged."""
        is_best = (
            F.row_number().over(SALARIES.whole.orderBy(*aic_sort_order())) == 1
        ) & F.col("aic").isNotNull()
        return self._arima.fit(self._transformed).select(
            "series_id",
            *Order._fields,
            "log_likelihood",
            "noise_variance",
            "aic",
            is_best.alias("is_best"),
        )

    @output
    def residuals(self) -> DataFrame:
        """The best model's one-step-ahead predictions and residuals, with residual bias and stationarity tests."""
        predictions_df = self._arima.one_step(
            with_residual_tests(self._winners, "residuals"), keep=["salary"]
        )
        fitted_salary = inverse_boxcox(F.col("fitted"), F.col("boxcox_lambda")).alias(
            "fitted_salary"
        )
        test_cols = ("t_statistic", "t_p_value", "adf_p_value")
        return predictions_df.select(
            "series_id", "month_start", "salary", fitted_salary, "residual", *test_cols
        )

    @output
    def residual_autocorrelation(self) -> DataFrame:
        """ACF and PACF of the residuals, which should resemble white noise."""
        return autocorrelations(
            self._arima.one_step(self._winners), SALARIES, "residual"
        )

    @cached_property
    def _usable(self) -> DataFrame:
        return (
            monthly_salaries(self.reports)
            .filter("usable")
            .select("series_id", "month_start", "salary")
        )

    @cached_property
    def _transformed(self) -> DataFrame:
        return _stabilize_variance(self._usable)

    @property
    def _arima(self) -> Arima:
        return Arima(
            SALARIES, "transformed", self.candidates, differences=(MONTHS_PER_YEAR, 1)
        )

    @cached_property
    def _winners(self) -> DataFrame:
        return self._choose(self._transformed)

    def _choose(self, transformed_df: DataFrame) -> DataFrame:
        best_models_df = self._arima.best(
            self._arima.fit(transformed_df, keep=["salary", "boxcox_lambda"])
        )
        order_cols = {
            name: F.when(F.col("aic").isNotNull(), F.col(name))
            for name in Order._fields
        }
        return materialize(
            best_models_df.withColumns(
                {"boxcox_lambda": F.col("boxcox_lambda")[0], **order_cols}
            )
        )

    def _ahead(self, best_models_df: DataFrame, horizon: int) -> DataFrame:
        return self._arima.forecast(best_models_df, horizon).select(
            "series_id",
            "step",
            F.add_months("last_time", "step").alias("month_start"),
            "boxcox_lambda",
            *Order._fields,
            F.rint(inverse_boxcox(F.col("forecast"), F.col("boxcox_lambda"))).alias(
                "forecast"
            ),
        )


def salary_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast every usable salary series three years ahead."""
    return SalaryForecast.load(spark, data_dir).forecast


def salary_forecast_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the salary forecast on each series' last year, which is held out from every fitting step."""
    return SalaryForecast.load(spark, data_dir).backtest


def salary_seasonal_decomposition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decompose each salary series into trend, annual seasonality and residual."""
    return SalaryForecast.load(spark, data_dir).seasons


def salary_boxcox_differences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stabilize each series' variance with its best Box-Cox lambda, then difference to remove trend and seasonality."""
    return SalaryForecast.load(spark, data_dir).differences


def salary_stationarity_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test each series for a unit root, on the raw values and after each transformation."""
    return SalaryForecast.load(spark, data_dir).stationarity


def salary_autocorrelation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the autocorrelations and partial autocorrelations used to identify model orders."""
    return SalaryForecast.load(spark, data_dir).autocorrelation


def salary_order_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit 48 seasonal ARIMA candidates to each series and flag the one with the lowest AIC."""
    return SalaryForecast.load(spark, data_dir).order_search


def salary_residual_diagnostics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute fitted values and residual diagnostics for each series' best model."""
    return SalaryForecast.load(spark, data_dir).residuals


def salary_residual_autocorrelation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute residual autocorrelations by lag for each series' best model."""
    return SalaryForecast.load(spark, data_dir).residual_autocorrelation
