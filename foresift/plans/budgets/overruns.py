"""Planned versus actual cost per project. Input rows are not deduplicated."""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from foresift.functions.numeric import rounded_mean
from foresift.functions.scores import budget_variance
from foresift.ml.regression import (
    ElasticNetPenalty,
    PolynomialModels,
    regression_metrics,
)
from foresift.operators.ordering import top_k
from foresift.plans.job import Job, output
from foresift.runtime import small_table
from foresift.sources.tables import PROJECT_BUDGETS

PENALTIES = {
    "linear": ElasticNetPenalty(),
    "ridge": ElasticNetPenalty(squared=0.005),
    "lasso": ElasticNetPenalty(absolute=0.01),
}

_COST_FEATURES = ("log_planned", "days", "success_rate")
_TOP_OVERRUNS = 10


@dataclass
class CostRegression(Job):
    """Predict log project cost from planned budget, duration and success rate, testing on the latest start year."""

    inputs = (PROJECT_BUDGETS,)
    projects: DataFrame
    degree: int = 2

    @cached_property
    def _examples(self) -> DataFrame:
        complete_projects = self.projects.dropna(
            subset=["start_date", "end_date", "success_rate"]
        )
        valid_projects = complete_projects.filter(
            "budget_planned > 0 AND budget_actual > 0"
        )
        latest_year = valid_projects.agg(F.year(F.max("start_date"))).first()[0]
        return valid_projects.select(
            "project_id",
            (F.year("start_date") == F.lit(latest_year)).alias("is_test"),
            F.log("budget_planned").alias("log_planned"),
            F.datediff("end_date", "start_date").alias("days"),
            "success_rate",
            F.log("budget_actual").alias("log_actual"),
        )

    @cached_property
    def _models(self) -> PolynomialModels:
        train = self._examples.filter("NOT is_test")
        return PolynomialModels.fit(
            train, _COST_FEATURES, "log_actual", self.degree, PENALTIES
        )

    @output
    def quality(self) -> DataFrame:
        """Return each model's error metrics on the training and test sets."""
        residual = F.col("residual")
        is_test = F.col("is_test")
        train_metrics, test_metrics = (
            regression_metrics(
                F.when(mask, residual), F.when(mask, F.col("log_actual"))
            )
            for mask in (~is_test, is_test)
        )
        metrics = (
            self._models.residuals(self._examples)
            .groupBy("model")
            .agg(
                F.count_if(~is_test).alias("train_rows"),
                F.count_if(is_test).alias("test_rows"),
                train_metrics["rmse"].alias("train_rmse"),
                *(
                    metric.alias(f"test_{name}")
                    for name, metric in test_metrics.items()
                ),
            )
        )
        models = small_table(self.spark, ([name] for name in PENALTIES), "model string")
        return models.join(metrics, "model", "left").fillna(
            0, ["train_rows", "test_rows"]
        )

    @output
    def coefficients(self) -> DataFrame:
        """Return each model's coefficient for each polynomial term."""
        return self._models.coefficients(self.spark)

    @output
    def test_residuals(self) -> DataFrame:
        """Return each model's residual for each project in the test set."""
        residuals = self._models.residuals(self._examples.filter("is_test"))
        return residuals.select(
            "model", "project_id", "log_actual", "prediction", "residual"
        )


def budget_category_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the mean planned budget, actual cost and success rate per project category, to two decimals."""
    means = {
        "mean_planned": "budget_planned",
        "mean_actual": "budget_actual",
        "mean_success": "success_rate",
    }
    return (
        PROJECT_BUDGETS.load(spark, folder)
        .filter("category IS NOT NULL")
        .groupBy("category")
        .agg(
            F.count("*").alias("project_count"),
            *(rounded_mean(column).alias(name) for name, column in means.items()),
        )
    )


def top_budget_overruns(spark: SparkSession, folder: str) -> DataFrame:
    """List each company's ten finished projects with the highest ratio of actual to planned cost."""
    variance = budget_variance(F.col("budget_actual"), F.col("budget_planned"))
    finished = PROJECT_BUDGETS.load(spark, folder).filter(
        "budget_actual IS NOT NULL AND budget_planned != 0"
    )
    sort_order = [F.desc("overrun_ratio"), "project_id"]
    return top_k(
        finished.withColumns(variance), sort_order, _TOP_OVERRUNS, ["company_id"]
    ).select(
        "company_id",
        "place",
        "project_id",
        "category",
        "department",
        "budget_planned",
        "budget_actual",
        *variance,
    )


def budget_regularized_regression(spark: SparkSession, folder: str) -> DataFrame:
    """Compare linear, ridge and lasso regression of project cost on quadratic features."""
    return CostRegression.load(spark, folder).quality
