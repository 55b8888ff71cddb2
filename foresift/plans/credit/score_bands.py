"""Rule-based baseline that assigns approval classes from fixed credit score bands."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from foresift.operators.metrics import (
    classification_report,
    confusion_matrix,
    find_misclassified,
)
from foresift.plans.credit.applicants import KEY, LABEL
from foresift.plans.job import Job, output
from foresift.sources.tables import CREDIT_PROFILES

# The minimum credit score for each class, and the fallback class for lower scores.
SCORE_FLOORS = {"P1": 720, "P2": 660, "P3": 600}
LOWEST_CLASS = "P4"


@dataclass
class ScoreBands(Job):
    """Evaluate the score-band rule on applicants that have both a credit score and a label."""

    inputs = (CREDIT_PROFILES,)
    profiles: DataFrame

    @property
    def _outcomes(self) -> DataFrame:
        bands = (
            F.when(F.col("credit_score") >= min_score, label)
            for label, min_score in SCORE_FLOORS.items()
        )
        labeled = self.profiles.select(
            KEY, "credit_score", F.col(LABEL).alias("actual")
        ).dropna()
        return labeled.withColumn("predicted", F.coalesce(*bands, F.lit(LOWEST_CLASS)))

    @output
    def confusion(self) -> DataFrame:
        """Count applicants by actual and predicted class."""
        return confusion_matrix(
            self._outcomes, "actual", "predicted"
        ).withColumnRenamed("row_count", "applicant_count")

    @output
    def report(self) -> DataFrame:
        """Return per-class and average precision, recall and F1."""
        return classification_report(self._outcomes, "actual", "predicted")

    @output
    def first_errors(self) -> DataFrame:
        """Return the first twelve misclassified applicants."""
        return find_misclassified(self._outcomes, "actual", "predicted", KEY).filter(
            "place <= 12"
        )


def credit_confusion_matrix(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the confusion matrix for the score-band rule."""
    return ScoreBands.load(spark, folder).confusion


def credit_classification_report(spark: SparkSession, folder: str) -> DataFrame:
    """Compute precision, recall and F1 for the score-band rule."""
    return ScoreBands.load(spark, folder).report
