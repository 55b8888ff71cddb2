"""Compute each department's maturity score, band and investment priority from employee survey ratings.

Responses are anonymous, so identical rows are separate responses and are not deduplicated. Out-of-range
ratings are reported but not removed.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from foresift.functions.arrays import constant
from foresift.functions.scores import band, composite_score, gap_priority
from foresift.operators.profiling import correlations, value_ranges
from foresift.plans.job import Job, output
from foresift.runtime import small_table
from foresift.sources.tables import MATURITY_SURVEY, RATINGS

RATING_SCALE = (1, 5)

# Inclusive upper bounds of the first two bands, and the labels of all three.
BAND_EDGES = (2.5, 3.8)
BANDS = ("low", "medium", "high")

# Priority weights based on department size. Unlisted departments default to 1.
SIZE_WEIGHTS = {
    "operations": 1.5,
    "support": 1.3,
    "sales": 1.2,
    "marketing": 0.9,
    "research": 0.9,
    "hr": 0.8,
}

# Standard initiatives: (applicable band, name, min cost, max cost, min maturity gain, max maturity gain).
INITIATIVES = (
    ("low", "data_quality_monitoring", 800_000, 1_500_000, 0.8, 1.2),
    ("low", "basic_automation", 1_200_000, 2_500_000, 1.0, 1.5),
    ("medium", "dashboards", 600_000, 1_200_000, 0.5, 0.9),
    ("medium", "infrastructure_upgrade", 1_000_000, 2_000_000, 0.6, 1.1),
)


@dataclass
class Maturity(Job):
    """Assess every company's departments against the maturity ``target``."""

    inputs = (MATURITY_SURVEY,)
    answers: DataFrame
    target: float = 4.0

    @output
    def assessment(self) -> DataFrame:
        """Mean score, band and priority per department, based on complete responses; null if there are none."""
        score = composite_score(RATINGS)
        maturity = F.col("maturity")
        departments = (
            self.answers.filter("department IS NOT NULL")
            .groupBy("company_id", "department")
            .agg(
                F.count("*").alias("answers"),
                F.count(score).alias("scored_answers"),
                F.avg(score).alias("maturity"),
            )
        )
        weight = F.coalesce(
            F.try_element_at(
                constant(SIZE_WEIGHTS, "map<string, double>"), "department"
            ),
            F.lit(1.0),
        )
        return departments.withColumns(
            {
                "band": band(maturity, BAND_EDGES, BANDS),
                "size_weight": weight,
                "priority": gap_priority(maturity, weight, self.target),
            }
        )

    @output
    def recommendations(self) -> DataFrame:
        """Standard initiatives for each department with low or medium maturity."""
        range_fields = (
            "cost_min bigint, cost_max bigint, gain_min double, gain_max double"
        )
        initiatives = small_table(
            self.spark, INITIATIVES, f"band string, initiative string, {range_fields}"
        )
        return self.assessment.join(F.broadcast(initiatives), "band").select(
            "company_id",
            "department",
            "initiative",
            "maturity",
            "band",
            *initiatives.columns[2:],
        )

    @output
    def rating_check(self) -> DataFrame:
        """Null count, value range and out-of-range count per rating column."""
        return value_ranges(self.answers, RATINGS, *RATING_SCALE)

    @output
    def rating_correlations(self) -> DataFrame:
        """Pairwise Pearson correlations between the rating columns."""
        return correlations(self.answers, RATINGS)


def maturity_assessment(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the maturity score, band and investment priority of each department."""
    return Maturity.load(spark, folder).assessment


def maturity_recommendations(spark: SparkSession, folder: str) -> DataFrame:
    """Recommend initiatives, with cost and expected gain, for departments with low or medium maturity."""
    return Maturity.load(spark, folder).recommendations


def maturity_rating_check(spark: SparkSession, folder: str) -> DataFrame:
    """Check each rating column for nulls and values outside the range 1 to 5."""
    return Maturity.load(spark, folder).rating_check


def maturity_rating_correlations(spark: SparkSession, folder: str) -> DataFrame:
    """Compute pairwise correlations between the four ratings to assess redundancy."""
    return Maturity.load(spark, folder).rating_correlations
