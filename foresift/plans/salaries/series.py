"""Parse salary reports with day-first dates and deduplicate revisions to one value per series and month."""

from __future__ import annotations

import hashlib
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from foresift.functions.dates import parse_day_first
from foresift.runtime import new_scratch_path
from foresift.sources.keyed_table import KeyedTable
from foresift.sources.tables import SALARY_REPORTS
from foresift.timeseries.frames import Series

SALARIES = Series(("series_id",), "month_start")

# Five years leave enough observations to fit a seasonal model after differencing.
_MIN_MONTHS = 60
_MONTH_KEYS = [*SALARIES.keys, SALARIES.time]


def _validate_reports(reports_df: DataFrame) -> DataFrame:
    """Add ``month_start`` and a rejection ``reason``, which is null for valid rows."""
    parsed_df = reports_df.withColumn(
        "month_start", F.trunc(parse_day_first(F.col("month_text")), "month")
    )
    reason_expr = "CASE WHEN month_start IS NULL THEN 'unreadable_date' WHEN salary IS NULL THEN 'missing_salary' END"
    return parsed_df.withColumn("reason", F.expr(reason_expr))


def find_invalid_reports(reports_df: DataFrame) -> DataFrame:
    """Return the rows that fail validation, each with its rejection ``reason``."""
    return (
        _validate_reports(reports_df).filter("reason IS NOT NULL").drop("month_start")
    )


def _get_latest_reports(reports_df: DataFrame) -> DataFrame:
    latest_report = F.struct(
        F.max("line_id").alias("line_id"), F.max_by("salary", "line_id").alias("salary")
    )
    grouped = _validate_reports(reports_df.dropna(subset=["salary"])).groupBy(
        _MONTH_KEYS
    )
    return grouped.agg(
        latest_report.alias("latest"), F.count("month_start").alias("reports")
    ).filter("reports > 0")


def _flag_usable_series(latest_df: DataFrame) -> DataFrame:
    """Flag a series as ``usable`` for modelling if it is long enough, gap-free, positive and non-constant."""
    monthly_df = latest_df.select(*_MONTH_KEYS, "latest.salary", "reports")
    month_count, first_month, last_month, min_salary, max_salary = (
        agg_expr.over(SALARIES.whole)
        for agg_expr in (
            F.count("*"),
            F.min("month_start"),
            F.max("month_start"),
            F.min("salary"),
            F.max("salary"),
        )
    )
    is_complete = F.months_between(last_month, first_month) + 1 == month_count
    return monthly_df.withColumn(
        "usable",
        (month_count >= _MIN_MONTHS)
        & is_complete
        & (min_salary > 0)
        & (min_salary < max_salary),
    )


def monthly_salaries(reports_df: DataFrame) -> DataFrame:
    """Return the latest valid ``salary``, the count of valid ``reports`` and ``usable`` per series and month."""
    return _flag_usable_series(_get_latest_reports(reports_df))


@dataclass(frozen=True)
class SalaryStore:
    """Persistent store for :func:`monthly_salaries` that ingests report batches in any order.

    Batches may overlap, as cumulative exports do; rows are deduplicated by ``line_id``.
    """

    spark: SparkSession
    path: str

    def load(self, reports_df: DataFrame) -> bool:
        """Upsert a batch of reports. Return False without writing if an identical batch was already loaded."""
        fingerprint = reports_df.selectExpr(
            "count(*)", "bit_xor(xxhash64(line_id, series_id, month_text, salary))"
        ).first()
        batch_id = hashlib.sha256(repr(tuple(fingerprint)).encode()).hexdigest()[:32]
        return self._table.upsert(reports_df, batch_id)

    def series(self) -> DataFrame:
        """Return the current monthly salaries across all loaded batches."""
        return monthly_salaries(self._table.read())

    def rejected(self) -> DataFrame:
        """Return all stored rows that fail validation, with the rejection reason."""
        return find_invalid_reports(self._table.read())

    @property
    def _table(self) -> KeyedTable:
        aggregations = dict.fromkeys(["series_id", "month_text", "salary"], "max")
        return KeyedTable(self.spark, f"{self.path}/lines", ["line_id"], aggregations)


def salary_series_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the reports into a new salary store and return the resulting series."""
    store = SalaryStore(spark, new_scratch_path(spark, "salary-store"))
    store.load(SALARY_REPORTS.load(spark, data_dir))
    return store.series()
