"""Null counts, duplicate counts and value distributions for the raw tables."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from foresift.operators.distributions import QUARTILES
from foresift.operators.profiling import split_columns_by_type, describe, profile
from foresift.operators.reshape import union_tagged
from foresift.plans.job import Job, output
from foresift.runtime import run_concurrently
from foresift.sources import tables

# An HLL sketch with 2**14 registers estimates distinct counts with a standard error below 1%.
_SKETCH_BITS = 14
# The rank error of an approximate quantile is at most the group size divided by this value.
_QUANTILE_ACCURACY = 1_000


@dataclass
class InputProfile(Job):
    """Profile the price lists, project budgets and event log, excluding ``row_id``."""

    inputs = (
        tables.PHARMACY_OFFERS,
        tables.STORE_PRICE_SHEETS,
        tables.PROJECT_BUDGETS,
        tables.LEAD_EVENTS,
    )
    offers: DataFrame
    sheets: DataFrame
    budgets: DataFrame
    events: DataFrame

    @output
    def columns(self) -> DataFrame:
        """Type, null count and distinct count per column, with each table's row and duplicate counts."""
        table_dfs = zip(
            self.inputs, (self.offers, self.sheets, self.budgets, self.events)
        )
        return union_tagged(
            {table.name: profile(df.drop("row_id")) for table, df in table_dfs},
            "table_name",
        )


def table_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact row, duplicate, null and distinct counts for the raw tables."""
    return InputProfile.load(spark, data_dir).columns.drop("column_type")


def numeric_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the numeric columns of the budget, proposal and maturity tables, with exact quartiles."""

    def summarize(table: tables.Table) -> tuple[str, DataFrame]:
        df = table.load(spark, data_dir)
        return table.name, describe(
            df, split_columns_by_type(df, exclude={"company_id", "proposal_id"})[0]
        )

    numeric_tables = (
        tables.PROJECT_BUDGETS,
        tables.PORTFOLIO_PROPOSALS,
        tables.MATURITY_SURVEY,
    )
    return union_tagged(
        dict(run_concurrently(spark, summarize, numeric_tables)), "table_name"
    )


def lead_event_profile_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the event log by day and event type in one pass, shuffling only fixed-size sketches."""
    # Hash the ID first because the HLL sketch ignores empty strings.
    lead_hash = F.when(F.col("lead_id").isNotNull(), F.xxhash64("lead_id"))
    grouped = tables.LEAD_EVENTS.load(spark, data_dir).groupBy(
        F.to_date("event_ts").alias("event_day"), "event_type"
    )
    stats_df = grouped.agg(
        F.count("*").alias("event_count"),
        F.hll_sketch_estimate(F.hll_sketch_agg(lead_hash, _SKETCH_BITS)).alias(
            "distinct_leads"
        ),
        F.percentile_approx(
            "item_price_log", list(QUARTILES.values()), _QUANTILE_ACCURACY
        ).alias("prices"),
    )
    quartile_cols = {
        f"price_{name}": F.col("prices")[index] for index, name in enumerate(QUARTILES)
    }
    return stats_df.withColumns(quartile_cols).drop("prices")
