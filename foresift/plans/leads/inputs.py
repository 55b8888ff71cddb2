"""Load leads from a single table, or from separate ``train`` and ``test`` files alongside an ``events`` file."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from foresift.operators.joins import require_unique
from foresift.operators.reshape import union_all, union_tagged
from foresift.plans.job import Job, output
from foresift.sources.tables import LEAD_EVENTS, LEADS, Table

KEY = "lead_id"
DAY = "assignment_date"
TARGET = "target"

TRAIN = Table("train", LEADS.columns)
TEST = Table(
    "test", {name: dtype for name, dtype in LEADS.columns.items() if name != TARGET}
)
EVENTS = Table("events", LEAD_EVENTS.columns)


@dataclass
class LeadFiles(Job):
    """Validate the training, scoring and event files, and report their coverage."""

    inputs = (TRAIN, TEST, EVENTS)
    train: DataFrame
    test: DataFrame
    events: DataFrame

    def __post_init__(self) -> None:
        require_unique(self.leads.select(KEY), [KEY])

    @output
    def leads(self) -> DataFrame:
        """Union of the training and scoring leads. Lead IDs are unique."""
        return union_all([self.train, self.test])

    @output
    def coverage(self) -> DataFrame:
        """Per-file row, column, distinct lead and null counts, with the timestamp range and positive rate."""
        datasets = {"train": self.train, "test": self.test, "events": self.events}
        return union_tagged(
            {name: _summarize_coverage(df) for name, df in datasets.items()},
            "file_name",
        )


def _summarize_coverage(df: DataFrame) -> DataFrame:
    timestamp_col = "event_ts" if "event_ts" in df.columns else "assignment_ts"
    positive_rate_expr = f"avg({TARGET})" if TARGET in df.columns else "double(NULL)"
    null_count_expr = " + ".join(f"int(`{name}` IS NULL)" for name in df.columns)
    return df.selectExpr(
        "count(*) AS row_count",
        f"{len(df.columns)} AS column_count",
        f"count(DISTINCT {KEY}) AS distinct_leads",
        f"coalesce(sum({null_count_expr}), 0) AS null_cells",
        f"min({timestamp_col}) AS first_ts",
        f"max({timestamp_col}) AS last_ts",
        f"{positive_rate_expr} AS positive_rate",
    )


def load_leads_and_events(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    """Load the leads and the event log from either input layout. Unlabelled leads have a null target."""
    if LEADS.find(spark, data_dir) or not TRAIN.find(spark, data_dir):
        return LEADS.load(spark, data_dir), LEAD_EVENTS.load(spark, data_dir)
    files = LeadFiles.load(spark, data_dir)
    return files.leads, files.events
