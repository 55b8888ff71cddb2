"""Point-in-time event history for each lead, as of its assignment to an agent.

A lead's history contains only events strictly before ``assignment_ts``. Later events would leak the target, so
no feature may depend on them. Events are not deduplicated, and strings are compared without normalization.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from foresift.functions.text import cross_category
from foresift.operators import events as point_in_time
from foresift.operators.joins import join_features
from foresift.plans.leads.inputs import KEY, load_leads_and_events
from foresift.runtime import materialize_columns

LOOKBACK_WINDOWS = {
    **{f"{hours}h": timedelta(hours=hours) for hours in (6, 12)},
    **{
        f"{days}d": timedelta(days=days)
        for days in (1, 2, 3, 5, 7, 10, 14, 21, 30, 60, 90)
    },
}
RECENT_EVENTS = 3

# Map each distinct-count and entropy output column to the dimension it is computed over.
DISTINCT_COUNTS = {
    "type_count": "type",
    "active_days": "day",
    "source_count": "source",
    "context_count": "context",
}
ENTROPIES = {
    "type_entropy": "type",
    "context_entropy": "context",
    "source_entropy": "source",
}

# For leads with no history, these columns default to 0 and all other statistics are null.
HISTORY_COUNTS = ["event_count", *DISTINCT_COUNTS]

_TIME_ORDER = ("event_ts", "event_id")


def _dimension_columns(names: Sequence[str]) -> dict[str, Column]:
    """Return each named dimension's category expression. A null category excludes the event from that dimension."""
    expressions = {
        "all": F.lit("all"),
        "type": F.col("event_type"),
        "context": F.col("ctx_seq"),
        "source": F.expr("string(bigint(src_slot))"),
        "context_type": cross_category(F.col("ctx_seq"), F.col("event_type")),
        "day": F.expr("string(unix_date(date(event_ts)))"),
    }
    return {name: expressions[name] for name in names}


@dataclass(frozen=True)
class LeadHistory:
    """The ``leads`` and their pre-assignment ``events``, with ``age``, ``event_price`` and ``assignment_price``."""

    leads: DataFrame
    events: DataFrame

    @classmethod
    def of(cls, leads: DataFrame, event_log: DataFrame) -> LeadHistory:
        """Build the history from events before each lead's assignment. Fails on duplicate lead IDs."""
        cutoffs = leads.selectExpr(
            KEY, "assignment_ts", "item_price_log AS assignment_price"
        )
        event_log = event_log.withColumnRenamed("item_price_log", "event_price")
        return cls(
            leads,
            point_in_time.point_in_time_join(
                event_log, cutoffs, KEY, "event_ts", "assignment_ts"
            ),
        )

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> LeadHistory:
        return cls.of(*load_leads_and_events(spark, folder))

    def materialized(self) -> LeadHistory:
        """Return a copy with the join materialized, so multiple aggregations can reuse it."""
        return LeadHistory(self.leads, materialize_columns(self.events, "lead-history"))

    def volume(self, *counts: Column) -> DataFrame:
        """Compute the event count, extra ``counts``, and age, price and source statistics per lead with history."""
        return point_in_time.history_stats(
            self.events, KEY, {"price": "event_price", "source": "src_slot"}, *counts
        )

    def gaps(self) -> DataFrame:
        """Compute inter-event gap statistics, in hours, per lead with history."""
        return point_in_time.gap_stats(self.events, KEY, "event_ts")

    def stats(self) -> DataFrame:
        """Return :meth:`volume` plus distinct counts of types, days, sources and contexts for every lead."""
        categories = _dimension_columns(list(DISTINCT_COUNTS.values()))
        counts = (
            F.count_distinct(categories[dimension]).alias(name)
            for name, dimension in DISTINCT_COUNTS.items()
        )
        return self._for_every_lead(self.volume(*counts)).fillna(0, HISTORY_COUNTS)

    def categories(self, dimensions: Sequence[str]) -> DataFrame:
        """Return the distinct (``dimension``, ``category``) pairs across all lead histories."""
        combinations = (
            self.events.withColumns(_dimension_columns(dimensions))
            .select(*dimensions)
            .distinct()
        )
        return point_in_time.unpivot_categories(
            combinations, [], {name: F.col(name) for name in dimensions}
        ).distinct()

    def activity(
        self, dimensions: Sequence[str], windows: Mapping[str, timedelta] | None = None
    ) -> DataFrame:
        """Aggregate event counts, ages and counts within ``windows`` by lead, dimension and observed category."""
        return point_in_time.category_activity(
            self.events, KEY, _dimension_columns(dimensions), windows
        )

    def lookback_counts(self) -> DataFrame:
        """Count events in each lookback window by type and by context, with a total row for every lead."""
        count_cols = [f"count_{name}" for name in LOOKBACK_WINDOWS]
        # Add a null-age placeholder event per lead. It matches no window, but gives leads with no history zero counts.
        padded = self.events.unionByName(
            self.leads.select(KEY), allowMissingColumns=True
        )
        activity = LeadHistory(self.leads, padded).activity(
            ["all", "type", "context"], LOOKBACK_WINDOWS
        )
        return activity.select(KEY, "dimension", "category", *count_cols)

    def pattern(self) -> DataFrame:
        """Compute inter-event gaps, peak daily event count and category entropies for every lead."""
        return self._for_every_lead(self.gaps(), self._variety().drop(*DISTINCT_COUNTS))

    def ends(self) -> DataFrame:
        """Return the first and last events as ``earliest`` and ``latest_<n>`` structs per lead with history."""
        event_cols = [
            "event_type",
            "ctx_seq",
            "src_slot",
            "event_price",
            "assignment_price",
        ]
        return point_in_time.first_and_last_events(
            self.events, KEY, _TIME_ORDER, event_cols, RECENT_EVENTS
        )

    def last_events(self) -> DataFrame:
        """Return the most recent events, latest transition and viewed price changes for every lead."""
        numeric = last_event_numeric_features()
        categorical = last_event_categorical_features()
        boundary_events = self._for_every_lead(self.ends())
        features = boundary_events.withColumns(
            {"last_type": F.col("latest_1.event_type"), **numeric, **categorical}
        )
        return features.select(
            KEY,
            "last_type",
            "last_price",
            "last_source",
            *categorical,
            "price_change",
            "price_vs_assignment",
        )

    def _variety(self) -> DataFrame:
        return (
            self.activity(list(DISTINCT_COUNTS.values()))
            .groupBy(KEY)
            .agg(*diversity_aggregates())
        )

    def _for_every_lead(self, *feature_dfs: DataFrame) -> DataFrame:
        return join_features(self.leads.select(KEY), feature_dfs, KEY)


def diversity_aggregates() -> list[Column]:
    """Build distinct-count, peak daily count and entropy aggregates over :meth:`LeadHistory.activity`."""
    return [
        *(
            point_in_time.category_count(dimension).alias(name)
            for name, dimension in DISTINCT_COUNTS.items()
        ),
        point_in_time.max_events_per_category("day").alias("peak_day_events"),
        *(
            point_in_time.category_entropy(dimension).alias(name)
            for name, dimension in ENTROPIES.items()
        ),
    ]


def last_event_numeric_features() -> dict[str, Column]:
    """Build numeric features over :meth:`LeadHistory.ends`. Null prices are not filled from other events."""
    last_price = F.col("latest_1.event_price")
    return {
        "last_price": last_price,
        "last_source": F.col("latest_1.src_slot"),
        "price_change": last_price - F.col("earliest.event_price"),
        "price_vs_assignment": last_price - F.col("latest_1.assignment_price"),
    }


def last_event_categorical_features() -> dict[str, Column]:
    """Build categorical features over :meth:`LeadHistory.ends`. A feature is null if the lead has too few events."""

    def cross_columns(min_events: int, left: str, right: str) -> Column:
        return F.when(
            F.col(f"latest_{min_events}").isNotNull(),
            cross_category(F.col(left), F.col(right)),
        )

    positions = range(1, RECENT_EVENTS + 1)
    return {
        **{
            f"last{n}": cross_columns(
                n, f"latest_{n}.event_type", f"latest_{n}.ctx_seq"
            )
            for n in positions
        },
        "type_transition": cross_columns(
            2, "latest_2.event_type", "latest_1.event_type"
        ),
        "context_transition": cross_columns(2, "latest_2.ctx_seq", "latest_1.ctx_seq"),
    }


def leakage_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Count events eligible for features, and those excluded as future, undated or unmatched to a lead."""
    leads, event_log = load_leads_and_events(spark, folder)
    return point_in_time.audit_leakage(
        event_log, leads, KEY, "event_ts", "assignment_ts"
    )


def lead_history(spark: SparkSession, folder: str) -> DataFrame:
    """Return each lead's pre-assignment events with their age in days."""
    return LeadHistory.load(spark, folder).events.selectExpr(
        KEY,
        "event_id",
        "event_ts",
        "event_type",
        "event_price",
        "assignment_price",
        "date(event_ts) AS event_day",
        "age_days",
    )


def lead_history_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize each lead's history. Leads with no history get zero counts and null statistics."""
    return LeadHistory.load(spark, folder).stats()


def lead_lookback_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Count each lead's events in lookback windows of 6 hours to 90 days: in total, by type and by context."""
    return LeadHistory.load(spark, folder).lookback_counts()


def lead_category_recency(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each lead's event frequency and recency by type, context, source and context-type pair."""
    return LeadHistory.load(spark, folder).activity(
        ["type", "context", "source", "context_type"]
    )


def lead_activity_pattern(spark: SparkSession, folder: str) -> DataFrame:
    """Measure the burstiness and diversity of each lead's activity."""
    return LeadHistory.load(spark, folder).pattern()


def lead_last_events(spark: SparkSession, folder: str) -> DataFrame:
    """Build features from each lead's most recent events, the strongest signal of current intent."""
    return LeadHistory.load(spark, folder).last_events()
