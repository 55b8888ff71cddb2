"""Point-in-time features computed from the events before each entity's cutoff.

All aggregates use partial (map-side) aggregation before the shuffle, so a skewed entity, even one with a third
of all events, does not cause a straggler task.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from foresift.functions.dates import DAY, HOUR, interval_to_units, interval_sql
from foresift.functions.numeric import sample_std
from foresift.operators.joins import join_many_to_one
from foresift.operators.ordering import top_k, with_lag
from foresift.runtime import materialize


def with_age(events: DataFrame, time_col: str, cutoff_col: str) -> DataFrame:
    """Keep rows strictly before their cutoff and add ``age`` (an exact interval) and ``age_days``."""
    history = events.filter(F.col(time_col) < F.col(cutoff_col)).withColumn(
        "age", F.col(cutoff_col) - F.col(time_col)
    )
    return history.withColumn("age_days", interval_to_units(F.col("age"), DAY))


def point_in_time_join(
    events: DataFrame, anchors: DataFrame, key: str, time_col: str, cutoff_col: str
) -> DataFrame:
    """Join each anchor to the events strictly before its cutoff and add their age. Anchor keys must be unique."""
    return with_age(join_many_to_one(events, anchors, [key]), time_col, cutoff_col)


def audit_leakage(
    events: DataFrame, anchors: DataFrame, key: str, time_col: str, cutoff_col: str
) -> DataFrame:
    """Return a single row with the counts of total, used, future, undated and unmatched events."""
    cutoffs = anchors.select(key, F.col(cutoff_col).alias("cutoff"))
    joined = join_many_to_one(
        events.select(key, F.col(time_col).alias("time")), cutoffs, [key], "left"
    )
    return joined.selectExpr(
        "count(*) AS total_events",
        "count_if(time < cutoff) AS used_events",
        "count_if(time >= cutoff) AS future_events",
        "count_if(time IS NULL AND cutoff IS NOT NULL) AS undated_events",
        "count_if(cutoff IS NULL) AS unmatched_events",
    )


def window_counts(windows: Mapping[str, timedelta]) -> list[Column]:
    """Return a ``count_<name>`` aggregate per lookback window, counting events whose ``age`` is at most its length."""
    return [
        F.expr(f"count_if(age <= {interval_sql(span)}) AS count_{name}")
        for name, span in windows.items()
    ]


def history_stats(
    history: DataFrame, key: str, measures: Mapping[str, str], *extra_counts: Column
) -> DataFrame:
    """Return each entity's event count, ``extra_counts``, age statistics, and mean, std, min and max per measure."""
    agg_funcs = {"mean": F.avg, "std": sample_std, "min": F.min, "max": F.max}
    return history.groupBy(key).agg(
        F.count("*").alias("event_count"),
        *extra_counts,
        F.min("age_days").alias("age_min"),
        F.avg("age_days").alias("age_mean"),
        F.max("age_days").alias("age_max"),
        interval_to_units(F.max("age") - F.min("age"), DAY).alias("span_days"),
        *(
            agg_func(column).alias(f"{name}_{suffix}")
            for name, column in measures.items()
            for suffix, agg_func in agg_funcs.items()
        ),
    )


def unpivot_categories(
    events: DataFrame, id_cols: Sequence[str], dimensions: Mapping[str, Column]
) -> DataFrame:
    """Unpivot ``dimensions`` into rows of ``id_cols``, ``dimension`` and ``category``, dropping null categories."""
    categorized = events.select(
        *id_cols, *(category.alias(name) for name, category in dimensions.items())
    )
    return categorized.unpivot(
        list(id_cols), list(dimensions), "dimension", "category"
    ).filter("category IS NOT NULL")


def category_activity(
    history: DataFrame,
    key: str,
    dimensions: Mapping[str, Column],
    windows: Mapping[str, timedelta] | None = None,
) -> DataFrame:
    """Return event count, min and mean age, and window counts per entity, ``dimension`` and non-null ``category``."""
    return (
        unpivot_categories(history, [key, "age", "age_days"], dimensions)
        .groupBy(key, "dimension", "category")
        .agg(
            F.count("*").alias("event_count"),
            F.min("age_days").alias("min_age_days"),
            F.avg("age_days").alias("mean_age_days"),
            *window_counts(windows or {}),
        )
    )


def category_count(dimension: str) -> Column:
    """Aggregate :func:`category_activity` rows into the number of distinct categories in a dimension."""
    return F.expr(f"count_if(dimension = '{dimension}')")


def category_entropy(dimension: str) -> Column:
    """Aggregate :func:`category_activity` rows into a dimension's entropy (exactly 0 for fewer than two categories)."""
    count = f"IF(dimension = '{dimension}', event_count, NULL)"
    return F.expr(
        f"IF(count({count}) > 1, ln(sum({count})) - sum({count} * ln({count})) / sum({count}), 0D)"
    )


def max_events_per_category(dimension: str) -> Column:
    """Aggregate :func:`category_activity` rows into the event count of a dimension's most frequent category."""
    return F.expr(f"max(IF(dimension = '{dimension}', event_count, NULL))")


def gap_stats(history: DataFrame, key: str, time_col: str) -> DataFrame:
    """Return the mean, sample standard deviation, min and max of the hours between each entity's consecutive events.

    Only distinct timestamps are sorted. Zero-length gaps from duplicate timestamps are accounted for afterwards.
    """
    timestamp_counts = materialize(
        history.groupBy(key, time_col).agg(F.count("*").alias("events"))
    )
    gap_hours = interval_to_units(F.col(time_col) - F.col("previous"), HOUR).alias(
        "hours"
    )
    gaps = with_lag(timestamp_counts, [key], time_col, "previous").select(
        key, "events", gap_hours
    )
    partial_stats = gaps.groupBy(key).agg(
        F.expr("nullif(sum(events) - 1, 0) AS gaps"),
        F.expr("count(hours) AS pauses"),
        F.expr("coalesce(avg(hours), 0) AS pause_mean"),
        F.expr("IF(min(hours) < max(hours), var_pop(hours), 0) AS pause_variance"),
        F.expr("min(hours) AS shortest"),
        F.expr("max(hours) AS longest"),
    )
    squared_deviations = (
        "pauses * (pause_variance + pause_mean * pause_mean * (gaps - pauses) / gaps)"
    )
    return partial_stats.selectExpr(
        f"`{key}`",
        "pause_mean * pauses / gaps AS gap_mean_hours",
        f"sqrt(try_divide({squared_deviations}, gaps - 1)) AS gap_std_hours",
        "IF(gaps > pauses, 0, shortest) AS gap_min_hours",
        "IF(gaps > 0, coalesce(longest, 0), NULL) AS gap_max_hours",
    )


def first_and_last_events(
    history: DataFrame, key: str, order: Sequence[str], columns: Sequence[str], n: int
) -> DataFrame:
    """Return each entity's ``earliest`` and ``latest_1`` to ``latest_<n>`` events as structs of ``columns``.

    A struct is null if the entity has too few events. Events are ranked in both directions in a single pass.
    """
    exploded = history.select(
        key, *order, *columns, F.explode(F.lit([True, False])).alias("from_last")
    )
    descending_order = [
        F.when(F.col("from_last"), F.col(name)).desc() for name in order
    ]
    ranked = top_k(exploded, [*descending_order, *order], n, [key, "from_last"])
    conditions = {"earliest": "NOT from_last AND place = 1"}
    conditions |= {
        f"latest_{rank}": f"from_last AND place = {rank}" for rank in range(1, n + 1)
    }
    event = F.struct(*columns)
    return ranked.groupBy(key).agg(
        *(
            F.max(F.when(F.expr(sql), event)).alias(name)
            for name, sql in conditions.items()
        )
    )
