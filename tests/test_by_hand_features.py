"""Tests for lead features, counts, top-k rankings and term matrices against hand-computed results."""

from __future__ import annotations

from datetime import date, datetime, timedelta

import pytest
from pyspark.sql import functions as F

from foresift.functions.dates import calendar_month, cyclical_hour_features
from foresift.operators.events import audit_leakage
from foresift.operators.metrics import find_misclassified
from foresift.operators.ordering import top_k
from foresift.operators.profiling import keep_top_categories, value_counts
from foresift.plans.leads.history import LeadHistory
from foresift.sources.files import to_ddl
from foresift.sources.tables import LEAD_EVENTS, RECIPES
from foresift.timeseries.frames import Series
from tests.support import collect_by_key

CUTOFF = datetime(2025, 9, 10, 12)

# Fields: lead ID, days before the cutoff, event type, price, source, context.
EVENTS = [
    ("a", 4, "search", 1.0, 3.0, "c05"),
    ("a", 1, "search", 3.0, 3.0, None),
    ("a", 1, "chat_open", None, 24.0, "c05"),
    ("a", 0, "call_click", 9.0, 9.0, "c07"),
    ("b", 0.25, None, 2.0, None, "c03"),
    ("b", None, "search", 2.0, 25.0, "c01"),
    ("c", -1, "search", 2.0, 25.0, "c03"),
    ("unknown", 1, "search", 2.0, 1.0, "c01"),
    (None, 1, "search", 2.0, 1.0, "c01"),
]


@pytest.fixture(scope="module")
def leads_and_events(table):
    assignment_days = {"a": 10, "b": 5, "c": 6, "d": 5}
    leads = [
        (lead_id, CUTOFF, date(2025, 9, day), 1.0, int(lead_id == "a"))
        for lead_id, day in assignment_days.items()
    ]
    events = (
        (
            event_id,
            lead_id,
            None if age_days is None else CUTOFF - timedelta(age_days),
            *rest,
        )
        for event_id, (lead_id, age_days, *rest) in enumerate(EVENTS)
    )
    schema = "lead_id string, assignment_ts timestamp_ntz, assignment_date date, item_price_log double, target int"
    return table(leads, schema), table(events, to_ddl(LEAD_EVENTS.columns))


def test_leakage_audit_counts_used_future_undated_and_unmatched_events(
    leads_and_events,
):
    leads_df, events_df = leads_and_events
    assert audit_leakage(
        events_df, leads_df, "lead_id", "event_ts", "assignment_ts"
    ).collect() == [(9, 4, 2, 1, 2)]


def test_history_stats_ignore_nulls_and_require_two_values_for_stddev(leads_and_events):
    stats_df = LeadHistory.of(*leads_and_events).stats()
    counts = collect_by_key(
        stats_df,
        "lead_id",
        "event_count type_count active_days source_count context_count",
    )
    assert counts == {
        "a": (3, 2, 2, 2, 1),
        "b": (1, 0, 1, 0, 1),
        "c": (0,) * 5,
        "d": (0,) * 5,
    }
    metric_cols = (
        "age_min age_mean age_max span_days price_mean price_std source_mean source_max"
    )
    assert collect_by_key(stats_df, "lead_id", metric_cols) == {
        "a": (1, 2, 4, 3, 2, 1.414214, 10, 24),
        "b": (0.25, 0.25, 0.25, 0, 2, None, None, None),
        **dict.fromkeys("cd", (None,) * 8),
    }


def test_recency_excludes_null_categories_except_in_feature_crosses(leads_and_events):
    activity_df = LeadHistory.of(*leads_and_events).activity(
        ["type", "source", "context_type"]
    )
    assert collect_by_key(
        activity_df, "lead_id category", "event_count min_age_days mean_age_days"
    ) == {
        **{("a", category): (2, 1, 2.5) for category in ("search", "3")},
        **{
            ("a", category): (1, 1, 1)
            for category in ("chat_open", "24", "nan__search", "c05__chat_open")
        },
        ("a", "c05__search"): (1, 4, 4),
        ("b", "c03__nan"): (1, 0.25, 0.25),
    }


def test_cyclical_hour_encoding_ignores_minutes(table):
    timestamps = [
        datetime(2024, 2, 29, 0, 59),
        datetime(2025, 1, 1, 6),
        datetime(2025, 12, 31, 21, 30),
        None,
    ]
    df = table(enumerate(timestamps), "id int, at timestamp_ntz")
    features_df = df.withColumns(
        cyclical_hour_features(F.col("at")) | calendar_month(F.col("at"))
    )
    assert collect_by_key(features_df, "id", "hour_sin hour_cos year_no month_no") == {
        0: (0, 1, 2024, 2),
        1: (1, 0, 2025, 1),
        2: (-0.707107, 0.707107, 2025, 12),
        3: (None,) * 4,
    }


def test_rolling_mean_requires_full_window(table):
    values = [1.0, 2.0, 6.0, None, 3.0, 3.0, 9.0]
    df = table(
        [*(("a", *observation) for observation in enumerate(values)), ("b", 7, 1.0)],
        "key string, month int, x double",
    )
    means_df = df.withColumn("mean", Series(("key",), "month").rolling_mean("x", 3))
    assert collect_by_key(means_df, "month", "mean") == dict.fromkeys(range(8)) | {
        2: 3,
        6: 5,
    }


def test_counts_and_top_categories_ignore_nulls_and_break_ties_by_value(table):
    df = table(zip([*"cccbbaad", None, None, None, None]), "kind string")
    counts = sorted(value_counts(df, "kind").collect())
    assert counts == [("a", 2, 0.25), ("b", 2, 0.25), ("c", 3, 0.375), ("d", 1, 0.125)]
    assert (
        sorted(keep_top_categories(df, "kind", 2).collect())
        == [("a", 2)] * 2 + [("c", 1)] * 3
    )


def test_top_k_sorts_by_all_keys_with_nulls_last(table):
    df = table([(1, None), (2, 5.0), (3, 7.0), (4, 5.0)], "id int, x double")
    assert collect_by_key(top_k(df, [F.desc("x"), F.desc("id")], 2), "place", "id") == {
        1: 3,
        2: 4,
    }
    assert collect_by_key(top_k(df, [F.desc("x"), "id"], 9), "place", "id") == {
        1: 3,
        2: 2,
        3: 4,
        4: 1,
    }


def test_misclassified_rows_are_ranked_by_key_per_model(table):
    rows = [
        ("m", 9, 1, 2),
        ("m", 3, 1, 0),
        ("m", 5, 1, 1),
        ("n", 9, 1, 0),
        ("n", 1, 1, None),
    ]
    misclassified_df = find_misclassified(
        table(rows, "model string, id int, actual int, said int"),
        "actual",
        "said",
        "id",
        ["model"],
    )
    assert collect_by_key(misclassified_df, "model id", "place") == {
        ("m", 3): 1,
        ("m", 9): 2,
        ("n", 9): 1,
    }
