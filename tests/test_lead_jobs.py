"""Tests for lead input loading and the point-in-time correctness of lead features."""

from __future__ import annotations

import math
from datetime import datetime, timedelta

import numpy as np
import pandas as pd
import pytest
from foresift.operators.joins import DuplicateKeyError
from foresift.plans.leads.history import LeadHistory
from foresift.plans.leads.inputs import LeadFiles, load_leads_and_events
from foresift.sources.files import to_ddl, write_csv
from foresift.sources.tables import LEAD_EVENTS, LEADS
from tests.support import assert_same_rows, sample_folder

CUTOFF = datetime(2025, 9, 10, 12)
TICK = timedelta(microseconds=1)
HOUR = timedelta(hours=1)
DAY = timedelta(days=1)


@pytest.fixture(scope="module")
def history(table):
    """Return a LeadHistory factory that takes lead IDs and (lead_id, age, type, price, source, context) events."""

    def build(lead_ids, events):
        defaults = {
            **dict.fromkeys(LEADS.columns),
            "assignment_ts": CUTOFF,
            "assignment_date": CUTOFF.date(),
        }
        leads = table(
            (
                (defaults | {"lead_id": lead_id, "item_price_log": 1.0}).values()
                for lead_id in lead_ids
            ),
            to_ddl(LEADS.columns),
        )
        event_rows = (
            (
                event_id,
                lead_id,
                None if age is None else CUTOFF - age,
                *(*details, None, None, None, None)[:4],
            )
            for event_id, (lead_id, age, *details) in enumerate(events)
        )
        return LeadHistory.of(leads, table(event_rows, to_ddl(LEAD_EVENTS.columns)))

    return build


def collect_by_lead(df):
    return {row.lead_id: row for row in df.collect()}


def test_lookback_counts_exclude_cutoff_and_include_window_start(history):
    ages = [-TICK, timedelta(0), TICK, 7 * DAY, 7 * DAY + TICK, None]
    events = [*(("a", age) for age in ages), ("A", DAY), (None, DAY)]
    counts = collect_by_lead(history(["a", "quiet"], events).lookback_counts())
    assert (counts["a"].count_6h, counts["a"].count_7d, counts["a"].count_10d) == (
        1,
        2,
        3,
    )
    assert set(counts["quiet"][3:]) == {0}


def test_duplicate_lead_id_raises(history):
    with pytest.raises(DuplicateKeyError):
        history(["a", "a"], [])


def test_activity_pattern_matches_expected_values(history):
    events = [
        *(
            ("paced", hours * HOUR, event_type)
            for hours, event_type in [(5, "a"), (4, "a"), (1, "b"), (1, "c")]
        ),
        *[("burst", HOUR)] * 3,
        ("once", HOUR, "a"),
    ]
    actual = collect_by_lead(
        history(["paced", "burst", "once", "quiet"], events).pattern()
    )
    assert actual["paced"][1:] == pytest.approx(
        (4 / 3, np.std([1, 3, 0], ddof=1), 0, 3, 4, 1.5 * math.log(2), 0, 0)
    )
    assert actual["burst"][1:] == (0, 0, 0, 0, 3, 0, 0, 0)
    assert actual["once"][1:] == (None, None, None, None, 1, 0, 0, 0)
    assert set(actual["quiet"][1:]) == {None}


def test_last_events_includes_event_with_null_price(history):
    events = [
        ("a", DAY, "search", 5.0, 2.0, "c01"),
        ("a", HOUR, "favorite", 7.0, 3.0, None),
        ("a", HOUR, None, None, 4.0, "c02"),
    ]
    actual = history(["a"], events).last_events().first()
    assert actual[1:4] == (None, None, 4)
    assert actual[4:] == (
        "nan__c02",
        "favorite__nan",
        "search__c01",
        "favorite__nan",
        "nan__c02",
        None,
        None,
    )


def test_leads_and_events_round_trip_through_separate_csv_files(spark, tmp_path):
    leads, events = load_leads_and_events(spark, sample_folder("sf0.001"))
    train = leads.where("target IS NOT NULL")
    test = leads.where("target IS NULL").drop("target")
    datasets = {"train": train, "test": test, "events": events}
    for name, df in datasets.items():
        write_csv(df, f"{tmp_path}/{name}.csv")
    for actual, expected in zip(
        load_leads_and_events(spark, str(tmp_path)), (leads, events)
    ):
        assert_same_rows(actual, expected, tolerance=0)
    with pytest.raises(DuplicateKeyError):
        LeadFiles(train, leads.drop("target"), events)


@pytest.mark.parametrize("summary", [LeadHistory.stats, LeadHistory.last_events])
def test_summary_scans_event_log_once(spark, capsys, summary):
    summary(LeadHistory.load(spark, sample_folder("sf0.001"))).explain()
    assert capsys.readouterr().out.count("event_ts:timestamp_ntz") == 1
