"""Batch boundaries, arrival order, restarts and replays must not change what is stored."""

from __future__ import annotations

from pathlib import Path

from pyspark.sql import functions as F

from foresift.plans.leads.history import LeadHistory
from foresift.plans.leads.inputs import load_leads_and_events
from foresift.plans.salaries.series import SalaryStore, monthly_salaries
from foresift.sources.files import to_ddl
from foresift.sources.tables import LEAD_EVENTS, LEADS, SALARY_REPORTS
from foresift.streaming.files import read_parquet_stream
from foresift.streaming.lead_activity import LeadActivityStream
from tests.support import assert_same_rows, sample_folder


def delete_last_commit(store_path: Path) -> None:
    """Delete the latest checkpoint commit to simulate a crash between writing a micro-batch and committing it."""
    commits_dir = store_path / "progress" / "commits"
    last_batch_id = max(int(path.name) for path in commits_dir.glob("[0-9]*"))
    for name in (str(last_batch_id), f".{last_batch_id}.crc"):
        (commits_dir / name).unlink(missing_ok=True)


def test_streaming_activity_matches_batch_features(spark, tmp_path):
    leads, events = load_leads_and_events(spark, sample_folder("sf0.001"))
    activity = LeadActivityStream(spark, str(tmp_path / "store"))
    input_dir = str(tmp_path / "inbox")
    is_recent = F.expr("coalesce(event_ts >= '2025-09-05', false)")
    for predicate in (is_recent, ~is_recent):
        events.filter(predicate).repartition(2).write.mode("append").parquet(input_dir)
        activity.follow(
            read_parquet_stream(spark, LEAD_EVENTS, input_dir, files_per_batch=1), leads
        ).awaitTermination()
        delete_last_commit(tmp_path / "store")
    expected = (
        LeadHistory.of(leads, events)
        .events.groupBy("lead_id")
        .agg(
            F.expr("count(*) AS event_count"),
            *(
                F.expr(f"count_if(age_days <= {days}) AS count_{days}d")
                for days in (1, 7, 30)
            ),
            F.expr("max(event_ts) AS last_event_ts"),
            F.expr("max_by(event_type, struct(event_ts, event_id)) AS last_event_type"),
        )
    )
    assert_same_rows(activity.current(), expected)


def test_salary_loads_are_idempotent_and_order_independent(spark, tmp_path):
    reports = SALARY_REPORTS.load(spark, sample_folder("sf0.01"))
    store = SalaryStore(spark, str(tmp_path))
    loaded = [
        store.load(reports.filter(F.col("line_id") % 3 == batch))
        for batch in (2, 0, 2, 1, 0)
    ]
    assert loaded == [True, True, False, True, False]
    assert_same_rows(store.series(), monthly_salaries(reports))
    assert (
        store.rejected().count() + store.series().agg(F.sum("reports")).first()[0]
        == reports.count()
    )


def test_cumulative_salary_export_is_deduplicated(spark, tmp_path):
    reports = SALARY_REPORTS.load(spark, sample_folder("sf0.01"))
    store = SalaryStore(spark, str(tmp_path))
    assert store.load(reports.filter("line_id % 2 = 0")) and store.load(reports)
    assert_same_rows(store.series(), monthly_salaries(reports))


def test_invalid_revision_does_not_overwrite_salary(spark, table, tmp_path):
    # The invalid date is made up for the test.
    rows = [
        (2, 1, " 15.01.2020", 20.0),
        (1, 1, "01.01.2020", 10.0),
        (3, 1, "01.01.2020", None),
        (4, 1, "32.01.2020", 40.0),
    ]
    store = SalaryStore(spark, str(tmp_path))
    store.load(table(rows, to_ddl(SALARY_REPORTS.columns)))
    assert store.series().select("salary", "reports", "usable").collect() == [
        (20, 2, False)
    ]
    assert dict(store.rejected().select("line_id", "reason").collect()) == {
        3: "missing_salary",
        4: "unreadable_date",
    }
