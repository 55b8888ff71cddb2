"""Incremental point-in-time activity counts per lead, with support for late and out-of-order events.

Each micro-batch is aggregated to one row per lead and upserted into a table using sum and max. Both are
order-independent, so no watermark is needed and late events are never dropped.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from foresift.operators.events import window_counts, with_age
from foresift.operators.joins import join_balanced, require_unique
from foresift.plans.leads.history import LOOKBACK_WINDOWS
from foresift.plans.leads.inputs import KEY
from foresift.sources.keyed_table import KeyedTable
from foresift.streaming.files import start

_WINDOWS = {name: LOOKBACK_WINDOWS[name] for name in ("1d", "7d", "30d")}
_COUNT_COLUMNS = ["event_count", *(f"count_{name}" for name in _WINDOWS)]


@dataclass(frozen=True)
class LeadActivityStream:
    """Streaming aggregation of lead activity. The counts table and checkpoint are stored under ``path``."""

    spark: SparkSession
    path: str

    def follow(
        self, events: DataFrame, leads: DataFrame, interval: str | None = None
    ) -> StreamingQuery:
        """Start or resume counting streaming ``events`` for each lead in the static ``leads`` table.

        Upserts are idempotent: a batch replayed because the query stopped just after writing it is skipped.
        ``leads`` is checked for duplicate IDs once, before the stream starts.
        """
        cutoffs_df = leads.select(KEY, "assignment_ts")
        lookup_bytes = require_unique(cutoffs_df, [KEY])

        def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
            joined_df = join_balanced(
                batch_df, cutoffs_df, [KEY], lookup_bytes=lookup_bytes
            )
            counts_df = (
                with_age(joined_df, "event_ts", "assignment_ts")
                .groupBy(KEY)
                .agg(
                    F.count("*").alias("event_count"),
                    *window_counts(_WINDOWS),
                    F.max(F.struct("event_ts", "event_id", "event_type")).alias(
                        "latest"
                    ),
                )
            )
            self._table.upsert(counts_df, f"batch-{batch_id}")

        return start(
            events.writeStream.foreachBatch(upsert_batch),
            f"{self.path}/progress",
            interval,
        )

    def current(self) -> DataFrame:
        """Return the event counts and the latest event's time and type for each lead with history."""
        latest_event_exprs = [
            "latest.event_ts AS last_event_ts",
            "latest.event_type AS last_event_type",
        ]
        return self._table.read().selectExpr(KEY, *_COUNT_COLUMNS, *latest_event_exprs)

    @property
    def _table(self) -> KeyedTable:
        return KeyedTable(
            self.spark,
            f"{self.path}/counts",
            [KEY],
            dict.fromkeys(_COUNT_COLUMNS, "sum") | {"latest": "max"},
        )
