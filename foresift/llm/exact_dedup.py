"""Skew-aware exact deduplication using built-in Spark functions.

Misra-Gries summaries identify candidate heavy-hitter digests. These few candidates are counted exactly, and the
canonical id of each confirmed heavy hitter is broadcast, so its duplicates are resolved map-side. All other digests
are shuffled, and none is frequent enough to make up more than a fraction of a task's input.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from foresift.llm.corpus import doc_id, normalize_whitespace, pack_row, text_or_empty
from foresift.operators.ordering import dedupe_first
from foresift.runtime import materialize_columns, task_count

# Caps the summary size, and therefore the number of broadcast rows.
MAX_COUNTERS = 100_000

_COUNTERS_PER_TASK = 8
_MERGE_FAN_IN = 32


def text_digest() -> Column:
    """Return the 32-byte SHA-256 digest of the whitespace-normalized text. Null text is treated as empty."""
    return F.unhex(F.sha2(normalize_whitespace(text_or_empty()), 256)).alias("digest")


def _prune_counters(weighted: DataFrame, column: str, counters: int) -> DataFrame:
    """Sum weights per summary and value, then decrement them so each summary has at most ``counters`` entries."""
    sums = weighted.groupBy("summary", column).agg(F.sum("weight").alias("weight"))
    weight_window = Window.partitionBy("summary").orderBy(F.desc("weight"))
    full_window = weight_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    decrement = F.coalesce(
        F.nth_value("weight", counters + 1).over(full_window), F.lit(0)
    )
    return sums.withColumn("weight", F.col("weight") - decrement).filter(
        F.col("weight") > 0
    )


def misra_gries(df: DataFrame, column: str, counters: int) -> DataFrame:
    """Return at most ``counters`` values of ``column``, including all with frequency above 1 / (``counters`` + 1).

    Each ``weight`` underestimates the true count by at most that fraction of the rows. One summary is built per
    partition, and the summaries are tree-merged (Agarwal et al., 2012). ``df`` should be materialized.
    """
    rows = df.select(
        F.spark_partition_id().alias("summary"), column, F.lit(1).alias("weight")
    )
    max_summary_id = rows.agg(F.max("summary")).first()[0] or 0
    summaries = _prune_counters(rows, column, counters)
    while max_summary_id:
        max_summary_id //= _MERGE_FAN_IN
        summaries = _prune_counters(
            summaries.withColumn("summary", F.expr(f"summary DIV {_MERGE_FAN_IN}")),
            column,
            counters,
        )
    return summaries.drop("summary")


@dataclass
class ExactDeduplicator:
    """Deduplicates ``docs`` by text, after collapsing each run of ASCII whitespace to a single space.

    Null text is treated as empty. Exactly one row is kept per group, even among identical rows: the one with the
    smallest ``doc_id``, nulls last. ``counters`` affects only the query plan, never the result, and defaults to
    several per task.
    """

    docs: DataFrame
    counters: int | None = None

    @cached_property
    def _digests(self) -> DataFrame:
        return materialize_columns(self.docs.select(doc_id(), text_digest()), "digests")

    @cached_property
    def heavy_hitters(self) -> DataFrame:
        """``digest``, ``keep_id`` and ``group_size`` of the groups with more than 1 / (counters + 1) of the rows."""
        counters = min(
            self.counters or _COUNTERS_PER_TASK * task_count(self.docs.sparkSession),
            MAX_COUNTERS,
        )
        candidates = misra_gries(self._digests, "digest", counters).select("digest")
        candidate_counts = (
            self._digests.join(F.broadcast(candidates), "digest", "left_semi")
            .groupBy("digest")
            .agg(F.min("doc_id").alias("keep_id"), F.count("*").alias("group_size"))
        )
        threshold = max(1, math.floor(self._digests.count() / (counters + 1)))
        return materialize_columns(
            candidate_counts.filter(F.col("group_size") > threshold), "heavy-hitters"
        )

    def _split(self, df: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Split ``df`` into non-canonical heavy-hitter duplicates and the remaining rows, without a shuffle."""
        joined = df.join(F.broadcast(self.heavy_hitters), "digest", "left")
        is_duplicate = F.col("group_size").isNotNull() & ~F.col("doc_id").eqNullSafe(
            F.col("keep_id")
        )
        return joined.filter(is_duplicate), joined.filter(~is_duplicate)

    def report(self) -> DataFrame:
        """Return ``doc_id``, the group's ``keep_id`` and ``group_size``, ``kept`` and ``digest`` for every row."""
        heavy_hitter_duplicates, remaining = self._split(self._digests)
        digest_window = Window.partitionBy("digest").orderBy(F.asc_nulls_last("doc_id"))
        full_window = digest_window.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )
        shuffled = remaining.select(
            "doc_id",
            F.min("doc_id").over(full_window).alias("keep_id"),
            F.coalesce("group_size", F.count("*").over(full_window)).alias(
                "group_size"
            ),
            (F.row_number().over(digest_window) == 1).alias("kept"),
            "digest",
        )
        return shuffled.unionByName(
            heavy_hitter_duplicates.withColumn("kept", F.lit(False))
        )

    def apply(self) -> DataFrame:
        """Return the deduplicated rows. Heavy-hitter duplicates are dropped without shuffling their text."""
        _, remaining = self._split(
            self.docs.select(pack_row(), doc_id(), text_digest())
        )
        return dedupe_first(
            remaining, ["digest"], [F.asc_nulls_last("doc_id"), F.asc("row.text")]
        ).select("row.*")
