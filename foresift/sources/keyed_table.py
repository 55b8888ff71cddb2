"""A Parquet table with one row per key, maintained through idempotent upserts."""

from __future__ import annotations

import re
import uuid
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from foresift.runtime import small_table
from foresift.sources.filesystem import list_committed_dirs

_BATCH_NAME_PATTERN = re.compile(r"[\w-]+")
_PART_NAME_PATTERN = re.compile(
    r"(?P<number>\d+)\.(?P<kind>full|changes)\.(?P<batch>[\w-]+)\.\w+"
)


@dataclass(frozen=True)
class KeyedTable:
    """A merge-on-read table that aggregates rows with the same ``key`` according to ``merge``.

    ``merge`` maps each value column to an order-independent SQL aggregate, such as ``sum`` or ``max``.
    An upsert writes only its own batch as a delta, so its cost does not depend on the table size. Every
    ``compact_every``-th upsert writes a full snapshot instead, which keeps reads fast. A batch is committed
    once Spark writes its ``_SUCCESS`` marker, so interrupted writes are ignored. This class never overwrites
    or deletes data, but a ledger records the compacted batches so that a retention policy can safely delete
    everything listed by :meth:`superseded`. Concurrent writers are not supported.
    """

    spark: SparkSession
    path: str
    key: Sequence[str]
    merge: Mapping[str, str]
    compact_every: int = 16

    def upsert(self, df: DataFrame, batch_id: str) -> bool:
        """Merge ``df`` into the table. Return False without writing if ``batch_id`` was already committed."""
        if not _BATCH_NAME_PATTERN.fullmatch(batch_id):
            raise ValueError(
                f"A batch name may hold only letters, digits, '_' and '-': {batch_id!r}"
            )
        parts = self._parts()
        if (
            any(part["batch"] == batch_id for part in parts)
            or not self._ledger().filter(F.col("batch") == batch_id).isEmpty()
        ):
            return False
        df = df.select(*self.key, *self.merge)
        version = int(parts[-1]["number"]) + 1 if parts else 0
        part_type = "changes" if version % self.compact_every else "full"
        if parts and part_type == "full":
            df = df.unionByName(self._scan(self._current(parts)))
            ledger_df = self._ledger().union(
                small_table(
                    self.spark, ([part["batch"]] for part in parts), "batch string"
                )
            )
            ledger_df.distinct().write.parquet(
                f"{self.path}/ledgers/{version:010d}.{uuid.uuid4().hex}"
            )
        self._merged(df).write.parquet(
            f"{self.path}/{version:010d}.{part_type}.{batch_id}.{uuid.uuid4().hex}"
        )
        return True

    def superseded(self) -> list[str]:
        """Return the directories that reads and upserts no longer need."""
        parts = self._parts()
        compacted_parts = parts[: -len(self._current(parts))] if parts else []
        return [
            f"{self.path}/{part.string}" for part in compacted_parts
        ] + self._ledgers()[:-1]

    def read(self) -> DataFrame:
        """Return the current state of the table."""
        active_parts = self._current(self._parts())
        return (
            self._scan(active_parts)
            if len(active_parts) == 1
            else self._merged(self._scan(active_parts))
        )

    def _ledgers(self) -> list[str]:
        return [
            f"{self.path}/ledgers/{name}"
            for name in list_committed_dirs(self.spark, f"{self.path}/ledgers")
        ]

    def _ledger(self) -> DataFrame:
        """Return the ID of every ``batch`` that has been compacted into a full snapshot."""
        ledger_paths = self._ledgers()
        return (
            self.spark.read.parquet(ledger_paths[-1])
            if ledger_paths
            else small_table(self.spark, [], "batch string")
        )

    def _parts(self) -> list[re.Match]:
        return [
            part
            for name in list_committed_dirs(self.spark, self.path)
            if (part := _PART_NAME_PATTERN.fullmatch(name))
        ]

    def _current(self, parts: list[re.Match]) -> list[re.Match]:
        """Return the latest full snapshot and all subsequent deltas."""
        if not parts:
            raise FileNotFoundError(f"No batch has been stored in {self.path}")
        return parts[
            max(index for index, part in enumerate(parts) if part["kind"] == "full") :
        ]

    def _scan(self, parts: list[re.Match]) -> DataFrame:
        return self.spark.read.parquet(
            *(f"{self.path}/{part.string}" for part in parts)
        )

    def _merged(self, df: DataFrame) -> DataFrame:
        agg_exprs = (
            F.expr(f"{agg_func}(`{name}`) AS `{name}`")
            for name, agg_func in self.merge.items()
        )
        return df.groupBy(*self.key).agg(*agg_exprs)
