"""Base class for jobs that produce multiple output tables from shared inputs."""

from __future__ import annotations

import logging
import time
from collections.abc import Sequence
from dataclasses import fields
from functools import cached_property
from typing import ClassVar, Self

from pyspark.sql import SparkSession

from foresift.sources.filesystem import list_committed_dirs, require_path_absent
from foresift.sources.tables import Table

log = logging.getLogger(__name__)


class output(cached_property):
    """Decorator for a job's output table. Outputs are evaluated lazily, so unused ones are never computed."""


class Job:
    """Base for job dataclasses, which declare one DataFrame field per ``inputs`` table, followed by settings."""

    inputs: ClassVar[Sequence[Table]]

    @classmethod
    def load(cls, spark: SparkSession, folder: str, **settings) -> Self:
        """Create the job from the Parquet, CSV or JSON input tables in ``folder``."""
        return cls(*(table.load(spark, folder) for table in cls.inputs), **settings)

    @classmethod
    def output_names(cls) -> list[str]:
        return [
            name
            for base in cls.__mro__
            for name, member in vars(base).items()
            if isinstance(member, output)
        ]

    @property
    def spark(self) -> SparkSession:
        """The SparkSession of the job's input DataFrames."""
        return getattr(self, fields(self)[0].name).sparkSession

    def write(
        self, folder: str, names: Sequence[str] = (), *, resume: bool = False
    ) -> None:
        """Write the named outputs (all by default) as new Parquet tables at ``<folder>/<name>``.

        With ``resume``, outputs committed by a previous run are skipped without being recomputed.
        """
        if unknown := set(names) - set(self.output_names()):
            raise ValueError(
                f"Unknown outputs {sorted(unknown)}; choose from {self.output_names()}"
            )
        committed = list_committed_dirs(self.spark, folder) if resume else []
        pending = [
            name for name in names or self.output_names() if name not in committed
        ]
        for name in pending:
            require_path_absent(self.spark, f"{folder}/{name}")
        for name in pending:
            start_time = time.perf_counter()
            getattr(self, name).write.parquet(f"{folder}/{name}")
            log.info(
                "Wrote %s/%s in %.1f seconds",
                folder,
                name,
                time.perf_counter() - start_time,
            )
