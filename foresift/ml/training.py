"""Training data preparation and partitioning for iterative MLlib algorithms."""

from __future__ import annotations

import math
import threading
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, replace

from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from foresift.functions.arrays import constant
from foresift.limits import TRAINING_CELLS
from foresift.operators.ordering import with_row_number
from foresift.operators.profiling import value_counts
from foresift.runtime import materialize, materialize_columns

_CELLS_PER_TASK = 4_000_000
_MIN_ROWS_PER_TASK = 1_000

_fit_ended = threading.Condition()
_cells_in_use: list[int] = []


def laid_out(
    df: DataFrame, num_rows: int, width: int, concurrent_fits: int = 1
) -> DataFrame:
    """Repartition and sort by ``id``, then materialize, so seeded fits are reproducible for any input partitioning.

    A fit makes hundreds of passes, each of which sends the DataFrame's lineage to every task. Truncating the
    lineage here keeps tasks small, and recovering from a lost executor only requires rereading its rows.
    Small inputs get just enough partitions for ``concurrent_fits`` fits to use all cores.
    Large inputs are stored as Parquet, since a checkpoint takes eight bytes per feature per row.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    num_partitions = max(
        math.ceil(num_rows * width / _CELLS_PER_TASK),
        min(cores // concurrent_fits, num_rows // _MIN_ROWS_PER_TASK),
        1,
    )
    sorted_df = df.repartition(num_partitions, "id").sortWithinPartitions("id")
    is_large = num_rows * width > TRAINING_CELLS.of(df.sparkSession)
    return (
        materialize_columns(sorted_df, "training")
        if is_large
        else materialize(sorted_df)
    )


@dataclass(frozen=True)
class TrainingSet:
    """A DataFrame of ``id``, ``features`` and ``label``, with its feature count and per-class row counts."""

    rows: DataFrame
    width: int
    class_rows: Sequence[int]

    @classmethod
    def of(
        cls,
        df: DataFrame,
        num_classes: int,
        concurrent_fits: int = 1,
        width: int | None = None,
    ) -> TrainingSet:
        """Build a materialized training set, partitioned for ``concurrent_fits`` fits.

        ``df`` must have ``id``, ``vector`` and a ``label`` below ``num_classes``. It may have an MLlib ``features``
        vector of size ``width`` instead of the ``vector`` array. An optional ``stopping`` column flags the
        validation rows that boosters use for early stopping.
        """
        return cls.in_place(df, num_classes, width).stored(concurrent_fits)

    @classmethod
    def in_place(
        cls, df: DataFrame, num_classes: int, width: int | None = None
    ) -> TrainingSet:
        """Like :meth:`of`, without a copy. ``df`` is read several times, so pass a scan or a materialized DataFrame."""
        counts = dict(df.groupBy("label").count().collect())
        if width is None:
            width = df.select(F.size("vector")).first()[0] if counts else 0
        features = (
            F.col("features") if "features" in df.columns else array_to_vector("vector")
        )
        # Setting the vector size in the metadata saves MLlib a pass to infer it before every fit.
        features = features.alias(
            "features", metadata={"ml_attr": {"num_attrs": width}}
        )
        features_df = df.select(
            "id", features, F.col("label").cast("double"), *{"stopping"} & {*df.columns}
        )
        return cls(
            features_df, width, [counts.get(label, 0) for label in range(num_classes)]
        )

    def stored(self, concurrent_fits: int = 1) -> TrainingSet:
        """Return a copy materialized by :func:`laid_out` for repeated MLlib passes."""
        return replace(
            self, rows=laid_out(self.rows, self.size, self.width, concurrent_fits)
        )

    @property
    def size(self) -> int:
        return sum(self.class_rows)

    @property
    def present(self) -> list[int]:
        """The class labels with at least one row."""
        return [label for label, count in enumerate(self.class_rows) if count]

    @property
    def class_weights(self) -> list[float]:
        """Per-class sample weights that give every class the same total weight."""
        return [
            self.size / (len(self.present) * max(count, 1)) for count in self.class_rows
        ]

    @contextmanager
    def room_to_fit(self) -> Iterator[None]:
        """Reserve cache capacity for a fit, blocking until it is available. Never blocks if no other fit is running.

        Each fit caches its own copy of the data, and anything that spills to disk is read back on every pass.
        """
        spark = self.rows.sparkSession
        cells = self.size * self.width
        capacity = TRAINING_CELLS.of(spark) * spark.sparkContext.defaultParallelism
        with _fit_ended:
            _fit_ended.wait_for(
                lambda: not _cells_in_use or sum(_cells_in_use) + cells <= capacity
            )
            _cells_in_use.append(cells)
        try:
            yield
        finally:
            with _fit_ended:
                _cells_in_use.remove(cells)
                _fit_ended.notify_all()

    def weighted(self, balanced: bool) -> DataFrame:
        """Return the rows with a ``weight`` column of mean 1. If ``balanced``, all classes have equal total weight."""
        weight = (
            F.lit(self.class_weights)[F.col("label").cast("int")]
            if balanced
            else F.lit(1.0)
        )
        return self.rows.withColumn("weight", weight)


def class_balance(df: DataFrame, label_col: str) -> DataFrame:
    """Return ``class_code`` (zero-based, in sort order), ``row_count``, ``share`` and ``balanced_weight`` per class."""
    counts_df = with_row_number(
        value_counts(df, label_col), [], [label_col], "position", "classes"
    )
    return counts_df.selectExpr(
        f"`{label_col}`",
        "int(position - 1) AS class_code",
        "row_count",
        "share",
        "1 / (classes * share) AS balanced_weight",
    )


def encode_label(label: Column, classes: Sequence[str]) -> Column:
    """Encode a class name as its zero-based index in ``classes``."""
    return (F.array_position(constant(list(classes), "array<string>"), label) - 1).cast(
        "int"
    )


def decode_label(code: Column, classes: Sequence[str]) -> Column:
    """Map a class index back to its name. Inverse of :func:`encode_label`."""
    return F.get(constant(list(classes), "array<string>"), code)
