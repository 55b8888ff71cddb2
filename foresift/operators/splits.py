"""Deterministic train/test splits and cross-validation folds.

Every split depends only on the rows' keys and labels, never on the input partitioning, and preserves the
class proportions exactly. Inputs are read more than once, so pass a scan or a materialized DataFrame.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from foresift.operators.ordering import with_row_number
from foresift.runtime import SEED


def uniform(*keys: Column | str, seed: int = SEED) -> Column:
    """Return a pseudorandom number in [0, 1) that depends only on ``keys`` and ``seed``."""
    return F.shiftrightunsigned(F.xxhash64(F.lit(seed), *keys), 11) / float(1 << 53)


def assign_stratified_folds(
    df: DataFrame, key: str, label: str, num_folds: int, seed: int | None = None
) -> DataFrame:
    """Assign each class's rows round-robin to ``fold`` 1 to ``num_folds``, in key order or shuffled by ``seed``."""
    order = [key] if seed is None else [uniform(key, seed=seed), key]
    ranked = with_row_number(df, [label], order, "_position")
    return ranked.withColumn(
        "fold", F.expr(f"int((_position - 1) % {num_folds} + 1)")
    ).drop("_position")


def hold_out_every_nth(df: DataFrame, key: str, label: str, nth: int) -> DataFrame:
    """Add ``subset``: ``test`` for every ``nth`` row of each class in key order, otherwise ``train``."""
    with_folds = assign_stratified_folds(df, key, label, nth)
    return with_folds.withColumn(
        "subset", F.expr(f"IF(fold = {nth}, 'test', 'train')")
    ).drop("fold")


def stratified_split(
    df: DataFrame,
    key: str,
    label: str,
    test_fraction: float,
    num_folds: int = 5,
    seed: int = SEED,
) -> DataFrame:
    """Shuffle each class, hold out ``test_fraction`` of it and assign the rest to folds round-robin.

    Adds ``subset``, ``fold`` (null for test rows), ``class_rows`` and ``class_test_rows``.
    """
    ranked = with_row_number(
        df, [label], [uniform(key, seed=seed), key], "_position", "class_rows"
    )
    test_count = F.round(F.col("class_rows") * test_fraction).cast("bigint")
    train_position = F.col("_position") - test_count
    return ranked.select(
        *df.columns,
        F.when(train_position > 0, "train").otherwise("test").alias("subset"),
        F.when(train_position > 0, (train_position - 1) % num_folds + 1)
        .cast("int")
        .alias("fold"),
        "class_rows",
        test_count.alias("class_test_rows"),
    )


@dataclass(frozen=True)
class Period:
    """An inclusive date range from ``start`` to ``end``. Matches no rows if the dates are ``None``."""

    start: date | None
    end: date | None

    def precedes(self, date_col: str) -> Column:
        """Return whether ``date_col`` is before the period, so a model evaluated on the period can train on the row."""
        return F.col(date_col) < F.lit(self.start)

    def contains(self, date_col: str) -> Column:
        return F.col(date_col).between(F.lit(self.start), F.lit(self.end))


def last_periods(
    df: DataFrame, date_col: str, days: int, count: int = 1
) -> list[Period]:
    """Return ``count`` consecutive periods of ``days`` days, oldest first, ending on the latest ``date_col`` value."""
    latest_date = df.agg(F.max(date_col)).first()[0]
    if latest_date is None:
        return [Period(None, None)] * count
    end_dates = [
        latest_date - timedelta(days=days * offset) for offset in reversed(range(count))
    ]
    return [Period(end - timedelta(days=days - 1), end) for end in end_dates]
