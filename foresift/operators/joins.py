"""Joins that keep partitions balanced when join keys are skewed."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    MapType,
    NumericType,
    StringType,
    StructType,
)

from foresift.limits import BROADCAST_BYTES, BATCH_ROWS
from foresift.runtime import SEED, materialize, task_count

# Salt enough of the most frequent keys that any remaining key has less than a quarter of a task's rows.
_HOT_KEYS_PER_TASK = 4
_SAMPLES_PER_HOT_KEY = 50


class DuplicateKeyError(ValueError):
    """Raised when a key that must be unique has duplicates."""


def _estimate_row_bytes(df: DataFrame) -> Column:
    """Estimate the size in bytes of each row of ``df`` in a broadcast hash table."""
    sizes = (_extra_bytes_sql(f"`{field.name}`", field.dataType) for field in df.schema)
    return F.expr(" + ".join([f"{32 + 8 * len(df.columns)}L", *sizes]))


def _extra_bytes_sql(expr: str, dtype: DataType) -> str:
    """Build a SQL expression that estimates a value's size beyond its fixed eight-byte slot in a row."""
    match dtype:
        case StringType() | BinaryType():
            size = f"octet_length({expr})"
        case ArrayType(elementType=NumericType()):
            size = f"8L * array_size({expr})"
        case StructType():
            size = " + ".join(
                [
                    "8",
                    *(
                        f"8 + {_extra_bytes_sql(f'{expr}.`{field.name}`', field.dataType)}"
                        for field in dtype
                    ),
                ]
            )
        case ArrayType() | MapType():
            size = f"4L * octet_length(to_json({expr}))"
        case _:
            size = "0"
    return f"coalesce({size}, 0)"


def estimate_table_bytes(df: DataFrame) -> int:
    """Estimate the size in bytes of ``df`` as a broadcast hash table."""
    return df.agg(F.sum(_estimate_row_bytes(df))).first()[0] or 0


def require_unique(df: DataFrame, key_cols: Sequence[str]) -> int:
    """Raise :class:`DuplicateKeyError` on duplicate keys. Return the table size in bytes, estimated in the same pass."""
    key_stats = df.groupBy(*key_cols).agg(
        F.count("*").alias("_rows"), F.sum(_estimate_row_bytes(df)).alias("_bytes")
    )
    duplicate_count, size_bytes = key_stats.selectExpr(
        "count_if(_rows > 1)", "coalesce(sum(_bytes), 0)"
    ).first()
    if duplicate_count:
        example = key_stats.filter("_rows > 1").select(*key_cols).first().asDict()
        raise DuplicateKeyError(
            f"{duplicate_count} value(s) of {', '.join(key_cols)} are repeated, such as {example}"
        )
    return size_bytes


def join_balanced(
    facts: DataFrame,
    lookup: DataFrame,
    on: Sequence[str],
    how: str = "inner",
    *,
    hot_rows: int | None = None,
    lookup_bytes: int | None = None,
) -> DataFrame:
    """Join ``facts``, whose keys may be skewed, to ``lookup`` (inner, left, left_semi or left_anti).

    Unless ``lookup_bytes`` is given, sizing the lookup takes an extra pass, so it should be a scan or materialized.
    A small lookup is broadcast. Otherwise, keys with more than ``hot_rows`` fact rows are salted across all
    tasks, and the matching lookup rows are replicated for each salt value.
    """
    size_bytes = estimate_table_bytes(lookup) if lookup_bytes is None else lookup_bytes
    return _join_by_size(facts, lookup, list(on), how, size_bytes, hot_rows)


def join_many_to_one(
    facts: DataFrame,
    lookup: DataFrame,
    on: Sequence[str],
    how: str = "inner",
    *,
    suffixes: tuple[str, str] = ("_left", "_right"),
) -> DataFrame:
    """Join like :func:`join_balanced`, but raise :class:`DuplicateKeyError` on duplicate lookup keys to prevent fan-out.

    Non-key columns present on both sides are renamed with ``suffixes``.
    """
    size_bytes = require_unique(lookup, on)
    if overlapping_cols := set(facts.columns) & set(lookup.columns) - set(on):
        facts, lookup = (
            side.withColumnsRenamed({name: name + suffix for name in overlapping_cols})
            for side, suffix in zip((facts, lookup), suffixes)
        )
    return _join_by_size(facts, lookup, list(on), how, size_bytes, None)


def _join_by_size(
    facts: DataFrame,
    lookup: DataFrame,
    on: list[str],
    how: str,
    lookup_bytes: int,
    hot_rows: int | None,
) -> DataFrame:
    spark = facts.sparkSession
    if lookup_bytes <= BROADCAST_BYTES.of(spark):
        return facts.join(F.broadcast(lookup), on, how)
    is_hot = (
        None
        if facts.isStreaming
        else _build_hot_key_predicate(facts, on, hot_rows or BATCH_ROWS.of(spark))
    )
    if is_hot is None:
        return facts.join(lookup.hint("merge"), on, how)
    num_salts = task_count(spark)
    # Hashing the partition ID spreads out identical rows and, unlike a random salt, is stable across task retries.
    salt = F.pmod(F.hash(F.spark_partition_id(), "*"), F.lit(num_salts))
    salted = facts.withColumn("_salt", F.when(is_hot, salt).otherwise(0))
    replicated = lookup.withColumn(
        "_salt",
        F.explode(F.sequence(F.lit(0), F.when(is_hot, num_salts - 1).otherwise(0))),
    )
    return salted.join(replicated.hint("merge"), [*on, "_salt"], how).drop("_salt")


def _build_hot_key_predicate(
    facts: DataFrame, on: list[str], hot_rows: int
) -> Column | None:
    """Return a predicate for keys estimated by sampling to have at least ``hot_rows`` rows, or None if none do."""
    key_hash = f"xxhash64({', '.join(f'`{name}`' for name in on)})"
    sample_rate = min(1.0, _SAMPLES_PER_HOT_KEY / hot_rows)
    sample_counts = (
        facts.selectExpr(f"{key_hash} AS key")
        .sample(sample_rate, SEED)
        .groupBy("key")
        .count()
    )
    max_hot_keys = _HOT_KEYS_PER_TASK * task_count(facts.sparkSession)
    hot_keys = (
        sample_counts.filter(F.col("count") >= sample_rate * hot_rows)
        .orderBy(F.desc("count"))
        .take(max_hot_keys)
    )
    return (
        F.expr(f"{key_hash} IN ({', '.join(f'{row.key}L' for row in hot_keys)})")
        if hot_keys
        else None
    )


def group_key(by: Sequence[str]) -> Column:
    """Build a composite group key that is never null, even if ``by`` is empty or its columns contain nulls."""
    return F.struct(F.lit(0).alias("_all"), *by)


def join_group_aggregates(
    df: DataFrame, aggregates: DataFrame, by: Sequence[str]
) -> DataFrame:
    """Join each row to its group's row in ``aggregates``, dropping rows with no matching group.

    This replaces a window aggregate without shuffling an entire group into a single task.
    """
    if not by:
        global_aggregates = materialize(aggregates)
        return cross_join_single_row(
            df.limit(0) if global_aggregates.isEmpty() else df, global_aggregates
        )
    lookup = materialize(aggregates.withColumn("_group", group_key(by)).drop(*by))
    return join_balanced(
        df.withColumn("_group", group_key(by)), lookup, ["_group"]
    ).drop("_group")


def join_features(
    anchors: DataFrame, feature_dfs: Sequence[DataFrame], key: str
) -> DataFrame:
    """Left join each feature table to ``anchors``. Each table must have at most one row per ``key``."""
    return reduce(
        lambda acc, feature_df: acc.join(feature_df, key, "left"), feature_dfs, anchors
    )


def cross_join_single_row(df: DataFrame, single_row: DataFrame) -> DataFrame:
    """Append the columns of a single-row DataFrame, such as grand totals, to every row of ``df``."""
    scalar_subquery = single_row.select(F.struct("*")).scalar()
    return (
        df.withColumn("_attached", scalar_subquery)
        .select("*", "_attached.*")
        .drop("_attached")
    )
