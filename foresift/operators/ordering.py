"""Skew-tolerant row numbers, running sums, lags and moving averages over ordered groups of any size.

A plain window sorts each group in one task. This module samples the rows to detect oversized groups and splits
them into range buckets (``_slab``) of about equal size. The window runs within each bucket, and a small table of
bucket aggregates carries the result across bucket boundaries. If no group is oversized, a plain window is used.
Sampling affects only load balancing, never the result.

``order_by`` is always ascending with nulls first (see :func:`descending`) and should be unique within a group.
The input is read more than once: pass a scan or a materialized DataFrame.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from foresift.limits import BATCH_ROWS
from foresift.operators.joins import group_key
from foresift.runtime import SEED, task_count

Order = Sequence[Column | str]

# Limits the size of the sample, the range bounds embedded in the query plan and the broadcast bucket totals.
_MAX_RANGE_BUCKETS = 16_384
_SAMPLES_PER_BUCKET = 32
_BUCKET_KEYS = ["_cut_group", "_slab"]


class _RangeBounds(NamedTuple):
    """Sorted bucket upper bounds (``keys``), their ``count``, and the hashes of the ``groups`` they split."""

    keys: Column
    count: int
    groups: list[int]


def descending(column: Column | str) -> list[Column]:
    """Return sort expressions that put a numeric column in descending order, nulls last."""
    return [F.isnull(column), F.negative(column)]


def _find_range_bounds(keys_df: DataFrame) -> _RangeBounds | None:
    """Sample range bounds for oversized groups, or return None if there are none. ``_key`` starts with ``group``."""
    spark = keys_df.sparkSession
    row_count = keys_df.count()
    bucket_rows = BATCH_ROWS.of(spark)
    if row_count <= bucket_rows:
        return None
    # Buckets are hash-partitioned, so the load is balanced only if there are several buckets per task.
    bucket_count = min(
        max(math.ceil(row_count / bucket_rows), 4 * task_count(spark)),
        _MAX_RANGE_BUCKETS,
        row_count,
    )
    stride = min(_SAMPLES_PER_BUCKET, row_count // bucket_count)
    sample_fraction = bucket_count * stride / row_count

    group_window = Window.partitionBy("_key.group")
    sample = keys_df.sample(sample_fraction, SEED).withColumns(
        {
            "place": F.row_number().over(group_window.orderBy("_key")),
            "size": F.count("*").over(group_window),
        }
    )
    bounds_df = sample.filter(
        (F.col("size") > sample_fraction * bucket_rows) & (F.col("place") % stride == 0)
    )
    bounds_json, count, groups = bounds_df.agg(
        F.to_json(F.collect_list("_key")), F.count("*"), F.collect_set("_key.group")
    ).first()
    if not count:
        return None
    return _RangeBounds(
        F.sort_array(
            F.from_json(F.lit(bounds_json), ArrayType(keys_df.schema["_key"].dataType))
        ),
        count,
        groups,
    )


def _assign_range_buckets(
    df: DataFrame, by: Sequence[str], order_by: Order
) -> DataFrame | None:
    """Add each row's bucket index (``_slab``) and group key (``_cut_group``, null unless the group is split).

    Returns None if no group needs splitting.
    """
    group = group_key(by)
    sort_cols = (
        F.col(column) if isinstance(column, str) else column for column in order_by
    )
    keyed = df.withColumn(
        "_key",
        F.struct(
            F.xxhash64(group).alias("group"),
            *(column.alias(f"term_{i}") for i, column in enumerate(sort_cols)),
        ),
    )
    bounds = _find_range_bounds(keyed.select("_key"))
    if bounds is None:
        return None
    is_oversized = F.expr(
        f"_key.group IN ({', '.join(f'{group_hash}L' for group_hash in bounds.groups)})"
    )
    keyed = keyed.withColumns(
        {"_cut_group": F.when(is_oversized, group), "_slab": F.lit(0)}
    )

    # A row's bucket index is the number of bounds below its key. Each projection is one step of a binary search.
    bucket = F.col("_slab")
    for step in (1 << bit for bit in reversed(range(bounds.count.bit_length()))):
        exceeds_bound = F.col("_cut_group").isNotNull() & (
            F.get(bounds.keys, bucket + (step - 1)) < F.col("_key")
        )
        keyed = keyed.withColumn(
            "_slab", bucket + F.when(exceeds_bound, step).otherwise(0)
        )
    return keyed.drop("_key")


def _group_by_range_bucket(bucketed_df: DataFrame) -> GroupedData:
    return bucketed_df.filter(F.col("_cut_group").isNotNull()).groupBy(_BUCKET_KEYS)


def _apply_bucket_carry(
    partial_df: DataFrame,
    bucket_aggs: DataFrame,
    carry: Column,
    final_exprs: Mapping[str, Column],
) -> DataFrame:
    """Finalize per-bucket results with ``final_exprs``, which may use ``_carry`` (null unless the group is split)."""
    carry_df = bucket_aggs.select(*_BUCKET_KEYS, carry.alias("_carry"))
    return (
        partial_df.join(F.broadcast(carry_df), _BUCKET_KEYS, "left")
        .withColumns(dict(final_exprs))
        .drop(*_BUCKET_KEYS, "_carry")
    )


def with_running_sums(
    df: DataFrame,
    by: Sequence[str],
    order_by: Order,
    sums: Mapping[str, Column],
    totals: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Add per-group running ``sums`` of non-null values, including the current row, and group ``totals``."""
    totals = totals or {}
    bucketed_df = _assign_range_buckets(df, by, order_by)
    window = Window.partitionBy(
        *by, *([] if bucketed_df is None else ["_slab"])
    ).orderBy(*order_by)
    running_window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    full_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    window_exprs = {
        name: F.sum(value).over(running_window) for name, value in sums.items()
    }
    window_exprs |= {
        name: F.sum(value).over(full_window) for name, value in totals.items()
    }
    if bucketed_df is None:
        return df.withColumns(window_exprs)

    value_exprs = {**sums, **totals}
    bucket_aggs = _group_by_range_bucket(bucketed_df).agg(
        *(F.sum(value).alias(name) for name, value in value_exprs.items())
    )
    group_window = Window.partitionBy("_cut_group")
    preceding_window = group_window.orderBy("_slab").rowsBetween(
        Window.unboundedPreceding, -1
    )
    carry = F.struct(
        *(F.sum(name).over(preceding_window).alias(name) for name in sums),
        *(F.sum(name).over(group_window).alias(name) for name in totals),
    )
    final_exprs = {
        name: F.col(name) + F.coalesce(F.col("_carry")[name], F.lit(0)) for name in sums
    }
    final_exprs |= {name: F.coalesce(F.col("_carry")[name], name) for name in totals}
    return _apply_bucket_carry(
        bucketed_df.withColumns(window_exprs), bucket_aggs, carry, final_exprs
    )


def with_row_number(
    df: DataFrame,
    by: Sequence[str],
    order_by: Order,
    position_col: str = "position",
    size: str | None = None,
) -> DataFrame:
    """Number the rows of each group from 1 and, if ``size`` names a column, add the group's row count."""
    one = F.lit(1)
    return with_running_sums(
        df, by, order_by, {position_col: one}, {size: one} if size else None
    )


def with_lag(
    df: DataFrame, by: Sequence[str], column: str, output_col: str
) -> DataFrame:
    """Add the previous value of ``column`` in ascending order. Values must be non-null and distinct per group."""
    bucketed_df = _assign_range_buckets(df, by, [column])
    if bucketed_df is None:
        return df.withColumn(
            output_col, F.lag(column).over(Window.partitionBy(*by).orderBy(column))
        )
    partial_df = bucketed_df.withColumn(
        output_col, F.lag(column).over(Window.partitionBy(*by, "_slab").orderBy(column))
    )
    bucket_aggs = _group_by_range_bucket(bucketed_df).agg(F.max(column).alias("last"))
    carry = F.lag("last").over(Window.partitionBy("_cut_group").orderBy("_slab"))
    return _apply_bucket_carry(
        partial_df, bucket_aggs, carry, {output_col: F.coalesce(output_col, "_carry")}
    )


def with_centred_moving_average(
    df: DataFrame,
    by: Sequence[str],
    position_col: str,
    value_col: str,
    half_width: int,
    output_col: str,
) -> DataFrame:
    """Add the mean of ``value_col`` over rows up to ``half_width`` positions away, truncated at the group's edges.

    Rows are processed in blocks of consecutive positions; those near a boundary are replicated to the adjacent block.
    """
    block_rows = max(BATCH_ROWS.of(df.sparkSession), half_width)
    first_block, own_block, last_block = (
        F.expr(f"(`{position_col}` + {offset}) DIV {block_rows}")
        for offset in (-half_width, 0, half_width)
    )
    window = (
        Window.partitionBy(*by, "_block")
        .orderBy(position_col)
        .rowsBetween(-half_width, half_width)
    )
    replicated_df = df.withColumn(
        "_block", F.explode(F.sequence(first_block, last_block))
    )
    return (
        replicated_df.withColumn(output_col, F.avg(value_col).over(window))
        .filter(F.col("_block") == own_block)
        .drop("_block")
    )


def top_k(
    df: DataFrame,
    order_by: Order,
    k: int,
    by: Sequence[str] = (),
    rank_col: str = "place",
) -> DataFrame:
    """Return the first ``k`` rows of each group, numbered from 1. Here ``order_by`` may use ``desc``.

    Spark keeps only ``k`` rows per group in each task before it shuffles, so large groups cost nothing extra.
    """
    if not by:
        df = df.orderBy(*order_by).limit(k)
    ranked_df = df.withColumn(
        rank_col, F.row_number().over(Window.partitionBy(*by).orderBy(*order_by))
    )
    return ranked_df.filter(F.col(rank_col) <= k)


def dedupe_first(df: DataFrame, keys: Sequence[str], order_by: Order) -> DataFrame:
    """Deduplicate on ``keys``, keeping the first row by ``order_by``; ``dropDuplicates`` keeps an arbitrary one."""
    return top_k(df, order_by, 1, keys, "_place").drop("_place")
