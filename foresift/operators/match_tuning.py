"""Evaluate n-gram lengths and similarity thresholds for fuzzy matching, using keys as the ground truth.

True pairs are counted exactly with an equi-join on the key. False positives are too many to enumerate: at a
low threshold nearly every pair matches. To estimate their count, items are hashed into a ring of blocks, and each
block is compared with itself and the next blocks on the ring. Every pair is sampled with the same known probability,
independently of any other pair, so the error of the estimate is known regardless of the data distribution.
The maximum block offset grows until the error is within tolerance or the count is exact. A high threshold may
yield too few matches to estimate by sampling, so those are enumerated with the exact similarity join instead.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from foresift.functions.numeric import divide_or_zero
from foresift.functions.text import char_ngrams
from foresift.limits import TILE_ROWS
from foresift.operators.metrics import f1_score
from foresift.operators.overlap import cross_source_pairs
from foresift.operators.reshape import distinct_values, stack
from foresift.operators.similarity import cross_source_matches, find_similar_texts
from foresift.operators.tiles import reduce_tiles, sparse_dot_products
from foresift.runtime import (
    SEED,
    materialize,
    register_module_by_value,
    small_table,
    task_count,
)

register_module_by_value(__name__)

_CONFIDENCE_Z_SCORE = 5
# Added to the observed count when estimating its error, so that an empty sample does not imply zero error.
_PSEUDOCOUNT_PAIRS = 5
# At or above this threshold, the exact join prunes enough candidates to enumerate all matches.
_MIN_JOIN_THRESHOLD_PERCENT = 50
_PARAM_COLUMNS = ["gram_length", "threshold_percent"]


def _with_ngrams(
    items: DataFrame, source: str, key: str, text: str, gram_lengths: Sequence[int]
) -> DataFrame:
    """Return ``source``, ``key``, n-gram hashes (``codes``) and n-gram count (``size``) per item and ``gram_length``."""
    hashes = {
        n: F.transform(char_ngrams(F.col(text), n), lambda gram: F.xxhash64(gram))
        for n in gram_lengths
    }
    ngrams_df = items.repartition(task_count(items.sparkSession), source, key).select(
        F.col(source).alias("source"),
        F.col(key).alias("key"),
        stack(hashes, "gram_length", "codes"),
    )
    return materialize(ngrams_df.withColumn("size", F.size("codes")))


def _count_true_matches(ngrams_df: DataFrame, params_df: DataFrame) -> DataFrame:
    """Count the exact ``true_positives`` and ``false_negatives`` for each parameter combination."""
    pairs = cross_source_pairs(ngrams_df, ["gram_length", "key"], "source").selectExpr(
        "gram_length",
        "size(array_intersect(a.codes, b.codes)) AS shared",
        "a.size + b.size AS sizes",
    )
    histogram = pairs.groupBy(
        "gram_length", F.expr("100L * shared DIV (sizes - shared) AS percent")
    ).count()
    return (
        params_df.join(histogram, "gram_length", "left")
        .groupBy(_PARAM_COLUMNS)
        .agg(
            F.expr("sum(IF(percent >= threshold_percent, count, 0)) AS true_positives"),
            F.expr("sum(IF(percent < threshold_percent, count, 0)) AS false_negatives"),
        )
    )


def _count_tile_false_positives(
    thresholds: list[int], left: pa.Table, right: pa.Table
) -> pa.Table:
    """Count the pairs across two blocks that meet each similarity threshold but differ in both source and key."""
    left_sizes, right_sizes = (
        side["size"].to_numpy().astype(np.float64) for side in (left, right)
    )
    labels = [
        (left[name].to_numpy(), right[name].to_numpy()) for name in ("source", "key")
    ]
    histogram = np.zeros(101, np.int64)
    for chunk, intersection in sparse_dot_products(left, right):
        jaccard_percent = (
            100 * intersection / (left_sizes[chunk, None] + right_sizes - intersection)
        ).astype(np.uint8)
        for left_labels, right_labels in labels:
            jaccard_percent *= left_labels[chunk, None] != right_labels
        histogram += np.bincount(jaccard_percent.ravel(), minlength=101)
    cumulative_counts = histogram[::-1].cumsum()[::-1][thresholds]
    # Comparing a block with itself counts each pair twice.
    pair_counts = (
        cumulative_counts if left["offset"][0].as_py() else cumulative_counts // 2
    )
    lengths = left["gram_length"].take([0] * len(thresholds))
    return pa.table(
        {"gram_length": lengths, "threshold_percent": thresholds, "seen": pair_counts}
    )


def _count_false_positives_at_offsets(
    ngrams_df: DataFrame,
    num_blocks: int,
    offsets: range,
    lengths: list[int],
    thresholds: list[int],
) -> DataFrame:
    """Count false positives (``newly_seen``) per parameter combination between blocks at the given ring ``offsets``."""
    bucketed = ngrams_df.filter(F.col("gram_length").isin(lengths)).select(
        "gram_length",
        F.pmod(F.xxhash64(F.lit(SEED), "source", "key"), F.lit(num_blocks)).alias(
            "block"
        ),
        F.xxhash64("source").alias("source"),
        F.xxhash64("key").alias("key"),
        "size",
        "codes",
        F.explode(F.sequence(F.lit(offsets[0]), F.lit(offsets[-1]))).alias("offset"),
    )
    length_index = F.array_position(F.lit(lengths), F.col("gram_length")) - 1
    first_tile = (F.col("offset") * len(lengths) + length_index) * num_blocks
    counts = reduce_tiles(
        bucketed.withColumn("tile", first_tile + F.col("block")),
        bucketed.withColumn(
            "tile", first_tile + (F.col("block") + F.col("offset")) % num_blocks
        ),
        len(offsets) * len(lengths) * num_blocks,
        partial(_count_tile_false_positives, thresholds),
        "gram_length int, threshold_percent int, seen bigint",
    )
    return counts.groupBy(_PARAM_COLUMNS).agg(F.sum("seen").alias("newly_seen"))


def _estimate_false_positives(
    true_counts: DataFrame,
    ngrams_df: DataFrame,
    gram_lengths: Sequence[int],
    thresholds: list[int],
    tolerance: float,
) -> DataFrame:
    """Estimate ``false_positives``, sampling until the exact join can resolve any imprecise (``is_vague``) estimates."""
    block_rows = TILE_ROWS.of(ngrams_df.sparkSession) / 2
    # With an odd number of blocks, each pair of blocks has exactly one offset of at most half the ring.
    num_blocks = math.ceil(ngrams_df.count() / len(gram_lengths) / block_rows) | 1
    observed = F.col("seen")
    sample_rate = F.col("chance")
    error_margin = (
        _CONFIDENCE_Z_SCORE
        * F.sqrt((observed + _PSEUDOCOUNT_PAIRS) * (1 - sample_rate))
        / sample_rate
    )
    is_imprecise = error_margin > tolerance * (
        F.col("true_positives") + observed / sample_rate
    )

    counts = true_counts.withColumns({"seen": F.lit(0), "chance": F.lit(0.0)})
    lengths, min_offset = list(gram_lengths), 0
    while lengths:
        max_offset = min(2 * min_offset + 1, num_blocks // 2)
        new_counts = _count_false_positives_at_offsets(
            ngrams_df,
            num_blocks,
            range(min_offset, max_offset + 1),
            lengths,
            thresholds,
        )
        updates = {
            "seen": observed + F.coalesce("newly_seen", F.lit(0)),
            "chance": F.when(
                F.col("gram_length").isin(lengths), (2 * max_offset + 1) / num_blocks
            ).otherwise(sample_rate),
        }
        counts = materialize(
            counts.join(new_counts, _PARAM_COLUMNS, "left")
            .withColumns(updates)
            .drop("newly_seen")
        )
        min_offset = max_offset + 1
        # If the next iteration covers the rest of the ring, it makes every count exact, so no join is needed.
        is_joinable = (
            F.col("threshold_percent") >= _MIN_JOIN_THRESHOLD_PERCENT
        ) & F.lit(2 * min_offset + 1 < num_blocks // 2)
        is_active = F.col("gram_length").isin(lengths)
        lengths = distinct_values(
            counts.filter(is_active & is_imprecise & ~is_joinable), "gram_length"
        )
    return counts.withColumns(
        {
            "false_positives": F.round(observed / sample_rate).cast("bigint"),
            "is_vague": is_imprecise,
        }
    )


def _refine_with_exact_join(counts: DataFrame, items: DataFrame) -> DataFrame:
    """Recount imprecise ``false_positives`` exactly, with one join per n-gram length at its lowest affected threshold."""
    for length, min_threshold in (
        counts.filter("is_vague")
        .groupBy("gram_length")
        .min("threshold_percent")
        .collect()
    ):
        pairs = find_similar_texts(items, "text", length, Fraction(min_threshold, 100))
        false_matches = cross_source_matches(pairs, items, "source", "text").filter(
            "NOT key_a <=> key_b"
        )
        ngrams = [char_ngrams(F.col(f"text_{side}"), length) for side in "ab"]
        jaccard_percent = F.floor(
            100 * F.size(F.array_intersect(*ngrams)) / F.size(F.array_union(*ngrams))
        )
        thresholds = F.explode(
            F.sequence(F.lit(min_threshold), jaccard_percent.cast("int"))
        ).alias("threshold_percent")
        has_exact_count = (F.col("gram_length") == length) & (
            F.col("threshold_percent") >= min_threshold
        )
        refined_count = F.when(
            has_exact_count, F.coalesce("count", F.lit(0))
        ).otherwise(F.col("false_positives"))
        joined = counts.join(
            false_matches.select(thresholds).groupBy("threshold_percent").count(),
            "threshold_percent",
            "left",
        )
        counts = joined.withColumn("false_positives", refined_count).drop("count")
    return counts


def sweep_thresholds(
    items: DataFrame,
    source: str,
    key: str,
    text: str,
    gram_lengths: Sequence[int],
    threshold_percents: Sequence[int],
    tolerance: float = 0.05,
) -> DataFrame:
    """Compute precision, recall and F1 of cross-source matching for each n-gram length and threshold (1 to 100).

    ``items`` must have one row per source and key. The error in ``false_positives`` is within ``tolerance`` times
    the number of predicted pairs; a tolerance of 0 gives exact counts. ``best_for_length`` and ``best_overall``
    flag the highest F1, with ties broken by precision and then recall.
    """
    param_grid = [
        (length, percent) for length in gram_lengths for percent in threshold_percents
    ]
    params_df = small_table(
        items.sparkSession, param_grid, "gram_length int, threshold_percent int"
    )
    ngrams_df = _with_ngrams(items, source, key, text, gram_lengths)
    true_counts = _count_true_matches(ngrams_df, params_df)
    counts = _estimate_false_positives(
        true_counts, ngrams_df, gram_lengths, list(threshold_percents), tolerance
    )
    counts = _refine_with_exact_join(
        counts, items.select(source, key, text).toDF("source", "key", "text")
    )

    true_positives = F.col("true_positives")
    predicted = true_positives + F.col("false_positives")
    actual = true_positives + F.col("false_negatives")
    scored = counts.select(
        *_PARAM_COLUMNS,
        "true_positives",
        "false_positives",
        "false_negatives",
        divide_or_zero(true_positives, predicted).alias("match_precision"),
        divide_or_zero(true_positives, actual).alias("match_recall"),
        f1_score(true_positives, predicted, actual).alias("f1"),
    )
    rank_window = Window.orderBy(
        F.desc("f1"), F.desc("match_precision"), F.desc("match_recall"), *_PARAM_COLUMNS
    )
    return scored.withColumns(
        {
            "best_for_length": F.row_number().over(
                rank_window.partitionBy("gram_length")
            )
            == 1,
            "best_overall": F.row_number().over(rank_window) == 1,
        }
    )
