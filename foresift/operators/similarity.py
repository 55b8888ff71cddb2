"""Similarity joins on sets of character n-grams that avoid comparing all pairs of texts.

Both searches deduplicate the texts first, so duplicates add no work. They generate candidates with an equi-join on
signatures and report a pair only after computing its exact Jaccard similarity. Thresholds are fractions
compared using integer arithmetic, so a pair exactly at the threshold qualifies.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from foresift.functions.text import char_ngrams, jaccard
from foresift.limits import TILE_ROWS
from foresift.operators.joins import group_key, join_balanced, estimate_table_bytes
from foresift.operators.ordering import with_row_number
from foresift.runtime import SEED, materialize, task_count

# Maximum slack (unmatched n-grams allowed) for using pair signatures, whose count grows quadratically with it.
_MAX_PAIRED_SLACK = 22
# Each n-gram flips one bit in one of these 64-bit columns, so two texts differ in no more bits than n-grams.
_BITMAP_COLUMNS = ("bits_0", "bits_1")


def _index_distinct_texts(
    df: DataFrame, text: str, gram_length: int, block_cols: Sequence[str]
) -> DataFrame:
    """Return the distinct texts with an ``id``, their ``grams`` and a blocking key (``block``) that matches share."""
    distinct_texts = (
        df.select(F.col(text).alias("text"), group_key(block_cols).alias("block"))
        .dropna()
        .distinct()
    )
    repartitioned = distinct_texts.repartition(task_count(df.sparkSession), "text")
    return materialize(
        repartitioned.withColumns(
            {
                "id": F.monotonically_increasing_id(),
                "grams": char_ngrams(F.col("text"), gram_length),
            }
        )
    )


def _verify(candidates: DataFrame, texts: DataFrame, threshold: Fraction) -> DataFrame:
    """Return ``text_a``, ``text_b`` and ``similarity`` for the candidate pairs that meet the threshold."""
    pairs = materialize(candidates.select("id_a", "id_b").distinct())
    lookup_bytes = estimate_table_bytes(texts)
    for side in "ab":
        lookup = texts.toDF(*(f"{name}_{side}" for name in texts.columns))
        pairs = join_balanced(pairs, lookup, [f"id_{side}"], lookup_bytes=lookup_bytes)
    overlap = F.size(F.array_intersect("grams_a", "grams_b"))
    total_size = F.size("grams_a") + F.size("grams_b")
    meets_threshold = (
        overlap * (threshold.numerator + threshold.denominator)
        >= total_size * threshold.numerator
    )
    return pairs.filter(
        (F.col("block_a") == F.col("block_b")) & meets_threshold
    ).select(
        "text_a",
        "text_b",
        jaccard(F.col("grams_a"), F.col("grams_b")).alias("similarity"),
    )


def _ceil_product_sql(fraction: Fraction, whole: str) -> str:
    return f"int(({whole} * {fraction.numerator}L + {fraction.denominator - 1}) DIV {fraction.denominator})"


def _prefix_signatures(
    ordered: DataFrame, min_overlap_ratio: Fraction, paired: str, single: str, side: str
) -> DataFrame:
    """Generate prefix signatures for texts that must share ``min_overlap_ratio`` of their n-grams with a match.

    The rarest shared n-gram is then among a text's first ``slack + 1`` n-grams, and the two rarest among its
    first ``slack + 2``. ``reach`` is the maximum overlap of two texts if the signature is the rarest they share.
    """
    slack = f"size - {_ceil_product_sql(min_overlap_ratio, 'size')}"
    second_positions = ordered.selectExpr(
        "*",
        f"{slack} AS slack",
        f"{paired} AS paired",
        f"{single} AS single",
        f"explode(sequence(0, least({slack} + 1, size - 1))) AS second",
    )
    # A single n-gram signature is encoded as that n-gram paired with itself.
    position_pairs = second_positions.selectExpr(
        "*", "explode(sequence(IF(paired, 0, second), second)) AS first"
    )
    return position_pairs.filter(
        "first < second OR (single AND second <= slack)"
    ).selectExpr(
        "xxhash64(block, rarest[first], rarest[second]) AS signature",
        f"id AS id_{side}",
        f"size AS size_{side}",
        f"size - second + int(first < second) AS reach_{side}",
        *(f"{column} AS {column}_{side}" for column in _BITMAP_COLUMNS),
    )


def find_similar_texts(
    df: DataFrame,
    text: str,
    gram_length: int,
    threshold: Fraction,
    block_cols: Sequence[str] = (),
) -> DataFrame:
    """Return every unordered pair of distinct texts that match on ``block_cols`` and meet the Jaccard ``threshold``.

    Uses prefix and positional filtering (Xiao, Wang, Lin and Yu, 2008) on pairs of rare n-grams. A small
    alphabet has few distinct n-grams, so in a large table no single n-gram is selective, but a pair still is.
    A bitmap filter (Sandes, Teodoro and Melo, 2020) prunes chance matches within the
    join, so those pairs, whose count grows quadratically, are never shuffled.
    """
    if not 0 < threshold <= 1:
        raise ValueError(
            f"The threshold must lie above 0 and at most 1, not {threshold}"
        )
    texts = _index_distinct_texts(df, text, gram_length, block_cols)
    grams = texts.select(
        "id", F.xxhash64("block").alias("block"), F.explode("grams").alias("gram")
    )
    gram_counts = materialize(grams.groupBy("gram").count())
    code = (
        F.col("position")
        .cast("int" if gram_counts.count() < 2**31 else "bigint")
        .alias("code")
    )
    gram_codes = materialize(
        with_row_number(gram_counts, [], ["count", "gram"]).select("gram", code)
    )
    encoded_grams = join_balanced(grams, gram_codes, ["gram"])
    sorted_codes = F.sort_array(F.collect_list("code"))
    bit = f"int(pmod(xxhash64(gram), {64 * len(_BITMAP_COLUMNS)}))"
    bitmap = (
        F.expr(
            f"bit_xor(IF({bit} DIV 64 = {index}, shiftleft(1L, {bit} % 64), 0L)) AS {column}"
        )
        for index, column in enumerate(_BITMAP_COLUMNS)
    )
    ordered = encoded_grams.groupBy("id", "block").agg(
        sorted_codes.alias("rarest"), F.expr("int(count(*)) AS size"), *bitmap
    )
    ordered = materialize(ordered)

    # The smaller text of a pair determines the signature type, so the larger one emits every type that may apply.
    min_size = math.floor(1 / threshold) + 1
    max_size = math.floor(_MAX_PAIRED_SLACK / max(1 - threshold, Fraction(1, 100)))
    paired = f"(size BETWEEN {min_size} AND {max_size})"
    smaller = _prefix_signatures(
        ordered, 2 * threshold / (1 + threshold), paired, f"NOT {paired}", "a"
    )
    min_match_size = _ceil_product_sql(threshold, "size")
    larger = _prefix_signatures(
        ordered,
        threshold,
        f"size >= {min_size} AND {min_match_size} <= {max_size}",
        f"{min_match_size} < {min_size} OR size > {max_size}",
        "b",
    )
    min_overlap = _ceil_product_sql(threshold / (1 + threshold), "(size_a + size_b)")
    joined = join_balanced(
        larger, smaller, ["signature"], hot_rows=TILE_ROWS.of(df.sparkSession)
    )
    candidates = joined.filter(
        f"IF(size_a = size_b, id_a < id_b, size_a < size_b) AND least(reach_a, reach_b) >= {min_overlap}"
    )
    hamming_distance = " + ".join(
        f"bit_count({column}_a ^ {column}_b)" for column in _BITMAP_COLUMNS
    )
    # Integer codes are cheaper to shuffle and faster to intersect than n-gram strings.
    encoded_texts = materialize(
        texts.drop("grams").join(
            ordered.selectExpr("id", "rarest AS grams").hint("merge"), "id"
        )
    )
    return _verify(
        candidates.filter(f"{hamming_distance} <= size_a + size_b - 2 * {min_overlap}"),
        encoded_texts,
        threshold,
    )


def find_similar_texts_approx(
    df: DataFrame,
    text: str,
    gram_length: int,
    threshold: Fraction,
    *,
    band_rows: int = 8,
    miss_rate: float = 0.003,
) -> DataFrame:
    """Approximate :func:`find_similar_texts` using banded MinHash LSH (Broder, 1997).

    A pair exactly at the threshold is missed with probability ``miss_rate``; more similar pairs less often.
    Each text has a fixed number of signatures, computed independently of the other texts.
    """
    band_match_prob = float(threshold) ** band_rows
    num_bands = (
        1
        if band_match_prob == 1
        else math.ceil(math.log(miss_rate) / math.log1p(-band_match_prob))
    )
    texts = _index_distinct_texts(df, text, gram_length, ())
    grams = texts.select(
        "id", F.size("grams").alias("size"), F.explode("grams").alias("gram")
    )
    banded = grams.selectExpr(
        "id", "size", f"xxhash64({SEED}, gram) AS code"
    ).selectExpr("*", f"explode(sequence(1, {num_bands})) AS band")
    min_hashes = ", ".join(
        f"min(xxhash64(code, band * {band_rows} + {row}))" for row in range(band_rows)
    )
    signatures = banded.groupBy("id", "size", "band").agg(
        F.expr(f"xxhash64(band, {min_hashes}) AS signature")
    )
    signatures = materialize(signatures.drop("band"))
    left, right = (
        signatures.toDF(f"id_{side}", f"size_{side}", "signature") for side in "ab"
    )
    joined = join_balanced(
        left, right, ["signature"], hot_rows=TILE_ROWS.of(df.sparkSession)
    )
    size_filter = f"least(size_a, size_b) >= {_ceil_product_sql(threshold, 'greatest(size_a, size_b)')}"
    return _verify(joined.filter(f"id_a < id_b AND {size_filter}"), texts, threshold)


def cross_source_matches(
    pairs: DataFrame, listings: DataFrame, source: str, text: str
) -> DataFrame:
    """Expand pairs of similar texts into pairs of listings from different sources, including exact text matches.

    ``listings`` has one row per source and text. The output contains its columns twice, with the suffix ``_a`` for
    the source that sorts first and ``_b`` for the other, followed by ``similarity``.
    """
    symmetric_pairs = pairs.selectExpr(
        "stack(2, text_a, text_b, text_b, text_a)", "similarity"
    )
    self_pairs = listings.select(text, text, F.lit(1.0)).distinct()
    matches = symmetric_pairs.union(self_pairs).toDF(
        f"{text}_a", f"{text}_b", "similarity"
    )
    sides = [
        listings.toDF(*(f"{name}_{side}" for name in listings.columns)) for side in "ab"
    ]
    joined = matches.join(sides[0], f"{text}_a").join(sides[1], f"{text}_b")
    cross_source = joined.filter(F.col(f"{source}_a") < F.col(f"{source}_b"))
    return cross_source.select(*sides[0].columns, *sides[1].columns, "similarity")
