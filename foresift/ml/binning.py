"""Quantile binning of features for histogram-based tree training."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from foresift.operators.ordering import with_running_sums
from foresift.operators.tiles import as_matrix
from foresift.runtime import materialize, register_module_by_value

register_module_by_value(__name__)


def _value_counts(df: DataFrame, steps: int | None) -> DataFrame:
    """Count the occurrences (``copies``) of each ``feature`` and ``value`` within each batch."""

    def summarize_column(column: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        values, counts = np.unique(column, return_counts=True)
        if steps is None or len(values) <= steps:
            return values, counts
        cumulative_counts = counts.cumsum()
        is_boundary = np.diff(cumulative_counts * steps // len(column), prepend=0) > 0
        # Keep rare values from being merged into the frequent value that follows them.
        is_boundary[:-1] |= counts[1:] * steps > len(column)
        return values[is_boundary], np.diff(cumulative_counts[is_boundary], prepend=0)

    def count_values(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            values, counts = zip(*map(summarize_column, as_matrix(batch["vector"]).T))
            feature = np.arange(len(values), dtype=np.int32).repeat([*map(len, values)])
            yield pa.record_batch(
                {
                    "feature": feature,
                    "value": np.hstack(values),
                    "copies": np.hstack(counts),
                }
            )

    vectors_df = df.select(vector_to_array("features").alias("vector"))
    return vectors_df.mapInArrow(
        count_values, "feature int, value double, copies bigint"
    )


def compute_bin_edges(
    df: DataFrame, num_features: int, max_bins: int, steps: int | None = None
) -> list[np.ndarray]:
    """Return each feature's upper bin edges: one bin per value for low-cardinality features, otherwise quantiles.

    Rows are not sampled. With ``steps``, each batch is summarized by about that many quantiles instead of all its
    values, so an edge may have a relative rank error of about ``1 / steps``.
    """
    count_col = F.col("copies")
    counts_df = materialize(
        _value_counts(df, steps)
        .groupBy("feature", "value")
        .agg(F.sum(count_col).alias("copies"))
    )
    cumulative_df = with_running_sums(
        counts_df,
        ["feature"],
        ["value"],
        {"reached": count_col},
        {"total": count_col, "levels": F.lit(1)},
    )
    is_edge = f"levels <= {max_bins} OR reached * {max_bins} DIV total > (reached - copies) * {max_bins} DIV total"
    edges_df = (
        cumulative_df.filter(f"reached < total AND ({is_edge})")
        .groupBy("feature")
        .agg(F.collect_list("value"))
    )
    edges_by_feature = dict(edges_df.collect())
    return [
        np.sort(edges_by_feature.get(feature, [])) for feature in range(num_features)
    ]


def assign_bins(
    vectors: pa.Array, edges: Sequence[np.ndarray], max_bins: int
) -> np.ndarray:
    """Return the bin index of every feature value in ``vectors``."""
    bin_indices = np.empty((len(vectors), len(edges)), np.min_scalar_type(max_bins))
    for feature, values in enumerate(as_matrix(vectors).T):
        bin_indices[:, feature] = np.searchsorted(edges[feature], values)
    return bin_indices
