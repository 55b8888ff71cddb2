"""K-means for a range of cluster counts."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from foresift.ml.training import laid_out
from foresift.operators.tiles import as_matrix
from foresift.runtime import (
    SEED,
    run_concurrently,
    register_module_by_value,
    small_table,
)

register_module_by_value(__name__)

_KEYS = ["cluster_count", "cluster_no"]


def _tally(
    clusterings: list[np.ndarray], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield each cluster's row count and sum of squared distances, per batch and clustering."""
    for vectors in (as_matrix(batch["vector"]) for batch in batches if len(batch)):
        for centroids in clusterings:
            k = len(centroids)
            distances = np.column_stack(
                [np.square(vectors - centroid).sum(1) for centroid in centroids]
            )
            assignments = distances.argmin(1)
            yield pa.record_batch(
                {
                    "cluster_count": np.full(k, k, np.int32),
                    "cluster_no": np.arange(k, dtype=np.int32),
                    "row_count": np.bincount(assignments, minlength=k),
                    "cost": np.bincount(assignments, distances.min(1), k),
                }
            )


def kmeans_elbow(
    points: DataFrame,
    cluster_counts: Sequence[int],
    max_iter: int = 20,
    seed: int = SEED,
) -> DataFrame:
    """Run k-means on ``points`` (``id``, ``vector``) for each of the ``cluster_counts``.

    Returns one row per ``cluster_count`` and ``cluster_no`` with ``row_count``, ``centre``, ``cluster_cost``
    (the sum of squared distances) and the clustering's ``total_cost``. Some clusters are empty if there are
    too few distinct points.
    """
    spark = points.sparkSession
    num_rows, num_features = points.agg(F.count("*"), F.max(F.size("vector"))).first()
    vectors_df = points.select("id", array_to_vector("vector").alias("features"))
    features_df = laid_out(vectors_df, num_rows, num_features or 0, len(cluster_counts))

    def fit_centroids(k: int) -> np.ndarray:
        # The block solver fails when there are fewer distinct points than clusters.
        centroids = (
            KMeans(k=k, maxIter=max_iter, seed=seed, solver="row")
            .fit(features_df)
            .clusterCenters()
        )
        return np.array(centroids + centroids[-1:] * (k - len(centroids)))

    clusterings = run_concurrently(
        spark, fit_centroids, cluster_counts if num_rows else []
    )
    rows = (
        (len(centroids), i, centroid)
        for centroids in clusterings
        for i, centroid in enumerate(centroids.tolist())
    )
    centroids_df = small_table(
        spark, rows, "cluster_count int, cluster_no int, centre array<double>"
    )
    stats_df = points.select("vector").mapInArrow(
        partial(_tally, clusterings),
        "cluster_count int, cluster_no int, row_count bigint, cost double",
    )
    costs_df = stats_df.groupBy(_KEYS).agg(
        F.sum("row_count").alias("row_count"), F.sum("cost").alias("cluster_cost")
    )
    total_cost = (
        F.sum("cluster_cost")
        .over(Window.partitionBy("cluster_count"))
        .alias("total_cost")
    )
    return costs_df.join(F.broadcast(centroids_df), _KEYS).select(
        *_KEYS, "row_count", "centre", "cluster_cost", total_cost
    )
