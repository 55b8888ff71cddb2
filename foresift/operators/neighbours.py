"""Exact and approximate k-nearest-neighbour search by Euclidean distance, and k-NN classification.

The points are partitioned into Voronoi cells around k-means centroids. A query first searches its own cell,
which bounds the distance to its k-th neighbour. It then probes only the cells whose boundary lies within that
distance, so the result is exact. Approximate search probes only those within a fraction of that distance.
Within a probed cell, projections onto pivot directions prune the points that are too far from the query.
Distances are computed in blocks of bounded size, and each block emits only the top ``k`` per query.

Queries that probe few cells are replicated to them. In high dimensions the probe count grows with the table, so
queries are grouped into blocks instead, and each block scans the materialized points without another shuffle.

Queries and points have the columns ``space`` (int), ``id`` (bigint), ``label`` (int) and ``vector``.
Spaces are independent searches that run together, such as one per class or per fold.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from functools import partial
from itertools import chain, groupby

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from foresift.limits import TILE_ROWS
from foresift.operators.ordering import top_k
from foresift.operators.profiling import group_centroids
from foresift.operators.reshape import collect_categories
from foresift.operators.tiles import (
    as_matrix,
    chunk_slices,
    top_k_indices_per_row,
    map_tiles,
)
from foresift.runtime import (
    run_concurrently,
    materialize,
    register_module_by_value,
    small_table,
    task_count,
)

register_module_by_value(__name__)

EXACT = 1.0
# Neighbours lie in all directions, so few are directly across a cell boundary. This fraction of the search radius
# gives at least 95% recall in 12 or more dimensions, while probing only a small share of the cells.
APPROXIMATE = 0.4

# Number of pivot directions used to group a block's queries, and number of queries that share one candidate set.
_NUM_PIVOTS = 16
_QUERY_BATCH_ROWS = 48

# Replicate queries to the cells they probe only if the average number of copies is within this limit.
_MAX_REPLICATION_FACTOR = 4
# Sizes, in tiles, of the query block held by a task and of each chunk of points (slab) that it scans.
_BLOCK_TILES, _SLAB_TILES = 4, 8

_POINT_COLUMNS = ["space", "id", "label", "vector"]
_POINT_SCHEMA = "space int, id bigint, label int, vector array<double>"
_NEIGHBOUR_SCHEMA = "space int, id bigint, label int, neighbour_id bigint, neighbour_label int, distance double"


def _squared_distances(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return (left * left).sum(1)[:, None] - 2 * left @ right.T + (right * right).sum(1)


def _find_cells_in_range(
    vectors: np.ndarray, centres: np.ndarray, probe_radius: np.ndarray | None
) -> np.ndarray:
    """Return a mask of each vector's own cell or, given a ``probe_radius``, of all cells within that distance."""
    sq_distances = _squared_distances(vectors, centres)
    nearest_cell = sq_distances.argmin(1)
    if probe_radius is None:
        return nearest_cell[:, None] == np.arange(len(centres))
    # Far from the origin, squared distances lose precision to cancellation. The tolerance includes borderline cells.
    tolerance = (
        1e-12
        * (
            (np.square(vectors).sum(1) + np.square(probe_radius))[:, None]
            + np.square(centres).sum(1)
        )
        + 1e-300
    )
    centre_distances = np.sqrt(
        np.abs(_squared_distances(centres[nearest_cell], centres)) + tolerance
    )
    # This equals the distance to the boundary with another cell, times twice the distance between the two centroids.
    sq_distance_gap = sq_distances - sq_distances.min(1, keepdims=True)
    return sq_distance_gap <= 2 * centre_distances * probe_radius[:, None] + tolerance


def _assign_cells(
    centres: Broadcast, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Add a ``cells`` column with each row's own cell or, given a ``reach`` column, all cells within that distance."""
    for batch in batches:
        for space in batch["space"].unique():
            space_batch = batch.filter(batch["space"].to_numpy() == space.as_py())
            first_cell, centroids = centres.value[space.as_py()]
            for rows in (
                space_batch[chunk] for chunk in chunk_slices(len(space_batch))
            ):
                probe_radius = (
                    rows["reach"].to_numpy() if "reach" in rows.column_names else None
                )
                cell_mask = _find_cells_in_range(
                    as_matrix(rows["vector"]), centroids, probe_radius
                )
                cells = (first_cell + cell_mask.nonzero()[1]).astype(np.int32)
                offsets = np.concatenate([[0], cell_mask.sum(1).cumsum()]).astype(
                    np.int32
                )
                yield rows.append_column(
                    "cells", pa.ListArray.from_arrays(offsets, cells)
                )


def _select_pivot_directions(vectors: np.ndarray) -> np.ndarray:
    """Return a few dominant directions of ``vectors``, as rows with norm at most 1."""

    def normalize(rows: np.ndarray) -> np.ndarray:
        return rows / np.linalg.norm(rows, axis=1, keepdims=True).clip(min=1e-100)

    pivots = normalize(vectors[:_NUM_PIVOTS])
    for _ in range(2):
        assignments = (vectors @ pivots.T).argmax(1)
        pivots = normalize((assignments == np.unique(assignments)[:, None]) @ vectors)
    return pivots


def iter_candidate_batches(
    query_vectors: np.ndarray, point_vectors: np.ndarray, radius: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield batches of query indices, each with the indices of the points that may lie within their ``radius``.

    The projection onto a pivot direction is a lower bound on distance, so points whose projection falls more than
    ``radius`` below a query's can be pruned. Coordinates must lie between -1 and 1.
    """
    pivots = _select_pivot_directions(query_vectors)
    query_projections = query_vectors @ pivots.T
    assignments = query_projections.argmax(1)
    lower_bound = query_projections.max(1) - radius - 1e-9
    for pivot, point_projections in enumerate(pivots @ point_vectors.T):
        query_idx = np.flatnonzero(
            (assignments == pivot) & (lower_bound <= point_projections.max())
        )
        query_idx = query_idx[np.argsort(lower_bound[query_idx])]
        for start in range(0, len(query_idx), _QUERY_BATCH_ROWS):
            yield np.sort(query_idx[start : start + _QUERY_BATCH_ROWS]), np.flatnonzero(
                point_projections >= lower_bound[query_idx[start]]
            )


def _iter_candidate_pairs(
    query_vectors: np.ndarray, point_vectors: np.ndarray, radius: np.ndarray, k: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield candidate (query, point) index pairs that include each query's ``k`` nearest points within its radius.

    Candidates come from a single-precision matrix product, with a margin that covers its rounding errors.
    """
    origin = point_vectors.mean(0)
    float32_info = np.finfo(np.float32)
    scale = (
        max(
            np.abs(vectors - origin).max(initial=0)
            for vectors in (query_vectors, point_vectors)
        )
        or 1.0
    )
    scaled = [(vectors - origin) / scale for vectors in (query_vectors, point_vectors)]
    query_vectors, point_vectors = (vectors.astype(np.float32) for vectors in scaled)
    query_norms = np.square(query_vectors).sum(1)
    point_norms = np.square(point_vectors).sum(1)
    sq_radius = np.square(radius / scale)
    relative_error = 8 * (point_vectors.shape[1] + 4) * float32_info.eps

    def with_margin(squared_distance: np.ndarray, query_idx: np.ndarray) -> np.ndarray:
        bound = (
            squared_distance * (1 + relative_error)
            - query_norms[query_idx] * (1 - relative_error)
            + float32_info.tiny
        )
        return bound.clip(max=float32_info.max).astype(np.float32)

    for query_batch, candidates in iter_candidate_batches(*scaled, radius / scale):
        # Squared distances minus the query's squared norm, which does not affect the ranking.
        scores = (
            point_norms[candidates]
            + (-2 * query_vectors[query_batch]) @ point_vectors[candidates].T
        )
        rows_in_range = np.flatnonzero(
            scores.min(1) <= with_margin(sq_radius[query_batch], query_batch)
        )
        scores, query_idx, kth_idx = (
            scores[rows_in_range],
            query_batch[rows_in_range],
            min(k, len(candidates)) - 1,
        )
        kth_sq_distance = (
            np.partition(scores, kth_idx)[:, kth_idx] + query_norms[query_idx]
        )
        row_idx, candidate_idx = (
            scores
            <= with_margin(
                np.minimum(kth_sq_distance, sq_radius[query_idx]), query_idx
            )[:, None]
        ).nonzero()
        yield query_idx[row_idx], candidates[candidate_idx]


def _find_nearest_within_radius(
    query_vectors: np.ndarray, point_vectors: np.ndarray, radius: np.ndarray, k: int
) -> list[np.ndarray]:
    """Return query indices, point indices and distances for each query's ``k`` nearest points within its radius.

    Distances are computed from coordinate differences, so equal vectors are at exactly 0 and duplicates tie
    exactly, regardless of which block they are in.
    """
    results = [(np.empty(0, int), np.empty(0, int), np.empty(0))]
    for query_idx, point_idx in _iter_candidate_pairs(
        query_vectors, point_vectors, radius, k
    ):
        distance = np.sqrt(
            np.square(query_vectors[query_idx] - point_vectors[point_idx]).sum(1)
        )
        top_idx = top_k_indices_per_row(query_idx, distance, k)
        top_idx = top_idx[distance[top_idx] <= radius[query_idx[top_idx]]]
        results.append((query_idx[top_idx], point_idx[top_idx], distance[top_idx]))
    return [np.concatenate(arrays) for arrays in zip(*results)]


def _search_tile(k: int, queries: pa.Table, points: pa.Table) -> pa.Table:
    """Return each query's ``k`` nearest points in a tile, limited to those within its ``radius``."""
    points = points.sort_by("id")
    query_vectors = as_matrix(queries["vector"])
    point_vectors = as_matrix(points["vector"])
    radius = queries["radius"].to_numpy()
    query_idx, point_idx, distance = _find_nearest_within_radius(
        query_vectors, point_vectors, radius, k
    )
    columns = {name: queries[name].take(query_idx) for name in ("space", "id", "label")}
    columns |= {
        f"neighbour_{name}": points[name].take(point_idx) for name in ("id", "label")
    }
    return pa.table({**columns, "distance": distance})


class _QueryBlock:
    """Queries from one space, each with its running ``k`` nearest neighbours from outside its own cell."""

    def __init__(self, queries: pa.Table, centres: Broadcast, k: int):
        self.queries, self.k = queries, k
        self.sought = as_matrix(queries["vector"])
        self.radius = queries["radius"].to_numpy().copy()
        self.first_cell, centroids = centres.value[queries["space"][0].as_py()]
        probe_radius = queries["reach"].to_numpy()
        self.visits = np.hstack(
            [
                _find_cells_in_range(
                    self.sought[chunk], centroids, probe_radius[chunk]
                ).T
                for chunk in chunk_slices(len(probe_radius))
            ]
        )
        self.visits[
            queries["cell"].to_numpy() - self.first_cell, np.arange(len(probe_radius))
        ] = False
        self.distances = np.full((len(probe_radius), k), np.inf)
        self.ids = np.zeros((len(probe_radius), k), np.int64)
        self.labels = np.zeros((len(probe_radius), k))

    def meet(self, points: pa.Table) -> None:
        """Update the running top ``k`` with ``points``, which must belong to one cell and be sorted by id."""
        active_queries = np.flatnonzero(
            self.visits[points["cell"][0].as_py() - self.first_cell]
        )
        if not len(active_queries):
            return
        point_vectors = as_matrix(points["vector"])
        query_idx, point_idx, distance = _find_nearest_within_radius(
            self.sought[active_queries],
            point_vectors,
            self.radius[active_queries],
            self.k,
        )
        updated_idx = np.unique(active_queries[query_idx])
        state_arrays = (self.distances, self.ids, self.labels)
        merged_query_idx = np.concatenate(
            [updated_idx.repeat(self.k), active_queries[query_idx]]
        )
        candidates = (
            distance,
            points["id"].to_numpy()[point_idx],
            points["label"].to_numpy()[point_idx],
        )
        merged = [
            np.concatenate([state[updated_idx].ravel(), new_values])
            for state, new_values in zip(state_arrays, candidates)
        ]
        order = np.lexsort((merged[1], merged[0], merged_query_idx))
        top_idx = order[
            np.searchsorted(merged_query_idx[order], updated_idx)[:, None]
            + np.arange(self.k)
        ]
        for state, values in zip(state_arrays, merged):
            state[updated_idx] = values[top_idx]
        self.radius[updated_idx] = np.minimum(
            self.radius[updated_idx], self.distances[updated_idx, -1]
        )

    def found(self) -> pa.Table:
        valid_mask = np.isfinite(self.distances)
        columns = {
            name: self.queries[name].take(valid_mask.nonzero()[0])
            for name in ("space", "id", "label")
        }
        labels = pa.array(self.labels[valid_mask], from_pandas=True).cast(pa.int32())
        neighbours = {
            "neighbour_id": self.ids[valid_mask],
            "neighbour_label": labels,
            "distance": self.distances[valid_mask],
        }
        return pa.table(columns | neighbours)


def _search_stream(
    centres: Broadcast, k: int, tile_rows: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield the nearest neighbours for each block of ``queries`` from consecutive rows pairing it with ``points``."""

    def deserialize(serialized: pa.Array) -> pa.Table:
        return pa.ipc.open_stream(serialized[0].as_buffer()).read_all()

    pairs = (
        batch.slice(row_idx, 1) for batch in batches for row_idx in range(len(batch))
    )
    for _, block_pairs in groupby(pairs, lambda pair: pair["block"][0].as_py()):
        first_pair = next(block_pairs)
        block = _QueryBlock(deserialize(first_pair["queries"]), centres, k)
        for points in (
            deserialize(pair["points"]) for pair in chain([first_pair], block_pairs)
        ):
            _, starts, counts = np.unique(
                points["cell"].to_numpy(), return_index=True, return_counts=True
            )
            for cell_points in map(points.slice, starts, counts):
                for start in range(0, len(cell_points), tile_rows):
                    block.meet(cell_points.slice(start, tile_rows))
        yield from block.found().to_batches()


def _pack_blocks(rows: DataFrame, num_partitions: int, name: str) -> DataFrame:
    """Serialize the rows of each ``space`` and ``block`` into one Arrow IPC value, sorted by cell and id."""

    def serialize(block: pa.Table) -> pa.Table:
        stream = pa.BufferOutputStream()
        options = pa.ipc.IpcWriteOptions(compression="zstd", use_threads=False)
        with pa.ipc.new_stream(stream, block.schema, options=options) as writer:
            writer.write_table(
                block.sort_by(
                    [("cell", "ascending"), ("id", "ascending")]
                ).combine_chunks()
            )
        return block.select(["space", "block"])[:1].append_column(
            name, pa.array([stream.getvalue().to_pybytes()])
        )

    blocks = rows.repartitionById(num_partitions, "block").groupBy("block", "space")
    return materialize(
        blocks.applyInArrow(serialize, f"space int, block int, {name} binary")
    )


def _search_neighbouring_cells(
    queries: DataFrame,
    points: DataFrame,
    cell_sizes: dict[int, int],
    centres: Broadcast,
    k: int,
) -> DataFrame:
    """Return each query's ``k`` nearest points within its ``radius``, from the other cells within its ``reach``.

    Both sides are shuffled once. A task holds one block of queries and one chunk of points at a time.
    """
    spark = points.sparkSession
    tile_rows = TILE_ROWS.of(spark)
    sizes = _count_rows_by(queries, "space")
    block_rows = min(
        _BLOCK_TILES * tile_rows,
        math.ceil(sum(sizes.values()) / spark.sparkContext.defaultParallelism),
    )

    def assign_blocks(
        rows: DataFrame, key: str, counts: dict[int, int], target_rows: int
    ) -> tuple[DataFrame, int]:
        """Assign rows to blocks of about ``target_rows`` in ``key`` order, and return them with the block count."""
        end_offsets = np.cumsum([counts[value] for value in sorted(counts)]).tolist()
        key_ranges = (
            (value, end - counts[value], counts[value])
            for value, end in zip(sorted(counts), end_offsets)
        )
        with_offsets = rows.join(
            F.broadcast(
                small_table(
                    spark, key_ranges, f"{key} int, _first bigint, _rows bigint"
                )
            ),
            key,
        )
        block = F.expr(
            f"int((_first + pmod(xxhash64(id, 3), _rows)) DIV {target_rows}) AS block"
        )
        return with_offsets.select(*rows.columns, block), math.ceil(
            end_offsets[-1] / target_rows
        )

    # Round each space up to whole blocks so that every block, and therefore every task, covers a single space.
    padded_sizes = {
        space: math.ceil(row_count / block_rows) * block_rows
        for space, row_count in sizes.items()
    }
    query_blocks = _pack_blocks(
        *assign_blocks(queries, "space", padded_sizes, block_rows), "queries"
    )
    chunked_points, chunk_count = assign_blocks(
        points, "cell", cell_sizes, _SLAB_TILES * tile_rows
    )
    point_chunks = _pack_blocks(
        chunked_points, min(chunk_count, task_count(spark)), "points"
    ).drop("block")
    # This creates one task per query block, which scans the point chunks sequentially and keeps a running top k.
    pairs = point_chunks.coalesce(1).join(
        query_blocks.hint("shuffle_replicate_nl"), "space"
    )
    return pairs.mapInArrow(
        partial(_search_stream, centres, k, tile_rows), _NEIGHBOUR_SCHEMA
    )


def _choose_cell_count(rows: int, tile_rows: int) -> int:
    """Return a cell count that targets half a tile per cell, capped at the square root of the row count."""
    return math.ceil(min(2 * rows / tile_rows, math.sqrt(rows)))


def _broadcast_centroids(centres: DataFrame) -> Broadcast:
    """Broadcast a mapping from each space to its first cell id and its centroid matrix."""
    centroid_table = centres.toArrow().sort_by(
        [("space", "ascending"), ("cell", "ascending")]
    )
    spaces, first_cells, counts = np.unique(
        centroid_table["space"].to_numpy(), return_index=True, return_counts=True
    )
    centroids_by_space = {
        space: (
            first_cell,
            as_matrix(centroid_table["centre"].slice(first_cell, count)),
        )
        for space, first_cell, count in zip(
            spaces.tolist(), first_cells.tolist(), counts.tolist()
        )
    }
    return centres.sparkSession.sparkContext.broadcast(centroids_by_space)


def _assign_nearest_cell(rows: DataFrame, centres: Broadcast) -> DataFrame:
    with_cells = rows.select(_POINT_COLUMNS).mapInArrow(
        partial(_assign_cells, centres), f"{_POINT_SCHEMA}, cells array<int>"
    )
    return with_cells.selectExpr(*_POINT_COLUMNS, "cells[0] AS cell")


def _fit_centroids(points: DataFrame, sizes: dict[int, int]) -> Broadcast:
    """Sample one point per cell as its initial centroid, run one k-means iteration and broadcast the result."""
    spark = points.sparkSession
    cell_counts = [
        (space, _choose_cell_count(row_count, TILE_ROWS.of(spark)))
        for space, row_count in sizes.items()
    ]
    with_cell_counts = points.join(
        F.broadcast(small_table(spark, cell_counts, "space int, cells int")), "space"
    )
    hash_buckets = with_cell_counts.groupBy(
        "space", F.expr("pmod(xxhash64(id), cells) AS cell")
    )
    initial_centroids = hash_buckets.agg(F.min_by("vector", "id").alias("centre"))
    assigned_points = _assign_nearest_cell(
        points, _broadcast_centroids(initial_centroids)
    )
    means = group_centroids(
        assigned_points, ["space", "cell"], "vector", "axis", "mean"
    )
    centroid = F.sort_array(F.collect_list(F.struct("axis", "mean")))["mean"]
    return _broadcast_centroids(
        means.groupBy("space", "cell").agg(centroid.alias("centre"))
    )


def _count_rows_by(df: DataFrame, column: str) -> dict[int, int]:
    return dict(df.groupBy(column).count().collect())


def nearest_neighbours(
    queries: DataFrame, points: DataFrame, k: int, radius_factor: float = EXACT
) -> DataFrame:
    """Find each query's ``k`` nearest points in its space, or all if there are fewer; ties go to the smaller id.

    Returns ``space``, ``id``, ``label``, ``neighbour_id``, ``neighbour_label``, ``distance`` and ``place`` (rank).
    A ``radius_factor`` below 1 may miss a few of the nearest neighbours, but the reported distances are exact.
    """
    spark = points.sparkSession
    # Keep only the first k duplicates of each vector, as the rest can never rank in a query's top k.
    hashed = points.withColumn("_hash", F.xxhash64("space", "vector"))
    points = materialize(
        top_k(hashed, ["id"], k, ["_hash", "space", "vector"]).select(_POINT_COLUMNS)
    )
    sizes = dict(collect_categories(points.groupBy("space").count()))
    queries = queries.select(_POINT_COLUMNS).where(F.col("space").isin(list(sizes)))
    unbounded = F.lit(math.inf)

    def search_cells(probes: DataFrame, probe_counts: dict[int, int]) -> DataFrame:
        tiles = {
            cell: (row_count, cell_sizes.get(cell, 0))
            for cell, row_count in probe_counts.items()
        }
        return map_tiles(
            probes.select(*_POINT_COLUMNS, "cell", "radius"),
            points,
            tiles,
            partial(_search_tile, k),
            _NEIGHBOUR_SCHEMA,
        )

    def select_nearest(candidates: DataFrame) -> DataFrame:
        return top_k(candidates, ["distance", "neighbour_id"], k, ["space", "id"])

    centres = _fit_centroids(points, sizes)
    points, queries = run_concurrently(
        spark,
        lambda df: materialize(_assign_nearest_cell(df, centres)),
        (points, queries),
    )
    cell_sizes = _count_rows_by(points, "cell")
    query_counts = _count_rows_by(queries, "cell")
    same_cell_neighbours = materialize(
        select_nearest(
            search_cells(queries.withColumn("radius", unbounded), query_counts)
        )
    )

    kth_distances = same_cell_neighbours.where(F.col("place") == k).select(
        "space", "id", "distance"
    )
    radius = F.coalesce("distance", unbounded)
    bounded_queries = queries.join(kth_distances, ["space", "id"], "left").select(
        *_POINT_COLUMNS,
        "cell",
        radius.alias("radius"),
        (radius * radius_factor).alias("reach"),
    )
    schema = f"{_POINT_SCHEMA}, cell int, radius double, reach double, cells array<int>"
    bounded_queries = materialize(bounded_queries)
    with_cells = bounded_queries.mapInArrow(partial(_assign_cells, centres), schema)
    probes = with_cells.withColumn(
        "cell", F.explode(F.array_remove("cells", F.col("cell")))
    )
    probe_counts = _count_rows_by(probes, "cell")
    if sum(probe_counts.values()) <= _MAX_REPLICATION_FACTOR * sum(
        query_counts.values()
    ):
        other_cell_neighbours = search_cells(probes, probe_counts)
    else:
        other_cell_neighbours = _search_neighbouring_cells(
            bounded_queries, points, cell_sizes, centres, k
        )
    return select_nearest(
        same_cell_neighbours.drop("place").unionByName(other_cell_neighbours)
    )


def vote(neighbours: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Classify each query, within each ``by`` group, from the output of :func:`nearest_neighbours`.

    ``uniform_prediction`` is the most frequent label. ``weighted_prediction`` weights neighbours by inverse
    distance, unless some are at distance 0, in which case only those vote. Ties go to the smaller label.
    ``nearest_id`` and ``nearest_distance`` describe the nearest neighbour.
    """
    keys = [*by, "space", "id", "label"]
    label_votes = neighbours.groupBy(*keys, "neighbour_label").agg(
        F.expr("min(struct(distance, neighbour_id)) AS nearest"),
        F.expr("count(*) AS heads"),
        F.expr("count_if(distance = 0) AS twins"),
        F.expr("sum(try_divide(1, distance)) AS weight"),
    )
    weight_sql = "twins, IF(twins > 0, 0, weight)"
    return label_votes.groupBy(*keys).agg(
        F.expr("min(nearest).neighbour_id AS nearest_id"),
        F.expr("min(nearest).distance AS nearest_distance"),
        F.expr(
            "max_by(neighbour_label, struct(heads, -neighbour_label)) AS uniform_prediction"
        ),
        F.expr(
            f"max_by(neighbour_label, struct({weight_sql}, -neighbour_label)) AS weighted_prediction"
        ),
    )
