"""Block matrix computations between two tables, split into tiles of bounded size."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator, Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F

from foresift.limits import TILE_ROWS
from foresift.runtime import register_module_by_value, small_table, task_count

register_module_by_value(__name__)

Kernel = Callable[[pa.Table, pa.Table], pa.Table]

# Number of rows of a block to process at a time, so that the results fit in the CPU cache.
_CHUNK_ROWS = 128
# A code shared by more than this fraction of a tile's row pairs is cheaper to handle with a dense product.
_DENSITY_THRESHOLD = 1 / 1000


def chunk_slices(num_rows: int) -> Iterator[slice]:
    return (
        slice(start, start + _CHUNK_ROWS) for start in range(0, num_rows, _CHUNK_ROWS)
    )


def as_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert a non-empty Arrow column of equal-length lists to a 2D NumPy array."""
    if isinstance(vectors, pa.ChunkedArray):
        vectors = vectors.combine_chunks()
    return vectors.flatten().to_numpy().reshape(len(vectors), -1)


def as_lists(matrix: np.ndarray) -> pa.Array:
    """Convert a 2D NumPy array to an Arrow list array; the inverse of :func:`as_matrix`."""
    return pa.ListArray.from_arrays(
        np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1], matrix.ravel()
    )


def top_k_indices_per_row(rows: np.ndarray, keys: np.ndarray, k: int) -> np.ndarray:
    """Return the indices of the ``k`` smallest ``keys`` per row. ``rows`` must be sorted; ties keep input order."""
    return np.lexsort((keys, rows))[
        np.arange(len(rows)) - np.searchsorted(rows, rows) < k
    ]


def _to_coo_arrays(vectors: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    codes = vectors["codes"].combine_chunks()
    rows = np.repeat(np.arange(len(codes)), codes.value_lengths().to_numpy())
    if "weights" in vectors.column_names:
        return (
            rows,
            codes.flatten().to_numpy(),
            vectors["weights"].combine_chunks().flatten().to_numpy(),
        )
    return rows, codes.flatten().to_numpy(), np.ones(len(rows), np.float32)


def sparse_dot_products(
    left: pa.Table, right: pa.Table
) -> Iterator[tuple[slice, np.ndarray]]:
    """Yield chunks of the left vectors, each with its matrix of dot products with all right vectors.

    A vector is a list of distinct ``codes`` with their ``weights``; without that column, all weights are 1.
    Common codes use a dense matrix product, and rare ones use an inverted index.
    """
    (left_rows, left_codes, left_weights), (right_rows, right_codes, right_weights) = (
        _to_coo_arrays(left),
        _to_coo_arrays(right),
    )
    unique_codes, inverse = np.unique(
        np.concatenate([left_codes, right_codes]), return_inverse=True
    )
    left_codes, right_codes = np.split(inverse, [len(left_codes)])
    left_counts, right_counts = (
        np.bincount(codes, minlength=len(unique_codes))
        for codes in (left_codes, right_codes)
    )
    is_common = left_counts * right_counts > _DENSITY_THRESHOLD * len(left) * len(right)

    def to_dense(
        num_rows: int, rows: np.ndarray, codes: np.ndarray, weights: np.ndarray
    ) -> np.ndarray:
        matrix = np.zeros((num_rows, is_common.sum()), weights.dtype)
        mask = is_common[codes]
        matrix[rows[mask], is_common.cumsum()[codes[mask]] - 1] = weights[mask]
        return matrix

    left_dense = to_dense(len(left), left_rows, left_codes, left_weights)
    right_dense = to_dense(len(right), right_rows, right_codes, right_weights)
    postings = np.argsort(right_codes)
    posting_starts = np.cumsum(right_counts) - right_counts
    rare_entries = np.flatnonzero(~is_common[left_codes])
    for chunk in chunk_slices(len(left)):
        products = left_dense[chunk] @ right_dense.T
        entries = rare_entries[
            slice(*np.searchsorted(left_rows[rare_entries], [chunk.start, chunk.stop]))
        ]
        match_counts = right_counts[left_codes[entries]]
        offsets = np.repeat(
            posting_starts[left_codes[entries]]
            - np.cumsum(match_counts)
            + match_counts,
            match_counts,
        )
        left_idx = np.repeat(entries, match_counts)
        right_idx = postings[offsets + np.arange(len(offsets))]
        flat_idx = (left_rows[left_idx] - chunk.start) * len(right) + right_rows[
            right_idx
        ]
        np.add.at(
            products.reshape(-1),
            flat_idx,
            left_weights[left_idx] * right_weights[right_idx],
        )
        yield chunk, products


def reduce_tiles(
    left: DataFrame, right: DataFrame, tile_count: int, kernel: Kernel, schema: str
) -> DataFrame:
    """Cogroup both inputs by ``tile`` and apply ``kernel`` to each tile that has rows on both sides.

    Tiles are numbered consecutively and assigned to partitions round-robin. The caller must bound their size.
    The kernel is expected to reduce its tile rather than emit every pair.
    """
    spark = left.sparkSession
    num_partitions = max(1, min(task_count(spark), tile_count))
    empty = small_table(spark, [], schema).toArrow()

    def group_by_tile(df: DataFrame) -> GroupedData:
        # Re-alias the columns to avoid ambiguous references when both sides derive from the same DataFrame.
        aliased = df.selectExpr(
            *(f"`{name}` AS `{name}`" for name in df.columns),
            f"int(tile % {num_partitions}) AS _task",
        )
        return aliased.repartitionById(num_partitions, "_task").groupBy("_task", "tile")

    def apply_kernel(left_rows: pa.Table, right_rows: pa.Table) -> pa.Table:
        return (
            kernel(left_rows, right_rows).cast(empty.schema)
            if len(left_rows) and len(right_rows)
            else empty
        )

    return (
        group_by_tile(left)
        .cogroup(group_by_tile(right))
        .applyInArrow(apply_kernel, schema)
    )


def map_tiles(
    left: DataFrame,
    right: DataFrame,
    cell_sizes: Mapping[int, tuple[int, int]],
    kernel: Kernel,
    schema: str,
) -> DataFrame:
    """Apply ``kernel`` to tiles that cover each pair of left and right rows within a ``cell`` exactly once.

    Both sides have the columns ``cell`` and ``id``. ``cell_sizes`` maps each cell to its left and right row counts.
    Each cell is hash-partitioned on ``id`` into a grid of tiles based on those counts, so a skewed cell
    is spread over more tasks.
    """
    spark = left.sparkSession
    tile_rows = TILE_ROWS.of(spark)
    tile_count = 0
    grids = []
    for cell, row_counts in cell_sizes.items():
        if all(row_counts):
            grid_rows, grid_columns = (
                math.ceil(count / tile_rows) for count in row_counts
            )
            grids.append((cell, tile_count, grid_rows, grid_columns))
            tile_count += grid_rows * grid_columns
    lookup = small_table(
        spark, grids, "cell int, _first bigint, _rows bigint, _columns bigint"
    )

    def with_grid(df: DataFrame) -> DataFrame:
        if len(grids) != 1:
            return df.join(F.broadcast(lookup), "cell")
        cell, *grid = grids[0]
        return df.filter(F.col("cell") == cell).withColumns(
            dict(zip(lookup.columns[1:], map(F.lit, grid)))
        )

    def assign_tiles(df: DataFrame, row_sql: str, column_sql: str) -> DataFrame:
        with_coordinates = with_grid(df).selectExpr(
            "*", f"{row_sql} AS _row", f"{column_sql} AS _column"
        )
        return with_coordinates.select(
            *df.columns, F.expr("_first + _row * _columns + _column AS tile")
        )

    left_tiled = assign_tiles(
        left, "pmod(xxhash64(id, 1), _rows)", "explode(sequence(0, _columns - 1))"
    )
    right_tiled = assign_tiles(
        right, "explode(sequence(0, _rows - 1))", "pmod(xxhash64(id, 2), _columns)"
    )
    return reduce_tiles(left_tiled, right_tiled, tile_count, kernel, schema)
