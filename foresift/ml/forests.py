"""Random forests stored in a DataFrame instead of on the driver, since tree size scales with the data.

Features are binned once. Nodes too large for a single task are split using class counts aggregated across all
tasks. The rows of each smaller node are shuffled to one task, which grows that node's subtree (Panda et al.,
2009). Scoring uses the same shuffle to co-locate rows with subtrees. The driver holds only the large nodes' splits.

Trees are assigned round-robin to groups called ``lanes``. If the root nodes fit in a task, the trees in a lane
share one copy of the rows; otherwise each tree has its own lane. The ``place`` column holds a node's id within
its tree: the root is 1, and the children of node ``n`` are ``2n`` and ``2n + 1``.
"""

from __future__ import annotations

import io
from collections import defaultdict
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property
from itertools import groupby
from operator import itemgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from foresift.functions.arrays import array_sum, let
from foresift.limits import SUBTREE_BYTES
from foresift.ml.binning import assign_bins, compute_bin_edges
from foresift.ml.subtrees import TreeGrower, BinnedRows, Subtree
from foresift.ml.training import TrainingSet
from foresift.operators.reshape import union_all
from foresift.operators.tiles import as_lists, as_matrix
from foresift.runtime import (
    run_concurrently,
    materialize,
    materialize_columns,
    register_module_by_value,
    small_table,
    task_count,
)

register_module_by_value(__name__)

# Takes (totals, tree_id, subtree, rows) and adds the subtree's predictions to the totals in place.
VoteFunction = Callable[[np.ndarray, int, Subtree, BinnedRows], None]

_NODE_SCHEMA = "lane int, place bigint"
_SUBTREES_SCHEMA = f"{_NODE_SCHEMA}, tree int, payload binary, gains array<double>"


def pack(*arrays: np.ndarray) -> bytes:
    """Serialize arrays into a single zstd-compressed payload."""
    stream = pa.BufferOutputStream()
    with pa.CompressedOutputStream(stream, "zstd") as compressed_stream:
        for array in arrays:
            np.save(compressed_stream, array)
    return stream.getvalue().to_pybytes()


def unpack(record: dict) -> Iterator[np.ndarray]:
    """Deserialize the arrays in a record's ``payload``."""
    content = pa.CompressedInputStream(
        pa.BufferReader(record["payload"]), "zstd"
    ).read()
    stream = io.BytesIO(content)
    while stream.tell() < len(content):
        yield np.load(stream)


def _map_records(
    df: DataFrame, func: Callable[[Iterator[dict]], Iterator[tuple]], schema: str
) -> DataFrame:
    """Stream each partition through ``func`` one record at a time, since each record packs many rows or nodes."""
    arrow_schema = small_table(df.sparkSession, [], schema).toArrow().schema

    def map_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        records = (
            batch.slice(i, 1).to_pylist()[0]
            for batch in batches
            for i in range(len(batch))
        )
        for values in func(records):
            yield pa.record_batch([[value] for value in values], schema=arrow_schema)

    return df.mapInArrow(map_batches, schema)


def _build_blocks(
    df: DataFrame, edges: Sequence[np.ndarray], grower: TreeGrower
) -> DataFrame:
    """Encode rows of ``id``, ``label`` and ``features`` as :class:`BinnedRows` blocks with unique block ids."""

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            codes = assign_bins(batch["vector"], edges, grower.bins)
            labels = (
                batch["label"].to_numpy().astype(np.min_scalar_type(grower.classes))
            )
            yield pa.record_batch(
                {"payload": [pack(batch["id"].to_numpy(), labels, codes)]}
            )

    label_error = F.raise_error(
        F.lit(f"Labels must lie between 0 and {grower.classes - 1}")
    )
    label = F.when(
        F.col("label").between(0, grower.classes - 1), F.col("label")
    ).otherwise(label_error)
    arrays_df = df.select(
        "id", label.alias("label"), vector_to_array("features").alias("vector")
    )
    return materialize(
        arrays_df.mapInArrow(encode, "payload binary").withColumn(
            "block", F.monotonically_increasing_id()
        )
    )


class _TopLevels(NamedTuple):
    """Nodes too large for a single task, keyed by ``(lane, node_id)``.

    ``splits`` holds each internal node's feature and threshold, and ``leaves`` holds each leaf's class counts.
    """

    lanes: int
    splits: dict[tuple[int, int], tuple[int, int]]
    leaves: dict[tuple[int, int], np.ndarray]

    def route(
        self, lane: int, rows: BinnedRows, indices: np.ndarray, node_id: int = 1
    ) -> Iterator[tuple[int, np.ndarray]]:
        """Route the rows at ``indices`` through the splits, yielding each final node id and its row indices."""
        if (lane, node_id) in self.splits:
            feature, threshold = self.splits[lane, node_id]
            is_right = rows.codes[indices, feature] > threshold
            yield from self.route(lane, rows, indices[~is_right], 2 * node_id)
            yield from self.route(lane, rows, indices[is_right], 2 * node_id + 1)
        elif len(indices):
            yield node_id, indices


def _partition_by_node(df: DataFrame, top: _TopLevels, *sort_cols: str) -> DataFrame:
    """Repartition by lane and node id, then sort each partition by those keys and ``sort_cols``."""
    num_partitions = min(top.lanes + len(top.splits), 4 * task_count(df.sparkSession))
    partitioned_df = df.repartitionById(
        num_partitions,
        F.expr(f"int(pmod(bigint(hash(place)) + lane, {num_partitions}))"),
    )
    return partitioned_df.sortWithinPartitions("lane", "place", *sort_cols)


def _find_level_splits(
    blocks: DataFrame,
    grower: TreeGrower,
    top: _TopLevels,
    large_nodes: set[tuple[int, int]],
) -> DataFrame:
    """Find the best split for each of the ``large_nodes`` in a single pass over the rows."""

    def build_histograms(records: Iterator[dict]) -> Iterator[tuple]:
        histograms = defaultdict(int)
        candidates = {
            (tree_id, node_id): grower.candidates(tree_id, np.array([node_id]))
            for tree_id, node_id in large_nodes
        }
        for rows in (BinnedRows(*unpack(record)) for record in records):
            for tree_id in {tree_id for tree_id, _ in large_nodes}:
                weights = grower.times_drawn(tree_id, rows.ids)
                for node_id, indices in top.route(
                    tree_id, rows, np.flatnonzero(weights)
                ):
                    if (node := (tree_id, node_id)) in large_nodes:
                        histograms[node] += grower.count(
                            rows.take(indices),
                            weights[indices],
                            np.zeros_like(indices),
                            candidates[node],
                        )
        return ((*node, pack(counts)) for node, counts in histograms.items())

    def select_splits(records: Iterator[dict]) -> Iterator[tuple]:
        for (tree_id, node_id), group in groupby(records, itemgetter("lane", "place")):
            counts = sum(next(unpack(record)) for record in group)
            best_splits = grower.best_splits(
                counts, grower.candidates(tree_id, np.array([node_id]))
            )
            yield tree_id, node_id, *(field[0].tolist() for field in best_splits)

    histograms_df = _partition_by_node(
        _map_records(blocks, build_histograms, f"{_NODE_SCHEMA}, payload binary"), top
    )
    return _map_records(
        histograms_df,
        select_splits,
        f"{_NODE_SCHEMA}, feature int, cut int, gain double, sides array<array<double>>",
    )


def _grow_top_levels(
    blocks: DataFrame, data: TrainingSet, grower: TreeGrower
) -> tuple[_TopLevels, np.ndarray]:
    """Split nodes level by level until each fits in a task. Also returns the gains per tree and feature."""
    spark = blocks.sparkSession
    gains = np.zeros((grower.trees, grower.width))
    max_rows = SUBTREE_BYTES.of(spark) // (grower.width + 16)
    if data.size <= max_rows:
        return (
            _TopLevels(
                min(grower.trees, spark.sparkContext.defaultParallelism), {}, {}
            ),
            gains,
        )
    top = _TopLevels(grower.trees, {}, {})
    large_nodes = {(tree_id, 1) for tree_id in range(grower.trees)}
    while large_nodes:
        level_splits = _find_level_splits(blocks, grower, top, large_nodes).collect()
        large_nodes = set()
        for tree_id, node_id, feature, threshold, gain, child_counts in level_splits:
            if gain and grower.may_split(node_id, np.sum(child_counts, 0)):
                top.splits[tree_id, node_id] = feature, threshold
                gains[tree_id, feature] += gain
                large_nodes |= {
                    (tree_id, 2 * node_id + child)
                    for child in (0, 1)
                    if sum(child_counts[child]) > max_rows
                }
            else:
                top.leaves[tree_id, node_id] = np.sum(child_counts, 0)
    return top, gains


def _grow_subtrees(blocks: DataFrame, grower: TreeGrower, top: _TopLevels) -> DataFrame:
    """Grow the subtrees below ``top``, one record each. Trees with an empty sample produce no records."""

    def route_rows(records: Iterator[dict]) -> Iterator[tuple]:
        for rows in (BinnedRows(*unpack(record)) for record in records):
            for lane in range(top.lanes):
                weights = (
                    grower.times_drawn(lane, rows.ids)
                    if top.lanes == grower.trees
                    else np.ones(len(rows.ids))
                )
                for node_id, indices in top.route(lane, rows, np.flatnonzero(weights)):
                    if (lane, node_id) not in top.leaves:
                        yield lane, node_id, pack(*rows.take(indices))

    def grow(records: Iterator[dict]) -> Iterator[tuple]:
        for (lane, node_id), group in groupby(records, itemgetter("lane", "place")):
            rows = BinnedRows(*map(np.concatenate, zip(*map(unpack, group))))
            for tree_id in range(lane, grower.trees, top.lanes):
                weights = grower.times_drawn(tree_id, rows.ids)
                if len(in_bag := np.flatnonzero(weights)):
                    subtree, gains = grower.grow(
                        tree_id, node_id, rows.take(in_bag), weights[in_bag]
                    )
                    yield lane, node_id, tree_id, pack(*subtree), gains

    subtrees_df = _map_records(
        _partition_by_node(
            _map_records(blocks, route_rows, f"{_NODE_SCHEMA}, payload binary"), top
        ),
        grow,
        _SUBTREES_SCHEMA,
    )
    leaf_records = (
        (*node, node[0], pack(*Subtree.leaves(counts[None])), [])
        for node, counts in top.leaves.items()
    )
    return materialize(
        subtrees_df.union(
            small_table(blocks.sparkSession, leaf_records, _SUBTREES_SCHEMA)
        )
    )


@dataclass(frozen=True)
class DistributedForest:
    """A fitted forest: the ``top`` levels of its trees, a DataFrame of ``subtrees``, and the training ``blocks``."""

    growth: TreeGrower
    edges: Sequence[np.ndarray]
    blocks: DataFrame
    top: _TopLevels
    top_gains: np.ndarray
    subtrees: DataFrame

    @classmethod
    def fit(
        cls, data: TrainingSet, growers: Sequence[TreeGrower]
    ) -> list[DistributedForest]:
        """Fit one forest per grower. The ``growers`` share the binned rows, so they must use the same bins."""
        edges = compute_bin_edges(data.rows, data.width, growers[0].bins)
        blocks = _build_blocks(
            data.rows.withColumn("id", F.xxhash64("id")), edges, growers[0]
        )

        def fit_forest(grower: TreeGrower) -> DistributedForest:
            top, gains = _grow_top_levels(blocks, data, grower)
            return cls(
                grower, edges, blocks, top, gains, _grow_subtrees(blocks, grower, top)
            )

        return run_concurrently(blocks.sparkSession, fit_forest, growers)

    @cached_property
    def importances(self) -> np.ndarray:
        """Gain-based feature importances, normalized per tree and averaged over trees with at least one split."""
        gains_df = self.subtrees.select(
            "tree", F.posexplode("gains").alias("feature", "gain")
        )
        gain_totals = gains_df.groupBy("tree", "feature").sum("gain").toArrow()
        tree_ids, features, subtree_gains = (
            column.to_numpy() for column in gain_totals.columns
        )
        gains = self.top_gains.copy()
        gains[tree_ids, features] += subtree_gains
        gains = gains[gains.any(1)]
        return (gains / gains.sum(1, keepdims=True)).sum(0) / max(len(gains), 1)

    def score(self, df: DataFrame, output_col: str) -> DataFrame:
        """Add ``output_col`` with the class probabilities predicted from ``features``, averaged over the trees."""

        def add_votes(
            totals: np.ndarray, _: int, subtree: Subtree, rows: BinnedRows
        ) -> None:
            totals += subtree.predict(rows.codes)

        num_classes = self.growth.classes
        indexed_df = materialize_columns(
            df.withColumn("_row", F.monotonically_increasing_id()), "scored"
        )
        blocks = _build_blocks(
            indexed_df.selectExpr("_row AS id", "0 AS label", "features"),
            self.edges,
            self.growth,
        )
        probabilities = let(
            array_sum("totals"),
            lambda total: F.transform(
                "totals",
                lambda votes: F.when(total > 0, votes / total).otherwise(
                    1 / num_classes
                ),
            ),
        )
        scores_df = self._tally(blocks, add_votes, num_classes).select(
            F.col("id").alias("_row"), probabilities.alias(output_col)
        )
        return indexed_df.join(scores_df.hint("merge"), "_row").drop("_row")

    def out_of_bag(self, tree_counts: Sequence[int]) -> DataFrame:
        """Return each training row's ``label`` and out-of-bag (OOB) predictions for each forest size.

        ``chance_<count>`` is the OOB probability of class 1 using the first ``count`` trees.
        """
        grower = self.growth
        forest_sizes = sorted(set(tree_counts))

        def add_oob_votes(
            totals: np.ndarray, tree_id: int, subtree: Subtree, rows: BinnedRows
        ) -> None:
            """Add a tree's OOB votes to the totals of the smallest forest that includes it."""
            oob_indices = np.flatnonzero(grower.times_drawn(tree_id, rows.ids) == 0)
            column = 2 * np.searchsorted(forest_sizes, tree_id, "right")
            totals[oob_indices, column] += subtree.predict(rows.codes[oob_indices])[
                :, 1
            ]
            totals[oob_indices, column + 1] += 1

        def build_probability_sql(size_index: int) -> str:
            vote_sum, vote_count = (
                " + ".join(f"totals[{2 * i + offset}]" for i in range(size_index + 1))
                for offset in (0, 1)
            )
            return f"try_divide({vote_sum}, {vote_count}) AS chance_{forest_sizes[size_index]}"

        totals_df = self._tally(self.blocks, add_oob_votes, 2 * len(forest_sizes) + 2)
        return totals_df.selectExpr(
            "label", *map(build_probability_sql, range(len(forest_sizes)))
        )

    def _tally(
        self, blocks: DataFrame, vote_func: VoteFunction, num_columns: int
    ) -> DataFrame:
        """Aggregate all trees' votes, returning ``id``, ``label`` and ``totals`` for each row in the ``blocks``."""
        top = self.top

        def route_rows(records: Iterator[dict]) -> Iterator[tuple]:
            for record in records:
                rows = BinnedRows(*unpack(record))
                for lane in range(top.lanes):
                    for node_id, indices in top.route(
                        lane, rows, np.arange(len(rows.ids), dtype=np.int32)
                    ):
                        yield lane, node_id, record["block"], pack(
                            indices, *rows.take(indices)
                        )

        def compute_votes(records: Iterator[dict]) -> Iterator[tuple]:
            """Load each node's subtrees, then score its rows as a stream. Subtrees must sort before rows."""
            for _, group in groupby(records, itemgetter("lane", "place")):
                subtrees = {}
                for record in group:
                    if record["block"] is None:
                        subtrees[record["tree"]] = Subtree(*unpack(record))
                        continue
                    indices, *row_arrays = unpack(record)
                    totals = np.zeros((len(indices), num_columns))
                    for tree_id, subtree in subtrees.items():
                        vote_func(totals, tree_id, subtree, BinnedRows(*row_arrays))
                    yield record["block"], record["lane"], pack(indices, totals)

        def sum_votes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            """Sum the votes for each block's rows. Each block must sort before its votes."""
            for _, group in groupby(
                (record for batch in batches for record in batch.to_pylist()),
                itemgetter("block"),
            ):
                rows = BinnedRows(*unpack(next(group)))
                totals = np.zeros((len(rows.ids), num_columns))
                for indices, votes in map(unpack, group):
                    totals[indices] += votes
                yield pa.record_batch(
                    {
                        "id": rows.ids,
                        "label": np.int32(rows.labels),
                        "totals": as_lists(totals),
                    }
                )

        routed_df = _map_records(
            blocks, route_rows, f"{_NODE_SCHEMA}, block bigint, payload binary"
        )
        by_node_df = _partition_by_node(
            union_all([self.subtrees.drop("gains"), routed_df]), top, "block", "tree"
        )
        votes_df = union_all(
            [
                blocks,
                _map_records(
                    by_node_df, compute_votes, "block bigint, lane int, payload binary"
                ),
            ]
        )
        by_block_df = votes_df.repartition(
            blocks.rdd.getNumPartitions() or 1, "block"
        ).sortWithinPartitions("block", "lane")
        return by_block_df.mapInArrow(
            sum_votes, "id bigint, label int, totals array<double>"
        )
