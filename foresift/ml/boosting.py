"""Histogram-based gradient boosting that trains several binary boosters at once on a large dataset.

MLlib caches a separate copy of the rows for every booster, and shuffles every node's statistics from every task.
Here the rows are binned once into blocks shared by all boosters, and each pass grows every booster's tree one level:
tasks build count and gradient histograms per node, and the driver chooses splits from the aggregated result. Only
the smaller sibling's histogram is computed; the other is derived by subtracting it from the parent's.

The loss, step sizes, split selection and stopping criterion match MLlib's ``GBTClassifier``.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator, Mapping, Sequence
from functools import partial
from itertools import count
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import RDD, StorageLevel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from foresift.ml.binning import assign_bins, compute_bin_edges
from foresift.ml.forests import pack, unpack
from foresift.ml.histograms import (
    BLOCK_ROWS,
    FIXED_POINT_UNIT,
    Block,
    HistogramRequest,
    Tree,
)
from foresift.ml.subtrees import Subtree
from foresift.operators.tiles import as_lists, as_matrix
from foresift.runtime import materialize, register_module_by_value

register_module_by_value(__name__)

_BLOCK_CELLS = 48_000_000
_FEWEST_CELLS_PER_TASK = 8_000_000
_MOST_CELLS_PER_TASK = 256_000_000
_STEPS_PER_BIN = 4
# With more tasks than this, histograms are partially aggregated on the executors first.
_FAN_IN = 24
# Intervals, in passes, for applying new trees to the cached margins and for resetting their lineage.
_REFRESH_PASSES, _RESTART_PASSES = 12, 144
_NO_CUT = np.iinfo(np.int32).max

# Per booster: the histograms of its requested nodes, and the loss and weight of its validation rows.
_Totals = dict[int, tuple[np.ndarray, np.ndarray]]


class BoosterConfig(NamedTuple):
    """Settings for one booster. ``needed`` maps its trees to a target tree count and is called again on reaching it."""

    needed: Callable[[Sequence[Tree]], int]
    rate: float
    depth: int
    min_leaf: int
    row_share: float
    feature_share: float
    weights: np.ndarray
    stopping_gain: float | None
    seed: int


class _BoosterState:
    """Driver-side state of a booster: its completed ``trees`` and the ``nodes`` of the tree in progress."""

    def __init__(
        self,
        config: BoosterConfig,
        edges: Sequence[np.ndarray],
        bin_offsets: np.ndarray,
    ):
        self.course = config
        self.edges = edges
        self.first_cells = bin_offsets
        self.feature_of = np.arange(len(edges)).repeat(np.diff(bin_offsets))
        self.draw = np.random.default_rng(config.seed % 2**64)
        self.trees = []
        self.kept = 0
        self.lowest_loss = math.inf
        self.rounds = config.needed([])
        self._begin_tree()

    def _begin_tree(self) -> None:
        # Each entry in ``open`` is (node that needs a histogram, its sibling, parent histogram).
        self.nodes, self.depth, self.open = (
            [(0, _NO_CUT, 0, 0.0, 0.0)],
            0,
            [(0, None, None)],
        )

    def _tree(self) -> Tree:
        return Tree(*map(np.array, zip(*self.nodes)), self.depth)

    def request(self) -> HistogramRequest:
        config = self.course
        nodes = [node for node, _, _ in self.open]
        return HistogramRequest(
            self._tree(),
            nodes,
            len(self.trees),
            config.seed,
            config.row_share,
            config.weights,
        )

    def model(self) -> list[Tree]:
        """Return the retained trees, with split thresholds converted from bin indices to feature values."""
        thresholds = np.hstack(
            [np.append(feature_edges, np.inf) for feature_edges in self.edges]
        )
        trees = self.trees[: self.kept]
        return [
            tree._replace(
                cut=thresholds.take(
                    self.first_cells[tree.feature] + tree.cut, mode="clip"
                )
            )
            for tree in trees
        ]

    def advance(self, sums: np.ndarray, loss: np.ndarray) -> bool:
        """Grow one tree level from a pass's aggregated histograms. Return whether another pass is needed."""
        early_stopping = self.course.stopping_gain is not None
        if early_stopping and self.trees and not self.depth:
            if not self._has_helped(loss[0] / loss[1]) or not self._needs_more():
                return False
        frontier, self.open = self.open, []
        for (node, sibling, parent_histogram), histogram in zip(
            frontier, sums.astype(np.int64), strict=True
        ):
            self._split(node, histogram)
            if sibling is not None:
                self._split(sibling, parent_histogram - histogram)
        self.depth += 1
        if self.open and self.depth < self.course.depth:
            return True
        self.trees.append(self._tree())
        self._begin_tree()
        if early_stopping:
            return True
        self.kept = len(self.trees)
        return self._needs_more()

    def _has_helped(self, loss: float) -> bool:
        if self.lowest_loss - loss < self.course.stopping_gain * max(loss, 0.01):
            return False
        if loss < self.lowest_loss:
            self.lowest_loss, self.kept = loss, len(self.trees)
        return True

    def _needs_more(self) -> bool:
        if len(self.trees) >= self.rounds:
            self.rounds = self.course.needed(self.model())
        return len(self.trees) < self.rounds

    def _leaf(self, node: int, totals: np.ndarray) -> tuple:
        weight, gradient = totals @ self.course.weights
        return (
            0,
            _NO_CUT,
            node,
            (self.course.rate if self.trees else 1)
            * FIXED_POINT_UNIT
            * gradient
            / (weight or 1),
            0.0,
        )

    def _split(self, node: int, sums: np.ndarray) -> None:
        """Split a node on the sampled feature and bin that most reduce the squared error of its gradients."""
        config = self.course
        num_features = len(self.edges)
        totals = sums[..., : self.first_cells[1]].sum(-1)
        self.nodes[node] = self._leaf(node, totals)
        is_sampled = self.draw.permutation(num_features) < math.ceil(
            config.feature_share * num_features
        )
        cells = np.flatnonzero(is_sampled[self.feature_of])
        # The cumulative sum includes the node totals once for each preceding sampled feature.
        num_preceding = (is_sampled.cumsum() - 1)[self.feature_of[cells]]
        left_sums = (
            sums.take(cells, axis=-1).cumsum(-1) - totals[..., None] * num_preceding
        )
        left_counts = left_sums[0].sum(0)
        valid_splits = np.flatnonzero(
            np.minimum(left_counts, totals[0].sum() - left_counts)
            >= max(config.min_leaf, 1)
        )
        if not len(valid_splits):
            return
        left_sums = left_sums.take(valid_splits, axis=-1)
        left, right = (
            (side * config.weights[:, None]).sum(1)
            for side in (left_sums, totals[..., None] - left_sums)
        )
        gains = (
            np.square(FIXED_POINT_UNIT * (left[1] / left[0] - right[1] / right[0]))
            * (left[0] * right[0])
            / (left[0] + right[0])
        )
        if gains[best := gains.argmax()] <= 1e-12:
            return
        cell = cells[valid_splits[best]]
        left_child = len(self.nodes)
        child_totals = (left_sums[..., best], totals - left_sums[..., best])
        feature = self.feature_of[cell]
        self.nodes[node] = (
            feature,
            cell - self.first_cells[feature],
            left_child,
            0.0,
            gains[best],
        )
        self.nodes += [
            self._leaf(left_child + side, side_totals)
            for side, side_totals in enumerate(child_totals)
        ]
        smaller_side = int(child_totals[1][0].sum() < child_totals[0][0].sum())
        self.open.append(
            (left_child + smaller_side, left_child + 1 - smaller_side, sums)
        )


def _build_blocks(
    train_df: DataFrame, edges: Sequence[np.ndarray], bin_offsets: np.ndarray, bins: int
) -> RDD:
    """Build an RDD of :class:`Block` fields paired with empty margins, partitioned evenly across cores."""
    num_cores = train_df.sparkSession.sparkContext.defaultParallelism
    num_cells = train_df.count() * len(edges)
    num_partitions = min(
        math.ceil(num_cells / _FEWEST_CELLS_PER_TASK),
        num_cores * math.ceil(num_cells / (num_cores * _MOST_CELLS_PER_TASK)),
    )
    block_rows = min(BLOCK_ROWS, math.ceil(_BLOCK_CELLS / len(edges)))

    def bin_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            codes = pa.array(
                [row.tobytes() for row in assign_bins(batch["vector"], edges, bins)]
            )
            yield batch.drop_columns("vector").append_column("codes", codes)

    def serialize_block(table: pa.Table) -> pa.RecordBatch:
        binned = np.frombuffer(
            b"".join(table["codes"].to_pylist()), np.min_scalar_type(bins)
        ).reshape(len(table), -1)
        metadata = [
            *(table[name].to_numpy() for name in ("id", "label", "sign")),
            as_matrix(table["aside"]) > 0,
        ]
        return pa.record_batch(
            {"payload": [pack(*Block.of(metadata, binned, bin_offsets))]}
        )

    def assemble_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer = []
        for batch in batches:
            buffer.append(batch)
            while sum(map(len, buffer)) >= block_rows:
                table = pa.Table.from_batches(buffer)
                buffer = table[block_rows:].to_batches()
                yield serialize_block(table[:block_rows])
        if any(map(len, buffer)):
            yield serialize_block(pa.Table.from_batches(buffer))

    metadata_exprs = {
        "id": "xxhash64(id)",
        "label": "int(label)",
        "sign": "IF(positive, 1Y, -1Y)",
    }
    projected_df = train_df.select(
        *(F.expr(sql).alias(name) for name, sql in metadata_exprs.items()),
        F.col("aside").cast("array<tinyint>"),
        vector_to_array("features").alias("vector"),
    )
    binned_df = projected_df.mapInArrow(
        bin_features,
        "id bigint, label int, sign tinyint, aside array<tinyint>, codes binary",
    )
    blocks_df = materialize(
        binned_df.repartition(num_partitions, "id").mapInArrow(
            assemble_blocks, "payload binary"
        )
    )
    return blocks_df.rdd.map(lambda record: (tuple(unpack(record)), {}))


def _update_margins(recent: Mapping[int, Sequence[Tree]], state: tuple) -> tuple:
    """Apply the ``recent`` trees to a block's margins, keeping only the margins of active boosters."""
    fields, margins = state
    return fields, {
        key: Block(*fields).after(margins.get(key, 0.0), trees)
        for key, trees in recent.items()
    }


def _downcast_sums(sums: np.ndarray) -> np.ndarray:
    return sums.astype(np.int32) if max(sums.max(), -sums.min()) < 2**31 else sums


def _merge_totals(ours: _Totals, theirs: _Totals) -> _Totals:
    pairs = ((key, *ours[key], *theirs[key]) for key in ours)
    return {
        key: (_downcast_sums(np.add(a, b, dtype=np.int64)), loss_a + loss_b)
        for key, a, loss_a, b, loss_b in pairs
    }


def _pass(
    states: RDD,
    recent: Mapping[int, Sequence[Tree]],
    requests: Mapping[int, HistogramRequest],
    cells: int,
) -> _Totals:
    """Aggregate histograms and losses for all ``requests`` in one pass. The result size is independent of row count."""

    def compute_block_totals(state: tuple) -> _Totals:
        fields, margins = _update_margins(recent, state)
        block = Block(*fields)
        return {
            key: (
                _downcast_sums(block.sums(key, margins[key], request, cells)),
                block.loss(key, margins[key], request.weights),
            )
            for key, request in requests.items()
        }

    reduce_depth = math.ceil(math.log(states.getNumPartitions(), _FAN_IN))
    return states.map(compute_block_totals).treeReduce(
        _merge_totals, max(reduce_depth, 1)
    )


def train_boosters(
    train_df: DataFrame, width: int, bins: int, configs: Sequence[BoosterConfig]
) -> list[list[Tree]]:
    """Train one booster per config and return each booster's trees.

    ``train_df`` must have ``id``, ``features``, ``label`` (used for class weights), the binary target ``positive``,
    and ``aside``, an array with one flag per config that holds the row out for early-stopping validation.
    """
    edges = compute_bin_edges(train_df, width, bins, _STEPS_PER_BIN * bins)
    bin_offsets = np.cumsum([0, *(len(feature_edges) + 1 for feature_edges in edges)])
    blocks_rdd = _build_blocks(train_df, edges, bin_offsets, bins)
    boosters = [_BoosterState(config, edges, bin_offsets) for config in configs]
    active, cached_rdds, applied_counts = dict(enumerate(boosters)), [], {}

    def get_trees_since(tree_counts: Mapping[int, int]) -> dict[int, list[Tree]]:
        return {
            key: booster.trees[tree_counts.get(key, 0) :]
            for key, booster in active.items()
        }

    try:
        for pass_index in count():
            if pass_index % _REFRESH_PASSES == 0:
                source_rdd, tree_counts = (
                    (cached_rdds[-1], applied_counts)
                    if pass_index % _RESTART_PASSES
                    else (blocks_rdd, {})
                )
                cached_rdds.append(
                    source_rdd.map(
                        partial(_update_margins, get_trees_since(tree_counts))
                    ).persist(StorageLevel.MEMORY_AND_DISK)
                )
                applied_counts = {
                    key: len(booster.trees) for key, booster in active.items()
                }
            requests = {key: booster.request() for key, booster in active.items()}
            totals = _pass(
                cached_rdds[-1],
                get_trees_since(applied_counts),
                requests,
                bin_offsets[-1],
            )
            if len(cached_rdds) > 1:
                cached_rdds.pop(0).unpersist()
            active = {
                key: booster
                for key, booster in active.items()
                if booster.advance(*totals[key])
            }
            if not active:
                return [booster.model() for booster in boosters]
    finally:
        for rdd in cached_rdds:
            rdd.unpersist()


def log_odds_contributions(trees: Sequence[Tree]) -> Column:
    """Return an array column with each tree's contribution to the log-odds for a row's ``features``."""
    predictors = [
        Subtree(tree.feature, tree.cut, tree.left, 2 * tree.step) for tree in trees
    ]

    def predict_contributions(vectors: pa.Array) -> pa.Array:
        features = as_matrix(vectors)
        return as_lists(
            np.column_stack([predictor.predict(features) for predictor in predictors])
        )

    return F.arrow_udf(predict_contributions, "array<double>")(
        vector_to_array("features")
    )
