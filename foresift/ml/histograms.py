"""Executor-side tree traversal and gradient histograms on blocks of binned rows, for :mod:`foresift.ml.boosting`.

Gradients are summed as integer multiples of ``FIXED_POINT_UNIT``, and rows are sampled by a hash of their id.
The resulting trees are therefore independent of how the rows are partitioned.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np

from foresift.ml.subtrees import splitmix64
from foresift.runtime import register_module_by_value

register_module_by_value(__name__)

BLOCK_ROWS = 2**17
FIXED_POINT_UNIT = 2.0**-12
# The row count is packed into the low bits of each gradient sum, so one addition updates both.
_COUNT_BITS = 24
_CHUNK_CELLS = 40_000


class Tree(NamedTuple):
    """A decision tree stored as arrays indexed by node.

    A row moves to ``left``, or to ``left + 1`` if its ``feature`` exceeds ``cut``. Leaves point to themselves.
    """

    feature: np.ndarray
    cut: np.ndarray
    left: np.ndarray
    step: np.ndarray
    gain: np.ndarray
    depth: int


class HistogramRequest(NamedTuple):
    """A request for the histograms of ``nodes`` in a partial ``tree``. ``weights`` are per class, or one for all."""

    tree: Tree
    nodes: Sequence[int]
    round_no: int
    seed: int
    row_share: float
    weights: np.ndarray


class Block(NamedTuple):
    """Binned rows with their class ``labels``, target ``signs`` and a validation mask per booster (``aside``).

    Adjacent features with few distinct bin combinations are bundled and aggregated at the cost of a single feature.
    ``codes`` holds each row's dictionary-encoded combination per bundle, and ``levels`` maps a feature and code back
    to a bin. ``cells`` indexes the flattened histogram of all features' bins. Each cell is the sum of the bundle
    histogram entries listed in one segment of ``sources``, with the segment offsets given by ``starts``.
    """

    ids: np.ndarray
    labels: np.ndarray
    signs: np.ndarray
    aside: np.ndarray
    codes: np.ndarray
    bundle_of: np.ndarray
    levels: np.ndarray
    sources: np.ndarray
    starts: np.ndarray
    cells: np.ndarray

    @classmethod
    def of(
        cls,
        row_arrays: Sequence[np.ndarray],
        binned: np.ndarray,
        bin_offsets: np.ndarray,
    ) -> Block:
        """Build a block by bundling the ``binned`` features. ``row_arrays`` supplies the first four fields."""
        num_bins = np.diff(bin_offsets)
        max_codes = max(256, num_bins.max())
        levels = np.zeros((len(num_bins), max_codes), np.min_scalar_type(max_codes - 1))
        bundles = []
        bundle_of = np.empty(len(num_bins), np.intp)
        bundle_start = 0
        for feature, feature_bins in enumerate(np.ascontiguousarray(binned.T)):
            joint_codes = (
                bundles[-1] * num_bins[feature] + feature_bins
                if bundles
                else feature_bins
            )
            is_seen = np.bincount(joint_codes) > 0
            if bundles and len(seen := np.flatnonzero(is_seen)) <= max_codes:
                bundles[-1] = (
                    (is_seen.cumsum() - 1).astype(levels.dtype).take(joint_codes)
                )
                levels[bundle_start:feature, : len(seen)] = levels[
                    bundle_start:feature, seen // num_bins[feature]
                ]
                levels[feature, : len(seen)] = seen % num_bins[feature]
            else:
                bundles.append(feature_bins.astype(levels.dtype))
                bundle_start, levels[feature, : num_bins[feature]] = feature, np.arange(
                    num_bins[feature]
                )
            bundle_of[feature] = len(bundles) - 1
        codes = np.ascontiguousarray(np.stack(bundles).T)
        feature, code = np.nonzero(
            np.arange(max_codes) <= codes.max(0)[bundle_of, None]
        )
        target_cells = bin_offsets[feature] + levels[feature, code]
        order = target_cells.argsort(kind="stable")
        cells, starts = np.unique(target_cells[order], return_index=True)
        sources = (bundle_of[feature] * max_codes + code)[order].astype(np.int32)
        return cls(*row_arrays, codes, bundle_of, levels, sources, starts, cells)

    def reach(self, tree: Tree) -> np.ndarray:
        """Return the index of the leaf node that each row reaches."""
        transitions = tree.left[:, None] + (
            self.levels[tree.feature] > tree.cut[:, None]
        )
        node_bundles = self.bundle_of[tree.feature]
        nodes = np.zeros(len(self.ids), np.intp)
        row_offsets = np.arange(0, self.codes.size, self.codes.shape[1])
        for _ in range(tree.depth):
            nodes = transitions.take(
                nodes * transitions.shape[1]
                + self.codes.take(row_offsets + node_bundles.take(nodes))
            )
        return nodes

    def after(
        self, margins: np.ndarray | float, trees: Sequence[Tree]
    ) -> np.ndarray | float:
        """Return the rows' ``margins`` (half the log-odds) plus the predictions of ``trees``."""
        return sum((tree.step.take(self.reach(tree)) for tree in trees), margins)

    def loss(
        self, booster_id: int, margins: np.ndarray | float, weights: np.ndarray
    ) -> np.ndarray:
        """Return the weighted loss and total weight of the booster's validation rows."""
        indices = np.flatnonzero(self.aside[:, booster_id])
        row_weights = weights.take(self.labels[indices], mode="clip")
        return np.array(
            [
                2
                * (
                    row_weights * np.logaddexp(0, -2 * (self.signs * margins)[indices])
                ).sum(),
                row_weights.sum(),
            ]
        )

    def sums(
        self,
        booster_id: int,
        margins: np.ndarray | float,
        request: HistogramRequest,
        num_cells: int,
    ) -> np.ndarray:
        """Build count and gradient histograms of the sampled rows for each requested node and class weight."""
        num_weights = len(request.weights)
        node_slots = np.full(len(request.tree.left), -1)
        node_slots[request.nodes] = np.arange(len(request.nodes))
        row_slots = node_slots.take(self.reach(request.tree))
        is_selected = (row_slots >= 0) & ~self.aside[:, booster_id]
        if request.row_share < 1:
            row_hashes = splitmix64(
                splitmix64(request.round_no, np.array([request.seed])), self.ids
            )
            is_selected &= row_hashes < int(request.row_share * 2**64)
        indices = np.flatnonzero(is_selected)
        packed = np.zeros((len(request.nodes) * num_weights, num_cells), np.int64)
        group_ids = row_slots[indices] * num_weights + (
            self.labels[indices] if num_weights > 1 else 0
        )
        indices = indices[
            group_ids.astype(np.min_scalar_type(len(packed))).argsort(kind="stable")
        ]

        gradients = signs = self.signs[indices]
        if request.round_no:
            gradients = (
                4 * signs / (1 + np.exp(np.minimum(2 * signs * margins[indices], 50)))
            )
        increments = (
            np.rint(gradients / FIXED_POINT_UNIT).astype(np.int64) << _COUNT_BITS
        ) + 1
        num_bundles = self.codes.shape[1]
        max_codes = self.levels.shape[1]
        sources = self.sources.astype(np.intp)
        offsets = np.arange(
            0,
            num_bundles * max_codes,
            max_codes,
            np.min_scalar_type(num_bundles * max_codes),
        )
        chunk_size = _CHUNK_CELLS // num_bundles + 1
        group_sizes = np.bincount(group_ids)
        for histogram, end, size in zip(packed, group_sizes.cumsum(), group_sizes):
            bundle_histogram = np.zeros(num_bundles * max_codes, np.int64)
            for chunk in (
                slice(start, min(start + chunk_size, end))
                for start in range(end - size, end, chunk_size)
            ):
                flat_codes = (self.codes.take(indices[chunk], axis=0) + offsets).astype(
                    np.intp
                )
                np.add.at(
                    bundle_histogram,
                    flat_codes.ravel(),
                    increments[chunk].repeat(num_bundles),
                )
            histogram[self.cells] = np.add.reduceat(
                bundle_histogram.take(sources), self.starts
            )
        packed = packed.reshape(len(request.nodes), num_weights, num_cells)
        return np.stack([packed & (2**_COUNT_BITS - 1), packed >> _COUNT_BITS], axis=1)
