"""Per-task operations on binned rows for :mod:`foresift.ml.forests`: class histograms, splitting and prediction.

Node IDs use binary heap numbering: the root is 1, and node ``n`` has children ``2n`` and ``2n + 1``. Each random
draw is a hash of the tree ID and a row or node ID, so trees are deterministic regardless of partitioning.
"""

from __future__ import annotations

import math
from itertools import accumulate
from typing import NamedTuple

import numpy as np

from foresift.runtime import register_module_by_value

register_module_by_value(__name__)

# CDF of Poisson(1), which models how often a row appears in a bootstrap sample of a large table.
POISSON_CDF = list(accumulate(math.exp(-1) / math.factorial(k) for k in range(9)))
# Histogram cells or feature values processed per chunk, sized to fit in the CPU cache.
_CHUNK_CELLS = 200_000


def splitmix64(salt: int | np.ndarray, values: np.ndarray) -> np.ndarray:
    """Hash ``values`` with SplitMix64, using the given ``salt``."""
    mixed = values.astype(np.uint64) * 0x9E3779B97F4A7C15 + salt
    mixed = (mixed ^ (mixed >> 30)) * 0xBF58476D1CE4E5B9
    mixed = (mixed ^ (mixed >> 27)) * 0x94D049BB133111EB
    return mixed ^ (mixed >> 31)


class BinnedRows(NamedTuple):
    """Rows whose features are stored as bin indices in ``codes``."""

    ids: np.ndarray
    labels: np.ndarray
    codes: np.ndarray

    def take(self, indices: np.ndarray) -> BinnedRows:
        return BinnedRows(*(array.take(indices, axis=0) for array in self))


class Subtree(NamedTuple):
    """A tree stored as parallel arrays with one entry per node.

    A row goes to ``left + 1`` if its ``feature`` exceeds ``cut``, and to ``left`` otherwise. Leaves point to themselves.
    """

    feature: np.ndarray
    cut: np.ndarray
    left: np.ndarray
    shares: np.ndarray

    @classmethod
    def leaves(cls, class_counts: np.ndarray) -> Subtree:
        """Create one leaf per row of ``class_counts``."""
        indices = np.arange(len(class_counts), dtype=np.int32)
        probs = (class_counts / class_counts.sum(1, keepdims=True)).astype(np.float32)
        return cls(
            np.zeros_like(indices),
            np.full_like(indices, np.iinfo(indices.dtype).max),
            indices,
            probs,
        )

    def predict(self, codes: np.ndarray) -> np.ndarray:
        """Return the class probabilities of each row's leaf."""
        row_nodes = np.zeros(len(codes), np.intp)
        active_rows = np.arange(len(codes))
        while len(active_rows):
            nodes = row_nodes[active_rows]
            row_offsets = active_rows * codes.shape[1]
            for _ in range(5):
                is_right = codes.take(
                    row_offsets + self.feature.take(nodes)
                ) > self.cut.take(nodes)
                nodes = np.add(self.left.take(nodes), is_right, dtype=np.intp)
            row_nodes[active_rows] = nodes
            active_rows = active_rows.compress(self.left.take(nodes) != nodes)
        return self.shares.take(row_nodes, axis=0)


class Splits(NamedTuple):
    """The best split per node, with its ``gain`` (0 if there is no split) and child class counts (``sides``)."""

    feature: np.ndarray
    cut: np.ndarray
    gain: np.ndarray
    sides: np.ndarray


class TreeGrower(NamedTuple):
    """Grows a forest's trees on rows with ``width`` features, considering ``tried`` candidate features per node."""

    trees: int
    depth: int
    min_leaf: int
    tried: int
    bins: int
    seed: int
    width: int
    classes: int

    def times_drawn(self, tree_id: int, row_ids: np.ndarray) -> np.ndarray:
        """Return how many times each row appears in a tree's bootstrap sample."""
        draws = splitmix64(splitmix64(2 * tree_id, np.array([self.seed])), row_ids)
        return sum(
            (draws >= int(cum_prob * 2**64)).view(np.uint8) for cum_prob in POISSON_CDF
        )

    def candidates(self, tree_id: int, node_ids: np.ndarray) -> np.ndarray:
        """Sample candidate features without replacement, returning one column per node."""
        draws = splitmix64(
            splitmix64(splitmix64(2 * tree_id + 1, np.array([self.seed])), node_ids),
            np.arange(self.tried)[:, None],
        )
        # Floyd's sampling algorithm: each draw extends the range by one and replaces a duplicate with the new maximum.
        upper_bounds = np.arange(self.width - self.tried, self.width)
        sampled = (draws >> 1).astype(np.intp) % (upper_bounds[:, None] + 1)
        for step in range(1, self.tried):
            sampled[step, (sampled[:step] == sampled[step]).any(0)] = upper_bounds[step]
        # Ties in gain go to the first candidate, so randomize the order to avoid bias towards any feature.
        return np.take_along_axis(sampled, draws.argsort(0), 0)

    def count(
        self,
        rows: BinnedRows,
        weights: np.ndarray,
        row_nodes: np.ndarray,
        candidates: np.ndarray,
    ) -> np.ndarray:
        """Build a weighted histogram by bin, class, candidate and node. ``row_nodes`` holds each row's node index."""
        bin_stride = self.classes * candidates.size
        chunk_size = math.ceil(_CHUNK_CELLS / self.tried)
        counts = np.zeros(self.bins * bin_stride)
        # If all features are candidates, reordering the histogram is cheaper than gathering them from every row.
        uses_all_features = self.tried == self.width
        for chunk in (
            slice(start, start + chunk_size)
            for start in range(0, len(row_nodes), chunk_size)
        ):
            if uses_all_features:
                cells = np.multiply(
                    rows.codes[chunk].T, bin_stride, dtype=np.intp, order="C"
                )
            else:
                cells = candidates.take(row_nodes[chunk], axis=1)
                cells += np.arange(cells.shape[1]) * self.width
                np.multiply(
                    rows.codes[chunk].take(cells), bin_stride, out=cells, dtype=np.intp
                )
            cells += (
                rows.labels[chunk].astype(np.intp) * candidates.size + row_nodes[chunk]
            )
            cells += np.arange(self.tried)[:, None] * candidates.shape[1]
            counts += np.bincount(
                cells.ravel(),
                np.tile(weights[chunk].astype(float), self.tried),
                len(counts),
            )
        counts = counts.reshape(self.bins, self.classes, *candidates.shape)
        return (
            np.take_along_axis(counts, candidates[None, None], 2)
            if uses_all_features
            else counts
        )

    def best_splits(self, counts: np.ndarray, candidates: np.ndarray) -> Splits:
        """Find the split per node that most reduces size-weighted Gini impurity. Modifies ``counts`` in place."""
        for bin_index in range(1, self.bins):
            counts[bin_index] += counts[bin_index - 1]
        sides = (counts, counts[-1] - counts)
        nodes = np.arange(candidates.shape[1])
        sizes = [side.sum(1) for side in sides]
        left, right = (
            np.einsum("bcfn,bcfn->bfn", side, side) / np.maximum(size, 1)
            for side, size in zip(sides, sizes)
        )
        purity = (left + right) * (np.minimum(*sizes) >= self.min_leaf)
        best_candidate, threshold = np.divmod(
            purity.T.reshape(len(nodes), -1).argmax(1), self.bins
        )
        gain = purity[threshold, best_candidate, nodes] - left[-1, 0]
        gain[gain <= 1e-12 * sizes[0][-1, 0]] = 0
        child_counts = np.stack(
            [side[threshold, :, best_candidate, nodes] for side in sides], axis=1
        )
        return Splits(candidates[best_candidate, nodes], threshold, gain, child_counts)

    def may_split(self, node_ids: np.ndarray, class_counts: np.ndarray) -> np.ndarray:
        sizes = class_counts.sum(-1)
        return (
            (node_ids < 2**self.depth)
            & (sizes >= 2 * self.min_leaf)
            & (class_counts.max(-1) < sizes)
        )

    def grow(
        self, tree_id: int, root_id: int, rows: BinnedRows, weights: np.ndarray
    ) -> tuple[Subtree, np.ndarray]:
        """Grow the subtree at ``root_id`` from the sampled rows that reach it, and return it with per-feature gains."""
        class_counts = [np.bincount(rows.labels, weights, self.classes)[None]]
        internal_nodes = []
        gains = np.zeros(self.width)
        num_nodes = 1
        pending = []
        if self.may_split(root_id, class_counts[0][0]):
            pending.append(
                (
                    np.array([0]),
                    np.array([root_id]),
                    np.arange(len(weights)),
                    np.zeros(len(weights), int),
                )
            )
        while pending:
            nodes, node_ids, row_indices, row_nodes = pending.pop()
            if (
                len(nodes) > 1
                and len(nodes) * self.tried * self.bins * self.classes > _CHUNK_CELLS
            ):
                half = len(nodes) // 2
                low = np.flatnonzero(row_nodes < half)
                high = np.flatnonzero(row_nodes >= half)
                pending.append(
                    (nodes[:half], node_ids[:half], row_indices[low], row_nodes[low])
                )
                pending.append(
                    (
                        nodes[half:],
                        node_ids[half:],
                        row_indices[high],
                        row_nodes[high] - half,
                    )
                )
                continue
            batch = rows.take(row_indices)
            candidates = self.candidates(tree_id, node_ids)
            best = self.best_splits(
                self.count(batch, weights[row_indices], row_nodes, candidates),
                candidates,
            )
            has_split = best.gain > 0
            children = num_nodes + 2 * (has_split.cumsum() - 1)[:, None] + [0, 1]
            num_nodes += 2 * has_split.sum()
            internal_nodes.append(
                (
                    nodes[has_split],
                    best.feature[has_split],
                    best.cut[has_split],
                    children[has_split, 0],
                )
            )
            class_counts.append(best.sides[has_split].reshape(-1, self.classes))
            gains += np.bincount(best.feature, best.gain, self.width)

            node_ids = 2 * node_ids[:, None] + [0, 1]
            can_split = has_split[:, None] & self.may_split(node_ids, best.sides)
            if can_split.any():
                row_nodes = 2 * row_nodes + (
                    batch.codes.take(
                        np.arange(len(row_nodes)) * self.width + best.feature[row_nodes]
                    )
                    > best.cut[row_nodes]
                )
                active_rows = np.flatnonzero(can_split.take(row_nodes))
                pending.append(
                    (
                        children[can_split],
                        node_ids[can_split],
                        row_indices[active_rows],
                        (can_split.cumsum() - 1)[row_nodes[active_rows]],
                    )
                )

        subtree = Subtree.leaves(np.concatenate(class_counts))
        for nodes, feature, threshold, left in internal_nodes:
            (
                subtree.feature[nodes],
                subtree.cut[nodes],
                subtree.left[nodes],
                subtree.shares[nodes],
            ) = (feature, threshold, left, 0)
        return subtree, gains
