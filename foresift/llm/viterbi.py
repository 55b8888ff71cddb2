"""Vectorized Viterbi segmentation of words into vocabulary pieces, using NumPy.

Words of equal length are processed as a batch, one character per step. The hashes of all substrings ending at that
character are looked up in the sorted piece keys, and the best-scoring match sets each word's backpointer.

For a unigram vocabulary, the best path has the highest total score. Byte-pair encoding (BPE) scores are merge
priorities, so their sum is meaningless. The BPE segmentation is the only one in which no adjacent pieces would have
merged across their boundary (Berglund and van der Merwe, 2023), so every other transition scores negative infinity.
The same rule validates split points in very long words, so their chunks can be batched like short words.
"""

from __future__ import annotations

from collections.abc import Mapping
from itertools import pairwise

import numpy as np

from foresift.llm.batches import lengths_to_offsets

# Piece id for an out-of-vocabulary character. As an index, it selects the extra last entry of each lookup table.
UNKNOWN = -1

_HASH_BASE = 0x9E3779B97F4A7C15
_FILTER_BITS = 20
_NEVER = 1 << 30
_UNKNOWN_PENALTY = 10.0
# Sentinel piece id for positions where no piece ends.
_INSIDE = -2
# Approximate chunk length for long words. A multiple of the piece lengths that cover a run of one repeated character.
_STRETCH = 48
_CUT_ATTEMPTS = 8
_CHARS_AT_ONCE = 1 << 18


def _hash(piece: str) -> int:
    key = 0
    for char in piece:
        key = (key + ord(char) + 1) * _HASH_BASE % 2**64
    return key


def _find_last_merge(piece: str, ranks: Mapping[str, int]) -> tuple[str, str] | None:
    """Return the last pair that BPE merges to form ``piece``, or None if the piece is unreachable."""
    parts = list(piece)
    while len(parts) > 2:
        rank, i = min(
            (ranks.get(left + right, _NEVER), i)
            for i, (left, right) in enumerate(pairwise(parts))
        )
        if rank == _NEVER:
            return None
        if rank > ranks[piece]:
            raise ValueError(f"The piece {piece!r} ranks before a merge that it needs")
        parts[i : i + 2] = [parts[i] + parts[i + 1]]
    return parts[0], parts[1]


class Segmenter:
    """Viterbi segmenter over the pieces in ``ids``, with ``scores`` indexed by piece id."""

    def __init__(self, ids: Mapping[str, int], scores: np.ndarray, *, by_merges: bool):
        size = len(scores) + 1
        piece_ids = np.array(list(ids.values()))
        self._by_merges = by_merges
        self._longest = max(map(len, ids))
        self._key = np.zeros(size, np.uint64)
        self._shift = np.zeros(size, np.uint64)
        self._key[piece_ids] = np.array([_hash(piece) for piece in ids], np.uint64)
        self._shift[piece_ids] = np.array(
            [pow(_HASH_BASE, len(piece), 2**64) for piece in ids], np.uint64
        )
        self._sorted_ids = piece_ids[np.argsort(self._key[piece_ids])]
        self._sorted_keys = self._key[self._sorted_ids]
        self._may_be_key = np.zeros(1 << _FILTER_BITS, bool)
        self._may_be_key[self._sorted_keys >> 64 - _FILTER_BITS] = True

        self._gain = np.full(size, -np.inf)
        self._gain[piece_ids] = 0 if by_merges else scores[piece_ids]
        self._unknown_gain = self._gain[piece_ids].min() - _UNKNOWN_PENALTY
        if by_merges:
            self._rank = np.full(size, _NEVER)
            self._rank[piece_ids] = np.unique(-scores[piece_ids], return_inverse=True)[
                1
            ]
            self._made_at, self._head, self._tail = (
                np.full(size, -1) for _ in range(3)
            )
            self._trace_merges(ids)

    def _trace_merges(self, ids: Mapping[str, int]) -> None:
        ranks = dict(zip(ids, self._rank[list(ids.values())].tolist()))
        for piece, piece_id in ids.items():
            if len(piece) == 1:
                continue
            if parts := _find_last_merge(piece, ranks):
                self._made_at[piece_id], self._head[piece_id], self._tail[piece_id] = (
                    ranks[piece],
                    *map(ids.get, parts),
                )
            else:
                self._gain[piece_id] = -np.inf

    def _find(self, hashes: np.ndarray) -> np.ndarray:
        """Return the piece id for each hash, or ``UNKNOWN`` if there is no match."""
        pieces = np.full(hashes.shape, UNKNOWN)
        is_candidate = self._may_be_key[(hashes >> 64 - _FILTER_BITS).view(np.int64)]
        candidates = hashes[is_candidate]
        idx = np.searchsorted(self._sorted_keys[:-1], candidates)
        pieces[is_candidate] = np.where(
            self._sorted_keys[idx] == candidates, self._sorted_ids[idx], UNKNOWN
        )
        return pieces

    def _would_merge(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Check whether BPE would merge across each pair's boundary before both pieces are fully formed.

        The pieces' merges are undone in reverse order. When ranks tie, the leftmost merge applies first.
        """
        would_merge = np.zeros(len(left), bool)
        pending = np.arange(len(left))
        next_rank = np.full(len(left), _NEVER)
        while len(pending):
            merges_across = (
                self._rank[
                    self._find(self._key[left] * self._shift[right] + self._key[right])
                ]
                < next_rank
            )
            would_merge[pending[merges_across]] = True
            left_rank = self._made_at[left]
            right_rank = self._made_at[right]
            undo_left = left_rank > right_rank
            unresolved = np.flatnonzero(
                ~merges_across & (undo_left | (right_rank >= 0))
            )
            next_rank = np.where(undo_left, left_rank, right_rank + 1)[unresolved]
            left = np.where(undo_left, self._tail[left], left)[unresolved]
            right = np.where(undo_left, right, self._head[right])[unresolved]
            pending = pending[unresolved]
        return would_merge

    def segment(self, chars: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Segment one word per row of code points. Return a mask of piece ends and the piece ids in reading order."""
        num_words, length = chars.shape
        words = np.arange(num_words)
        best_scores = np.zeros((length + 1, num_words))
        last_piece = np.full((length + 1, num_words), UNKNOWN)
        backpointers = np.zeros((length + 1, num_words), np.int64)
        hashes = np.empty((0, num_words), np.uint64)
        empty_hash = np.zeros((1, num_words), np.uint64)
        for end, char in enumerate(chars.T.astype(np.uint64) + 1, 1):
            start = max(end - self._longest, 0)
            hashes = (
                np.concatenate([hashes, empty_hash])[start - end :] + char
            ) * np.uint64(_HASH_BASE)
            pieces = self._find(hashes)
            scores = self._gain[pieces]
            scores[-1, pieces[-1] == UNKNOWN] = self._unknown_gain
            if self._by_merges:
                previous = last_piece[start:end]
                both_known = (pieces != UNKNOWN) & (previous != UNKNOWN)
                scores[both_known] = np.where(
                    self._would_merge(previous[both_known], pieces[both_known]),
                    -np.inf,
                    scores[both_known],
                )
            path_scores = best_scores[start:end] + scores
            best = path_scores.argmax(axis=0)
            best_scores[end], last_piece[end], backpointers[end] = (
                path_scores[best, words],
                pieces[best, words],
                start + best,
            )

        is_end = np.zeros((length + 1, num_words), bool)
        positions = np.full(num_words, length)
        while positions.any():
            is_end[positions, words] = True
            positions = backpointers[positions, words]
        return is_end[1:].T, last_piece[1:].T[is_end[1:].T]

    def _endings(
        self, chars: np.ndarray, starts: np.ndarray, lengths: np.ndarray
    ) -> np.ndarray:
        """Return the id of the piece ending at each character, segmenting each span as a separate word."""
        end_pieces = np.full(len(chars), _INSIDE, np.int32)
        for length in np.unique(lengths).tolist():
            bucket_starts = starts[lengths == length]
            batch_size = max(_CHARS_AT_ONCE // length, 1)
            for i in range(0, len(bucket_starts), batch_size):
                positions = bucket_starts[i : i + batch_size, None] + np.arange(length)
                is_end, pieces = self.segment(chars[positions])
                end_pieces[positions[is_end]] = pieces
        return end_pieces

    def _likely_cuts(self, chars: np.ndarray, anchors: np.ndarray) -> np.ndarray:
        """Propose splits in long gaps between ``anchors``: segment each chunk and take its first boundary past halfway."""
        gaps = np.diff(anchors)
        chunk_counts = np.where(gaps > 2 * _STRETCH, gaps // _STRETCH, 0)
        starts = np.repeat(
            anchors[:-1] - _STRETCH * lengths_to_offsets(chunk_counts)[:-1],
            chunk_counts,
        )
        starts += _STRETCH * np.arange(len(starts))
        boundaries = (
            np.flatnonzero(
                self._endings(chars, starts, np.full(len(starts), _STRETCH)) != _INSIDE
            )
            + 1
        )
        return boundaries[np.searchsorted(boundaries, starts + _STRETCH // 2)]

    def _wrong_cuts(self, end_pieces: np.ndarray, splits: np.ndarray) -> np.ndarray:
        """Return the ``splits`` that are invalid because the adjacent pieces would have merged across them."""
        ends = np.flatnonzero(end_pieces != _INSIDE)
        left = end_pieces[splits - 1]
        right = end_pieces[ends[np.searchsorted(ends, splits)]]
        both_known = (left != UNKNOWN) & (right != UNKNOWN)
        return splits[both_known][
            self._would_merge(left[both_known], right[both_known])
        ]

    def _endings_by_parts(self, chars: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Compute :meth:`_endings` for whole words in chunks, splitting speculatively and validating each split.

        An invalid split is retried from the preceding boundary. If attempts run out, the word is segmented whole.
        """
        end_pieces, boundaries = np.empty(len(chars), np.int32), offsets[:0]

        def update_boundaries(new_boundaries: np.ndarray) -> None:
            nonlocal boundaries
            lo, hi = np.searchsorted(boundaries, new_boundaries[:-1]), np.searchsorted(
                boundaries, new_boundaries[1:], "right"
            )
            is_existing = np.isin(new_boundaries, boundaries)
            changed, lengths = ~(
                is_existing[:-1] & is_existing[1:] & (hi - lo == 2)
            ), np.diff(new_boundaries)
            recomputed = self._endings(
                chars, new_boundaries[:-1][changed], lengths[changed]
            )
            np.copyto(end_pieces, recomputed, where=np.repeat(changed, lengths))
            boundaries = new_boundaries

        anchors = offsets
        for _ in range(_CUT_ATTEMPTS):
            update_boundaries(np.union1d(anchors, self._likely_cuts(chars, anchors)))
            splits = np.setdiff1d(boundaries, offsets)
            if not len(invalid := self._wrong_cuts(end_pieces, splits)):
                return end_pieces
            anchors = np.setdiff1d(
                np.union1d(
                    anchors, boundaries[np.searchsorted(boundaries, invalid) - 1]
                ),
                invalid,
            )
        in_failed_word = np.isin(
            np.searchsorted(offsets, splits), np.searchsorted(offsets, invalid)
        )
        update_boundaries(np.union1d(offsets, splits[~in_failed_word]))
        return end_pieces

    def segment_words(
        self, chars: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Apply :meth:`segment` to concatenated, variable-length words delimited by ``offsets``. No word may be empty."""
        lengths = np.diff(offsets)
        if self._by_merges and (lengths > 2 * _STRETCH).any():
            end_pieces = self._endings_by_parts(chars, offsets)
        else:
            end_pieces = self._endings(chars, offsets[:-1], lengths)
        return end_pieces != _INSIDE, end_pieces[end_pieces != _INSIDE]
