"""Executor-side steps of the Jaccard similarity join. A token is the 63-bit hash of a shingle."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from fractions import Fraction
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from foresift.llm.batches import (
    to_binary_array,
    lengths_to_offsets,
    get_bytes_and_offsets,
    find_run_starts,
    slice_batches,
    split_words,
    value_counts,
)

TOKEN_LIMIT = 2**63 - 1
SET_ID_BYTES = 16

SETS_SCHEMA = "key struct<doc_id: bigint, content: bigint>, set_id binary, owner bigint, size bigint, first bigint, "
SETS_SCHEMA += "second bigint, bytes int"
SHUFFLE_BLOCKS_SCHEMA = "part int, keys binary, values binary"
PRIVATE_COUNTS_SCHEMA = "owner bigint, n_private bigint"
GROUPS_SCHEMA = "id binary, members int, smallest bigint, largest bigint, "
GROUPS_SCHEMA += "content struct<tokens: array<bigint>, slots: binary, sizes: binary, set_ids: binary>"
LINKS_SCHEMA = (
    "a binary, b binary, set_a binary, set_b binary, n_shared bigint, n_union bigint"
)

_MULTIPLE_OWNERS = -1
_COLUMNS_PER_CHUNK = 16_384


def build_shingle_sets(texts: pa.Array, width: int) -> list[np.ndarray]:
    """Return each text's sorted distinct tokens. A text under ``width`` words has one token, or none if it is blank."""
    words = split_words(pc.ascii_lower(texts))
    hashes = words.hashes()[words.codes]
    multipliers = np.array(
        [xxhash.xxh3_64_intdigest(str(i).encode()) | 1 for i in range(width)], np.uint64
    )
    window_hashes = np.zeros(max(len(hashes) - width + 1, 0), np.uint64)
    for i, multiplier in enumerate(multipliers):
        window_hashes += hashes[i : i + len(window_hashes)] * multiplier

    def get_tokens(start: int, stop: int) -> np.ndarray:
        if stop - start >= width:
            shingle_hashes = window_hashes[start : stop - width + 1]
        else:
            shingle_hashes = np.cumsum(
                hashes[start:stop] * multipliers[: stop - start]
            )[-1:]
        sorted_tokens = np.sort((shingle_hashes >> 1).view(np.int64))
        return sorted_tokens[find_run_starts(sorted_tokens)]

    return [get_tokens(start, stop) for start, stop in pairwise(words.offsets.tolist())]


def _hash_sets(sets: Sequence[np.ndarray]) -> list[bytes]:
    return [xxhash.xxh3_128_digest(tokens) for tokens in sets]


def _to_owner_ids(set_ids: Sequence[bytes]) -> np.ndarray:
    """Truncate each set id to its first 63 bits, giving a compact id to store with every token."""
    return np.frombuffer(b"".join(set_ids), "<i8")[::2] & TOKEN_LIMIT


def describe_sets(
    width: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield each row's set id, set size and two smallest tokens, which similar sets tend to share."""
    for batch in slice_batches(batches):
        sets = build_shingle_sets(batch["text"], width)
        set_ids = _hash_sets(sets)
        min_tokens = np.array(
            [[*tokens[:2].tolist(), 0, 0][:2] for tokens in sets], np.int64
        )
        yield pa.record_batch(
            {
                "key": batch["key"],
                "set_id": set_ids,
                "owner": _to_owner_ids(set_ids),
                "size": [len(tokens) for tokens in sets],
                "first": min_tokens[:, 0],
                "second": min_tokens[:, 1],
                "bytes": pc.binary_length(batch["text"]).cast(pa.int32()),
            }
        )


def _pack_shuffle_blocks(
    keys: np.ndarray, values: np.ndarray, limit: int, parts: int
) -> pa.RecordBatch:
    """Pack sorted ``keys`` up to ``limit`` and their ``values`` into one row per non-empty, equal-width key range."""
    partition_ids = keys // -(-limit // parts)
    starts = find_run_starts(partition_ids)
    packed = (
        to_binary_array(array, np.append(starts, len(keys))) for array in (keys, values)
    )
    return pa.record_batch(
        [partition_ids[starts].astype(np.int32), *packed], ["part", "keys", "values"]
    )


def _unpack_shuffle_blocks(
    parcels: Iterator[pa.RecordBatch],
) -> tuple[np.ndarray, np.ndarray]:
    batches = list(parcels)
    empty = np.empty(0, np.uint8)
    keys, values = (
        np.concatenate(
            [empty, *(get_bytes_and_offsets(batch[name])[0] for batch in batches)]
        )
        for name in ("keys", "values")
    )
    return keys.view(np.int64), values.view(np.int64)


def _resolve_token_owners(
    tokens: np.ndarray, owners: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted distinct tokens and each one's owner, or ``_MULTIPLE_OWNERS`` if it is shared."""
    order = np.argsort(tokens)
    tokens, owners = tokens[order], owners[order]
    starts = find_run_starts(tokens)
    distinct_tokens = tokens[starts]
    resolved_owners = owners[starts]
    shared_tokens = tokens[1:][
        (tokens[1:] == tokens[:-1]) & (owners[1:] != owners[:-1])
    ]
    resolved_owners[np.searchsorted(distinct_tokens, shared_tokens)] = _MULTIPLE_OWNERS
    return distinct_tokens, resolved_owners


def claim_tokens(
    width: int, limit: int, parts: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield shuffle blocks of the tokens below ``limit`` and their owners, deduplicated per slice to limit skew."""
    for batch in slice_batches(batches):
        sets = build_shingle_sets(batch["text"], width)
        tokens = np.concatenate(sets)
        owners = np.repeat(_to_owner_ids(_hash_sets(sets)), list(map(len, sets)))
        is_below_limit = tokens < limit
        yield _pack_shuffle_blocks(
            *_resolve_token_owners(tokens[is_below_limit], owners[is_below_limit]),
            limit,
            parts,
        )


def count_private(
    parts: int, parcels: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Given all shuffle blocks for a token range, yield blocks with the number of tokens exclusive to each owner."""
    owners = _resolve_token_owners(*_unpack_shuffle_blocks(parcels))[1]
    yield _pack_shuffle_blocks(
        *value_counts(owners[owners != _MULTIPLE_OWNERS]), TOKEN_LIMIT, parts
    )


def sum_private(parcels: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Given all shuffle blocks for an owner range, sum the partial counts per owner."""
    owners, counts = _unpack_shuffle_blocks(parcels)
    distinct_owners, inverse = np.unique(owners, return_inverse=True)
    yield pa.record_batch(
        {
            "owner": distinct_owners,
            "n_private": np.bincount(inverse, counts).astype(np.int64),
        }
    )


class TokenSetGroup(NamedTuple):
    """Dictionary-encoded sets: ``tokens`` is their sorted union and ``slots`` their concatenated indices into it."""

    tokens: np.ndarray
    slots: np.ndarray
    sizes: np.ndarray

    def overlaps(self, columns: np.ndarray) -> np.ndarray:
        """Count how many of the tokens indexed by ``columns`` each set contains."""
        is_selected = np.zeros(len(self.tokens), bool)
        is_selected[columns] = True
        return np.diff(
            lengths_to_offsets(is_selected[self.slots])[lengths_to_offsets(self.sizes)]
        )

    def incidence(self, columns: np.ndarray) -> np.ndarray:
        """Build the set-by-token incidence matrix for the tokens indexed by ``columns``."""
        slot_to_column = np.full(len(self.tokens), len(columns))
        slot_to_column[columns] = np.arange(len(columns))
        matrix = np.zeros((len(self.sizes), len(columns) + 1), np.float32)
        matrix[
            np.repeat(np.arange(len(self.sizes)), self.sizes),
            slot_to_column[self.slots],
        ] = 1
        return matrix[:, :-1]

    def only(self, mask: np.ndarray) -> TokenSetGroup:
        """Filter the group to the sets where ``mask`` is true."""
        return TokenSetGroup(
            self.tokens, self.slots[np.repeat(mask, self.sizes)], self.sizes[mask]
        )


def _build_group(sets: Sequence[np.ndarray]) -> TokenSetGroup:
    tokens, slots = np.unique(np.concatenate(sets), return_inverse=True)
    return TokenSetGroup(
        tokens,
        slots.astype(np.int32),
        np.array([len(token_set) for token_set in sets], np.int64),
    )


def _compare(
    left: TokenSetGroup,
    left_columns: np.ndarray,
    right: TokenSetGroup,
    right_columns: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return pairwise intersection and union sizes between two groups, given the indices of their common tokens."""
    n_shared = np.zeros((len(left.sizes), len(right.sizes)), np.int64)
    for start in range(0, len(left_columns), _COLUMNS_PER_CHUNK):
        chunk = slice(start, start + _COLUMNS_PER_CHUNK)
        n_shared += (
            left.incidence(left_columns[chunk])
            @ right.incidence(right_columns[chunk]).T
        ).astype(np.int64)
    return n_shared, left.sizes[:, None] + right.sizes - n_shared


def _reaches(
    n_shared: np.ndarray, n_total: np.ndarray, threshold: Fraction
) -> np.ndarray:
    return n_shared * threshold.denominator >= n_total * threshold.numerator


def _find_connected_components(
    sets: Sequence[np.ndarray], threshold: Fraction
) -> list[list[int]]:
    """Return the set indices in each connected component of the similarity graph."""
    if len(sets) == 1:
        return [[0]]
    group = _build_group(sets)
    common = np.flatnonzero(np.bincount(group.slots) > 1)
    adjacency = _reaches(*_compare(group, common, group, common), threshold) | np.eye(
        len(sets), dtype=bool
    )
    labels = np.arange(len(sets))
    while not np.array_equal(
        labels, min_labels := np.where(adjacency, labels, len(sets)).min(axis=1)
    ):
        labels = min_labels[min_labels]
    return [
        np.flatnonzero(labels == label).tolist()
        for label in np.flatnonzero(labels == np.arange(len(sets)))
    ]


def form_groups(
    width: int, threshold: Fraction, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Split each bucket of ``texts`` into one group per connected component, identified by its minimum set id."""
    for batch in slice_batches(batches, "bytes"):
        sets = build_shingle_sets(batch["texts"].flatten(), width)
        set_ids, groups, packed_ids = _hash_sets(sets), [], []
        for start, stop in pairwise(
            lengths_to_offsets(batch["texts"].value_lengths().to_numpy()).tolist()
        ):
            for component in _find_connected_components(sets[start:stop], threshold):
                members = sorted(
                    (start + i for i in component), key=set_ids.__getitem__
                )
                groups.append(_build_group([sets[member] for member in members]))
                packed_ids.append(b"".join(set_ids[member] for member in members))
        content = {
            "tokens": pa.array(
                [group.tokens for group in groups], pa.list_(pa.int64())
            ),
            "slots": pa.array([group.slots.tobytes() for group in groups]),
            "sizes": pa.array([group.sizes.tobytes() for group in groups]),
            "set_ids": pa.array(packed_ids),
        }
        yield pa.record_batch(
            {
                "id": [member_ids[:SET_ID_BYTES] for member_ids in packed_ids],
                "members": np.array([len(group.sizes) for group in groups], np.int32),
                "smallest": [group.sizes.min() for group in groups],
                "largest": [group.sizes.max() for group in groups],
                "content": pa.StructArray.from_arrays(
                    list(content.values()), list(content)
                ),
            }
        )


def _deserialize_group(content: pa.StructScalar) -> tuple[TokenSetGroup, np.ndarray]:
    """Deserialize a group written by :func:`form_groups` and return it with its set ids."""
    slots, sizes, set_ids = (
        content[name].as_py() for name in ("slots", "sizes", "set_ids")
    )
    group = TokenSetGroup(
        content["tokens"].values.to_numpy(),
        np.frombuffer(slots, np.int32),
        np.frombuffer(sizes, np.int64),
    )
    return group, np.frombuffer(set_ids, f"V{SET_ID_BYTES}")


def open_groups(
    threshold: Fraction, every_link: bool, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield similar set pairs between ``queries`` and ``target``: all if ``every_link``, else one per group pair.

    A query's overlap with the union of the target's sets is an upper bound on its overlap with any one of them.
    Queries whose bound is below the threshold are pruned before the pairwise comparison.
    """
    for batch in batches:
        for (queries, query_ids), (target, target_ids) in zip(
            map(_deserialize_group, batch["queries"]),
            map(_deserialize_group, batch["target"]),
        ):
            target_columns = np.searchsorted(target.tokens[:-1], queries.tokens)
            common = np.flatnonzero(target.tokens[target_columns] == queries.tokens)
            is_candidate = _reaches(
                queries.overlaps(common),
                np.maximum(queries.sizes, target.sizes.min()),
                threshold,
            )
            if not is_candidate.any():
                continue
            n_shared, n_union = _compare(
                queries.only(is_candidate), common, target, target_columns[common]
            )
            rows, columns = (
                idx[: None if every_link else 1]
                for idx in np.nonzero(_reaches(n_shared, n_union, threshold))
            )
            if len(rows):
                yield pa.record_batch(
                    {
                        "a": query_ids[:1].tolist() * len(rows),
                        "b": target_ids[:1].tolist() * len(rows),
                        "set_a": query_ids[is_candidate][rows].tolist(),
                        "set_b": target_ids[columns].tolist(),
                        "n_shared": n_shared[rows, columns],
                        "n_union": n_union[rows, columns],
                    }
                )
