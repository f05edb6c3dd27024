"""Set similarity join between two blocks of sets, using a dual traversal of signature trees.

A leaf stores one set's token bitmap and size. An internal node stores the bitwise OR of its
children's bitmaps and their size range. The bits shared by two nodes give an upper bound on the
overlap of any two sets in their subtrees, so a node pair whose bound is too low is pruned along
with its descendants. Every token that occurs on both sides has a dedicated bit, so the bound is
exact at the leaves.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa

FANOUT = 4

_WORDS_PER_STEP = 2**18


class Level(NamedTuple):
    """The nodes at one tree level. The children of node i start at index ``FANOUT * i``."""

    bitmaps: np.ndarray
    smallest: np.ndarray
    largest: np.ndarray

    def parents(self) -> Level:
        """Build the parent level."""
        child_offsets = np.arange(0, len(self.smallest), FANOUT)
        return Level(
            np.bitwise_or.reduceat(self.bitmaps, child_offsets),
            np.minimum.reduceat(self.smallest, child_offsets),
            np.maximum.reduceat(self.largest, child_offsets),
        )


def similar_pairs(
    left: pa.ListArray, right: pa.ListArray | None, percent: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the ``left`` and ``right`` indices of pairs with Jaccard similarity >= ``percent``.

    If ``right`` is None, self-join ``left`` and return each pair once. All sets must be non-empty.
    Size-based pruning works best when the sets are sorted by size.
    """
    sides = left, left if right is None else right
    sizes = [sets.value_lengths().to_numpy().astype(np.int64) for sets in sides]
    levels = [
        [
            Level(bitmaps, size, size)
            for bitmaps, size in zip(shared_bitmaps(left, right), sizes)
        ]
    ]
    while max(len(side.smallest) for side in levels[-1]) > 1:
        levels.append([side.parents() for side in levels[-1]])

    left_idx = right_idx = np.zeros(1, np.int64)
    left_offsets, right_offsets = np.divmod(np.arange(FANOUT**2), FANOUT)
    for left_level, right_level in reversed(levels):
        left_idx = (left_idx[:, None] * FANOUT + left_offsets).ravel()
        right_idx = (right_idx[:, None] * FANOUT + right_offsets).ravel()
        is_valid = (left_idx < len(left_level.smallest)) & (
            right_idx < len(right_level.smallest)
        )
        if right is None:
            is_valid &= left_idx <= right_idx
        left_idx = left_idx[is_valid]
        right_idx = right_idx[is_valid]
        is_candidate = _may_meet_threshold(
            left_level, left_idx, right_level, right_idx, percent
        )
        left_idx = left_idx[is_candidate]
        right_idx = right_idx[is_candidate]
    is_distinct = (left_idx != right_idx) | (right is not None)
    return left_idx[is_distinct], right_idx[is_distinct]


def shared_bitmaps(
    left: pa.ListArray, right: pa.ListArray | None
) -> tuple[np.ndarray, np.ndarray]:
    """Build each side's bitmaps, one row of 64-bit words per set. Only shared tokens get a bit."""
    sets = left if right is None else pa.concat_arrays([left, right])
    row_idx = np.repeat(np.arange(len(sets)), sets.value_lengths().to_numpy())
    codes = sets.flatten().dictionary_encode().indices.to_numpy()
    total_counts = np.bincount(codes)
    left_counts = np.bincount(codes[row_idx < len(left)], minlength=len(total_counts))
    is_shared = (
        total_counts > 1
        if right is None
        else (left_counts > 0) & (left_counts < total_counts)
    )

    has_bit = is_shared[codes]
    bit_idx = (np.cumsum(is_shared) - 1)[codes[has_bit]]
    width = is_shared.sum() // 64 + 1
    bitmaps = np.zeros(len(sets) * width, np.uint64)
    np.add.at(
        bitmaps,
        row_idx[has_bit] * width + (bit_idx >> 6),
        np.uint64(1) << np.uint64(bit_idx & 63),
    )
    bitmaps = bitmaps.reshape(-1, width)
    return bitmaps[: len(left)], bitmaps if right is None else bitmaps[len(left) :]


def common_bits(
    left: np.ndarray, ours: np.ndarray, right: np.ndarray, theirs: np.ndarray
) -> np.ndarray:
    """Count shared bits per pair of ``left[ours]`` and ``right[theirs]``, batching to bound memory."""
    counts = np.empty(len(ours), np.int64)
    batch_size = max(_WORDS_PER_STEP // left.shape[1], 1)
    for start in range(0, len(ours), batch_size):
        batch = slice(start, start + batch_size)
        counts[batch] = np.bitwise_count(left[ours[batch]] & right[theirs[batch]]).sum(
            axis=1
        )
    return counts


def _may_meet_threshold(
    left: Level, ours: np.ndarray, right: Level, theirs: np.ndarray, percent: int
) -> np.ndarray:
    max_overlap = common_bits(left.bitmaps, ours, right.bitmaps, theirs)
    max_overlap = np.minimum(
        max_overlap, np.minimum(left.largest[ours], right.largest[theirs])
    )
    size_sum = np.maximum(left.smallest[ours], max_overlap) + np.maximum(
        right.smallest[theirs], max_overlap
    )
    return 100 * max_overlap >= percent * (size_sum - max_overlap)
