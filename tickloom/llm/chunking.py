"""Content-defined chunking of UTF-8 text with a gear rolling hash.

A chunk starts where the hash of the preceding bytes is a local minimum. This depends on only a few
dozen bytes, so a passage is chunked the same way wherever it appears, and an insertion moves only
the nearby boundaries. Compared with testing the hash against a mask, local minima give much more
uniform chunk sizes and need no sequential scan (Bjørner, Blass and Gurevich, 2010).
"""

from __future__ import annotations

import numpy as np
import xxhash

HASH_BYTES = 16
RADIUS = 16
MAX_CHUNK_BYTES = 58

GEAR = np.array(
    [xxhash.xxh32_intdigest(bytes([byte])) >> 16 for byte in range(256)], np.uint16
)

# Penalties added to the hash so that boundaries prefer word starts and never split a character.
_MID_WORD_PENALTY = np.uint32(1 << 16)
_MID_CHARACTER_PENALTY = np.uint32(1 << 17)

# Small enough that a batch's digests stay in the CPU cache between hashing steps.
_SPAN_BATCH_SIZE = 2**14


def gear_hashes(data: np.ndarray) -> np.ndarray:
    """Return the 16-bit rolling hash ``hash = (hash << 1) + GEAR[byte]`` after each byte."""
    hashes, window_size = GEAR.take(data), 1
    while window_size < HASH_BYTES:
        hashes[window_size:] += hashes[:-window_size] << window_size
        window_size *= 2
    return hashes


def chunk_bounds(
    data: np.ndarray, offsets: np.ndarray, max_bytes: int = MAX_CHUNK_BYTES
) -> np.ndarray:
    """Return the sorted chunk boundaries of the texts stored at ``offsets`` in ``data``.

    A position is a cut point if it has the minimum score within ``RADIUS`` on both sides, or in
    any window of ``max_bytes`` positions after a text's first ``HASH_BYTES``. All tied positions
    become cut points, so periodic text yields the same chunks regardless of its length.
    """
    is_space = (data == 0x20) | ((data >= 0x09) & (data <= 0x0D))
    scores = (data & 0xC0 == 0x80) * _MID_CHARACTER_PENALTY
    scores[1:] += gear_hashes(data)[:-1] + ~is_space[:-1] * _MID_WORD_PENALTY
    scores = scores.view(np.int32)

    minima = _sliding_extreme(np.minimum, scores, 2 * RADIUS + 1)
    cuts = np.flatnonzero(scores[RADIUS:-RADIUS] == minima) + RADIUS

    # A cut point must not depend on adjacent texts in the buffer.
    text_idx = np.searchsorted(offsets, cuts, side="right") - 1
    is_interior = (cuts - RADIUS - HASH_BYTES >= offsets[text_idx]) & (
        cuts + RADIUS < offsets[text_idx + 1]
    )
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[cuts[is_interior]] = is_boundary[offsets] = True

    prefix_positions = (offsets[:-1, None] + np.arange(HASH_BYTES)).ravel()
    scores[prefix_positions[prefix_positions < len(data)]] = -1
    minima = _sliding_extreme(
        np.minimum, np.pad(scores, max_bytes - 1, constant_values=-1), max_bytes
    )
    is_boundary[:-1] |= (scores == _sliding_extreme(np.maximum, minima, max_bytes)) & (
        scores >= 0
    )
    return np.flatnonzero(is_boundary)


def span_digests(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Compute a 64-bit digest of each span. Spans must be at least 8 bytes long.

    Each step hashes one 8-byte block per span, vectorized over a batch of spans. A span's last
    block may overlap the previous one.
    """
    digests = (ends - starts).astype(np.uint64)
    if (digests < 8).any():
        raise ValueError("a span must have at least 8 bytes")
    blocks = np.ndarray(len(data[7:]), "<u8", data, strides=(1,)).copy()
    for batch_start in range(0, len(digests), _SPAN_BATCH_SIZE):
        batch = slice(batch_start, batch_start + _SPAN_BATCH_SIZE)
        lengths = ends[batch] - starts[batch]
        last_block_starts = ends[batch] - 8
        states = _mix64(digests[batch])
        for offset in range(0, lengths.max(), 8):
            current_blocks = blocks.take(
                np.minimum(starts[batch] + offset, last_block_starts)
            )
            np.copyto(states, _mix64(states ^ current_blocks), where=offset < lengths)
        digests[batch] = states
    return digests.view(np.int64)


def _mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijection where each input bit affects every output bit."""
    values = values ^ (values >> 30)
    values *= 0xBF58476D1CE4E5B9
    values ^= values >> 27
    values *= 0x94D049BB133111EB
    values ^= values >> 31
    return values


def _sliding_extreme(reducer: np.ufunc, values: np.ndarray, width: int) -> np.ndarray:
    """Return the minimum or maximum of each sliding window of ``width`` values."""
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        values = reducer(values[:-step], values[step:])
        current_width = current_width + step
    return values
