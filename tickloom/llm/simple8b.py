"""Simple-8b encoding, which packs integers into 64-bit words (Anh and Moffat, 2010).

The top 4 bits of a word are its selector, which sets how many equal-width values share the 60-bit
payload. The first value occupies the least significant bits. Selector 0 escapes values that are
negative or need more than 60 bits: the escape word holds the top 4 bits of the value in the next
word. Every word is therefore self-describing, and all words with the same selector are decoded in
one vectorized operation.
"""

from __future__ import annotations

import numpy as np

from tickloom.llm.batches import lengths_to_offsets

# Values per word and bits per value, indexed by selector.
COUNTS = np.array([0, 120, 60, 30, 20, 15, 12, 10, 8, 7, 6, 5, 4, 3, 2, 1])
WIDTHS = (0, 0, 1, 2, 3, 4, 5, 6, 7, 8, 10, 12, 15, 20, 30, 60)
ESCAPE = 0
SINGLE = 15
PAYLOAD_BITS = 60

_INVALID_SELECTOR = 255


def pack(values: np.ndarray, block_sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Encode consecutive blocks of ``values`` and return the words and each block's word offset.

    No word spans two blocks or has an unused slot, so any range of blocks decodes independently.
    """
    values = np.asarray(values, np.int64).view(np.uint64)
    block_bounds = lengths_to_offsets(block_sizes)
    best_selectors = _choose_selectors(values, block_bounds)
    word_starts = _find_word_starts(best_selectors, block_bounds)
    selectors = best_selectors[word_starts]
    words = selectors.astype(np.uint64) << PAYLOAD_BITS
    for selector in np.flatnonzero(np.bincount(selectors)):
        word_idx = np.flatnonzero(selectors == selector)
        starts = word_starts[word_idx]
        payload = np.zeros(len(word_idx), np.uint64)
        for slot in range(COUNTS[selector]):
            payload |= values[slot:][starts] << slot * WIDTHS[selector]
        words[word_idx] |= payload & 2**PAYLOAD_BITS - 1

    top_bits = values[word_starts] >> PAYLOAD_BITS
    escape_idx = np.flatnonzero(top_bits)
    offsets = np.searchsorted(word_starts, block_bounds) + np.searchsorted(
        word_starts[escape_idx], block_bounds
    )
    return np.insert(words, escape_idx, top_bits[escape_idx]), offsets


def unpack(words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the decoded values and each word's offset into them, ending with the total count."""
    selectors = (words >> PAYLOAD_BITS).astype(np.uint8)
    offsets = lengths_to_offsets(COUNTS[selectors])
    values = np.empty(offsets[-1], np.uint64)
    for selector in np.flatnonzero(np.bincount(selectors)):
        word_idx = np.flatnonzero(selectors == selector)
        starts = offsets[word_idx]
        payload = words[word_idx]
        width = WIDTHS[selector]
        for slot in range(COUNTS[selector]):
            values[slot:][starts] = payload >> slot * width & 2**width - 1
    escape_idx = np.flatnonzero(selectors == ESCAPE)
    values[offsets[escape_idx]] |= words[escape_idx] << PAYLOAD_BITS
    return values.view(np.int64), offsets


def _choose_selectors(values: np.ndarray, block_bounds: np.ndarray) -> np.ndarray:
    """For each start position, choose the selector that packs the most values within the block."""
    max_widths = np.frexp(values.astype(np.float64))[1].astype(np.uint8)
    lookahead_widths = np.concatenate(
        [max_widths, np.full(COUNTS.max(), _INVALID_SELECTOR, np.uint8)]
    )
    lookahead_widths[block_bounds] = _INVALID_SELECTOR
    selectors = np.full(len(values), SINGLE, np.uint8)
    for selector in range(SINGLE - 1, ESCAPE, -1):
        for slot in range(COUNTS[selector + 1], COUNTS[selector]):
            np.maximum(
                max_widths, lookahead_widths[slot : slot + len(values)], out=max_widths
            )
        fits = max_widths <= WIDTHS[selector]
        if not fits.any():
            break
        selectors -= fits
    return selectors


def _find_word_starts(selectors: np.ndarray, block_bounds: np.ndarray) -> np.ndarray:
    """Return the index of each word's first value, using a scan vectorized across blocks."""
    is_word_start = np.zeros(len(selectors), bool)
    positions = block_bounds[:-1]
    block_ends = block_bounds[1:]
    while (is_active := positions < block_ends).any():
        positions = positions[is_active]
        block_ends = block_ends[is_active]
        is_word_start[positions] = True
        positions = positions + COUNTS[selectors[positions]]
    return np.flatnonzero(is_word_start)
