"""Word shingle sets, represented as sorted arrays of 64-bit hashes."""

from __future__ import annotations

import itertools

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from tickloom.llm.batches import EncodedWords

_ODD_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def shingle_sets(texts: pa.Array, shingle_size: int) -> list[np.ndarray]:
    """Return each text's distinct hashes of ``shingle_size``-word shingles, after ASCII lowercasing.

    A shorter text yields a single shingle of all its words, and a text with no words yields none.
    """
    words = EncodedWords.of(pc.ascii_lower(texts))
    vocabulary = words.distinct.cast(pa.binary()).to_numpy(zero_copy_only=False)
    word_hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, vocabulary), np.uint64)[
        words.codes
    ]
    # ngram_hashes[n][i] is the hash of the n-gram starting at position i.
    ngram_hashes = [np.zeros(len(word_hashes) + 1, np.uint64)]
    for length in range(shingle_size):
        combined = (ngram_hashes[-1][:-1] ^ word_hashes[length:]) * _ODD_MULTIPLIER
        ngram_hashes.append(combined ^ combined >> 32)

    sets = []
    for start, stop in itertools.pairwise(words.offsets.tolist()):
        length = min(shingle_size, max(stop - start, 1))
        sorted_hashes = np.sort(
            ngram_hashes[length][start : stop - length + 1].view(np.int64)
        )
        is_first = np.ones(len(sorted_hashes), bool)
        is_first[1:] = sorted_hashes[1:] != sorted_hashes[:-1]
        sets.append(sorted_hashes[is_first])
    return sets
