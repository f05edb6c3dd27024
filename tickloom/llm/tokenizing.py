"""Wrappers for using the ``tokenizers`` library in Spark tasks."""

from __future__ import annotations

import functools
import os
from collections.abc import Callable
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from tickloom.llm.batches import EncodedWords, from_binary, list_array, to_binary

MEMO_BYTES = 48 * 2**20

_TEXTS_PER_CALL = 128
_SPACING_PROBE = " It's  two\twords,\n\nor 3 ; naïve \r\n'll\x0b\x0cend of the day.\n "


@dataclass(frozen=True)
class TokenizerFile:
    """A tokenizer's JSON definition, serialized with the tasks that use it."""

    definition: str

    @classmethod
    def read(cls, name: str, folder: str | None = None) -> TokenizerFile:
        """Read the file ``name`` in ``folder``, which defaults to ``$TOKENIZER_DIR``."""
        return cls(
            Path(folder or os.environ["TOKENIZER_DIR"], name).read_text(
                encoding="utf-8"
            )
        )

    def load(self) -> Tokenizer:
        """Return the tokenizer with truncation and padding disabled, cached per process."""
        return _load_tokenizer(self.definition)

    def ids(self, texts: pa.Array) -> pa.Array:
        """Encode each text as a list of token ids, without adding special tokens."""
        encode = functools.partial(
            self.load().encode_batch_fast, add_special_tokens=False
        )
        starts = range(0, len(texts), _TEXTS_PER_CALL)
        batches = (
            encode(texts.slice(start, _TEXTS_PER_CALL).to_pylist()) for start in starts
        )
        return pa.array(
            [encoding.ids for batch in batches for encoding in batch],
            pa.list_(pa.uint32()),
        )

    def ids_by_word(self, texts: pa.Array) -> pa.Array:
        """Like ``ids``, but encode each distinct word once. Requires ``ends_tokens_at_spaces``."""
        words = _split_on_whitespace(texts)
        word_tokens = _get_word_cache(self).ids(words.distinct).take(words.codes)
        return list_array(
            word_tokens.values, word_tokens.offsets.to_numpy()[words.offsets]
        )

    def ends_tokens_at_spaces(self) -> bool:
        """Check whether a probe text with mixed whitespace encodes the same whole and by word."""
        probe = pa.array([_SPACING_PROBE])
        return self.ids(probe).equals(self.ids_by_word(probe))

    def encoder(self, by_word: bool) -> Callable[[pa.Array], pa.Array]:
        """Return ``ids`` or the much faster ``ids_by_word``, which must pass the probe check."""
        if by_word and not self.ends_tokens_at_spaces():
            raise ValueError(
                "this tokenizer looks across spaces, so it can't go word by word"
            )
        return self.ids_by_word if by_word else self.ids


def _split_on_whitespace(texts: pa.Array) -> EncodedWords:
    """Split texts wherever ASCII whitespace follows a character that can't be whitespace."""
    data, offsets = from_binary(texts, "u1")
    is_boundary = np.append((data == 0x20) | ((data >= 0x09) & (data <= 0x0D)), False)
    # In UTF-8, non-ASCII whitespace is two bytes starting with C2, or three with E1, E2 or E3.
    is_boundary[1:] &= data > 0x20
    is_boundary[2:] &= data[:-1] != 0xC2
    is_boundary[3:] &= (data[:-2] < 0xE1) | (data[:-2] > 0xE3)
    is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    encoded = to_binary(data, boundaries).dictionary_encode()
    word_offsets = np.searchsorted(boundaries, offsets)
    return EncodedWords(
        encoded.dictionary.cast(pa.string()), encoded.indices.to_numpy(), word_offsets
    )


class _WordTokenCache:
    """Per-process cache of token ids by word. Never evicts, and stops growing at ``MEMO_BYTES``."""

    def __init__(self, tokenizer: TokenizerFile) -> None:
        self._tokenizer = tokenizer
        self._words = pa.array([], pa.string())
        self._ids = tokenizer.ids(self._words)

    def ids(self, distinct_words: pa.Array) -> pa.Array:
        # Look up cached words in the requested words, so the hash table is built on the smaller side.
        request_idx = pc.index_in(self._words, distinct_words).fill_null(-1).to_numpy()
        hits = np.flatnonzero(request_idx >= 0)
        cache_idx = np.full(len(distinct_words), -1)
        cache_idx[request_idx[hits]] = hits
        misses = np.flatnonzero(cache_idx < 0)
        cache_idx[misses] = len(self._words) + np.arange(len(misses))
        new_words = distinct_words.take(misses)
        ids = pa.concat_arrays([self._ids, self._tokenizer.ids(new_words)])
        if self._words.nbytes + new_words.nbytes + ids.nbytes <= MEMO_BYTES:
            self._words, self._ids = pa.concat_arrays([self._words, new_words]), ids
        return ids.take(cache_idx)


@functools.lru_cache(maxsize=1)
def _get_word_cache(tokenizer: TokenizerFile) -> _WordTokenCache:
    return _WordTokenCache(tokenizer)


@functools.lru_cache(maxsize=2)
def _load_tokenizer(definition: str) -> Tokenizer:
    # Disable tokenizer parallelism by default, since Spark already runs a task on every core.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer
