"""Exact token counts, with long documents tokenized in overlapping chunks across the cluster.

Tokens near a chunk's edge can differ from those of the full text, so adjacent chunks overlap and
are spliced where their tokenizations realign. A tokenizer first splits text into words in a
stateless left-to-right pass, then encodes each word independently. A position where both chunks
start a word is therefore a stable boundary: the left chunk is correct up to it, and the right chunk
is correct from it onwards. The surrounding tokens and offsets must also match, at a safe distance
from both edges. If any overlap has no stable boundary, the document is retried with wider overlaps,
eventually as a single chunk.
"""

from __future__ import annotations

import functools

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickloom.llm.batches import map_sub_batches
from tickloom.llm.columns import fingerprint, select_texts
from tickloom.llm.staging import materialize_to_storage
from tickloom.llm.tokenizing import TokenizerFile
from tickloom.operators.slices import get_shuffle_partitions

CHUNK_CHARS = 32_768
OVERLAP_CHARS = 256
WIDENING = 4
AGREEING_TOKENS = 4

_CHUNKS = "key binary, origin bigint, is_last boolean, text string"
_ENCODED = (
    "key binary, origin bigint, is_last boolean, n_tokens bigint,"
    " head map<string, bigint>, tail map<string, bigint>"
)


def count_tokens(
    docs: DataFrame,
    tokenizer: TokenizerFile,
    chunk_chars: int = CHUNK_CHARS,
    overlap_chars: int = OVERLAP_CHARS,
    by_word: bool = False,
) -> DataFrame:
    """Return ``doc_id``, ``n_bytes`` (UTF-8) and ``n_tokens`` for each row.

    Counts exclude added special tokens and don't depend on the chunk size. Texts that fit in one
    chunk need no offsets, so they can be encoded ``by_word`` if tokens end at whitespace.

    Null or empty text has zero bytes and tokens. Null and duplicate ids are preserved, and identical
    long texts are encoded once. Other columns are ignored, and empty input returns no rows.
    """
    if not 0 < 2 * overlap_chars <= chunk_chars:
        raise ValueError("a chunk must have room for two overlaps of positive length")
    encode = tokenizer.encoder(by_word)

    def count_unchunked(piece: pa.RecordBatch) -> dict:
        sizes = pc.binary_length(piece["text"])
        counts = encode(piece["text"]).value_lengths()
        return {"doc_id": piece["doc_id"], "n_bytes": sizes, "n_tokens": counts}

    docs = select_texts(docs)
    is_long = F.length("text") > chunk_chars
    short_doc_counts = map_sub_batches(
        docs.filter(~is_long),
        "text",
        count_unchunked,
        "doc_id bigint, n_bytes bigint, n_tokens bigint",
    )
    long_docs = docs.filter(is_long).withColumn("key", fingerprint("text"))
    counts = _count_chunked_tokens(
        long_docs.select("key", "text"), tokenizer, chunk_chars, overlap_chars
    )
    sizes = long_docs.select("key", "doc_id", F.octet_length("text").alias("n_bytes"))
    return short_doc_counts.unionByName(sizes.join(counts, "key").drop("key"))


def _count_chunked_tokens(
    pending: DataFrame, tokenizer: TokenizerFile, size: int, overlap: int
) -> DataFrame:
    """Return ``key`` and ``n_tokens`` per distinct text, widening overlaps until all splice."""
    completed = []
    while True:
        split = functools.partial(_split_into_chunks, size=size, overlap=overlap)
        chunks = map_sub_batches(pending, "text", split, _CHUNKS).distinct()
        # Fix the partition count so AQE doesn't coalesce these small but CPU-heavy partitions.
        repartitioned = chunks.repartition(
            get_shuffle_partitions(chunks), "key", "origin"
        )
        encode = functools.partial(_encode_chunks, tokenizer=tokenizer, overlap=overlap)
        counts = materialize_to_storage(
            _splice(map_sub_batches(repartitioned, "text", encode, _ENCODED))
        )
        completed.append(counts.filter("n_tokens IS NOT NULL"))
        failed = counts.filter("n_tokens IS NULL")
        if failed.isEmpty():
            return functools.reduce(DataFrame.unionByName, completed)
        pending = pending.join(failed, "key", "left_semi")
        overlap *= WIDENING
        size = max(size, WIDENING * overlap)


def _split_into_chunks(piece: pa.RecordBatch, size: int, overlap: int) -> dict:
    chunks = [
        (key, start, start + size >= len(text), text[start : start + size])
        for key, text in zip(piece["key"].to_pylist(), piece["text"].to_pylist())
        for start in range(0, max(len(text) - overlap, 1), size - overlap)
    ]
    return dict(zip(("key", "origin", "is_last", "text"), zip(*chunks)))


def _encode_chunks(
    piece: pa.RecordBatch, tokenizer: TokenizerFile, overlap: int
) -> dict:
    """Return each chunk's token count and the stable boundaries in its two overlaps."""
    encoder = tokenizer.load()
    # Chunking can split a special token, leaving a fragment that is encoded as ordinary text.
    special_tokens = encoder.get_added_tokens_decoder().values()
    margin = max((len(token.content) for token in special_tokens), default=1)
    safe_range = margin, overlap - margin
    counts, heads, tails = [], [], []
    for text in piece["text"].to_pylist():
        encoding = encoder.encode(text, add_special_tokens=False)
        offsets = np.array(encoding.offsets, np.int64).reshape(-1, 2)
        ids = np.array(encoding.ids, np.int64)
        # The two outermost words on either side may be chunking artefacts.
        word_starts = (np.flatnonzero(np.diff(encoding.word_ids)) + 1)[1:-1]
        counts.append(len(ids))
        for boundaries, start in ((heads, 0), (tails, len(text) - overlap)):
            boundaries.append(
                _find_stable_boundaries(ids, offsets - start, word_starts, *safe_range)
            )
    metadata = {name: piece[name] for name in ("key", "origin", "is_last")}
    return {**metadata, "n_tokens": counts, "head": heads, "tail": tails}


def _find_stable_boundaries(
    ids: np.ndarray, offsets: np.ndarray, word_starts: np.ndarray, low: int, high: int
) -> list[tuple[str, int]]:
    """Return (context digest, token index) pairs for word starts between ``low`` and ``high``."""
    radius = AGREEING_TOKENS
    indices = word_starts[(word_starts >= radius) & (word_starts + radius <= len(ids))]
    indices = indices[
        (offsets[indices - radius, 0] >= low)
        & (offsets[indices + radius - 1, 1] <= high)
    ]
    contexts = np.column_stack([ids, offsets])[
        indices[:, None] + np.arange(-radius, radius)
    ]
    digests = (xxhash.xxh3_64_hexdigest(tokens.tobytes()) for tokens in contexts)
    return list(dict(zip(digests, indices.tolist())).items())


def _splice(encoded: DataFrame) -> DataFrame:
    """Return each text's token count, or null if two adjacent chunks share no stable boundary."""
    next_head = F.lead("head").over(Window.partitionBy("key").orderBy("origin"))
    splice_key = F.array_min(
        F.array_intersect(F.map_keys("tail"), F.map_keys("following"))
    )
    # Count up to the splice point, minus the next chunk's tokens before it, to avoid double counting.
    net_tokens = F.try_element_at("tail", "seam") - F.try_element_at(
        "following", "seam"
    )
    return (
        encoded.withColumn("following", next_head)
        .withColumn("seam", splice_key)
        .select(
            "key",
            F.when(F.col("is_last"), F.col("n_tokens"))
            .otherwise(net_tokens)
            .alias("own"),
        )
        .groupBy("key")
        .agg(F.when(F.count("own") == F.count("*"), F.sum("own")).alias("n_tokens"))
    )
