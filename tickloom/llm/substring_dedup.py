"""Substring deduplication across a corpus using content-defined chunking.

A passage is a character-aligned substring with a minimum number of bytes or words, so common short
phrases are not removed. The first occurrence is kept, ordered by ``doc_id`` and then by position.

Chunks are short enough that every passage contains a chunk boundary shared by all of its copies.
The hash of the bytes around a boundary (the ``seam`` column) is the key for candidate matches. Each
boundary gets a span covering the passages anchored to it. Identical spans resolve all of their
passages at once. When spans share a boundary hash but differ in content, as at the end of a match,
their minimum-length passages are compared individually. Matches are therefore found to their full
extent; the only approximation is that text is compared by 64-bit digests.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickloom.llm import batches, spans
from tickloom.llm.chunking import (
    HASH_BYTES,
    MAX_CHUNK_BYTES,
    chunk_bounds,
    span_digests,
)
from tickloom.llm.columns import document_key, let, select_texts
from tickloom.llm.staging import Stage, staging, materialize_to_storage

MIN_PASSAGE_BYTES = 128
MIN_PASSAGE_WORDS = 51

# Maximum spans per boundary hash to compare in one task. Hotter keys have their passages shuffled.
CROWDED_SEAM = 2048

# Maximum boundary hashes per task for a hash join. Above this, use sort-merge, which can spill.
HASHED_SEAMS = 2**19

# Several arrays hold one value per byte of a sub-batch and should fit in the CPU cache.
_PIECE_BYTES = 2**18
_SPANS = "rank bigint, digest bigint, start int, end int"


def remove_repeated_passages(
    docs: DataFrame, min_bytes: int = MIN_PASSAGE_BYTES
) -> DataFrame:
    """Return each row's ``doc_id``, shared and removed spans, and deduplicated ``text``.

    ``shared_spans`` are the passages that also occur elsewhere, in this or another document, and
    ``removed_spans`` are those with an earlier occurrence. Spans and the totals ``n_bytes``,
    ``shared_bytes`` and ``removed_bytes`` are in UTF-8 bytes of the original text. A passage has at
    least ``min_bytes`` bytes or ``MIN_PASSAGE_WORDS`` words, and may overlap its duplicate.

    Null text is returned as an empty string. Null ids sort last, and different texts with the same
    id are ordered by digest. Rows with the same id and text count as one document, and each gets
    that document's result. Other columns are ignored, and empty input returns no rows.
    """
    if min_bytes <= 2 * HASH_BYTES:
        raise ValueError(f"a passage must have more than {2 * HASH_BYTES} bytes")
    docs = select_texts(docs).withColumn("key", document_key())
    with staging(docs.sparkSession) as stage:
        ranked_docs = stage(_rank_documents(docs))
        boundary_spans = _build_boundary_spans(ranked_docs, min_bytes)
        shared_boundaries = stage(
            boundary_spans.groupBy("seam")
            .agg(
                F.count("*").alias("n"),
                F.expr("min(digest) < max(digest) AS is_forked"),
            )
            .filter("n > 1")
        )
        candidates = boundary_spans.join(
            _hint_hash_join_if_small(shared_boundaries), "seam"
        ).withColumns(
            {
                "seam": F.expr("if(is_forked, seam, NULL)"),
                "crowded": F.col("n") > CROWDED_SEAM,
            }
        )
        boundary_spans = stage(
            _flag_duplicates(stage(candidates.drop("n", "is_forked")), stage)
        )
        excerpts = stage(
            _extract_excerpts(
                ranked_docs, boundary_spans.filter("seam IS NOT NULL AND NOT is_later")
            )
        )
        duplicates = (
            boundary_spans.drop("seam", "crowded")
            .unionByName(
                _find_duplicates_by_boundary(excerpts.filter("NOT crowded"), min_bytes)
            )
            .unionByName(
                _flag_duplicates(
                    _hash_min_length_passages(excerpts.filter("crowded"), min_bytes),
                    stage,
                )
            )
            .filter("is_shared")
        )
        passages = duplicates.groupBy("rank").agg(
            _union_spans(F.lit(True)).alias("shared"),
            _union_spans(F.col("is_later")).alias("removed"),
        )
        passages = materialize_to_storage(
            passages.join(ranked_docs.select("rank", "key"), "rank").drop("rank")
        )

    shared = spans.coalesce_spans("shared")
    removed = spans.coalesce_spans("removed")
    return docs.join(passages, "key", "left").select(
        "doc_id",
        F.octet_length("text").cast("bigint").alias("n_bytes"),
        spans.total_length(shared).alias("shared_bytes"),
        spans.total_length(removed).alias("removed_bytes"),
        shared.alias("shared_spans"),
        removed.alias("removed_spans"),
        let(
            F.col("text").cast("binary"), lambda data: _remove_spans(data, removed)
        ).alias("text"),
    )


class _PassageMatcher:
    """Locates and hashes passages in a batch of texts. Positions are byte offsets in the batch."""

    def __init__(self, data: np.ndarray, offsets: np.ndarray, min_bytes: int) -> None:
        self.data = data
        self.offsets = offsets
        self._min_bytes = min_bytes
        self._is_boundary = np.append(data & 0xC0 != 0x80, [True, True])
        self._is_boundary[self.offsets] = True
        is_space = (data == 0x20) | ((data >= 0x09) & (data <= 0x0D))
        self._words = np.append(
            np.flatnonzero(is_space[:-1] & ~is_space[1:]) + 1, len(data)
        )
        self._in_word = np.append(~is_space, [False, False])

    def boundaries(self, positions: np.ndarray) -> np.ndarray:
        """Round positions up to character boundaries. Out-of-range positions stay out of range."""
        positions = np.minimum(positions, len(self.data) + 1)
        while (is_continuation := ~self._is_boundary[positions]).any():
            positions += is_continuation
        return positions

    def ends(self, starts: np.ndarray) -> np.ndarray:
        """Return the end of the shortest passage from each start, past its text if none fits."""
        words_needed = MIN_PASSAGE_WORDS - self._in_word[starts]
        last_words = (
            np.searchsorted(self._words, starts, side="right") + words_needed - 1
        )
        ends_by_words = self._words.take(last_words, mode="clip") + 1
        return self.boundaries(np.minimum(starts + self._min_bytes, ends_by_words))

    def shortest_passages(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Find the shortest passage starting at each character, and one ending at each.

        Returns text indices, starts and ends, all in ascending order.
        """
        counts = np.maximum(self._last_starts() - self.offsets[:-1] + 1, 0)
        text_idx = np.repeat(np.arange(len(counts)), counts)
        starts = self.offsets[text_idx] + batches.positions_in_runs(counts)
        is_aligned = self._is_boundary[starts]
        text_idx = text_idx[is_aligned]
        starts = starts[is_aligned]
        ends = self.ends(starts)
        # Also pair each start with every end between its own end and the next start's end.
        stops = np.minimum(
            np.append(ends[1:], len(self.data) + 1), self.offsets[text_idx + 1] + 1
        )
        counts = np.maximum(stops - ends, 1)
        ends = np.repeat(ends, counts) + batches.positions_in_runs(counts)
        is_aligned = self._is_boundary[ends]
        start_idx = np.repeat(np.arange(len(counts)), counts)[is_aligned]
        return text_idx[start_idx], starts[start_idx], ends[is_aligned]

    def owners(self, positions: np.ndarray) -> np.ndarray:
        """Return the index of the text containing each position."""
        return np.searchsorted(self.offsets, positions, side="right") - 1

    def digests(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Return a 64-bit digest of each span's bytes."""
        return span_digests(self.data, starts, ends)

    def _last_starts(self) -> np.ndarray:
        """Return each text's last valid passage start, or a position before the text if none."""
        text_ends = self.offsets[1:]
        # A passage only needs to include the last byte of its first word.
        second_words = np.searchsorted(self._words, text_ends) - (MIN_PASSAGE_WORDS - 1)
        word_ends = np.flatnonzero(self._in_word[:-1] & ~self._in_word[1:])
        words_before = np.searchsorted(
            word_ends, self._words.take(second_words, mode="clip")
        )
        starts_by_words = np.where(
            second_words < 0, -1, np.append(-1, word_ends)[words_before]
        )
        return np.maximum(text_ends - self._min_bytes, starts_by_words)


def _rank_documents(docs: DataFrame) -> DataFrame:
    """Return each distinct document's ``key`` and ``text``, with a numeric sort key ``rank``."""
    return (
        docs.dropDuplicates(["key"])
        .orderBy(F.asc_nulls_last("doc_id"), "key")
        .select(F.monotonically_increasing_id().alias("rank"), "key", "text")
    )


def _build_boundary_spans(ranked_docs: DataFrame, min_bytes: int) -> DataFrame:
    """Return each chunk boundary's hash (``seam``) and the span and ``digest`` of its passages."""
    # The hash window, a maximum-size chunk and the trailing context add up to the shortest passage.
    byte_budget = min(min_bytes, 2 * MIN_PASSAGE_WORDS - 1) - HASH_BYTES + 1
    max_bytes = min(MAX_CHUNK_BYTES, byte_budget - HASH_BYTES)
    trailing_bytes = byte_budget - max_bytes

    def build_spans(batch: pa.RecordBatch) -> dict:
        matcher = _PassageMatcher(*batches.from_binary(batch["text"], "u1"), min_bytes)
        boundaries = chunk_bounds(matcher.data, matcher.offsets, max_bytes)[:-1]
        text_idx, window_starts = matcher.owners(boundaries), boundaries - HASH_BYTES
        text_starts, text_ends = (
            matcher.offsets[text_idx],
            matcher.offsets[text_idx + 1],
        )
        starts = matcher.boundaries(
            np.maximum(window_starts - max_bytes + 1, text_starts)
        )
        ends = np.minimum(
            matcher.ends(
                matcher.boundaries(np.maximum(window_starts + 1, text_starts))
            ),
            text_ends,
        )
        is_valid = (
            (window_starts >= text_starts)
            & (boundaries + trailing_bytes <= text_ends)
            & (matcher.ends(starts) <= ends)
        )
        boundaries, text_idx, text_starts, starts, ends = (
            values[is_valid]
            for values in (boundaries, text_idx, text_starts, starts, ends)
        )
        # Mix in the boundary's offset so two boundaries in one short text don't match each other.
        digests = matcher.digests(starts, ends) ^ (boundaries - starts)
        # In a run of identical spans, all but the first get the same result, so merge their rows.
        is_repeat = (digests == np.roll(digests, 1)) & (
            np.diff(text_idx, prepend=-1) == 0
        )
        is_group_start = ~(is_repeat & np.roll(is_repeat, 1))
        return {
            "rank": batch["rank"].take(text_idx[is_group_start]),
            "seam": matcher.digests(
                boundaries[is_group_start] - HASH_BYTES,
                boundaries[is_group_start] + trailing_bytes,
            ),
            "digest": digests[is_group_start],
            "start": np.int32(starts - text_starts)[is_group_start],
            "end": np.int32(ends - text_starts)[np.roll(is_group_start, -1)],
        }

    schema = f"seam bigint, {_SPANS}"
    return batches.map_sub_batches(
        ranked_docs.select("rank", "text"), "text", build_spans, schema, _PIECE_BYTES
    )


def _hint_hash_join_if_small(boundaries: DataFrame) -> DataFrame:
    """Hint a shuffled hash join to avoid sorting, if the staged row count is small enough."""
    num_partitions = int(
        boundaries.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    return (
        boundaries.hint("shuffle_hash")
        if boundaries.count() <= num_partitions * HASHED_SEAMS
        else boundaries
    )


def _extract_excerpts(ranked_docs: DataFrame, boundary_spans: DataFrame) -> DataFrame:
    """Return each span with its content in a binary ``text`` column."""
    span_list = F.collect_list(F.struct("seam", "crowded", "start", "end")).alias(
        "stretches"
    )

    def with_texts(data: Column) -> Column:
        def with_text(span: Column) -> Column:
            return span.withField(
                "text", data.substr(span["start"] + 1, span["end"] - span["start"])
            )

        return F.transform("stretches", with_text)

    return ranked_docs.join(
        boundary_spans.groupBy("rank").agg(span_list), "rank"
    ).select("rank", F.inline(let(F.col("text").cast("binary"), with_texts)))


def _find_duplicates_by_boundary(excerpts: DataFrame, min_bytes: int) -> DataFrame:
    """Find spans shared by excerpts with the same boundary hash, and flag later occurrences."""

    def find_duplicates(batch: pa.RecordBatch) -> dict:
        ranks, excerpt_starts, excerpt_ends = (
            batch[x].flatten().to_numpy() for x in ("rank", "start", "end")
        )
        data, _ = batches.from_binary(batch["text"], "u1")
        matcher = _PassageMatcher(
            data, batches.lengths_to_offsets(excerpt_ends - excerpt_starts), min_bytes
        )
        text_idx, starts, ends = matcher.shortest_passages()
        digests = matcher.digests(starts, ends)
        shifts = excerpt_starts - matcher.offsets[:-1]
        codes = pa.array(digests).dictionary_encode().indices.to_numpy()
        # Excerpts may overlap, so a passage is a duplicate only if it occurs at distinct positions.
        positions = (np.unique(ranks, return_inverse=True)[1] * 2**31 + shifts)[
            text_idx
        ] + starts
        first = np.full_like(positions, np.iinfo(positions.dtype).max)
        last = np.zeros_like(positions)
        np.minimum.at(first, codes, positions)
        np.maximum.at(last, codes, positions)

        def merge_spans(mask: np.ndarray) -> np.ndarray:
            excerpt_idx = text_idx[mask]
            span_starts = starts[mask]
            span_ends = ends[mask]
            is_group_start = (span_starts > np.roll(span_ends, 1)) | (
                np.diff(excerpt_idx, prepend=-1) > 0
            )
            return np.stack(
                [
                    excerpt_idx[is_group_start],
                    span_starts[is_group_start],
                    span_ends[np.roll(is_group_start, -1)],
                ]
            )

        shared_spans = merge_spans((first < last)[codes])
        later_spans = merge_spans(first[codes] < positions)
        excerpt_idx, span_starts, span_ends = np.hstack([shared_spans, later_spans])
        return {
            "rank": ranks[excerpt_idx],
            "start": np.int32(span_starts + shifts[excerpt_idx]),
            "end": np.int32(span_ends + shifts[excerpt_idx]),
            "is_later": np.arange(len(excerpt_idx)) >= shared_spans.shape[1],
        }

    members = F.collect_list(F.struct("rank", "start", "end", "text")).alias("members")
    text = F.array_join(F.col("members.text").cast("array<string>"), "").alias("text")
    groups = excerpts.groupBy("seam").agg(members)
    groups = groups.select("members.rank", "members.start", "members.end", text)
    schema = "rank bigint, start int, end int, is_later boolean"
    duplicates = batches.map_sub_batches(
        groups, "text", find_duplicates, schema, _PIECE_BYTES
    )
    return duplicates.withColumn("is_shared", F.lit(True))


def _hash_min_length_passages(excerpts: DataFrame, min_bytes: int) -> DataFrame:
    """Return the span and ``digest`` of every minimum-length passage in the excerpts."""

    def hash_passages(batch: pa.RecordBatch) -> dict:
        matcher = _PassageMatcher(*batches.from_binary(batch["text"], "u1"), min_bytes)
        text_idx, starts, ends = matcher.shortest_passages()
        shifts = batch["start"].to_numpy()[text_idx] - matcher.offsets[text_idx]
        return {
            "rank": batch["rank"].take(text_idx),
            "digest": matcher.digests(starts, ends),
            "start": np.int32(starts + shifts),
            "end": np.int32(ends + shifts),
        }

    return batches.map_sub_batches(
        excerpts, "text", hash_passages, _SPANS, _PIECE_BYTES
    )


def _flag_duplicates(df: DataFrame, stage: Stage) -> DataFrame:
    """Replace ``digest`` with ``is_shared`` (occurs elsewhere) and ``is_later`` (seen earlier)."""
    position = F.col("rank").cast("decimal(19)") * 2**31 + F.col("start")
    duplicate_digests = stage(
        df.groupBy("digest")
        .agg(F.min(position).alias("first"), F.max(position).alias("last"))
        .filter("first < last")
        .drop("last")
    )
    is_shared = F.col("first").isNotNull()
    flags = {
        "is_shared": is_shared,
        "is_later": is_shared & (position > F.col("first")),
    }
    return (
        df.join(duplicate_digests, "digest", "left")
        .withColumns(flags)
        .drop("digest", "first")
    )


def _union_spans(condition: Column) -> Column:
    """Merge a group's matching spans. Sorting starts and ends separately rules out nested spans."""
    bounds = (
        F.sort_array(F.collect_list(F.when(condition, F.col(x))))
        for x in ("start", "end")
    )
    return spans.merge_overlapping(F.zip_with(*bounds, spans.span))


def _remove_spans(data: Column, removed: Column) -> Column:
    remaining_segments = F.transform(
        spans.gaps(removed, F.length(data)),
        lambda gap: data.substr(gap["start"] + 1, gap["end"] - gap["start"]).cast(
            "string"
        ),
    )
    return F.array_join(remaining_segments, "")
