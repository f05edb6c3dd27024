"""Finding and removing benchmark passages in training text, with built-in functions only.

Texts are normalised to their words: A-Z in lower case, split at every ASCII character that is not a
letter or digit. A *window* is a run of consecutive words of a benchmark item; a shorter item is one
window. The windows' hashes are broadcast, every position of every document is looked up where the
document lies, and a hit counts once its words are verified. Only hits are shuffled.
"""

from __future__ import annotations

import functools

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickloom.llm import spans
from tickloom.llm.columns import (
    ascii_lower,
    document_key,
    nest_docs_with_key,
    let,
    select_texts,
    with_columns_once,
    words,
)
from tickloom.llm.staging import staging, materialize_to_storage
from tickloom.operators.lookup import BROADCAST_THRESHOLD_BYTES

WINDOW_WORDS = 10

_SEPARATORS = r"\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F"
_WORD_PATTERN = f"[^{_SEPARATORS}]+"
_WORD_WITH_SEPARATORS_PATTERN = f"[^{_SEPARATORS}]+[{_SEPARATORS}]*"
_BYTES_PER_VALUE = 16


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = WINDOW_WORDS,
    broadcast_bytes: int = BROADCAST_THRESHOLD_BYTES,
) -> DataFrame:
    """Per row: ``doc_id``, ``n_words``, ``n_hit``, the hit word ``spans`` and sorted ``item_ids``.

    ``benchmark`` has an ``item_id`` and a ``text``. If its windows measure more than
    ``broadcast_bytes``, they are split by hash into parts of that size, each with its own scan.

    A null or wordless text has no words and no hits, and such an item has no window. An item with
    a null id hits words but isn't listed, and an id is listed once. Repeated rows get the same
    result each. Other columns are ignored; no documents give no rows, and no items no hits.
    """
    hits = _find_hits(docs, benchmark, window_words, broadcast_bytes)
    n_words = F.size(words("text", _WORD_PATTERN)).cast("bigint")
    sized = select_texts(docs).select(
        "doc_id", document_key().alias("key"), n_words.alias("n_words")
    )
    return sized.join(hits, "key", "left").select(
        "doc_id",
        "n_words",
        spans.total_length(spans.coalesce_spans("spans")).alias("n_hit"),
        spans.coalesce_spans("spans").alias("spans"),
        F.coalesce("item_ids", F.array()).alias("item_ids"),
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, window_words: int = WINDOW_WORDS
) -> DataFrame:
    """The rows of ``docs`` in which ``find_contamination`` finds nothing."""
    hits = _find_hits(docs, benchmark, window_words, BROADCAST_THRESHOLD_BYTES)
    return (
        nest_docs_with_key(docs)
        .join(hits.select("key"), "key", "left_anti")
        .select("doc.*")
    )


def remove_contaminated_spans(
    docs: DataFrame, benchmark: DataFrame, window_words: int = WINDOW_WORDS
) -> DataFrame:
    """All rows of ``docs``, with each hit word and the separators after it cut from ``text``."""
    hits = _find_hits(docs, benchmark, window_words, BROADCAST_THRESHOLD_BYTES)

    def without_hits(pieces: Column) -> Column:
        kept = F.transform(
            spans.gaps(F.col("spans"), F.size(pieces)),
            lambda gap: F.slice(pieces, gap["start"] + 1, gap["end"] - gap["start"]),
        )
        return F.array_join(F.flatten(kept), "")

    opening = F.regexp_extract("doc.text", f"^[{_SEPARATORS}]*", 0)
    cleaned = F.concat(
        opening, let(words("doc.text", _WORD_WITH_SEPARATORS_PATTERN), without_hits)
    )
    text = F.when(F.isnull("spans"), F.col("doc.text")).otherwise(cleaned)
    matched = nest_docs_with_key(docs).join(hits, "key", "left")
    return matched.select(F.col("doc").withField("text", text).alias("doc")).select(
        "doc.*"
    )


def _find_hits(
    docs: DataFrame, benchmark: DataFrame, window_words: int, broadcast_bytes: int
) -> DataFrame:
    """``key``, ``spans`` and ``item_ids`` of every contaminated document."""
    if window_words < 1:
        raise ValueError("a window needs at least one word")
    with staging(docs.sparkSession) as stage:
        windows = stage(_benchmark_windows(benchmark, window_words))
        values = F.size("gram") + F.size("item_ids") + len(windows.columns)
        row_bytes = F.octet_length(F.to_json(F.struct("*"))) + values * _BYTES_PER_VALUE
        size, lengths = windows.agg(
            F.sum(row_bytes), F.collect_set(F.size("gram"))
        ).first()
        parts = -(-(size or 1) // broadcast_bytes)
        found = [
            stage(
                _scan(
                    docs,
                    windows.filter(F.pmod("hash", F.lit(parts)) == part),
                    sorted(lengths),
                )
            )
            for part in range(parts)
        ]
        places, item_ids = (
            _flatten_distinct(F.collect_list(name)) for name in ("places", "item_ids")
        )
        hit_words = F.transform(places, lambda place: spans.span(place - 1, place))
        return materialize_to_storage(
            functools.reduce(DataFrame.unionByName, found)
            .groupBy("key")
            .agg(
                spans.merge_overlapping(hit_words).alias("spans"),
                F.sort_array(item_ids).alias("item_ids"),
            )
        )


def _benchmark_windows(benchmark: DataFrame, window_words: int) -> DataFrame:
    """Each distinct window as its words (``gram``), their ``hash`` and the items that have it."""
    items = with_columns_once(
        benchmark.select("item_id", "text"), words=_normalised_words("text")
    )
    lengths = items.withColumn("length", F.least(F.size("words"), F.lit(window_words)))
    return (
        _explode_window_positions(lengths.filter("length > 0"))
        .groupBy(F.slice("words", "place", "length").alias("gram"))
        .agg(F.collect_set("item_id").alias("item_ids"))
        .withColumn("hash", F.xxhash64("gram"))
    )


def _scan(docs: DataFrame, windows: DataFrame, lengths: list[int]) -> DataFrame:
    """The ``places`` of the hit words, from 1, and the ``item_ids`` per document ``key``."""
    split = with_columns_once(
        select_texts(docs), key=document_key(), words=_normalised_words("text")
    )
    each_length = F.explode(F.lit(lengths).cast("array<int>")).alias("length")
    same_hash = F.xxhash64(F.slice("words", "place", "length")) == F.col("hash")
    # Mixing both sides on the left keeps this out of the join's key, so it runs on hits alone.
    same_words = F.slice("words", "place", F.size("gram")) == F.col("gram")
    covered = F.sequence("place", F.col("place") + F.size("gram") - 1)
    return (
        _explode_window_positions(split.select("key", "words", each_length))
        .join(F.broadcast(windows), same_hash & same_words)
        .groupBy("key")
        .agg(
            _flatten_distinct(F.collect_set(covered)).alias("places"),
            _flatten_distinct(F.collect_set("item_ids")).alias("item_ids"),
        )
    )


def _explode_window_positions(rows: DataFrame) -> DataFrame:
    """A row for each ``place``, from 1, at which ``words`` has ``length`` words left."""
    last = F.size("words") - F.col("length") + 1
    return rows.filter(last >= 1).withColumn(
        "place", F.explode(F.sequence(F.lit(1), last))
    )


def _normalised_words(text: str) -> Column:
    return words(ascii_lower(text), _WORD_PATTERN)


def _flatten_distinct(arrays: Column) -> Column:
    return F.array_distinct(F.flatten(arrays))
