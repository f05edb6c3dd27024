"""Quality filters with adaptive thresholds per language and source, using only built-in functions.

Long words are normal in German and symbols are normal in a programming forum, so no fixed threshold
suits a whole corpus. Each signal gets a quantile sketch per language and source, whose quartiles
define Tukey's fences. Documents are then joined to their fences; text is only shuffled if the
fence table is too large to broadcast. Unlike a percentile cutoff, fences drop nothing from a source
that is entirely clean.
"""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickloom.llm import quantile_sketch, spans
from tickloom.llm.columns import (
    WORD_PATTERN,
    let,
    null_to_empty,
    nest_docs,
    with_columns_once,
    words,
)
from tickloom.llm.staging import materialize_to_storage
from tickloom.operators.lookup import build_lookup

MIN_WORDS = 10
MAX_REPEAT_PERCENT = 20
REPEAT_WINDOW = 5

FENCE_IQR_MULTIPLIER = 3.0
MIN_GROUP_DOCUMENTS = 100
# Signals are noisy below this word count, so the fences widen in proportion to the standard error.
STABLE_SIGNAL_WORDS = 100


class Signal(NamedTuple):
    """A ratio that indicates poor quality when too high or, with a lower fence, too low.

    ``least_spread`` is a floor on the interquartile range (IQR). It is needed, for example, when
    a signal is zero for most documents.
    """

    ratio: str
    least_spread: float
    has_lower_fence: bool = False


SIGNALS = {
    "word_length": Signal("try_divide(word_chars, n_words)", 0.4, has_lower_fence=True),
    "symbols": Signal("try_divide(n_symbols, word_chars)", 0.01),
    "capitals": Signal("try_divide(n_capitals, word_chars)", 0.03),
    "non_letters": Signal("try_divide(n_non_letters, word_chars)", 0.05),
    "doubled_words": Signal("try_divide(n_doubled_words, n_words)", 0.03),
    "duplicate_lines": Signal("try_divide(n_dup_lines, n_lines)", 0.15),
}

_POSITION_BITS = 31
_QUARTILES = {"low": 0.25, "high": 0.75}
_REPORTED_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
)


def evaluate_quality(docs: DataFrame, thresholds: DataFrame | None = None) -> DataFrame:
    """Return ``doc_id``, counts, ``base_failed``, ``kept`` and ``outside`` for each input row.

    The counts are ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines`` (duplicates of an
    earlier line) and ``n_repeat_words`` (words covered by a repeated 5-gram). The base rule rejects
    documents that are too short or too repetitive, regardless of source. The rest are kept if all
    signals are within ``thresholds``, which are fitted on ``docs`` by default. ``outside`` lists
    the signals that are out of bounds.

    Null or empty text has zero counts and fails the base rule. A null language or source forms its
    own group, and groups missing from ``thresholds`` are only checked against the base rule. Fences
    are inclusive. Duplicate rows are all counted and get the same result. Other columns are
    ignored, and empty input returns no rows.
    """
    metrics_df = _with_repeat_counts(
        _compute_signals(docs.select("doc_id", "text", "lang", "source"))
    )
    count_cols = (F.col(name).cast("bigint") for name in _REPORTED_COLUMNS)
    metrics_df = materialize_to_storage(
        metrics_df.select("doc.doc_id", "lang", "source", "signals", *count_cols)
    )
    if thresholds is None:
        thresholds = adaptive_thresholds(_build_sketches(metrics_df))
    evaluated_df = _apply_thresholds(metrics_df, thresholds)
    return evaluated_df.select(
        "doc_id", *_REPORTED_COLUMNS, "base_failed", "kept", "outside"
    )


def filter_by_quality(
    docs: DataFrame, thresholds: DataFrame | None = None
) -> DataFrame:
    """Return the rows of ``docs`` that pass ``evaluate_quality``, preserving all columns.

    The text is scanned twice, which is cheaper than shuffling it for a join with the counts.
    """
    if thresholds is None:
        thresholds = adaptive_thresholds(signal_sketches(docs))
    return (
        _apply_thresholds(_with_repeat_counts(_compute_signals(docs)), thresholds)
        .filter("kept")
        .select("doc.*")
    )


def signal_sketches(docs: DataFrame) -> DataFrame:
    """Build a quantile sketch per ``lang``, ``source`` and ``signal``, skipping short documents.

    Sketches from several tables can be stored, unioned and passed to ``adaptive_thresholds``.
    """
    return _build_sketches(_compute_signals(docs.select("text", "lang", "source")))


def adaptive_thresholds(
    sketches: DataFrame,
    iqr_multiplier: float = FENCE_IQR_MULTIPLIER,
    min_documents: int = MIN_GROUP_DOCUMENTS,
) -> DataFrame:
    """Return ``lang``, ``source`` and ``fences``, a map from signal to quartiles and ``margin``.

    Groups with fewer than ``min_documents`` fall back to the merged sketches for their language,
    or for the whole corpus if the language is also too small.
    """
    sketches = materialize_to_storage(sketches)

    def compute_quartiles(output_col: str, *keys: str) -> DataFrame:
        quartiles_df = quantile_sketch.quantiles(
            sketches, [*keys, "signal"], _QUARTILES
        )
        has_enough_docs = F.col("count") >= (min_documents if keys else 0)
        return quartiles_df.select(
            *keys,
            "signal",
            F.when(has_enough_docs, F.struct(*_QUARTILES)).alias(output_col),
        )

    language_quartiles = compute_quartiles("of_language", "lang").toDF(
        "its_lang", "its_signal", "of_language"
    )
    min_iqr = _to_signal_map(
        {name: F.lit(signal.least_spread) for name, signal in SIGNALS.items()}
    )
    margin = iqr_multiplier * F.greatest(
        F.col("high") - F.col("low"), min_iqr[F.col("signal")]
    )
    fence = F.struct("signal", F.struct("low", "high", margin.alias("margin")))
    return (
        compute_quartiles("own", "lang", "source")
        .join(language_quartiles, F.expr("lang <=> its_lang AND signal = its_signal"))
        .join(F.broadcast(compute_quartiles("of_corpus")), "signal")
        .withColumn("chosen", F.coalesce("own", "of_language", "of_corpus"))
        .select("lang", "source", "signal", "chosen.*")
        .groupBy("lang", "source")
        .agg(F.map_from_entries(F.collect_list(fence)).alias("fences"))
    )


def _build_sketches(metrics_df: DataFrame) -> DataFrame:
    exploded_signals = F.explode("signals").alias("signal", "value")
    values_df = metrics_df.filter(F.col("n_words") >= MIN_WORDS).select(
        "lang", "source", exploded_signals
    )
    return quantile_sketch.sketch(values_df, ["lang", "source", "signal"], "value")


def _apply_thresholds(metrics_df: DataFrame, thresholds: DataFrame) -> DataFrame:
    margin_scale = F.sqrt(
        STABLE_SIGNAL_WORDS
        / F.least(F.greatest("n_words", F.lit(1)), F.lit(STABLE_SIGNAL_WORDS))
    )
    two_sided_signals = [
        name for name, signal in SIGNALS.items() if signal.has_lower_fence
    ]

    def is_outlier(name: Column, value: Column) -> Column:
        fence = F.try_element_at("fences", name)
        too_low = name.isin(two_sided_signals) & (
            value < fence["low"] - fence["margin"] * margin_scale
        )
        return too_low | (value > fence["high"] + fence["margin"] * margin_scale)

    is_repetitive = f"100L * n_repeat_words > {MAX_REPEAT_PERCENT}L * n_words"
    fence_lookup = build_lookup(
        thresholds.selectExpr("lang AS its_lang", "source AS its_source", "fences")
    )
    return (
        metrics_df.join(
            fence_lookup.rows,
            F.expr("lang <=> its_lang AND source <=> its_source"),
            "left",
        )
        .withColumn("base_failed", F.expr(f"n_words < {MIN_WORDS} OR {is_repetitive}"))
        .withColumn("outside", F.map_keys(F.map_filter("signals", is_outlier)))
        .withColumn("kept", F.expr("NOT base_failed AND size(outside) = 0"))
    )


def _compute_signals(docs: DataFrame) -> DataFrame:
    """Apply ``nest_docs`` and add ``words``, the count columns and the ``signals`` map."""
    text = null_to_empty("doc.text")
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD_PATTERN))
    doubled_words = F.filter("words", lambda word, pos: word == F.get("words", pos - 1))
    # Strip the most common characters once, since none of the three regex counts match them.
    rare_chars = F.regexp_replace(text, "[a-z ]+", "")
    counts_df = with_columns_once(
        with_columns_once(
            nest_docs(docs), words=words(text), lines=lines, rarer=rare_chars
        ),
        n_words=F.size("words"),
        word_chars=F.length(F.concat_ws("", "words")),
        n_symbols=F.regexp_count("rarer", F.lit("[#*$%&|<>]")),
        n_capitals=F.regexp_count("rarer", F.lit(r"\p{Lu}")),
        n_non_letters=F.regexp_count("rarer", F.lit(r"[^\p{L}\s\p{M}]")),
        n_doubled_words=F.size(doubled_words),
        n_lines=F.size("lines"),
        n_dup_lines=F.size("lines") - F.size(F.array_distinct("lines")),
    )
    signals = _to_signal_map(
        {name: F.expr(signal.ratio) for name, signal in SIGNALS.items()}
    )
    group_cols = {
        name: F.col("doc")[name].cast("string") for name in ("lang", "source")
    }
    return counts_df.drop("lines", "rarer").withColumns(
        {"signals": signals, **group_cols}
    )


def _with_repeat_counts(metrics_df: DataFrame) -> DataFrame:
    return with_columns_once(
        metrics_df, n_repeat_words=_count_repeated_words(F.col("words"))
    ).drop("words")


def _count_repeated_words(all_words: Column) -> Column:
    """Count the words covered by a repeated n-gram. Sorting keeps this fast for long texts.

    N-grams are first sorted as integers, with the hash in the high bits and the position in the
    low bits. Only the few with duplicate hashes are then compared as text.
    """

    def encode_ngram(word: Column, pos: Column) -> Column:
        next_words = (
            F.get(all_words, pos + offset) for offset in range(1, REPEAT_WINDOW)
        )
        return F.shiftleft(F.xxhash64(word, *next_words), _POSITION_BITS).bitwiseOR(pos)

    def decode_ngram(encoded: Column) -> Column:
        pos = encoded.bitwiseAND(2**_POSITION_BITS - 1).cast("int")
        text = F.array_join(F.slice(all_words, pos + 1, REPEAT_WINDOW), " ")
        return F.struct(
            text.alias("text"), spans.span(pos, pos + REPEAT_WINDOW).alias("span")
        )

    candidates = _find_duplicates(
        F.transform(all_words, encode_ngram), lambda n: F.shiftright(n, _POSITION_BITS)
    )
    duplicates = _find_duplicates(
        F.transform(candidates, decode_ngram), lambda ngram: ngram["text"]
    )
    return spans.total_length(spans.merge_overlapping(duplicates["span"]))


def _find_duplicates(items: Column, key: Callable[[Column], Column]) -> Column:
    """Return all items with a duplicate ``key``. Sorting the items must also order them by key."""

    def filter_duplicates(sorted_items: Column) -> Column:
        def matches_neighbour(item: Column, pos: Column) -> Column:
            return key(item).isin(
                [key(F.get(sorted_items, pos + offset)) for offset in (-1, 1)]
            )

        return F.filter(sorted_items, matches_neighbour)

    return let(F.sort_array(items), filter_duplicates)


def _to_signal_map(values: dict[str, Column]) -> Column:
    return F.map_from_arrays(F.lit(list(values)), F.array(*values.values()))
