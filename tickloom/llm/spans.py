"""Helpers for arrays of spans: zero-based, half-open intervals stored as ``start``/``end`` structs."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tickloom.llm.columns import let


def span(start: Column, end: Column) -> Column:
    """Build a span struct from ``start`` and ``end``."""
    return F.struct(start.alias("start"), end.alias("end"))


def coalesce_spans(spans: str) -> Column:
    """Replace a null span array with an empty array."""
    return F.coalesce(spans, F.array().cast("array<struct<start: int, end: int>>"))


def merge_overlapping(spans: Column) -> Column:
    """Sort the spans and merge adjacent or overlapping ones. Input spans must not be nested."""

    def merge_sorted(sorted_spans: Column) -> Column:
        def starts_group(current: Column, pos: Column) -> Column:
            return F.coalesce(
                F.get(sorted_spans, pos - 1)["end"] < current["start"], F.lit(True)
            )

        def ends_group(current: Column, pos: Column) -> Column:
            return F.coalesce(
                current["end"] < F.get(sorted_spans, pos + 1)["start"], F.lit(True)
            )

        return F.zip_with(
            F.filter(sorted_spans, starts_group)["start"],
            F.filter(sorted_spans, ends_group)["end"],
            span,
        )

    return let(F.sort_array(spans), merge_sorted)


def total_length(spans: Column | str) -> Column:
    """Return the sum of the span lengths."""
    zero = F.lit(0).cast("bigint")
    return F.aggregate(spans, zero, lambda acc, x: acc + x["end"] - x["start"])


def gaps(spans: Column, length: Column) -> Column:
    """Return the ranges of ``[0, length)`` not covered by ``spans``.

    Expects spans from ``merge_overlapping``. The first and last gaps may be empty.
    """
    starts = F.concat(F.array(F.lit(0)), spans["end"])
    return F.zip_with(starts, F.concat(spans["start"], F.array(length)), span)
