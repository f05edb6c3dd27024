"""Interval merging and gap-based sessionization."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickloom.functions import clock


def merge_spans(
    spans_df: DataFrame,
    keys: Sequence[str],
    max_gap: timedelta,
    agg_exprs: Sequence[Column],
) -> DataFrame:
    """Merge each key's ``[first_time, last_time]`` spans that are at most ``max_gap`` apart.

    ``agg_exprs`` are evaluated for each merged span. A key's spans are sorted in a single task, so
    callers should pre-aggregate ticks to at most one span per fixed time interval.
    """
    key_window = Window.partitionBy(*keys).orderBy("first_time", "last_time")
    prev_max_end = F.max("last_time").over(
        key_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    bounds = F.min("first_time").alias("first_time"), F.max("last_time").alias(
        "last_time"
    )
    return (
        spans_df.withColumn(
            "_apart", F.col("first_time") > clock.shift(prev_max_end, max_gap)
        )
        .withColumn("_span", F.count_if("_apart").over(key_window))
        .groupBy(*keys, "_span")
        .agg(*bounds, *agg_exprs)
        .drop("_span")
    )


def sessionize(
    df: DataFrame,
    keys: Sequence[str],
    time_col: str,
    max_gap: timedelta,
    agg_exprs: Sequence[Column],
) -> DataFrame:
    """Group each key's events into sessions, splitting at gaps longer than ``max_gap``.

    Each day is sessionized separately. Only sessions within ``max_gap`` of midnight, at most two
    per day, are then merged across days. ``agg_exprs`` are applied in both stages, so each must be
    aliased to the name of its input column.
    """
    spans_df = df.withColumns(
        {
            "first_time": F.col(time_col),
            "last_time": F.col(time_col),
            "_day": clock.floor_time(time_col, clock.DAY),
        }
    )
    daily_sessions_df = merge_spans(spans_df, [*keys, "_day"], max_gap, agg_exprs)
    is_complete = (F.col("first_time") > clock.shift("_day", max_gap)) & (
        F.col("last_time") < clock.shift("_day", clock.DAY - max_gap)
    )
    rekeyed_df = daily_sessions_df.withColumn(
        "_day", F.when(is_complete, F.col("_day"))
    )
    return merge_spans(rekeyed_df, [*keys, "_day"], max_gap, agg_exprs).drop("_day")
