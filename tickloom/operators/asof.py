"""As-of join: match each row to the latest event at or before its timestamp."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickloom.functions import clock
from tickloom.operators.lookup import build_lookup
from tickloom.operators.slices import SLICE_COLUMN, TimeSlices
from tickloom.sources.folders import materialize


def asof_join(
    df: DataFrame,
    events: DataFrame,
    keys: Sequence[str],
    slices: TimeSlices,
    payload_col: str,
    max_age: timedelta,
) -> DataFrame:
    """Add ``payload_col`` to each row from its key's latest event at or before its timestamp.

    The payload is null if there is no such event or it is more than ``max_age`` older than the row.
    Both sides must have non-null ``keys`` and time columns. ``payload_col`` is a struct column of
    ``events`` whose first field is the event time; ties resolve to the greatest payload.

    No candidate pairs are generated: both sides are unioned and sorted in a single shuffle, and
    the payload is forward-filled from the preceding event.
    """
    time_col = slices.time
    df = slices.assign(df)
    events = slices.assign(events.select(*keys, time_col, payload_col))
    carried_events = _carry_forward_events(events, keys, slices, payload_col, max_age)
    if slices.crowded:
        carried_events = materialize(carried_events)
    timeline = (
        df.filter(~slices.is_crowded())
        .withColumn("_is_row", F.lit(True))
        .unionByName(events.filter(~slices.is_crowded()), allowMissingColumns=True)
        .unionByName(carried_events, allowMissingColumns=True)
    )
    fill_window = (
        Window.partitionBy(*keys, SLICE_COLUMN)
        .orderBy(F.asc_nulls_first(time_col), F.asc_nulls_last(payload_col))
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    matched = (
        timeline.withColumn(
            payload_col, F.last(payload_col, ignorenulls=True).over(fill_window)
        )
        .filter("_is_row")
        .drop("_is_row")
    )
    if slices.crowded:
        # The latest event at a skewed timestamp is the one carried forward into the next slice.
        skewed_rows = df.filter(slices.is_crowded()).withColumn(
            SLICE_COLUMN, F.col(SLICE_COLUMN) + 1
        )
        matched = matched.unionByName(
            skewed_rows.join(
                build_lookup(carried_events).rows, [*keys, SLICE_COLUMN], "left"
            )
        )

    is_recent = F.col(payload_col)[time_col] >= clock.shift(time_col, -max_age)
    return matched.withColumn(payload_col, F.when(is_recent, F.col(payload_col))).drop(
        SLICE_COLUMN
    )


def _carry_forward_events(
    events: DataFrame,
    keys: Sequence[str],
    slices: TimeSlices,
    payload_col: str,
    max_age: timedelta,
) -> DataFrame:
    """Return the event in effect at the start of each slice, per key.

    A slice's last event is carried forward to the next slice with an event, or until it expires.
    """
    last_events = (
        events.groupBy(*keys, F.col(SLICE_COLUMN).alias("_own"))
        .agg(F.max(payload_col).alias(payload_col))
        .withColumn(
            "_next", F.lead("_own").over(Window.partitionBy(*keys).orderBy("_own"))
        )
    )
    expiry = clock.shift(F.col(payload_col)[slices.time], max_age)
    target_slices = f"sequence(_own + 1, least(_next, {SLICE_COLUMN} + 1))"
    return slices.assign(last_events.withColumn(slices.time, expiry)).selectExpr(
        *keys, payload_col, f"explode({target_slices}) AS {SLICE_COLUMN}"
    )
