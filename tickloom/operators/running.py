"""Running aggregates and row numbers, partitioned by time slice to avoid skew."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickloom.operators.lookup import build_lookup
from tickloom.operators.slices import SLICE_COLUMN, TimeSlices
from tickloom.sources.folders import materialize

Aggregate = Callable[[str], Column]


def add_running_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    slices: TimeSlices,
    measures: Mapping[str, tuple[Aggregate, Column]],
) -> DataFrame:
    """Add a cumulative aggregate column for each measure, computed per key in time order.

    Each result includes all of the key's rows with the same timestamp. Aggregates must give the
    same result when reapplied to partial results, as ``F.sum``, ``F.min`` and ``F.max`` do.
    Keys must not be null.
    """
    sliced_df = slices.assign(
        df.withColumns({name: col for name, (_, col) in measures.items()})
    )
    agg_exprs = {name: agg_fn(name) for name, (agg_fn, _) in measures.items()}

    def accumulate(input_df: DataFrame, window: Window) -> DataFrame:
        return input_df.withColumns(
            {name: agg.over(window) for name, agg in agg_exprs.items()}
        )

    totals_df = sliced_df.groupBy(*keys, SLICE_COLUMN).agg(
        *(agg.alias(name) for name, agg in agg_exprs.items())
    )
    if slices.crowded:
        totals_df = materialize(totals_df)
    key_window = Window.partitionBy(*keys).orderBy(SLICE_COLUMN)
    # Seed each slice with a row aggregating all earlier slices. Its null timestamp sorts first.
    carry_df = accumulate(
        totals_df, key_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    seeded_df = sliced_df.filter(~slices.is_crowded()).unionByName(
        carry_df, allowMissingColumns=True
    )
    slice_window = Window.partitionBy(*keys, SLICE_COLUMN).orderBy(
        F.asc_nulls_first(slices.time)
    )
    result_df = accumulate(seeded_df, slice_window).filter(F.isnotnull(slices.time))

    if slices.crowded:
        skewed_df = sliced_df.filter(slices.is_crowded()).drop(*measures)
        cumulative_lookup = build_lookup(accumulate(totals_df, key_window))
        result_df = result_df.unionByName(
            skewed_df.join(cumulative_lookup.rows, [*keys, SLICE_COLUMN])
        )
    return result_df.drop(SLICE_COLUMN)


def numbered(
    df: DataFrame,
    keys: Sequence[str],
    block_cols: Sequence[str],
    order_cols: Sequence[str],
    output_col: str,
) -> DataFrame:
    """Add ``output_col``, the 1-based row number within each key, ordered by ``order_cols``.

    ``block_cols`` must split that ordering into contiguous ranges small enough to sort in one
    task. Block columns and keys must not be null.
    """
    key_window = Window.partitionBy(*keys).orderBy(*block_cols)
    offsets_df = (
        df.groupBy(*keys, *block_cols)
        .count()
        .select(
            *keys,
            *block_cols,
            (F.sum("count").over(key_window) - F.col("count")).alias("_offset"),
        )
    )
    block_window = Window.partitionBy(*keys, *block_cols).orderBy(*order_cols)
    return (
        df.withColumn(output_col, F.row_number().over(block_window))
        .join(offsets_df, [*keys, *block_cols])
        .select(*df.columns, (F.col("_offset") + F.col(output_col)).alias(output_col))
    )
