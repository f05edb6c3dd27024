"""Exponentially weighted moving average (EWMA) over each key's full history."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickloom.functions import clock


def ewma(
    df: DataFrame, keys: Sequence[str], time_col: str, value_col: str, alpha: float
) -> DataFrame:
    """Add ``ewma = alpha * value + (1 - alpha) * previous``, seeded with each key's first value.

    Keys, timestamps and values must not be null, and timestamps must be unique within a key.

    The recurrence is linear, so it can be split into runs of consecutive rows. Each run is smoothed
    independently from an initial level of zero. Its true initial level is then derived from
    per-run summaries and added back with the appropriate decay.
    """
    if not 0 < alpha < 1:
        raise ValueError("alpha must lie strictly between 0 and 1")
    decay = F.lit(1 - alpha)
    # Limit the weights within a run to 100 orders of magnitude to avoid underflow.
    run_length = _steps_to_decay(alpha, 100)
    run_keys = [*keys, "_day", "_run"]

    def decay_after(steps_expr: str) -> Column:
        return F.pow(decay, F.expr(steps_expr))

    # The join below infers the null filter on one side only. Applying it to both enables shuffle reuse.
    indexed_df = (
        df.withColumn("_day", clock.utc_date(time_col))
        .filter("_day IS NOT NULL")
        .withColumn(
            "_row",
            F.row_number().over(Window.partitionBy(*keys, "_day").orderBy(time_col)),
        )
        .selectExpr(
            "*",
            f"(_row - 1) div {run_length} AS _run",
            f"(_row - 1) % {run_length} + 1 AS _step",
        )
    )
    weighted_sum = F.sum(
        alpha * F.col(value_col) * decay_after(f"{run_length} - _step")
    )
    runs_df = indexed_df.groupBy(*run_keys).agg(
        F.max("_step").alias("steps"),
        F.min_by(value_col, "_step").alias("head"),
        (weighted_sum / decay_after(f"{run_length} - max(_step)")).alias("tail"),
    )
    run_window = (
        Window.partitionBy(*run_keys)
        .orderBy("_step")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    local_ewma = weighted_sum.over(run_window) / decay_after(f"{run_length} - _step")
    decayed_level = F.col("_level") * decay_after("_step")
    return (
        indexed_df.withColumn("_own", local_ewma)
        .join(_compute_initial_levels(runs_df, keys, alpha), run_keys)
        .select(*df.columns, (F.col("_own") + decayed_level).alias("ewma"))
    )


def _compute_initial_levels(
    runs_df: DataFrame, keys: Sequence[str], alpha: float
) -> DataFrame:
    """Compute each run's initial ``_level`` from the key's first value and the preceding runs."""
    decay = F.lit(1 - alpha)
    key_window = Window.partitionBy(*keys).orderBy("_day", "_run")
    # Weights underflow to exactly zero beyond this lookback, so older runs contribute nothing.
    lookback = _steps_to_decay(alpha, 330)
    lookback_window = (
        Window.partitionBy(*keys).orderBy("through").rangeBetween(-lookback, 0)
    )
    run_tails = F.collect_list(F.struct("through", "tail")).over(lookback_window)
    end_level = F.aggregate(
        "tails",
        F.col("first") * F.pow(decay, "through"),
        lambda acc, run: acc
        + run["tail"] * F.pow(decay, F.col("through") - run["through"]),
    )
    start_level = F.coalesce(F.lag(end_level).over(key_window), "first")
    return (
        runs_df.withColumn("through", F.sum("steps").over(key_window))
        .withColumn("first", F.first("head").over(key_window))
        .withColumn("tails", run_tails)
        .select(*keys, "_day", "_run", start_level.alias("_level"))
    )


def _steps_to_decay(alpha: float, orders_of_magnitude: int) -> int:
    return max(1, int(-orders_of_magnitude / math.log10(1 - alpha)))
