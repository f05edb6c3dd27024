"""Detect windows whose VWAP is an outlier relative to the symbol's full-history mean."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickloom.functions import clock, exact
from tickloom.operators.lookup import build_lookup
from tickloom.operators.spans import sessionize
from tickloom.plans.models import metrics
from tickloom.sources import schemas
from tickloom.sources.folders import materialize

SIGMAS = 2


def baselines(windows: DataFrame) -> DataFrame:
    """Compute each symbol's mean and sample standard deviation of ``vwap``, to four decimals."""
    return windows.groupBy("symbol").agg(
        F.count("*").alias("row_count"),
        F.count("vwap").alias("vwap_count"),
        exact.rounded_mean("vwap").alias("mean_vwap"),
        exact.rounded_stddev("vwap").alias("stddev_vwap"),
    )


def build_baseline_lookup(windows: DataFrame) -> DataFrame:
    """Eagerly compute the baselines as a reusable lookup table for joining to windows."""
    return build_lookup(
        baselines(windows).select("symbol", "mean_vwap", "stddev_vwap")
    ).rows


def score_windows(
    windows: DataFrame, sigmas: float = SIGMAS, baseline: DataFrame | None = None
) -> DataFrame:
    """Add the baseline, ``deviation``, ``z_score`` and ``is_anomaly`` to every window.

    The baseline is computed from ``windows`` unless one from ``build_baseline_lookup`` is given.
    The anomaly flag uses the rounded statistics, so it is reproducible from the published columns.
    """
    baseline = build_baseline_lookup(windows) if baseline is None else baseline
    signed_deviation = exact.difference("vwap", "mean_vwap")
    return windows.join(baseline, "symbol").withColumns(
        {
            "deviation": F.abs(signed_deviation),
            "z_score": F.try_divide(signed_deviation, "stddev_vwap"),
            "is_anomaly": exact.exceeds_deviation(
                "vwap", "mean_vwap", "stddev_vwap", sigmas
            ),
        }
    )


def anomaly_mart(staged_metrics: DataFrame, sigmas: float = SIGMAS) -> DataFrame:
    """Return one row per anomalous snapshot, so a window can appear more than once."""
    return (
        score_windows(staged_metrics, sigmas)
        .filter("is_anomaly")
        .withColumn("deviation", exact.round_half_up("deviation"))
        .select(*schemas.ANOMALY_MART)
    )


def find_anomaly_changes(
    staged_metrics: DataFrame, old_until: datetime, sigmas: float = SIGMAS
) -> DataFrame:
    """Return windows whose anomaly flag was 'raised' or 'withdrawn' since an earlier refresh.

    The earlier refresh covers only snapshots processed before ``old_until``. New data shifts the
    baselines, so existing windows can also be reclassified. Both refreshes share one pass for
    their statistics and one for their flags.
    """
    is_old = F.col("processed_at") < clock.timestamp_lit(old_until)
    snapshots = staged_metrics.withColumns(
        {"old_vwap": F.when(is_old, F.col("vwap")), "new_vwap": F.col("vwap")}
    )
    agg_exprs: list[Column] = []
    flags = {}
    for refresh in ("old", "new"):
        vwap = f"{refresh}_vwap"
        mean = f"{refresh}_mean"
        stddev = f"{refresh}_stddev"
        agg_exprs.append(exact.rounded_mean(vwap).alias(mean))
        agg_exprs.append(exact.rounded_stddev(vwap).alias(stddev))
        flags[f"in_{refresh}"] = exact.exceeds_deviation(vwap, mean, stddev, sigmas)
    return (
        snapshots.join(
            build_lookup(snapshots.groupBy("symbol").agg(*agg_exprs)).rows, "symbol"
        )
        .withColumns(flags)
        .filter("in_old OR in_new")
        .groupBy(*schemas.WINDOW_KEY)
        .agg(
            F.count_if("in_old").alias("old_rows"),
            F.count_if("in_new").alias("new_rows"),
        )
        .filter("old_rows = 0 OR new_rows = 0")
        .withColumn("change", F.expr("if(old_rows = 0, 'raised', 'withdrawn')"))
    )


def build_anomaly_episodes(
    staged_metrics: DataFrame, sigmas: float = SIGMAS
) -> DataFrame:
    """Sessionize overlapping or adjacent anomalous windows so each price move yields one alert."""
    anomalous_windows = (
        score_windows(staged_metrics, sigmas)
        .filter("is_anomaly")
        .groupBy(*schemas.WINDOW_KEY)
        .agg(F.lit(1).alias("window_count"), F.max("deviation").alias("peak_deviation"))
    )
    agg_exprs = [
        F.sum("window_count").alias("window_count"),
        F.max("peak_deviation").alias("peak_deviation"),
    ]
    return sessionize(
        anomalous_windows, ["symbol"], "window_start", clock.WINDOW_LENGTH, agg_exprs
    ).select(
        "symbol",
        F.col("first_time").alias("episode_start"),
        clock.shift("last_time", clock.WINDOW_LENGTH).alias("episode_end"),
        "window_count",
        "peak_deviation",
    )


def find_trades_in_anomalies(trades: DataFrame, sigmas: float = SIGMAS) -> DataFrame:
    """Return trades within their symbol's anomalous windows, with the count of matching windows.

    Windows are exploded into slide intervals, which turns the range join into an equi-join with at
    most one match per trade.
    """
    num_slides = clock.WINDOW_LENGTH // clock.WINDOW_SLIDE
    first_slide = clock.interval_number("window_start", clock.WINDOW_SLIDE)
    windows = materialize(
        metrics.window_metrics(trades).select(*schemas.WINDOW_KEY, "vwap")
    )
    anomalous_slides = (
        score_windows(windows, sigmas)
        .filter("is_anomaly")
        .withColumn(
            "slide", F.explode(F.sequence(first_slide, first_slide + (num_slides - 1)))
        )
        .groupBy("symbol", "slide", "mean_vwap", "stddev_vwap")
        .agg(F.count("*").cast("int").alias("anomalous_windows"))
    )
    return (
        trades.select("symbol", "event_time", "price", "trade_size", "exchange_code")
        .withColumn("slide", clock.interval_number("event_time", clock.WINDOW_SLIDE))
        .join(build_lookup(anomalous_slides).rows, ["symbol", "slide"])
        .drop("slide")
    )
