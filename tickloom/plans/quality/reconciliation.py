"""Reconcile the stored window metrics against their source trades."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickloom.functions import clock
from tickloom.plans.models.metrics import get_latest_snapshots, window_metrics
from tickloom.plans.models.performance import window_hour
from tickloom.sources.schemas import WINDOW_KEY


def reconcile_counts(snapshots: DataFrame, trades: DataFrame) -> DataFrame:
    """Compare each window's stored and recomputed trade counts, summarized per symbol and day."""
    stored = get_latest_snapshots(snapshots).selectExpr(
        *WINDOW_KEY, "trade_count AS stored"
    )
    recomputed = window_metrics(trades.filter("symbol IS NOT NULL"))
    return (
        stored.join(
            recomputed.selectExpr(*WINDOW_KEY, "trade_count AS raw"),
            [*WINDOW_KEY],
            "full",
        )
        .groupBy("symbol", clock.utc_date("window_start").alias("window_date"))
        .agg(
            F.expr("count_if(raw IS NULL) AS stored_only"),
            F.expr("count_if(stored IS NULL) AS raw_only"),
            F.expr("count_if(stored = raw) AS counts_equal"),
            F.expr("count_if(stored < raw) AS stored_lower"),
            F.expr("count_if(stored > raw) AS stored_higher"),
        )
    )


def compute_hourly_overcount(snapshots: DataFrame) -> DataFrame:
    """Compare the mart's hourly totals with the actual totals.

    Minute-aligned windows form tumbling windows that cover the hour, so their final snapshots
    count every trade exactly once.
    """
    window_totals = (
        snapshots.filter("symbol IS NOT NULL")
        .groupBy(*WINDOW_KEY)
        .agg(
            F.sum("total_volume").alias("all_volume"),
            F.sum("trade_count").alias("all_trades"),
            F.max_by("total_volume", "processed_at").alias("final_volume"),
            F.max_by("trade_count", "processed_at").alias("final_trades"),
        )
    )
    is_minute_aligned = F.col("window_start") == clock.floor_time(
        "window_start", clock.WINDOW_LENGTH
    )
    return (
        window_totals.withColumn("is_tile", is_minute_aligned)
        .groupBy("symbol", window_hour())
        .agg(
            F.expr("zeroifnull(sum(all_volume)) AS mart_volume"),
            F.expr("zeroifnull(sum(all_trades)) AS mart_trades"),
            F.expr(
                "zeroifnull(sum(final_volume) FILTER (WHERE is_tile)) AS true_volume"
            ),
            F.expr(
                "zeroifnull(sum(final_trades) FILTER (WHERE is_tile)) AS true_trades"
            ),
        )
        .withColumn("overcount", F.try_divide("mart_trades", "true_trades"))
    )
