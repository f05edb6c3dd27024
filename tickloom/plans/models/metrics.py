"""Sliding-window trade metrics shared by the streaming job and backfills."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickloom.functions import clock, exact
from tickloom.operators.keyed import get_latest_per_key
from tickloom.sources import schemas


def vwap() -> Column:
    """Return the volume-weighted average price aggregate; null when total volume is zero."""
    return exact.rounded_mean("price", weight="trade_size").alias("vwap")


def window_metrics(
    trades: DataFrame,
    length: timedelta = clock.WINDOW_LENGTH,
    slide: timedelta = clock.WINDOW_SLIDE,
) -> DataFrame:
    """Compute VWAP, price range and volume per symbol and event-time window.

    Trades are not validated: null symbols form their own group, and trades with a null price
    still count toward volume. Only trades with a null ``event_time`` are excluded.
    """
    return (
        trades.groupBy(clock.sliding_window("event_time", length, slide), "symbol")
        .agg(
            vwap(),
            exact.rounded_mean("price").alias("avg_price"),
            exact.round_half_up("min(price)").alias("min_price"),
            exact.round_half_up("max(price)").alias("max_price"),
            F.sum("trade_size").alias("total_volume"),
            F.count("*").alias("trade_count"),
        )
        .selectExpr(
            "window.start AS window_start",
            "window.end AS window_end",
            "* EXCEPT (window)",
        )
    )


def get_latest_snapshots(snapshots: DataFrame) -> DataFrame:
    """Return the latest snapshot per symbol and window, with the count in ``snapshot_rows``."""
    return get_latest_per_key(
        snapshots.filter("symbol IS NOT NULL"),
        schemas.WINDOW_KEY,
        "processed_at",
        F.count("*").alias("snapshot_rows"),
    )


def get_vwap_series(snapshots: DataFrame) -> DataFrame:
    """Return the final ``vwap`` per symbol and ``window_start``, dropping rows where it is null."""
    return (
        get_latest_snapshots(snapshots)
        .filter("vwap IS NOT NULL")
        .select(*schemas.WINDOW_KEY, "vwap")
    )
