"""The hourly performance mart."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickloom.functions import clock, exact
from tickloom.sources import schemas


def window_hour() -> Column:
    """Return a window's reporting ``hour``: ``window_start`` truncated to the hour."""
    return clock.floor_time("window_start", clock.HOUR).alias("hour")


def filter_latest_hours(staged_metrics: DataFrame, row_limit: int) -> DataFrame:
    """Filter snapshots to the hours needed for the mart's latest ``row_limit`` rows.

    Finding the cutoff reads only two columns. Predicate pushdown then skips older files.
    """
    symbol_hours = (
        staged_metrics.select("symbol", window_hour())
        .distinct()
        .orderBy(F.desc("hour"))
    )
    cutoff_us = (
        symbol_hours.limit(row_limit).agg(F.unix_micros(F.min("hour"))).first()[0]
    )
    return staged_metrics.filter(F.col("window_start") >= clock.from_micros(cutoff_us))


def compute_hourly_totals(staged_metrics: DataFrame, **extra: Column) -> DataFrame:
    """Compute the mart's aggregates per symbol and hour, leaving ``low`` and ``high`` unrounded."""
    return staged_metrics.groupBy("symbol", window_hour()).agg(
        exact.rounded_mean("vwap").alias("avg_vwap"),
        exact.rounded_mean("avg_price").alias("avg_price"),
        F.min("min_price").alias("low"),
        F.max("max_price").alias("high"),
        F.sum("total_volume").alias("total_volume"),
        F.sum("trade_count").alias("total_trades"),
        exact.rounded_mean("price_volatility_pct").alias("avg_volatility_pct"),
        *(aggregate.alias(name) for name, aggregate in extra.items()),
    )


def performance_mart(staged_metrics: DataFrame, **extra: Column) -> DataFrame:
    """Compute price statistics, volume, volatility and ``extra`` aggregates per symbol and hour.

    Input rows are not deduplicated. Windows overlap and the metrics log holds several snapshots
    of each, so the totals count a trade more than once. ``compute_hourly_overcount`` measures
    the overcount.
    """
    rounded_columns = {
        "session_low": exact.round_half_up("low"),
        "session_high": exact.round_half_up("high"),
        "price_range": exact.round_half_up("price_range"),
    }
    return (
        compute_hourly_totals(staged_metrics, **extra)
        .withColumn("price_range", exact.difference("high", "low"))
        .withColumns(rounded_columns)
        .select(*schemas.PERFORMANCE_MART, *extra)
    )
