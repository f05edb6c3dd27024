"""Trading volume aggregations by symbol, exchange and time of day."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickloom.functions import clock, ticks
from tickloom.plans.models.metrics import vwap

PROFILE_SLOT = timedelta(minutes=30)


def compute_symbol_vwap(trades: DataFrame) -> DataFrame:
    """Compute trade totals and the volume-weighted average price per symbol."""
    return trades.groupBy("symbol").agg(
        F.count("*").alias("trade_count"),
        F.sum("trade_size").alias("total_volume"),
        F.sum(ticks.trade_value()).alias("trade_value"),
        vwap(),
    )


def compute_exchange_share(trades: DataFrame) -> DataFrame:
    """Compute each exchange's volume, VWAP, volume share and rank per symbol and day."""
    day_window = Window.partitionBy("symbol", "trade_date")
    return (
        trades.groupBy(
            "symbol", clock.utc_date("event_time").alias("trade_date"), "exchange_code"
        )
        .agg(
            F.sum("trade_size").alias("total_volume"),
            (F.sum(ticks.trade_value()) / F.sum("trade_size")).alias("vwap"),
        )
        .withColumn(
            "volume_share",
            F.col("total_volume") / F.sum("total_volume").over(day_window),
        )
        .withColumn("place", F.rank().over(day_window.orderBy(F.desc("total_volume"))))
    )


def compute_intraday_profile(
    trades: DataFrame, slot_length: timedelta = PROFILE_SLOT
) -> DataFrame:
    """Compute each time slot's share of daily volume, averaged over the symbol's trading days."""
    day_window = Window.partitionBy("symbol", "trade_date")
    symbol_window = Window.partitionBy("symbol")
    daily_slots = (
        trades.groupBy(
            "symbol",
            clock.utc_date("event_time").alias("trade_date"),
            clock.slot_of_day("event_time", slot_length).alias("slot"),
        )
        .agg(F.sum("trade_size").alias("volume"))
        .withColumns(
            {
                "share": F.col("volume") / F.sum("volume").over(day_window),
                "opens_day": F.col("slot") == F.min("slot").over(day_window),
            }
        )
    )
    return (
        daily_slots.groupBy("symbol", "slot")
        .agg(
            F.sum("volume").alias("total_volume"),
            F.sum("share").alias("shares"),
            F.count_if("opens_day").alias("days_opened"),
        )
        .withColumn(
            "avg_share", F.col("shares") / F.sum("days_opened").over(symbol_window)
        )
        .withColumn(
            "cumulative_share", F.sum("avg_share").over(symbol_window.orderBy("slot"))
        )
        .drop("shares", "days_opened")
    )
