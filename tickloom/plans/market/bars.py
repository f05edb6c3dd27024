"""Price bars and the time series derived from them."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickloom.functions import clock, exact, ticks
from tickloom.operators.extremes import prefilter_extremes

BAR_MINUTES = (1, 5, 60)


def bar_aggregates() -> list[Column]:
    """Return the aggregate expressions for a bar, ordering trades by time and then by price."""
    first = ticks.first_trade()
    last = ticks.last_trade()
    return [
        first["price"].alias("open_price"),
        F.max("price").alias("high_price"),
        F.min("price").alias("low_price"),
        last["price"].alias("close_price"),
        last["event_time"].alias("close_time"),
        F.sum(ticks.trade_value()).alias("trade_value"),
        F.sum("trade_size").alias("total_volume"),
        F.count("*").alias("trade_count"),
    ]


def build_price_bars(trades: DataFrame, interval: timedelta) -> DataFrame:
    """Build one bar per symbol and interval (``bar_start``), omitting intervals with no trades."""
    bar_start = clock.floor_time("event_time", interval).alias("bar_start")
    return trades.groupBy("symbol", bar_start).agg(*bar_aggregates())


def compute_open_close(trades: DataFrame, interval: timedelta) -> DataFrame:
    """Compute only ``open_price`` and ``close_price`` for each bar.

    Intended for long intervals, where prefiltering leaves few trades to sort.
    """
    bucketed = trades.withColumn("bar_start", clock.floor_time("event_time", interval))
    return (
        prefilter_extremes(
            bucketed, ["symbol", "bar_start"], F.col("event_time"), F.min, F.max
        )
        .groupBy("symbol", "bar_start")
        .agg(
            ticks.first_trade()["price"].alias("open_price"),
            ticks.last_trade()["price"].alias("close_price"),
        )
    )


def ohlcv_bars(
    trades: DataFrame, bar_minutes: Sequence[int] = BAR_MINUTES
) -> DataFrame:
    """Build OHLCV bars for each size in ``bar_minutes``, rolled up from one pass of minute bars."""
    minute = clock.interval_number("bar_start", clock.MINUTE)
    bar_start = F.timestamp_seconds(
        (minute - F.pmod(minute, F.col("bar_minutes"))) * 60
    )
    return (
        build_price_bars(trades, clock.MINUTE)
        .withColumn("bar_minutes", F.explode(F.lit(list(bar_minutes))))
        .groupBy("bar_minutes", "symbol", bar_start.alias("bar_start"))
        .agg(
            F.min_by("open_price", "close_time").alias("open_price"),
            F.max("high_price").alias("high_price"),
            F.min("low_price").alias("low_price"),
            F.max_by("close_price", "close_time").alias("close_price"),
            F.expr("sum(trade_value) / sum(total_volume) AS vwap"),
            F.sum("total_volume").alias("total_volume"),
            F.sum("trade_count").alias("trade_count"),
        )
    )


def compute_daily_returns(trades: DataFrame) -> DataFrame:
    """Compare each symbol's daily open and close with its previous trading day's close."""
    by_day = Window.partitionBy("symbol").orderBy("bar_start")
    day = clock.floor_time("event_time", clock.DAY).alias("bar_start")
    volumes = trades.groupBy("symbol", day).agg(
        F.sum("trade_size").alias("total_volume")
    )
    return (
        compute_open_close(trades, clock.DAY)
        .join(volumes, ["symbol", "bar_start"])
        .withColumn("prev_close", F.lag("close_price").over(by_day))
        .select(
            "symbol",
            clock.utc_date("bar_start").alias("trade_date"),
            "open_price",
            "close_price",
            "prev_close",
            (100 * exact.relative_change("open_price", "prev_close")).alias("gap_pct"),
            (100 * exact.relative_change("close_price", "prev_close")).alias(
                "return_pct"
            ),
            "total_volume",
        )
    )


def forward_fill_minute_prices(trades: DataFrame) -> DataFrame:
    """Forward-fill a price for every minute between a symbol's first and last trade of each day.

    Each minute bar is exploded over the gap that follows it, which avoids joining a time grid.
    """
    day_window = Window.partitionBy("symbol", clock.utc_date("bar_start")).orderBy(
        "traded"
    )
    return (
        build_price_bars(trades, clock.MINUTE)
        .withColumn("traded", clock.interval_number("bar_start", clock.MINUTE))
        .withColumn("next_traded", F.lead("traded").over(day_window))
        .selectExpr(
            "*",
            "explode(sequence(traded, coalesce(next_traded - 1, traded))) AS minute",
        )
        .selectExpr(
            "symbol",
            "timestamp_seconds(minute * 60) AS minute_start",
            "close_price",
            "close_time AS price_time",
            "if(minute = traded, trade_count, 0) AS trade_count",
        )
    )


def compute_realized_volatility(trades: DataFrame) -> DataFrame:
    """Compute realized volatility per symbol and day.

    This is the square root of the sum of squared log returns between minutes that have trades.
    """
    day_window = Window.partitionBy("symbol", "trade_date").orderBy("bar_start")
    return (
        build_price_bars(trades, clock.MINUTE)
        .withColumn("trade_date", clock.utc_date("bar_start"))
        .withColumn("prev_close", F.lag("close_price").over(day_window))
        .withColumn("change", exact.log_return("close_price", "prev_close"))
        .groupBy("symbol", "trade_date")
        .agg(
            F.count("change").alias("return_count"),
            F.expr("100 * sqrt(sum(change * change)) AS volatility_pct"),
        )
    )


def hourly_returns(trades: DataFrame) -> DataFrame:
    """Compute ``log_return`` per symbol and traded ``hour``; null after an hour with no trades."""
    by_hour = Window.partitionBy("symbol").orderBy("hour")
    is_consecutive = F.lag("hour").over(by_hour) == clock.shift("hour", -clock.HOUR)
    return (
        compute_open_close(trades, clock.HOUR)
        .withColumnRenamed("bar_start", "hour")
        .withColumn(
            "prev_close", F.when(is_consecutive, F.lag("close_price").over(by_hour))
        )
        .select(
            "symbol",
            "hour",
            exact.log_return("close_price", "prev_close").alias("log_return"),
        )
    )
