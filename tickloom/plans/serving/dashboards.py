"""Aggregations for dashboard charts."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickloom.functions import clock, exact, ticks
from tickloom.plans.market.bars import compute_open_close
from tickloom.plans.models.performance import compute_hourly_totals

MOVERS_PER_HOUR = 5


def build_symbol_overview(staged_metrics: DataFrame) -> DataFrame:
    """Summarize VWAP, volume, price range and volatility per symbol, weighting hours equally."""
    return _aggregate_overview(compute_hourly_totals(staged_metrics))


def build_mart_overview(mart: DataFrame) -> DataFrame:
    """Like ``build_symbol_overview``, but use the performance mart and its rounded highs/lows."""
    return _aggregate_overview(
        mart.withColumnsRenamed({"session_low": "low", "session_high": "high"})
    )


def _aggregate_overview(hourly_totals: DataFrame) -> DataFrame:
    return (
        hourly_totals.groupBy("symbol")
        .agg(
            exact.rounded_mean("avg_vwap").alias("avg_vwap"),
            F.sum("total_volume").alias("total_volume"),
            exact.difference("max(high)", "min(low)").alias("price_range"),
            exact.rounded_mean("avg_volatility_pct").alias("avg_volatility_pct"),
        )
        .withColumn("price_range", exact.round_half_up("price_range"))
    )


def compute_volume_rollup(trades: DataFrame) -> DataFrame:
    """Roll up trade count, volume and value by day, exchange and symbol, including a grand total.

    Trades are pre-aggregated at the finest grain, so the rollup expands those rows rather than
    every trade. ``level`` distinguishes a subtotal from a group with a null exchange.
    """
    base_totals = trades.groupBy(
        clock.utc_date("event_time").alias("trade_date"), "exchange_code", "symbol"
    ).agg(
        F.count("*").alias("trade_count"),
        F.sum("trade_size").alias("total_volume"),
        F.sum(ticks.trade_value()).alias("trade_value"),
    )
    level = F.expr(
        "CASE WHEN grouping(trade_date) = 1 THEN 'total' WHEN grouping(exchange_code) = 1"
        " THEN 'day' WHEN grouping(symbol) = 1 THEN 'exchange' ELSE 'symbol' END"
    )
    sums = (
        F.sum(name).alias(name)
        for name in ("trade_count", "total_volume", "trade_value")
    )
    return (
        base_totals.rollup("trade_date", "exchange_code", "symbol")
        .agg(level.alias("level"), *sums)
        .select("level", *base_totals.columns)
    )


def top_movers(trades: DataFrame, top_n: int = MOVERS_PER_HOUR) -> DataFrame:
    """Return each hour's top gainers and losers by open-to-close percentage change."""
    rank_window = Window.partitionBy("hour", "direction").orderBy(
        -F.abs("change"), "symbol"
    )
    return (
        compute_open_close(trades, clock.HOUR)
        .withColumn("change", exact.relative_change("close_price", "open_price"))
        .filter("change <> 0")
        .selectExpr(
            "*", "bar_start AS hour", "if(change > 0, 'up', 'down') AS direction"
        )
        .withColumn("place", F.row_number().over(rank_window))
        .filter(F.col("place") <= top_n)
        .selectExpr(
            "hour",
            "direction",
            "place",
            "symbol",
            "open_price",
            "close_price",
            "100 * change AS change_pct",
        )
    )
