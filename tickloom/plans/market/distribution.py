"""Trade price distributions: quantiles, heavy hitters and samples."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickloom.functions import clock
from tickloom.operators.sampling import sample_per_key

HEAVY_ONE_IN = 5000
SAMPLE_SIZE = 100

# The relative rank error of an approximate price quantile is at most 1/accuracy.
_QUANTILE_ACCURACY = 1000


def estimate_daily_price_quantiles(trades: DataFrame) -> DataFrame:
    """Estimate the p05, p50 and p95 prices per symbol and day using mergeable sketches."""
    quantiles = F.percentile_approx("price", [0.05, 0.5, 0.95], _QUANTILE_ACCURACY)
    return trades.groupBy(
        "symbol", clock.utc_date("event_time").alias("trade_date")
    ).agg(
        F.count("*").alias("trade_count"),
        quantiles[0].alias("p05"),
        quantiles[1].alias("p50"),
        quantiles[2].alias("p95"),
    )


def find_heavy_price_levels(trades: DataFrame, one_in: int = HEAVY_ONE_IN) -> DataFrame:
    """Return the (symbol, price) pairs that account for at least ``1 / one_in`` of all trades.

    Prices move in discrete ticks, so partial aggregation leaves few rows to shuffle, and
    exact counts cost no more than a sketch would.
    """
    levels = trades.groupBy("symbol", "price").agg(
        F.count("*").alias("estimated_trades")
    )
    total = levels.agg(F.sum("estimated_trades")).scalar()
    return levels.withColumn("total_trades", total).filter(
        F.col("estimated_trades") * one_in >= F.col("total_trades")
    )


def sample_trades(
    trades: DataFrame, size: int = SAMPLE_SIZE, seed: int = 0
) -> DataFrame:
    """Sample up to ``size`` trades per symbol; ``weight`` is how many trades each represents."""
    trades = trades.select("symbol", "event_time", "price", "trade_size")
    return sample_per_key(trades, ["symbol"], size, seed)
