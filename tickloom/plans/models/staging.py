"""Staging layer: clean raw rows and add derived columns."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tickloom.functions import exact, ticks


def stage_trades(raw_trades: DataFrame) -> DataFrame:
    """Filter to valid trades and add ``trade_value``. Duplicates and null event times are kept."""
    return raw_trades.filter(ticks.is_valid_trade()).withColumn(
        "trade_value", ticks.trade_value()
    )


def stage_metrics(snapshots: DataFrame) -> DataFrame:
    """Drop null symbols and add the price range, both absolute and as a percentage of the mean."""
    return snapshots.filter("symbol IS NOT NULL").withColumns(
        {
            "price_range": exact.difference("max_price", "min_price"),
            "price_volatility_pct": exact.rounded_range_pct(
                "max_price", "min_price", "avg_price"
            ),
        }
    )


def publish_view(name: str, df: DataFrame) -> DataFrame:
    """Register ``df`` as the temp view ``name`` and return that view."""
    df.createOrReplaceTempView(name)
    return df.sparkSession.table(name)
