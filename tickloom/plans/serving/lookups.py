"""Lookup queries over the raw trades and the marts. All results are sorted."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickloom.functions import ticks
from tickloom.operators.extremes import prefilter_extremes

RECENT_ROWS = 50
RECENT_HOURS = 24
NOT_FOUND = "No data found for "


class SymbolNotFound(LookupError):
    """Raised when there are no rows for the requested symbol."""

    def __init__(self, symbol: str) -> None:
        super().__init__(NOT_FOUND + symbol)
        self.symbol = symbol


def symbols(trades: DataFrame) -> DataFrame:
    """Return the distinct symbols in ascending order, nulls last."""
    return trades.select("symbol").distinct().orderBy(F.asc_nulls_last("symbol"))


def latest_trades(trades: DataFrame) -> DataFrame:
    """Return the price and time of each symbol's last reported trade.

    Uses an aggregation instead of a window function, so each task shuffles one row per symbol.
    """
    # Trades with a null event time rank as the latest.
    sort_key = F.coalesce(F.unix_micros("event_time"), F.lit(2**63 - 1))
    return (
        prefilter_extremes(trades, ["symbol"], sort_key, F.max)
        .groupBy("symbol")
        .agg(ticks.last_reported_trade().alias("latest"))
        .selectExpr(
            "symbol",
            "latest.price AS latest_price",
            "latest.event_time latest_timestamp",
        )
        .orderBy(F.asc_nulls_last("symbol"))
    )


def recent_performance(mart: DataFrame, limit: int = RECENT_ROWS) -> DataFrame:
    """Return the latest performance mart rows, ordered by hour descending and then by symbol."""
    return mart.orderBy(F.desc("hour"), "symbol").limit(limit)


def get_symbol_performance(
    mart: DataFrame, symbol: str, limit: int = RECENT_HOURS, required: bool = False
) -> DataFrame:
    """Return the latest hourly rows for ``symbol``, which is upper-cased and never parsed as SQL.

    An unknown symbol returns no rows, or raises ``SymbolNotFound`` if ``required`` is set.
    """
    normalized_symbol = symbol.upper()
    symbol_rows = mart.filter(F.col("symbol") == normalized_symbol)
    if required and symbol_rows.isEmpty():
        raise SymbolNotFound(normalized_symbol)
    return symbol_rows.orderBy(F.desc("hour")).limit(limit)


def get_recent_anomalies(mart: DataFrame, limit: int = RECENT_ROWS) -> DataFrame:
    """Return the latest anomaly mart rows, breaking ties deterministically."""
    return mart.orderBy(F.desc("window_start"), "symbol", "vwap", "window_end").limit(
        limit
    )
