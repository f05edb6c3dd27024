"""Tick validation predicates and tie-breaking rules for ticks with the same timestamp."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def is_valid_trade() -> Column:
    """Return whether the trade has a symbol and a positive price and size."""
    return F.expr("symbol IS NOT NULL AND price > 0 AND trade_size > 0")


def is_timed_trade() -> Column:
    """Return whether the trade is valid and has a non-null ``event_time``."""
    return is_valid_trade() & F.isnotnull("event_time")


def is_valid_quote() -> Column:
    """Return whether the quote has a symbol, time and positive bid, and isn't locked or crossed."""
    return F.expr(
        "symbol IS NOT NULL AND event_time IS NOT NULL AND bid_price > 0 AND ask_price > bid_price"
    )


def trade_value() -> Column:
    """Return the notional value of a trade."""
    return F.expr("price * trade_size")


def first_trade() -> Column:
    """Aggregate function: return the ``event_time`` and ``price`` of the earliest trade.

    Ties are broken by the lowest price.
    """
    return F.min(F.struct("event_time", "price"))


def last_trade() -> Column:
    """Aggregate function: return the ``event_time`` and ``price`` of the latest trade.

    Ties are broken by the highest price.
    """
    return F.max(F.struct("event_time", "price"))


def last_reported_trade() -> Column:
    """Aggregate function: return the last trade by ``event_time``, ``ingested_at``, then ``price``.

    Nulls rank above every value, matching SQL warehouses that sort nulls last.
    """
    sort_keys = []
    for name in ("event_time", "ingested_at", "price"):
        sort_keys += [F.isnull(name).alias(f"no_{name}"), name]
    return F.max(F.struct(*sort_keys))


def quote_tiebreakers() -> list[Column]:
    """Return sort keys for breaking ties between quotes with the same timestamp.

    Taking the maximum selects the highest bid, then the lowest ask.
    """
    return [F.col("bid_price"), F.negative("ask_price").alias("minus_ask")]
