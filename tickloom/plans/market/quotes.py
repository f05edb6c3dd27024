"""Bid-ask spreads, trade-to-quote as-of joins and execution quality."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickloom.functions import clock, exact, ticks
from tickloom.operators.asof import asof_join
from tickloom.operators.slices import SLICE_COLUMN, TimeSlices

MAX_EXECUTION_QUOTE_AGE = timedelta(seconds=60)


def spread() -> Column:
    """Return the bid-ask spread (ask minus bid)."""
    return exact.difference("ask_price", "bid_price")


def mid_price() -> Column:
    """Return the midpoint of the bid and ask prices."""
    return exact.midpoint("bid_price", "ask_price")


def window_spreads(quotes: DataFrame) -> DataFrame:
    """Aggregate spread and mid price per symbol and sliding window, in batch or streaming mode."""
    return (
        quotes.withColumn("spread", spread())
        .groupBy("symbol", clock.sliding_window("event_time"))
        .agg(
            F.avg("spread").alias("avg_spread"),
            F.min("spread").alias("min_spread"),
            F.max("spread").alias("max_spread"),
            F.avg(mid_price()).alias("avg_mid"),
            F.count("*").alias("quote_count"),
        )
        .selectExpr(
            "symbol", "window.start AS window_start", "* EXCEPT (symbol, window)"
        )
    )


def compute_hourly_spreads(quotes: DataFrame, slices: TimeSlices) -> DataFrame:
    """Compute the simple and time-weighted average spread per symbol and hour.

    A quote is in effect until the next quote or the end of the hour. When timestamps tie, the
    preferred quote sorts last and the others get zero duration. The duration of a slice's last
    quote is computed in a second step, from the first quote of the next slice.
    """
    slice_keys = ["symbol", "hour", SLICE_COLUMN]
    slice_window = Window.partitionBy(*slice_keys).orderBy(
        "micros", *ticks.quote_tiebreakers()
    )
    counted = quotes.selectExpr(
        "symbol", "event_time", "bid_price", "ask_price", "1 AS copies"
    )
    slice_stats = (
        slices.assign_merged(counted, "copies")
        .withColumn("hour", clock.floor_time("event_time", clock.HOUR))
        .withColumn("micros", F.unix_micros("event_time"))
        .withColumn("stood", F.lead("micros").over(slice_window) - F.col("micros"))
        .withColumn("spread", spread())
        .groupBy(*slice_keys)
        .agg(
            F.sum("copies").alias("quote_count"),
            F.expr("sum(spread * copies) AS spread_sum"),
            F.expr("zeroifnull(sum(spread * stood)) AS area"),
            F.expr("max(spread) FILTER (WHERE stood IS NULL) AS last_spread"),
            F.min("micros").alias("first_at"),
            F.max("micros").alias("last_at"),
        )
    )
    hour_window = Window.partitionBy("symbol", "hour").orderBy(SLICE_COLUMN)
    hour_end = F.unix_micros(clock.shift("hour", clock.HOUR))
    weighted_sum = "sum(area + last_spread * (ends_at - last_at))"
    return (
        slice_stats.withColumn(
            "ends_at", F.coalesce(F.lead("first_at").over(hour_window), hour_end)
        )
        .groupBy("symbol", "hour")
        .agg(
            F.sum("quote_count").alias("quote_count"),
            F.expr("sum(spread_sum) / sum(quote_count) AS avg_spread"),
            F.expr(f"{weighted_sum} / sum(ends_at - first_at) AS time_weighted_spread"),
        )
    )


def with_prevailing_quote(
    trades: DataFrame,
    quotes: DataFrame,
    slices: TimeSlices,
    max_age: timedelta,
    keys: Sequence[str] = ("symbol",),
) -> DataFrame:
    """Add ``quote_time``, ``bid_price`` and ``ask_price`` from each trade's prevailing quote.

    These are null if no quote matches on ``keys``, or if the match is older than ``max_age``.
    """
    quote = F.struct("event_time", *ticks.quote_tiebreakers())
    matched = asof_join(
        trades, quotes.withColumn("quote", quote), keys, slices, "quote", max_age
    )
    fields = (
        "quote.event_time AS quote_time",
        "quote.bid_price",
        "-quote.minus_ask AS ask_price",
    )
    return matched.selectExpr(*trades.columns, *fields)


def join_trades_to_quotes(
    trades: DataFrame, quotes: DataFrame, slices: TimeSlices
) -> DataFrame:
    """As-of join each trade to the latest quote for the same symbol and day."""
    day = clock.utc_date("event_time").alias("day")
    trades = trades.select("symbol", "event_time", "price", "trade_size", day)
    quotes = quotes.select("*", day)
    return with_prevailing_quote(
        trades, quotes, slices, clock.DAY, ["symbol", "day"]
    ).drop("day")


def execution_quality(
    trades: DataFrame,
    quotes: DataFrame,
    slices: TimeSlices,
    max_quote_age: timedelta = MAX_EXECUTION_QUOTE_AGE,
) -> DataFrame:
    """Compare trade prices with recent quotes, aggregated per exchange and day.

    The effective spread is twice the distance from the mid price, in basis points of the mid.
    """
    trades = trades.select(
        "symbol", "event_time", "price", "trade_size", "exchange_code"
    )
    cost = "sum(trade_size * 20000D * abs(from_mid))"
    matched_volume = "sum(trade_size) FILTER (WHERE quote_time IS NOT NULL)"
    return (
        with_prevailing_quote(trades, quotes, slices, max_quote_age)
        .withColumn("mid", mid_price())
        .withColumn("from_mid", exact.relative_change("price", "mid"))
        .groupBy("exchange_code", clock.utc_date("event_time").alias("trade_date"))
        .agg(
            F.count("*").alias("trade_count"),
            F.count("quote_time").alias("matched_count"),
            F.expr("count_if(price > bid_price AND price < ask_price) AS inside_count"),
            F.expr("count_if(price < bid_price OR price > ask_price) AS outside_count"),
            F.expr(f"{cost} / {matched_volume} AS effective_spread_bps"),
        )
    )
