"""As-of join of the trade stream to the quote stream."""

from __future__ import annotations

import logging
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tickloom.functions import clock, ticks
from tickloom.operators.slices import TimeSlices
from tickloom.plans.market.quotes import with_prevailing_quote
from tickloom.sources.folders import cached
from tickloom.sources.messages import decode_quote_prices, decode_trade_prices
from tickloom.sources.schemas import MESSAGE_ID
from tickloom.sources.tables import VersionedTable
from tickloom.sources.warehouse import Warehouse
from tickloom.streaming import runner
from tickloom.streaming.runner import Pace

log = logging.getLogger(__name__)

MAX_QUOTE_AGE = timedelta(seconds=30)
# A topic lagging the other by this much is considered idle and no longer blocks the watermark.
MAX_TOPIC_LAG = timedelta(minutes=5)

_TRADE = {
    **MESSAGE_ID,
    "symbol": "string",
    "event_time": "timestamp",
    "price": "double",
}
_QUOTE_PRICES = {"bid_price": "double", "ask_price": "double"}
MATCH = {**_TRADE, "quote_time": "timestamp", **_QUOTE_PRICES}
TICK = {"is_trade": "boolean", **_TRADE, **_QUOTE_PRICES}


def matched_trades(warehouse: Warehouse) -> VersionedTable:
    """Return the table of matched trade messages and their quotes."""
    return warehouse.versioned_table("matched_trades", MATCH, list(MESSAGE_ID))


def open_ticks(warehouse: Warehouse) -> VersionedTable:
    """Return the state table of trades and quotes that could still match a future tick."""
    return warehouse.versioned_table(
        "open_ticks", TICK, ["is_trade", "event_time", *MESSAGE_ID]
    )


def start_matching(
    trade_messages: DataFrame,
    quote_messages: DataFrame,
    warehouse: Warehouse,
    pace: Pace,
) -> StreamingQuery:
    """Start a stream joining each trade to its symbol's latest quote in the preceding 30 seconds.

    A stream-stream join would pair every trade with all quotes in that range, which is quadratic
    in a symbol's message rate. Instead, the topics are unioned and as-of joined per micro-batch.
    """
    trades = decode_trade_prices(trade_messages, list(MESSAGE_ID)).filter(
        ticks.is_timed_trade()
    )
    quotes = decode_quote_prices(quote_messages, list(MESSAGE_ID)).filter(
        ticks.is_valid_quote()
    )
    all_ticks = trades.withColumn("is_trade", F.lit(True)).unionByName(
        quotes.withColumn("is_trade", F.lit(False)), allowMissingColumns=True
    )

    def write_batch(batch: DataFrame, load_id: str) -> None:
        if open_ticks(warehouse).last_label() == load_id:
            return
        if pace.lateness is None:
            _match_backlog(batch, warehouse, load_id)
        else:
            _match_live(batch, warehouse, load_id, pace.lateness)

    return runner.start(
        "matched_trades",
        all_ticks.select(*TICK),
        "append",
        write_batch,
        warehouse,
        pace,
    )


def _match_backlog(batch: DataFrame, warehouse: Warehouse, load_id: str) -> None:
    """Match a batch with the stored ticks around its time range, without evicting any state."""
    state = open_ticks(warehouse)
    with cached(batch):
        event_micros = F.unix_micros("event_time")
        min_micros, max_micros = batch.agg(
            F.min(event_micros), F.max(event_micros)
        ).first()
        if min_micros is None:
            return
        max_age = clock.micros(MAX_QUOTE_AGE)
        start = clock.from_micros(min_micros - max_age)
        end = clock.from_micros(max_micros + max_age)
        stored_ticks = state.read().filter(F.col("event_time").between(start, end))
        # Skip earlier trades: this batch can't improve their match, and not all their quotes are read.
        is_candidate = ~F.col("is_trade") | (
            F.col("event_time") >= clock.from_micros(min_micros)
        )
        _store_matches(
            batch.unionByName(stored_ticks.filter(is_candidate)), warehouse, load_id
        )
        state.upsert(batch, load_id)


def _match_live(
    batch: DataFrame, warehouse: Warehouse, load_id: str, lateness: timedelta
) -> None:
    """Match a batch together with the stored ticks, then evict expired ticks from state.

    A trade stays in state, and a better quote can update its match, until the topics have advanced
    ``lateness`` past it. A quote is retained for as long as an unexpired trade could match it.
    """
    state = open_ticks(warehouse)
    stored_ticks = state.read().withColumn("is_new", F.lit(False))
    within_watermark = _is_within_watermark(
        stored_ticks.agg(_event_time_progress()).first()[0] if state.exists() else None,
        lateness,
    )
    candidates = batch.withColumn("is_new", F.lit(True)).unionByName(
        stored_ticks.filter(within_watermark)
    )
    with cached(candidates):
        is_trade = F.col("is_trade")
        new_count, late_trade_count, late_quote_count, progress_micros = candidates.agg(
            F.count_if("is_new"),
            F.count_if(is_trade & ~within_watermark),
            F.count_if(~is_trade & ~within_watermark),
            _event_time_progress(),
        ).first()
        if not new_count:
            return
        if late_trade_count or late_quote_count:
            message = "matching: dropped %d late quotes; %d late trades may have missed their quote"
            log.warning(message, late_quote_count, late_trade_count)
        # Drop late quotes: one could be matched in place of a better quote that was already evicted.
        _store_matches(
            candidates.filter(is_trade | within_watermark), warehouse, load_id
        )
        state.replace(
            candidates.filter(_is_within_watermark(progress_micros, lateness)), load_id
        )


def _store_matches(candidates: DataFrame, warehouse: Warehouse, load_id: str) -> None:
    trades = candidates.filter("is_trade").select(*_TRADE)
    quotes = candidates.filter("NOT is_trade")
    matches = with_prevailing_quote(
        trades, quotes, TimeSlices.of(candidates), MAX_QUOTE_AGE
    )
    matched_trades(warehouse).upsert(matches.filter("quote_time IS NOT NULL"), load_id)


def _event_time_progress() -> Column:
    """Aggregate to the slower topic's max event time in microseconds, capping its lag if idle."""
    predicates = "is_trade", "NOT is_trade"
    trade_max, quote_max = (
        f"unix_micros(max(event_time) FILTER (WHERE {predicate}))"
        for predicate in predicates
    )
    idle_cutoff = f"unix_micros(max(event_time)) - {clock.micros(MAX_TOPIC_LAG)}"
    return F.expr(
        f"least(greatest({trade_max}, {idle_cutoff}), greatest({quote_max}, {idle_cutoff}))"
    )


def _is_within_watermark(progress_micros: int | None, lateness: timedelta) -> Column:
    if progress_micros is None:
        return F.lit(True)
    trade_watermark = progress_micros - clock.micros(lateness)
    quote_watermark = trade_watermark - clock.micros(MAX_QUOTE_AGE)
    return F.expr(
        f"unix_micros(event_time) >= if(is_trade, {trade_watermark}, {quote_watermark})"
    )
