"""DuckDB SQL for the expected output of each stream after it has consumed an entire topic."""

from __future__ import annotations

from tickloom.plans import shared_sql as shared
from tickloom.plans.shared_sql import (
    QUOTE_COLUMNS,
    TRADE_COLUMNS,
    statement,
    to_micro_units,
)

_METRICS = shared.window_metrics(shared.assign_sliding_windows("sent_trades"))

STREAM_TRADES_AND_METRICS = statement(_METRICS)

MESSAGES_TO_MARTS = statement(
    """
    SELECT symbol, hour, avg_vwap, session_low, session_high, total_volume, total_trades,
        anomaly_windows
    FROM hours JOIN (
        SELECT symbol, date_trunc('hour', window_start) AS hour,
            count(*) FILTER (is_anomaly) AS anomaly_windows
        FROM scores GROUP BY 1, 2) USING (symbol, hour)""",
    streamed=_METRICS,
    staged=shared.staged_metrics("streamed"),
    hours=shared.hourly_performance("staged"),
    scores=shared.scored_windows("streamed"),
)

LIVE_WAREHOUSE_REPORT = statement(
    """
    SELECT symbol, avg_vwap, total_volume, price_range, avg_volatility_pct,
        (SELECT count(*) FROM streamed w WHERE w.symbol = t.symbol AND vwap IS NULL)
            AS null_vwap_windows,
        if(symbol IN (SELECT symbol FROM tracked_symbols), 0, valid) AS unaccepted_trades
    FROM (
        SELECT symbol, count(*) FILTER (price > 0 AND trade_size > 0) AS valid
        FROM sent_trades WHERE symbol IS NOT NULL GROUP BY 1) t
    LEFT JOIN figures USING (symbol)""",
    streamed=_METRICS,
    staged=shared.staged_metrics("streamed"),
    hours=shared.hourly_performance("staged"),
    figures=f"""
    SELECT symbol, {shared.rounded_mean("avg_vwap")} AS avg_vwap,
        sum(total_volume)::BIGINT AS total_volume,
        {shared.difference("max(session_high)", "min(session_low)")} AS price_range,
        {shared.rounded_mean("avg_volatility_pct")} AS avg_volatility_pct
    FROM hours GROUP BY 1""",
)

STREAM_METRICS_SNAPSHOT_LOG = statement(
    # Use a (symbol, snapshot time) struct as the symbol so each snapshot is aggregated separately.
    f"""
    SELECT * REPLACE (m.symbol.name AS symbol), m.symbol.due AS processed_at
    FROM ({shared.window_metrics("seen")}) m""",
    arrivals="""
    SELECT *, time_bucket(INTERVAL 30 SECOND, broker_time) + INTERVAL 30 SECOND AS due
    FROM sent_trades""",
    marked="""
    SELECT *, max(event_time) OVER (
        ORDER BY due RANGE BETWEEN UNBOUNDED PRECEDING AND INTERVAL 1 SECOND PRECEDING) AS frontier
    FROM arrivals""",
    counted=f"""
    FROM {shared.assign_sliding_windows("marked")}
    WHERE frontier IS NULL OR window_start + INTERVAL 90 SECOND > frontier""",
    seen="""
    SELECT struct_pack(name := c.symbol, due := s.due) AS symbol, c.window_start, price, trade_size
    FROM (SELECT DISTINCT symbol, window_start, due FROM counted) s JOIN counted c
        ON c.symbol IS NOT DISTINCT FROM s.symbol AND c.window_start = s.window_start
        AND c.due <= s.due""",
)

STREAM_RAW_TRADES = statement(f"SELECT {TRADE_COLUMNS} FROM sent_trades")

STREAM_RAW_QUOTES = statement(f"SELECT {QUOTE_COLUMNS} FROM sent_quotes")

STREAM_DEDUP_TRADES = statement(f"""
    SELECT DISTINCT {TRADE_COLUMNS} FROM sent_trades
    WHERE symbol IS NOT NULL AND event_time IS NOT NULL""")

STREAM_METRICS_LATE_RESTART = statement(
    f"""
    SELECT window_start, window_end, symbol, vwap, total_volume, trade_count
    FROM ({shared.window_metrics("counted")})""",
    delivered="""
    SELECT *, broker_time < TIMESTAMP '2026-01-16 18:00:15' AS is_first FROM sent_trades""",
    counted=f"""
    FROM {shared.assign_sliding_windows("delivered")}
    WHERE is_first OR coalesce(
        window_start + INTERVAL 90 SECOND > (SELECT max(event_time) FROM delivered WHERE is_first),
        true)""",
)

STREAM_QUOTE_METRICS = statement(f"""
    SELECT symbol, window_start, avg(ask_price - bid_price) AS avg_spread,
        min(ask_price - bid_price) AS min_spread, max(ask_price - bid_price) AS max_spread,
        avg((bid_price + ask_price) / 2) AS avg_mid, count(*) AS quote_count
    FROM {shared.assign_sliding_windows("valid_sent_quotes")} GROUP BY 1, 2""")

STREAM_MINUTE_BARS = statement(f"""
    SELECT * EXCLUDE (close_time, vwap) FROM ({shared.bars("timed_sent_trades", "1 MINUTE")})
    QUALIFY bar_start + INTERVAL 90 SECOND <= max(close_time) OVER ()""")

STREAM_LATEST_TRADES = statement("""
    SELECT symbol, last(price ORDER BY event_time, ingested_at NULLS LAST, price) AS latest_price,
        max(event_time) AS latest_timestamp, count(*) AS trade_count
    FROM timed_sent_trades GROUP BY symbol""")

STREAM_ANOMALY_ALERTS = statement(
    f"""
    SELECT symbol, window_start, vwap, mean_vwap, stddev_vwap, deviation
    FROM ({shared.scored_windows("streamed", "snapshots")}) WHERE is_anomaly""",
    streamed=shared.window_metrics(shared.assign_sliding_windows("timed_sent_trades")),
)

# Fall back to floating point when a squared price overflows 128 bits.
STREAM_PRICE_SPIKES = statement(
    f"""
    SELECT partition_id, msg_offset, symbol, event_time, price, mean_price, stddev_price
    FROM lookbacks
    WHERE n = 20 AND coalesce(
        try({shared.is_outlier("price", 2)}), abs(price - mean_price) > 2 * stddev_price)""",
    lookbacks=f"""
    SELECT *, count(*) OVER w AS n, sum(u) OVER w AS total,
        if(count(square) OVER w = n, sum(square) OVER w, NULL) AS squares,
        total / n / 1e6 AS mean_price, stddev_samp(u) OVER w / 1e6 AS stddev_price
    FROM (SELECT *, {to_micro_units("price")} AS u, try(u * u) AS square FROM timed_sent_trades)
    WINDOW w AS (
        PARTITION BY symbol ORDER BY broker_time, partition_id, msg_offset
        ROWS BETWEEN 20 PRECEDING AND 1 PRECEDING)""",
)

STREAM_ACTIVITY_SESSIONS = statement(
    """
    SELECT symbol, min(event_time) AS first_time, max(event_time) AS last_time,
        count(*) AS trade_count, sum(trade_size)::BIGINT AS total_volume
    FROM (SELECT *, sum(begins) OVER (PARTITION BY symbol ORDER BY event_time) AS spell FROM marked)
    GROUP BY symbol, spell""",
    marked="""
    SELECT *, if(lag(event_time) OVER (PARTITION BY symbol ORDER BY event_time)
        < event_time - INTERVAL 10 MINUTE, 1, 0) AS begins
    FROM timed_sent_trades""",
)

STREAM_TRADE_QUOTE_MATCH = statement(
    """
    SELECT partition_id, msg_offset, symbol, event_time, price, quote_time, bid_price, ask_price
    FROM quoted WHERE quote_time IS NOT NULL""",
    quoted=shared.asof_join_quotes(
        "timed_sent_trades", "valid_sent_quotes", "event_time - INTERVAL 30 SECOND"
    ),
)
