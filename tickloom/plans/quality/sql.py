"""DuckDB SQL reference implementations of the data quality queries."""

from __future__ import annotations

from tickloom.plans import shared_sql as shared
from tickloom.plans.shared_sql import QUOTE_COLUMNS, TRADE_COLUMNS, statement

_RECENT = "loaded_at >= TIMESTAMP '2026-01-15 21:00:00' - INTERVAL 10 MINUTE"


def _any_null(columns: str) -> str:
    return " OR ".join(f"{name} IS NULL" for name in columns.split(", "))


def _build_tests_sql(
    model: str, relation: str, required_columns: str, **extra_tests: dict[str, str]
) -> str:
    tests = {
        "not_null": {name: f"{name} IS NULL" for name in required_columns.split(", ")},
        **extra_tests,
    }
    return " UNION ALL ".join(
        f"""
        SELECT '{model}' AS model, '{column}' AS column_name, '{test}' AS test,
            count(*) FILTER ({failure_condition}) AS failed_rows, count(*) AS total_rows,
            failed_rows = 0 AS passed
        FROM {relation}"""
        for test, conditions_by_column in tests.items()
        for column, failure_condition in conditions_by_column.items()
    )


MODEL_TESTS = statement(
    _build_tests_sql(
        "stg_trades",
        "staged_trades",
        "symbol, price, trade_size",
        accepted_values={
            "symbol": "symbol NOT IN (SELECT symbol FROM tracked_symbols)"
        },
    )
    + " UNION ALL "
    + _build_tests_sql("stg_trade_metrics", "staged_snapshots", "symbol, vwap")
)

RAW_TICK_CHECKS = statement(
    _build_tests_sql(
        "raw_trades",
        "all_trades",
        f"{TRADE_COLUMNS}, loaded_at",
        positive={name: f"{name} <= 0" for name in ("price", "trade_size")},
    )
    + " UNION ALL "
    + _build_tests_sql(
        "raw_quotes",
        "all_quotes",
        f"{QUOTE_COLUMNS}, loaded_at",
        positive={
            name: f"{name} <= 0" for name in ("bid_price", "bid_size", "ask_size")
        },
        above_bid={"ask_price": "ask_price <= bid_price"},
    )
)

_TRADE_TOTAL = "SELECT 'count_trades' AS task, count(*) AS observed, true AS passed FROM all_trades"
_FRESHNESS_CHECK = f"""
    SELECT 'check_freshness' AS task, count(*) AS observed, count(*) > 0 AS passed
    FROM all_trades WHERE {_RECENT}"""
_NULL_CHECK = f"""
    SELECT 'validate_metrics' AS task, count(*) AS observed, count(*) = 0 AS passed
    FROM snapshots WHERE {_any_null("vwap, symbol, window_start")}"""

TRADE_TOTAL = statement(_TRADE_TOTAL)

FRESHNESS_CHECK = statement(_FRESHNESS_CHECK)

NULL_CHECK = statement(_NULL_CHECK)

MONITORED_REFRESH = statement(
    """
    SELECT step, task, if(blocked, NULL, observed) AS observed,
        CASE WHEN blocked THEN 'skipped' WHEN passed THEN 'passed' ELSE 'failed' END AS status
    FROM (
        SELECT *, EXISTS (FROM tasks e WHERE e.step < t.step AND NOT e.passed) AS blocked
        FROM tasks t)""",
    tasks=f"""
    SELECT 1 AS step, * FROM ({_TRADE_TOTAL})
    UNION ALL SELECT 2, * FROM ({_FRESHNESS_CHECK})
    UNION ALL SELECT 3, * FROM ({_NULL_CHECK})
    UNION ALL SELECT 4, 'rebuild_marts', NULL, true""",
)

QUARANTINED_REFRESH = statement(
    shared.hourly_performance("(FROM staged_snapshots WHERE vwap IS NOT NULL)")
)

TRADE_MESSAGE_CHECKS = statement(f"""
    SELECT partition_id, msg_offset,
        CASE WHEN is_broken THEN 'broken' WHEN {_any_null(TRADE_COLUMNS)} THEN 'bad_field'
            WHEN json_type(tick, '$.symbol') <> 'VARCHAR' THEN 'bad_field'
            WHEN json_type(tick, '$.exchange') <> 'VARCHAR' THEN 'bad_field'
            WHEN price <= 0 THEN 'bad_price' WHEN trade_size <= 0 THEN 'bad_size'
            WHEN msg_key IS DISTINCT FROM encode(symbol) THEN 'bad_key' END AS reason
    FROM sent_trades WHERE reason IS NOT NULL""")

QUOTE_MESSAGE_CHECKS = statement(f"""
    SELECT symbol,
        CASE WHEN is_broken THEN 'broken' WHEN {_any_null(QUOTE_COLUMNS)} THEN 'bad_field'
            WHEN ask_price = bid_price THEN 'locked' WHEN ask_price < bid_price THEN 'crossed'
            ELSE 'ok' END AS outcome,
        count(*) AS message_count
    FROM sent_quotes GROUP BY 1, 2""")

SYMBOL_COVERAGE = statement(
    """
    SELECT symbol, coalesce(t.n, 0) AS trade_rows, coalesce(q.n, 0) AS quote_rows,
        CASE WHEN base_price IS NULL THEN 'untracked'
            WHEN trade_rows > 0 AND quote_rows > 0 THEN 'covered'
            WHEN trade_rows + quote_rows = 0 THEN 'missing' ELSE 'partial' END AS status
    FROM tracked_symbols FULL JOIN traded t USING (symbol) FULL JOIN quoted q USING (symbol)
    WHERE symbol IS NOT NULL""",
    traded="SELECT symbol, count(*) AS n FROM all_trades GROUP BY 1",
    quoted="SELECT symbol, count(*) AS n FROM all_quotes GROUP BY 1",
)

FRESHNESS_BY_SYMBOL = statement(f"""
    SELECT symbol, max(loaded_at) AS last_loaded_at, count(*) FILTER ({_RECENT}) AS recent_rows,
        recent_rows > 0 AS is_fresh
    FROM tracked_symbols LEFT JOIN all_trades USING (symbol) GROUP BY symbol""")

FRESHNESS_HISTORY = statement(
    """
    SELECT check_time,
        coalesce(sum(n) FILTER (loaded_at >= check_time - INTERVAL 10 MINUTE), 0)::BIGINT
            AS recent_rows,
        coalesce(sum(n), 0)::BIGINT AS total_rows, recent_rows > 0 AS passed
    FROM schedule LEFT JOIN loads ON loaded_at <= check_time GROUP BY check_time""",
    loads="SELECT loaded_at, count(*) AS n FROM all_trades GROUP BY 1",
    schedule="""
    SELECT load_day + to_minutes(15 * unnest(range(96))) AS check_time
    FROM (SELECT DISTINCT loaded_at::DATE AS load_day FROM loads)""",
)

OFFSET_GAPS = statement(
    """
    SELECT feed, partition_id, lag(msg_offset) OVER w + 1 AS first_missing,
        msg_offset - 1 AS last_missing, msg_offset - 1 - lag(msg_offset) OVER w AS missing_count,
        lag(broker_time) OVER w AS time_before, broker_time AS time_after
    FROM offsets WINDOW w AS (PARTITION BY feed, partition_id ORDER BY msg_offset)
    QUALIFY missing_count > 0""",
    offsets="""
    SELECT 'trades' AS feed, partition_id, msg_offset, broker_time FROM sent_trades
    UNION ALL SELECT 'quotes', partition_id, msg_offset, broker_time FROM sent_quotes""",
)

WATERMARK_LOSS = statement(
    """
    SELECT delay_seconds, count(event_time) AS total_trades,
        count(*) FILTER (missed = 1) AS partly_lost, count(*) FILTER (missed = 2) AS fully_lost
    FROM (
        SELECT *, frontier - to_seconds(delay_seconds) AS watermark,
            if(slide + INTERVAL 30 SECOND <= watermark, 1, 0)
            + if(slide + INTERVAL 60 SECOND <= watermark, 1, 0) AS missed
        FROM (SELECT unnest([0, 30, 120, 600, 3600]) AS delay_seconds) LEFT JOIN arrivals ON true)
    GROUP BY 1""",
    arrivals="""
    SELECT event_time, time_bucket(INTERVAL 30 SECOND, event_time) AS slide,
        max(event_time) OVER (
            ORDER BY time_bucket(INTERVAL 30 SECOND, broker_time)
            RANGE BETWEEN UNBOUNDED PRECEDING AND INTERVAL 1 SECOND PRECEDING) AS frontier
    FROM sent_trades WHERE event_time IS NOT NULL""",
)

METRICS_RECONCILIATION = statement(
    """
    SELECT symbol, window_start::DATE AS window_date,
        count(*) FILTER (n IS NULL) AS stored_only,
        count(*) FILTER (trade_count IS NULL) AS raw_only,
        count(*) FILTER (trade_count = n) AS counts_equal,
        count(*) FILTER (trade_count < n) AS stored_lower,
        count(*) FILTER (trade_count > n) AS stored_higher
    FROM final_windows FULL JOIN recounted USING (symbol, window_start) GROUP BY 1, 2""",
    recounted=f"""
    SELECT symbol, window_start, count(*) AS n
    FROM {shared.assign_sliding_windows("all_trades")} WHERE symbol IS NOT NULL GROUP BY 1, 2""",
)

HOURLY_OVERCOUNT = statement(
    """
    SELECT symbol, hour, coalesce(m.volume, 0)::BIGINT AS mart_volume, m.n::BIGINT AS mart_trades,
        coalesce(t.volume, 0)::BIGINT AS true_volume, coalesce(t.n, 0)::BIGINT AS true_trades,
        m.n / nullif(t.n, 0) AS overcount
    FROM every_row m LEFT JOIN tiles t USING (symbol, hour)""",
    every_row="""
    SELECT symbol, date_trunc('hour', window_start) AS hour,
        sum(total_volume) AS volume, sum(trade_count) AS n
    FROM snapshots WHERE symbol IS NOT NULL GROUP BY 1, 2""",
    tiles="""
    SELECT symbol, date_trunc('hour', window_start) AS hour,
        sum(total_volume) AS volume, sum(trade_count) AS n
    FROM final_windows WHERE window_start = date_trunc('minute', window_start) GROUP BY 1, 2""",
)
