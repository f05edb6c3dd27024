"""DuckDB reference SQL for the model queries."""

from __future__ import annotations

from tickloom.plans import shared_sql as shared
from tickloom.plans.shared_sql import statement

TRADE_METRICS = statement(
    shared.window_metrics(shared.assign_sliding_windows("all_trades"))
)

STG_TRADES = statement("FROM staged_trades")

STG_TRADE_METRICS = statement("FROM staged_snapshots")

MART_SYMBOL_PERFORMANCE = statement("FROM performance_mart")

MART_ANOMALIES = statement("FROM anomaly_mart")

BUILD_MODELS = statement("""
    SELECT 'stg_trades' AS model, 'staging' AS layer, 'view' AS "materialized",
        count(*) AS row_count FROM staged_trades
    UNION ALL SELECT 'stg_trade_metrics', 'staging', 'view', count(*) FROM staged_snapshots
    UNION ALL SELECT 'mart_symbol_performance', 'marts', 'table', count(*) FROM performance_mart
    UNION ALL SELECT 'mart_anomalies', 'marts', 'table', count(*) FROM anomaly_mart""")

SYMBOL_STATS = statement(shared.baselines("snapshots"))

ANOMALY_FLAGS = statement(f"""
    SELECT symbol, window_start, processed_at, vwap,
        {shared.difference("vwap", "mean_vwap")} / nullif(stddev_vwap, 0) AS z_score, is_anomaly
    FROM scored_snapshots""")

MART_ANOMALIES_CHANGES = statement(
    """
    SELECT symbol, window_start, count(*) FILTER (is_old) AS old_rows,
        count(*) FILTER (NOT is_old) AS new_rows, if(old_rows = 0, 'raised', 'withdrawn') AS change
    FROM (
        SELECT symbol, window_start, true AS is_old FROM old_scores WHERE is_anomaly
        UNION ALL SELECT symbol, window_start, false FROM anomaly_mart)
    GROUP BY 1, 2 HAVING old_rows = 0 OR new_rows = 0""",
    old_snapshots="FROM snapshots WHERE processed_at < TIMESTAMP '2026-01-12'",
    old_scores=shared.scored_windows("old_snapshots"),
)

ANOMALY_BACKTEST = statement(
    f"""
    SELECT s.symbol.name AS symbol, s.symbol.refresh_time AS refresh_time, s.vwap, mean_vwap,
        stddev_vwap, later.vwap AS next_vwap,
        CASE WHEN s.vwap > 0 AND later.vwap > 0 THEN if(s.vwap > mean_vwap, -100, 100)
            * {shared.difference("later.vwap", "s.vwap")} / s.vwap END AS reversion_pct
    FROM scores s LEFT JOIN refreshes later ON later.name = s.symbol.name
        AND later.refresh_time = s.symbol.refresh_time + INTERVAL 15 MINUTE
    WHERE is_anomaly""",
    refreshes="""
    SELECT symbol AS name,
        time_bucket(INTERVAL 15 MINUTE, processed_at) + INTERVAL 15 MINUTE AS refresh_time,
        last(vwap ORDER BY window_start, processed_at) AS vwap
    FROM snapshots WHERE symbol IS NOT NULL AND snapshots.vwap IS NOT NULL GROUP BY 1, 2""",
    # Pack (name, refresh_time) into symbol as a composite key to score each refresh separately.
    newest="SELECT struct_pack(name, refresh_time) AS symbol, vwap FROM refreshes",
    seen="""
    SELECT struct_pack(name, refresh_time) AS symbol, s.vwap
    FROM refreshes JOIN snapshots s ON s.symbol = name AND processed_at < refresh_time""",
    scores=shared.scored_windows("newest", "seen"),
)

ANOMALY_EPISODES = statement(
    """
    SELECT symbol, min(window_start) AS episode_start,
        max(window_start) + INTERVAL 60 SECOND AS episode_end,
        count(*) AS window_count, max(deviation) AS peak_deviation
    FROM (
        SELECT *, sum(begins) OVER (PARTITION BY symbol ORDER BY window_start) AS episode
        FROM marked)
    GROUP BY symbol, episode""",
    marked="""
    SELECT symbol, window_start, max(deviation) AS deviation,
        if(lag(window_start) OVER (PARTITION BY symbol ORDER BY window_start)
            < window_start - INTERVAL 60 SECOND, 1, 0) AS begins
    FROM scored_snapshots WHERE is_anomaly GROUP BY 1, 2""",
)

ANOMALY_TRADES = statement(
    f"""
    SELECT symbol, event_time, price, trade_size, exchange_code, mean_vwap, stddev_vwap,
        count(*)::INTEGER AS anomalous_windows
    FROM {shared.assign_sliding_windows("numbered")} JOIN scores USING (symbol, window_start)
    WHERE is_anomaly GROUP BY trade_id, 1, 2, 3, 4, 5, 6, 7""",
    numbered="SELECT *, row_number() OVER () AS trade_id FROM timed_trades",
    recomputed=shared.window_metrics(shared.assign_sliding_windows("timed_trades")),
    scores=shared.scored_windows("recomputed"),
)
