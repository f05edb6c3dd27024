"""DuckDB reference SQL for the expected results of the maintenance jobs."""

from __future__ import annotations

from tickloom.plans import shared_sql as shared
from tickloom.plans.shared_sql import QUOTE_COLUMNS, TRADE_COLUMNS, statement

PARSE_TRADES = statement(
    f"SELECT partition_id, msg_offset, {TRADE_COLUMNS} FROM sent_trades"
)

PARSE_QUOTES = statement(
    f"SELECT partition_id, msg_offset, {QUOTE_COLUMNS} FROM sent_quotes"
)

TRADES_MERGE_NEW = statement(f"""
    SELECT {TRADE_COLUMNS} FROM sent_trades
    EXCEPT SELECT {TRADE_COLUMNS} FROM all_trades
    EXCEPT SELECT NULL, NULL, NULL, NULL, NULL, NULL""")

TRADES_DAILY_ARCHIVE = statement(f"""
    SELECT event_time::DATE AS trade_date, {TRADE_COLUMNS},
        min(loaded_at) AS loaded_at, count(*) AS copies
    FROM all_trades GROUP BY ALL""")

METRICS_COMPACTION = statement("FROM final_windows")

METRICS_BACKFILL_MERGE = statement(
    """
    SELECT r.*, if(f.trade_count IS NULL, 'inserted', 'replaced') AS action
    FROM recomputed r LEFT JOIN final_windows f USING (symbol, window_start)
    WHERE r.symbol IS NOT NULL
    UNION ALL BY NAME
    SELECT * EXCLUDE (processed_at, snapshot_rows), 'kept' AS action
    FROM final_windows ANTI JOIN recomputed USING (symbol, window_start)""",
    recomputed=shared.window_metrics(shared.assign_sliding_windows("all_trades")),
)

MART_PERFORMANCE_INCREMENTAL = statement("""
    SELECT *, EXISTS (
        FROM snapshots s
        WHERE s.symbol = m.symbol AND date_trunc('hour', s.window_start) = m.hour
            AND s.processed_at >= TIMESTAMP '2026-01-12 14:45:00') AS refreshed
    FROM performance_mart m""")
