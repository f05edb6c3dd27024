"""DuckDB reference SQL for the expected results of the serving queries."""

from __future__ import annotations

from tickloom.plans import shared_sql as shared
from tickloom.plans.shared_sql import rounded_mean, statement, to_micro_units

SYMBOLS = statement("SELECT DISTINCT symbol FROM all_trades ORDER BY symbol NULLS LAST")

LATEST_TRADES = statement("""
    SELECT symbol, price AS latest_price, event_time AS latest_timestamp FROM all_trades
    QUALIFY row_number() OVER (
        PARTITION BY symbol
        ORDER BY event_time DESC NULLS FIRST, ingested_at DESC NULLS FIRST, price DESC NULLS FIRST
    ) = 1
    ORDER BY symbol NULLS LAST""")

RECENT_PERFORMANCE = statement(
    "FROM performance_mart ORDER BY hour DESC, symbol LIMIT 50"
)

PERFORMANCE_BY_SYMBOL = statement(
    "FROM performance_mart WHERE symbol = upper('qzvx') ORDER BY hour DESC LIMIT 24"
)

RECENT_ANOMALIES = statement(
    "FROM anomaly_mart ORDER BY window_start DESC, symbol, vwap, window_end LIMIT 50"
)

DASHBOARD_BY_SYMBOL = statement(
    f"""
    SELECT symbol, {rounded_mean("avg_vwap")} AS avg_vwap,
        sum(total_volume)::BIGINT AS total_volume,
        {shared.rounded_ratio("any_value(width)", "1")} AS price_range,
        {rounded_mean("avg_volatility_pct")} AS avg_volatility_pct
    FROM performance_mart JOIN ranges USING (symbol) GROUP BY symbol""",
    ranges=f"""
    SELECT symbol, {to_micro_units("max(max_price)")} - {to_micro_units("min(min_price)")} AS width
    FROM snapshots GROUP BY symbol""",
)

VOLUME_ROLLUP = statement("""
    SELECT CASE grouping(trade_date, exchange_code, symbol)
            WHEN 0 THEN 'symbol' WHEN 1 THEN 'exchange' WHEN 3 THEN 'day' ELSE 'total' END AS level,
        trade_date, exchange_code, symbol, count(*) AS trade_count,
        sum(trade_size)::BIGINT AS total_volume, sum(price * trade_size) AS trade_value
    FROM (SELECT *, event_time::DATE AS trade_date FROM timed_trades)
    GROUP BY ROLLUP (trade_date, exchange_code, symbol) HAVING count(*) > 0""")

TOP_MOVERS = statement(
    """
    SELECT hour, direction,
        row_number() OVER (PARTITION BY hour, direction ORDER BY abs(change) DESC, symbol)::INTEGER
            AS place,
        symbol, open_price, close_price, 100 * change AS change_pct
    FROM moves WHERE change <> 0 QUALIFY place <= 5""",
    moves=f"""
    SELECT *, bar_start AS hour, if(close_price > open_price, 'up', 'down') AS direction,
        ({to_micro_units("close_price")} - {to_micro_units("open_price")}) / {to_micro_units("open_price")} AS change
    FROM ({shared.bars("timed_trades", "1 HOUR")})""",
)
