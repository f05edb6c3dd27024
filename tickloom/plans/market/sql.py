"""DuckDB reference SQL for the market queries."""

from __future__ import annotations

from tickloom.plans import shared_sql as shared
from tickloom.plans.shared_sql import statement, to_micro_units

_MINUTE_BARS = shared.bars("timed_trades", "1 MINUTE")

_SERIES = f"""
    SELECT symbol, window_start, vwap, {to_micro_units("vwap")} AS u
    FROM final_windows WHERE vwap IS NOT NULL"""

_RETURNS = {
    "hour_bars": shared.bars("timed_trades", "1 HOUR"),
    "hourly_returns": f"""
    SELECT b.symbol, b.bar_start AS hour,
        ln({to_micro_units("b.close_price")} / {to_micro_units("p.close_price")}) AS r
    FROM hour_bars b JOIN hour_bars p
        ON p.symbol = b.symbol AND p.bar_start = b.bar_start - INTERVAL 1 HOUR""",
    "pairs": """
    SELECT a.symbol AS symbol_a, b.symbol AS symbol_b, count(*) AS shared_returns,
        corr(a.r, b.r) AS correlation
    FROM hourly_returns a JOIN hourly_returns b ON a.hour = b.hour AND a.symbol < b.symbol
    GROUP BY 1, 2 HAVING count(*) >= 10 AND min(a.r) < max(a.r) AND min(b.r) < max(b.r)""",
}

VWAP_BY_SYMBOL = statement(f"""
    SELECT symbol, count(*) AS trade_count, sum(trade_size)::BIGINT AS total_volume,
        sum(trade_value) AS trade_value,
        {shared.rounded_ratio(f"sum({to_micro_units('price')} * trade_size)", "sum(trade_size)")} AS vwap
    FROM staged_trades GROUP BY symbol""")

EXCHANGE_SHARE = statement("""
    SELECT *, total_volume / sum(total_volume) OVER (PARTITION BY symbol, trade_date)
            AS volume_share,
        rank() OVER (PARTITION BY symbol, trade_date ORDER BY total_volume DESC)::INTEGER AS place
    FROM (
        SELECT symbol, event_time::DATE AS trade_date, exchange_code,
            sum(trade_size)::BIGINT AS total_volume,
            sum(price * trade_size) / sum(trade_size) AS vwap
        FROM timed_trades GROUP BY ALL)""")

INTRADAY_VOLUME_PROFILE = statement(
    """
    SELECT *, sum(avg_share) OVER (PARTITION BY symbol ORDER BY slot) AS cumulative_share
    FROM (
        SELECT symbol, slot, sum(trade_size)::BIGINT AS total_volume,
            sum(trade_size / day_volume / day_count) AS avg_share
        FROM slotted GROUP BY 1, 2)""",
    slotted="""
    SELECT symbol, trade_size, (hour(event_time) * 2 + minute(event_time) // 30)::INTEGER AS slot,
        sum(trade_size) OVER (PARTITION BY symbol, event_time::DATE) AS day_volume,
        count(DISTINCT event_time::DATE) OVER (PARTITION BY symbol) AS day_count
    FROM timed_trades""",
)

OHLCV_BARS = statement(
    " UNION ALL ".join(
        f"SELECT {minutes} AS bar_minutes, * EXCLUDE (close_time)"
        f" FROM ({shared.bars('timed_trades', f'{minutes} MINUTE')})"
        for minutes in (1, 5, 60)
    )
)

DAILY_RETURNS = statement(f"""
    SELECT symbol, bar_start::DATE AS trade_date, open_price, close_price,
        lag(close_price) OVER (PARTITION BY symbol ORDER BY bar_start) AS prev_close,
        100 * (open_price - prev_close) / prev_close AS gap_pct,
        100 * (close_price - prev_close) / prev_close AS return_pct, total_volume
    FROM ({shared.bars("timed_trades", "1 DAY")})""")

FILLED_MINUTE_PRICES = statement(
    """
    SELECT g.symbol, minute_start, close_price, close_time AS price_time,
        if(bar_start = minute_start, trade_count, 0) AS trade_count
    FROM grid g ASOF JOIN minute_bars b ON g.symbol = b.symbol AND minute_start >= bar_start""",
    minute_bars=_MINUTE_BARS,
    grid="""
    SELECT symbol,
        unnest(generate_series(min(bar_start), max(bar_start), INTERVAL 1 MINUTE)) AS minute_start
    FROM minute_bars GROUP BY symbol, bar_start::DATE""",
)

REALIZED_VOLATILITY = statement(f"""
    SELECT symbol, trade_date, count(r) AS return_count, 100 * sqrt(sum(r * r)) AS volatility_pct
    FROM (
        SELECT symbol, bar_start::DATE AS trade_date,
            ln(close_price / lag(close_price) OVER (
                PARTITION BY symbol, bar_start::DATE ORDER BY bar_start)) AS r
        FROM ({_MINUTE_BARS}))
    GROUP BY 1, 2""")

RUNNING_VWAP = statement(
    """
    SELECT symbol, event_time, price, trade_size, sum(trade_size) OVER w::BIGINT AS running_volume,
        sum(price * trade_size) OVER w / sum(trade_size) OVER w AS running_vwap
    FROM timed_trades WINDOW w AS (PARTITION BY symbol, event_time::DATE ORDER BY event_time)"""
)

MAX_DRAWDOWN = statement(
    f"""
    SELECT symbol, 100 * (peak - price) / peak AS drawdown_pct, peak AS peak_price,
        price AS trough_price, event_time AS trough_time
    FROM (
        SELECT *, max(price) OVER (PARTITION BY symbol ORDER BY event_time) AS peak
        FROM timed_trades)
    QUALIFY row_number() OVER (
        PARTITION BY symbol ORDER BY {to_micro_units("price")} / {to_micro_units("peak")}, event_time) = 1"""
)

ORDER_FLOW_IMBALANCE = statement(
    """
    SELECT symbol, date_trunc('hour', event_time) AS hour,
        sum(if(side > 0, trade_size, 0))::BIGINT AS buy_volume,
        sum(if(side < 0, trade_size, 0))::BIGINT AS sell_volume,
        sum(if(side IS NULL, trade_size, 0))::BIGINT AS unsided_volume,
        (buy_volume - sell_volume) / nullif(buy_volume + sell_volume, 0) AS imbalance
    FROM (
        SELECT *, last_value(step IGNORE NULLS) OVER (
            PARTITION BY symbol, event_time::DATE ORDER BY event_time, price) AS side
        FROM steps)
    GROUP BY 1, 2""",
    steps="""
    SELECT *, nullif(sign(price - lag(price) OVER (
        PARTITION BY symbol, event_time::DATE ORDER BY event_time, price)), 0) AS step
    FROM timed_trades""",
)

QUOTE_SPREAD_HOURLY = statement(
    """
    FROM (
        SELECT symbol, date_trunc('hour', event_time) AS hour, count(*) AS quote_count,
            avg(ask_price - bid_price) AS avg_spread
        FROM valid_quotes GROUP BY 1, 2)
    JOIN (
        SELECT symbol, hour, sum(spread * stood) / sum(stood) AS time_weighted_spread
        FROM durations GROUP BY 1, 2) USING (symbol, hour)""",
    durations=f"""
    SELECT symbol, date_trunc('hour', quote_time) AS hour, ask_price - bid_price AS spread,
        epoch_us(least(hour + INTERVAL 1 HOUR,
            lead(quote_time) OVER (PARTITION BY symbol ORDER BY quote_time)))
        - epoch_us(quote_time) AS stood
    FROM ({shared.deduplicated_quotes("valid_quotes")})""",
)

TRADE_QUOTE_ASOF = statement(
    f"""
    SELECT symbol, event_time, price, trade_size, quote_time, bid_price, ask_price
    FROM ({shared.asof_join_quotes("timed_trades", "valid_quotes", "event_time::DATE")})"""
)

EXECUTION_QUALITY = statement(
    """
    SELECT exchange_code, event_time::DATE AS trade_date, count(*) AS trade_count,
        count(mid) AS matched_count,
        count(*) FILTER (price > bid_price AND price < ask_price) AS inside_count,
        count(*) FILTER (price < bid_price OR price > ask_price) AS outside_count,
        sum(20000 * abs(price - mid) / mid * trade_size) / sum(if(mid > 0, trade_size, NULL))
            AS effective_spread_bps
    FROM (SELECT *, (bid_price + ask_price) / 2 AS mid FROM quoted) GROUP BY 1, 2""",
    quoted=shared.asof_join_quotes(
        "timed_trades", "valid_quotes", "event_time - INTERVAL 60 SECOND"
    ),
)

ROLLING_AVERAGES = statement(f"""
    SELECT symbol, window_start, vwap,
        avg(vwap) OVER five AS avg_5m, count(*) OVER five AS windows_5m,
        avg(vwap) OVER sixty AS avg_60m, count(*) OVER sixty AS windows_60m
    FROM ({_SERIES})
    WINDOW five AS (PARTITION BY symbol ORDER BY epoch_us(window_start) RANGE 299999999 PRECEDING),
        sixty AS (PARTITION BY symbol ORDER BY epoch_us(window_start) RANGE 3599999999 PRECEDING)
    """)

EWMA_VWAP = statement(
    """
    FROM (
        WITH RECURSIVE smoothed AS (
            SELECT *, vwap AS ewma FROM numbered WHERE place = 1
            UNION ALL
            SELECT n.*, 0.1 * n.vwap + 0.9 * s.ewma
            FROM smoothed s JOIN numbered n ON n.symbol = s.symbol AND n.place = s.place + 1)
        SELECT * EXCLUDE (place) FROM smoothed)""",
    numbered="""
    SELECT symbol, window_start, vwap,
        row_number() OVER (PARTITION BY symbol ORDER BY window_start) AS place
    FROM final_windows WHERE vwap > 0""",
)

ROLLING_ANOMALIES = statement(f"""
    SELECT symbol, window_start, vwap, n AS baseline_windows, total / n / 1e6 AS mean_vwap,
        sqrt((n * squares - total * total) / (n * (n - 1))) / 1e6 AS stddev_vwap
    FROM (
        SELECT *, count(*) OVER w AS n, sum(u) OVER w AS total, sum(u * u) OVER w AS squares
        FROM ({_SERIES})
        WINDOW w AS (
            PARTITION BY symbol ORDER BY window_start
            RANGE BETWEEN INTERVAL 60 MINUTE PRECEDING AND CURRENT ROW EXCLUDE CURRENT ROW))
    WHERE n >= 10 AND {shared.is_outlier("vwap", 2)}""")

ROBUST_PRICE_OUTLIERS = statement(
    """
    SELECT symbol, event_time, price, trade_size, middle / 1e6 AS median_price, spread / 1e6 AS mad
    FROM (SELECT *, median(abs(u - middle)) OVER (PARTITION BY symbol, hour) AS spread FROM centred)
    WHERE n >= 10 AND spread > 0 AND abs(u - middle) > 5 * spread""",
    centred=f"""
    SELECT *, median(u) OVER (PARTITION BY symbol, hour) AS middle,
        count(*) OVER (PARTITION BY symbol, hour) AS n
    FROM (
        SELECT *, date_trunc('hour', event_time) AS hour, {to_micro_units("price")}::DOUBLE AS u
        FROM timed_trades)""",
)

SIGMA_CLIPPED_STATS = statement(
    """
    SELECT symbol, (count(DISTINCT n) - 1)::INTEGER AS rounds, min(n) AS kept_windows,
        max(n) - min(n) AS removed_windows, arg_max(mean, pass) AS mean_vwap,
        arg_max_null(stddev, pass) AS stddev_vwap
    FROM (
        SELECT symbol, pass, count(*) AS n, avg(vwap) AS mean, stddev_samp(u) / 1e6 AS stddev
        FROM kept GROUP BY 1, 2)
    GROUP BY symbol""",
    kept=f"""
    WITH RECURSIVE passes AS (
        SELECT symbol, vwap, u, 0 AS pass FROM ({_SERIES})
        UNION ALL
        SELECT symbol, vwap, u, pass + 1
        FROM (
            SELECT *, count(*) OVER w AS n, sum(u) OVER w AS total, sum(u * u) OVER w AS squares
            FROM passes WHERE pass < 10 WINDOW w AS (PARTITION BY symbol))
        WHERE NOT {shared.is_outlier("vwap", 3)})
    FROM passes""",
)

HEAVY_PRICE_LEVELS = statement("""
    SELECT symbol, price, count(*) AS estimated_trades,
        sum(count(*)) OVER ()::BIGINT AS total_trades
    FROM timed_trades GROUP BY 1, 2 QUALIFY estimated_trades * 5000 >= total_trades""")

RETURN_CORRELATIONS = statement("FROM pairs", **_RETURNS)

CORRELATION_GROUPS = statement(
    """
    SELECT symbol, min(other) AS group_symbol, count(*) AS group_size,
        (SELECT count(*) FROM links WHERE one = symbol) AS link_count
    FROM reachable GROUP BY symbol""",
    **_RETURNS,
    links="""
    SELECT unnest([symbol_a, symbol_b]) AS one, unnest([symbol_b, symbol_a]) AS another
    FROM pairs WHERE correlation >= 0.75""",
    reachable="""
    WITH RECURSIVE walk AS (
        SELECT DISTINCT symbol, symbol AS other FROM timed_trades
        UNION SELECT symbol, another FROM walk JOIN links ON one = other)
    FROM walk""",
)

MARKET_BETA = statement(
    """
    SELECT symbol, count(*) AS return_count, regr_intercept(r, market) AS alpha,
        regr_slope(r, market) AS beta, regr_r2(r, market) AS r_squared
    FROM hourly_returns JOIN market_returns USING (hour)
    GROUP BY symbol HAVING count(*) >= 10 AND min(r) < max(r) AND min(market) < max(market)""",
    **_RETURNS,
    market_returns="""
    SELECT hour, avg(r) AS market FROM hourly_returns GROUP BY hour HAVING count(*) >= 3""",
)
