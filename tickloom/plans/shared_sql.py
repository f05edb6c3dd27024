"""Building blocks of the DuckDB statements that the tests hold the queries against.

The statements read the tables as views of their own names, and return times as plain UTC. They
favour the most direct wording over speed, and do exact arithmetic on 128-bit integers.
"""

from __future__ import annotations

import re


def to_micro_units(value: str) -> str:
    """A price as a whole number of millionths."""
    return f"(({value})::VARCHAR::DECIMAL(28, 6) * 1000000)::HUGEINT"


def rounded_ratio(numerator: str, denominator: str) -> str:
    """A ratio of integers, in millionths, rounded to four decimals with ties away from zero."""
    top = f"({numerator})"
    bottom = f"nullif(({denominator})::HUGEINT * 100, 0)"
    steps = f"(2 * abs({top}) + abs({bottom})) // (2 * abs({bottom}))"
    return f"(sign({top}) * sign({bottom}) * ({steps}))::DOUBLE / 10000"


def rounded(value: str) -> str:
    """A price rounded to four decimals."""
    return rounded_ratio(to_micro_units(value), "1")


def rounded_mean(value: str) -> str:
    """Aggregate: the mean rounded to four decimals."""
    return rounded_ratio(f"sum({to_micro_units(value)})", f"count({value})")


def difference(left: str, right: str) -> str:
    """The decimal difference of two prices."""
    return f"({to_micro_units(left)} - {to_micro_units(right)})::DOUBLE / 1000000"


def is_outlier(value: str, sigmas: int) -> str:
    """``value`` lies over ``sigmas`` deviations from a sample given as n, total and squares."""
    distance = f"(n * {to_micro_units(value)} - total)"
    scatter = "(n * squares - total * total)"
    return f"({scatter} > 0 AND {distance} * {distance} * (n - 1) > {sigmas**2} * n * {scatter})"


def assign_sliding_windows(ticks: str) -> str:
    """Each tick once per sliding window that holds it."""
    return f"""(
    SELECT *, time_bucket(INTERVAL 30 SECOND, event_time) - to_seconds(unnest([0, 30]))
        AS window_start
    FROM {ticks} WHERE event_time IS NOT NULL)"""


def window_metrics(windowed_trades: str) -> str:
    """The metrics of each symbol and window."""
    return f"""
    SELECT window_start, window_start + INTERVAL 1 MINUTE AS window_end, symbol,
        {rounded_ratio(f"sum({to_micro_units('price')} * trade_size)", "sum(trade_size)")} AS vwap,
        {rounded_mean("price")} AS avg_price,
        {rounded("min(price)")} AS min_price, {rounded("max(price)")} AS max_price,
        sum(trade_size)::BIGINT AS total_volume, count(*) AS trade_count
    FROM {windowed_trades} GROUP BY window_start, symbol"""


def staged_metrics(snapshots: str) -> str:
    """Window metrics with a symbol, plus their range and volatility."""
    width = f"({to_micro_units('max_price')} - {to_micro_units('min_price')})"
    return f"""
    SELECT *, {difference("max_price", "min_price")} AS price_range,
        CASE WHEN avg_price > 0 THEN {rounded_ratio(f"{width} * 100000000", to_micro_units("avg_price"))} END
            AS price_volatility_pct
    FROM {snapshots} WHERE symbol IS NOT NULL"""


def hourly_performance(staged: str) -> str:
    """The performance mart."""
    price_range = (
        f"{to_micro_units('max(max_price)')} - {to_micro_units('min(min_price)')}"
    )
    return f"""
    SELECT symbol, date_trunc('hour', window_start) AS hour,
        {rounded_mean("vwap")} AS avg_vwap, {rounded_mean("avg_price")} AS avg_price,
        {rounded("min(min_price)")} AS session_low, {rounded("max(max_price)")} AS session_high,
        sum(total_volume)::BIGINT AS total_volume, sum(trade_count)::BIGINT AS total_trades,
        {rounded_mean("price_volatility_pct")} AS avg_volatility_pct,
        {rounded_ratio(price_range, "1")} AS price_range
    FROM {staged} GROUP BY 1, 2"""


def baselines(windows: str) -> str:
    """Each symbol's rounded mean and standard deviation of vwap; in doubles beyond 128 bits."""
    vwap = to_micro_units("vwap")
    half_steps = (
        "floor(sqrt((n * squares - total * total) // nullif(2500 * n * (n - 1), 0)))"
    )
    return f"""
    SELECT symbol, row_count, n AS vwap_count, mean_vwap,
        coalesce(try(floor(({half_steps} + 1) / 2) / 10000), round(estimate, 4)) AS stddev_vwap
    FROM (
        SELECT symbol, count(*) AS row_count, count(vwap) AS n, {rounded_mean("vwap")} AS mean_vwap,
            sum({vwap}) AS total, sum({vwap} * {vwap}) AS squares, stddev_samp(vwap) AS estimate
        FROM {windows} WHERE symbol IS NOT NULL GROUP BY symbol)"""


def scored_windows(windows: str, history: str | None = None) -> str:
    """Windows with the baseline of ``history``, by default their own, and the anomaly flag."""
    distance = f"abs({to_micro_units('vwap')} - {to_micro_units('mean_vwap')})"
    return f"""
    SELECT *, {distance}::DOUBLE / 1000000 AS deviation,
        coalesce(stddev_vwap > 0 AND {distance} > 2 * {to_micro_units("stddev_vwap")}, false) AS is_anomaly
    FROM {windows} JOIN ({baselines(history or windows)}) USING (symbol)"""


def bars(trades: str, length: str) -> str:
    """Price bars per symbol and clock interval."""
    return f"""
    SELECT symbol, time_bucket(INTERVAL {length}, event_time) AS bar_start,
        first(price ORDER BY event_time, price) AS open_price,
        max(price) AS high_price, min(price) AS low_price,
        last(price ORDER BY event_time, price) AS close_price, max(event_time) AS close_time,
        sum(price * trade_size) / sum(trade_size) AS vwap,
        sum(trade_size)::BIGINT AS total_volume, count(*) AS trade_count
    FROM {trades} GROUP BY 1, 2"""


def deduplicated_quotes(quotes: str) -> str:
    """The one quote that stands per symbol and moment."""
    return f"""
    SELECT symbol, event_time AS quote_time, bid_price, ask_price FROM {quotes}
    QUALIFY row_number() OVER (
        PARTITION BY symbol, event_time ORDER BY bid_price DESC, ask_price) = 1"""


def asof_join_quotes(trades: str, quotes: str, not_before: str) -> str:
    """Trades with their latest quote, or nulls if that is older than ``not_before``."""
    fields = ", ".join(
        f"CASE WHEN q.quote_time >= {not_before} THEN q.{name} END AS {name}"
        for name in ("quote_time", "bid_price", "ask_price")
    )
    return f"""
    SELECT t.*, {fields}
    FROM {trades} t ASOF LEFT JOIN ({deduplicated_quotes(quotes)}) q
        ON t.symbol = q.symbol AND t.event_time >= q.quote_time"""


def _select_in_utc(table: str, *times: str) -> str:
    converted = ", ".join(
        f"make_timestamp(epoch_us({name})) AS {name}" for name in times
    )
    return f"SELECT * REPLACE ({converted}) FROM {table}"


def _decode_messages(table: str, **fields: str) -> str:
    columns = ", ".join(f"{value} AS {name}" for name, value in fields.items())
    return f"""
    SELECT msg_key, partition_id, msg_offset, broker_time, tick, tick IS NULL AS is_broken,
        {columns}
    FROM (
        SELECT *,
            CASE WHEN json_valid(text) AND regexp_matches(text, '^\\s*[{{]') THEN text END tick
        FROM (SELECT *, try(decode(msg_value)) AS text FROM ({_select_in_utc(table, "broker_time")})))"""


def _extract_string(field: str) -> str:
    return f"json_extract_string(tick, '$.{field}')"


def _extract_number(field: str, kind: str) -> str:
    fitting = "'UBIGINT', 'BIGINT'" + (", 'DOUBLE'" if kind == "DOUBLE" else "")
    value = f"try_cast({_extract_string(field)} AS {kind})"
    return f"CASE WHEN json_type(tick, '$.{field}') IN ({fitting}) THEN {value} END"


def _extract_timestamp(field: str) -> str:
    is_iso = f"regexp_full_match({_extract_string(field)}, '[0-9-]{{10}}T[0-9:]{{8}}([.][0-9]+)?')"
    return (
        f"CASE WHEN {is_iso} THEN try_cast({_extract_string(field)} AS TIMESTAMP) END"
    )


TRADE_COLUMNS = "symbol, price, trade_size, exchange_code, event_time, ingested_at"
QUOTE_COLUMNS = (
    "symbol, bid_price, ask_price, bid_size, ask_size, event_time, ingested_at"
)

_VALID_TRADE = "symbol IS NOT NULL AND price > 0 AND trade_size > 0"
_TIMED_TRADE = f"{_VALID_TRADE} AND event_time IS NOT NULL"
_VALID_QUOTE = "symbol IS NOT NULL AND event_time IS NOT NULL AND 0 < bid_price AND bid_price < ask_price"

# Named relations that statements can read from. Each may use the ones above it.
_RELATIONS = {
    "all_trades": _select_in_utc(
        "raw_trades", "event_time", "ingested_at", "loaded_at"
    ),
    "all_quotes": _select_in_utc(
        "raw_quotes", "event_time", "ingested_at", "loaded_at"
    ),
    "snapshots": _select_in_utc(
        "raw_trade_metrics", "window_start", "window_end", "processed_at"
    ),
    "staged_trades": f"""
        SELECT *, price * trade_size AS trade_value FROM all_trades WHERE {_VALID_TRADE}""",
    "staged_snapshots": staged_metrics("snapshots"),
    "timed_trades": f"FROM all_trades WHERE {_TIMED_TRADE}",
    "valid_quotes": f"FROM all_quotes WHERE {_VALID_QUOTE}",
    "final_windows": """
        SELECT *, count(*) OVER (PARTITION BY symbol, window_start) AS snapshot_rows
        FROM snapshots WHERE symbol IS NOT NULL
        QUALIFY row_number() OVER (
            PARTITION BY symbol, window_start ORDER BY processed_at DESC) = 1""",
    "performance_mart": hourly_performance("staged_snapshots"),
    "scored_snapshots": scored_windows("snapshots"),
    "anomaly_mart": f"""
        SELECT window_start, window_end, symbol, vwap, mean_vwap, stddev_vwap,
            {rounded("deviation")} AS deviation, is_anomaly
        FROM scored_snapshots WHERE is_anomaly""",
    "sent_trades": _decode_messages(
        "trade_messages",
        symbol=_extract_string("symbol"),
        price=_extract_number("price", "DOUBLE"),
        trade_size=_extract_number("size", "INTEGER"),
        exchange_code=_extract_string("exchange"),
        event_time=_extract_timestamp("timestamp"),
        ingested_at=_extract_timestamp("ingested_at"),
    ),
    "sent_quotes": _decode_messages(
        "quote_messages",
        symbol=_extract_string("symbol"),
        bid_price=_extract_number("bid_price", "DOUBLE"),
        ask_price=_extract_number("ask_price", "DOUBLE"),
        bid_size=_extract_number("bid_size", "INTEGER"),
        ask_size=_extract_number("ask_size", "INTEGER"),
        event_time=_extract_timestamp("timestamp"),
        ingested_at=_extract_timestamp("ingested_at"),
    ),
    "timed_sent_trades": f"FROM sent_trades WHERE {_TIMED_TRADE}",
    "valid_sent_quotes": f"FROM sent_quotes WHERE {_VALID_QUOTE}",
}


def statement(select: str, **steps: str) -> str:
    """``select`` behind a WITH clause of the shared relations it needs and its own ``steps``."""
    needed: list[str] = []
    for name, body in reversed({**_RELATIONS, **steps}.items()):
        if re.search(rf"\b{name}\b", " ".join([select, *needed])):
            needed.insert(0, f"{name} AS ({body})")
    return ("WITH " + ",\n".join(needed) + "\n" if needed else "") + select
