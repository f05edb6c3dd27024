"""The tick wire format: one UTF-8 JSON object per message, keyed by symbol."""

from __future__ import annotations

import secrets
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickloom.sources import schemas
from tickloom.sources.schemas import Schema

# Market data feed topics.
TRADE_TOPIC = "market.trades"
QUOTE_TOPIC = "market.quotes"

# Maps column names to JSON field names where they differ.
JSON_FIELD_NAMES = {
    "trade_size": "size",
    "exchange_code": "exchange",
    "event_time": "timestamp",
}

_READ_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
_WRITE_OPTIONS = {
    "ignoreNullFields": "false",
    "timeZone": "UTC",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
}
# A random JSON key that producers cannot predict.
_SENTINEL_KEY = f"k{secrets.token_hex(8)}"
_TIMEZONE_SUFFIX_PATTERN = r":\d\d(\.\d+)?(Z|[+-]\d\d:\d\d)$"
_NON_STRING_JSON_PATTERN = r"^([-\d{\[]|true$|false$)"


def decode_trades(messages: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Decode one trade per message, with the ``keep`` columns passed through first."""
    return decode(messages, schemas.TRADE, keep).drop("is_broken")


def decode_quotes(messages: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Decode one quote per message, with the ``keep`` columns passed through first."""
    return decode(messages, schemas.QUOTE, keep).drop("is_broken")


def decode_trade_prices(messages: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Decode trades without parsing the exchange or ingestion timestamp."""
    return decode(
        messages, _drop_fields(schemas.TRADE, "exchange_code", "ingested_at"), keep
    )


def decode_quote_prices(messages: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Decode quotes without parsing the sizes or ingestion timestamp."""
    return decode(
        messages,
        _drop_fields(schemas.QUOTE, "bid_size", "ask_size", "ingested_at"),
        keep,
    )


def decode(messages: DataFrame, schema: Schema, keep: Sequence[str] = ()) -> DataFrame:
    """Decode ``msg_value`` into the columns of ``schema``, for batch or streaming input.

    Malformed messages are never dropped and never raise. Missing, mistyped or unparseable fields
    become null without affecting other fields, except that string fields accept any JSON value. A
    payload that isn't exactly one UTF-8 JSON object yields all nulls and sets ``is_broken``.
    """
    wire_schema = {
        _json_field_name(name): data_type.replace("timestamp", "string")
        for name, data_type in schema.items()
    }
    # from_json ignores anything after the first object and returns the same nulls for a malformed
    # payload as for an empty object. To detect both, wrap the payload in an array followed by a
    # sentinel, which is the second element only if the payload is exactly one complete value.
    payload = "try_validate_utf8(string(msg_value))"
    envelope = F.expr(
        f"""concat('{{"{_SENTINEL_KEY}":[', {payload}, ',{{"{_SENTINEL_KEY}":true}}]}}')"""
    )
    envelope_schema = f"{_SENTINEL_KEY} array<struct<{schemas.to_ddl(wire_schema)}, {_SENTINEL_KEY} boolean>>"
    parsed = F.from_json(envelope, envelope_schema, _READ_OPTIONS)
    # The generator blocks predicate pushdown; otherwise each later filter would reparse the JSON.
    ticks = messages.select(*keep, F.inline(F.array(parsed))).selectExpr(
        *keep,
        f"CASE WHEN get({_SENTINEL_KEY}, 1).{_SENTINEL_KEY} THEN get({_SENTINEL_KEY}, 0) END AS tick",
    )
    field_exprs = (
        f"{_read_field(_json_field_name(name), data_type)} AS {name}"
        for name, data_type in schema.items()
    )
    return ticks.selectExpr(*keep, *field_exprs, "tick IS NULL AS is_broken")


def is_non_string_json_value(column: str) -> Column:
    """Check whether the decoded string ``column`` was a non-string JSON value in ``msg_value``.

    The payload is reparsed only in the rare case that the string looks like another JSON type.
    """
    variant_expr = f"try_variant_get(try_parse_json(string(msg_value)), '$.{_json_field_name(column)}')"
    is_non_string = F.expr(f"schema_of_variant({variant_expr}) <> 'STRING'")
    return F.when(
        F.col(column).rlike(_NON_STRING_JSON_PATTERN), is_non_string
    ).otherwise(False)


def encode(ticks: DataFrame, schema: Schema) -> DataFrame:
    """Serialize ticks to binary ``msg_key`` (symbol) and ``msg_value``, dropping null symbols."""
    record = F.struct(*(F.col(name).alias(_json_field_name(name)) for name in schema))
    return ticks.filter("symbol IS NOT NULL").select(
        F.col("symbol").cast("binary").alias("msg_key"),
        F.to_json(record, _WRITE_OPTIONS).cast("binary").alias("msg_value"),
    )


def _drop_fields(schema: Schema, *excluded: str) -> Schema:
    return {
        name: data_type for name, data_type in schema.items() if name not in excluded
    }


def _json_field_name(column: str) -> str:
    return JSON_FIELD_NAMES.get(column, column)


def _read_field(name: str, data_type: str) -> str:
    field = f"tick.`{name}`"
    if data_type == "timestamp":
        # A time zone suffix makes the cast reject partial times. Require a date as well, since
        # the cast would otherwise default to today.
        as_utc = f"try_cast(concat({field}, 'Z') AS TIMESTAMP)"
        with_timezone = f"CASE WHEN {field} RLIKE r'{_TIMEZONE_SUFFIX_PATTERN}' THEN try_cast({field} AS TIMESTAMP) END"
        return f"CASE WHEN instr({field}, '-') = 5 THEN coalesce({as_utc}, {with_timezone}) END"
    if data_type == "double":
        return f"CASE WHEN abs({field}) < double('Infinity') THEN {field} END"
    return field
