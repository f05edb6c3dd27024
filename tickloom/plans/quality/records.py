"""Record-level validation of messages consumed from the trade and quote topics."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickloom.sources import schemas
from tickloom.sources.folders import cached
from tickloom.sources.messages import decode, is_non_string_json_value
from tickloom.sources.tables import VersionedTable
from tickloom.sources.warehouse import Warehouse


def accepted_trades(warehouse: Warehouse) -> VersionedTable:
    """Return the table of decoded trades that passed validation, with their source message IDs."""
    return warehouse.versioned_table(
        "accepted_trades", {**schemas.MESSAGE_ID, **schemas.TRADE}
    )


def trade_quarantine(warehouse: Warehouse) -> VersionedTable:
    """Return the table of rejected trade messages, with their raw bytes and rejection reason."""
    return warehouse.versioned_table(
        "trade_quarantine", {**schemas.MESSAGE, "reason": "string"}
    )


def check_trades(messages: DataFrame) -> DataFrame:
    """Decode trade messages and add ``reason``: the first failed rule, or null if valid."""
    reason = (
        _parse_failure_reason(schemas.TRADE)
        .when(
            is_non_string_json_value("symbol")
            | is_non_string_json_value("exchange_code"),
            "bad_field",
        )
        .when(F.expr("price <= 0"), "bad_price")
        .when(F.expr("trade_size <= 0"), "bad_size")
        .when(F.expr("msg_key IS DISTINCT FROM binary(symbol)"), "bad_key")
    )
    trades = decode(messages, schemas.TRADE, keep=list(schemas.MESSAGE))
    return trades.withColumn("reason", reason)


def route_trade_messages(messages: DataFrame, warehouse: Warehouse) -> None:
    """Write each message to either the accepted or the quarantine table, decoding it only once."""
    is_rejected = F.isnotnull("reason")
    checked = check_trades(messages).withColumn(
        "msg_value", F.when(is_rejected, F.col("msg_value"))
    )
    with cached(checked):
        accepted_trades(warehouse).replace(checked.filter(~is_rejected))
        trade_quarantine(warehouse).replace(checked.filter(is_rejected))


def count_quote_outcomes(messages: DataFrame) -> DataFrame:
    """Count messages by symbol and outcome: 'broken', 'bad_field', 'locked', 'crossed' or 'ok'."""
    outcome = (
        _parse_failure_reason(schemas.QUOTE)
        .when(F.expr("ask_price = bid_price"), "locked")
        .when(F.expr("ask_price < bid_price"), "crossed")
        .otherwise("ok")
    )
    return (
        decode(messages, schemas.QUOTE)
        .groupBy("symbol", outcome.alias("outcome"))
        .agg(F.count("*").alias("message_count"))
    )


def _parse_failure_reason(schema: schemas.Schema) -> Column:
    has_null_field = F.expr(" OR ".join(f"{name} IS NULL" for name in schema))
    return F.when(F.col("is_broken"), "broken").when(has_null_field, "bad_field")
