"""Test data factories for ticks, snapshots and messages. Timestamps are timezone-naive UTC."""

from __future__ import annotations

import json
from collections.abc import Iterable
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow
import pyarrow.parquet
from pyspark.sql import DataFrame, SparkSession

from tickloom.sources import raw, schemas
from tickloom.sources.schemas import Schema

DAY = "2026-01-12"

_ARROW_TYPES = {
    "string": pyarrow.string(),
    "binary": pyarrow.binary(),
    "int": pyarrow.int32(),
    "bigint": pyarrow.int64(),
    "double": pyarrow.float64(),
    "timestamp": pyarrow.timestamp("us", "UTC"),
}
_JSON_NAMES = {
    "trade_size": "size",
    "exchange_code": "exchange",
    "event_time": "timestamp",
}


def at(time: str | datetime | None) -> datetime | None:
    """Parse an ISO timestamp or a time of day on ``DAY``; return non-strings unchanged."""
    if not isinstance(time, str):
        return time
    return datetime.fromisoformat(time if "-" in time else f"{DAY} {time}")


def trade(time="14:30:00", price=10.0, size=1, symbol="A", **others) -> dict:
    timestamps = dict.fromkeys(("event_time", "ingested_at"), at(time))
    values = {
        "symbol": symbol,
        "price": price,
        "trade_size": size,
        "exchange_code": "X",
    }
    return {**values, **timestamps, "loaded_at": at(time or "14:30:00"), **others}


def quote(time="14:30:00", bid=10.0, ask=10.02, symbol="A", **others) -> dict:
    timestamps = dict.fromkeys(("event_time", "ingested_at"), at(time))
    values = {
        "symbol": symbol,
        "bid_price": bid,
        "ask_price": ask,
        "bid_size": 1,
        "ask_size": 1,
    }
    return {**values, **timestamps, "loaded_at": at(time or "14:30:00"), **others}


def make_snapshot(start="14:30:00", vwap=10.0, symbol="A", **others) -> dict:
    end = at(start) + timedelta(minutes=1)
    window = {"window_start": at(start), "window_end": end, "symbol": symbol}
    prices = dict.fromkeys(("vwap", "avg_price", "min_price", "max_price"), vwap)
    return {
        **window,
        **prices,
        "total_volume": 1,
        "trade_count": 1,
        "processed_at": end,
        **others,
    }


def to_json_payload(tick: dict) -> bytes:
    """Serialize a trade or quote to the feed's JSON format."""
    fields = {
        _JSON_NAMES.get(name, name): tick[name] for name in tick if name != "loaded_at"
    }
    return json.dumps(fields, default=datetime.isoformat).encode()


def message(content: dict | bytes | None, offset: int = 0, **others) -> dict:
    """Build a message record whose payload is a JSON-encoded tick or the given raw bytes."""
    is_tick = isinstance(content, dict)
    has_key = is_tick and content["symbol"] is not None
    return {
        "msg_key": str(content["symbol"]).encode() if has_key else None,
        "msg_value": to_json_payload(content) if is_tick else content,
        "topic": "ticks",
        "partition_id": 0,
        "msg_offset": offset,
        "broker_time": at("14:30:00") + timedelta(milliseconds=offset),
        **others,
    }


def make_arrow_table(schema: Schema, records: Iterable[dict]) -> pyarrow.Table:
    arrow_schema = pyarrow.schema(
        [(name, _ARROW_TYPES[dtype]) for name, dtype in schema.items()]
    )
    return pyarrow.Table.from_pylist(list(records), arrow_schema)


def frame(
    spark: SparkSession, schema: Schema, rows: Iterable[dict | tuple]
) -> DataFrame:
    records = (row if isinstance(row, dict) else dict(zip(schema, row)) for row in rows)
    return spark.createDataFrame(make_arrow_table(schema, records))


def make_trades_df(spark: SparkSession, trades: Iterable[dict]) -> DataFrame:
    return frame(spark, schemas.RAW_TRADES, trades)


def make_quotes_df(spark: SparkSession, quotes: Iterable[dict]) -> DataFrame:
    return frame(spark, schemas.RAW_QUOTES, quotes)


def make_snapshots_df(spark: SparkSession, snapshots: Iterable[dict]) -> DataFrame:
    return frame(spark, schemas.RAW_TRADE_METRICS, snapshots)


def make_messages_df(
    spark: SparkSession, payloads: Iterable[dict | bytes | None]
) -> DataFrame:
    messages = (message(payload, offset) for offset, payload in enumerate(payloads))
    return frame(spark, schemas.MESSAGE, messages)


def append_data_file(
    data_dir: Path | str, table_name: str, records: Iterable[dict]
) -> None:
    """Append ``records`` to ``table_name`` in ``data_dir`` as a new Parquet file."""
    table_dir = Path(raw.table_path(str(data_dir), table_name))
    table_dir.mkdir(parents=True, exist_ok=True)
    file_name = f"part-{len(list(table_dir.iterdir())):05d}.parquet"
    pyarrow.parquet.write_table(
        make_arrow_table(raw.TABLES[table_name], records), table_dir / f"_{file_name}"
    )
    (table_dir / f"_{file_name}").rename(table_dir / file_name)


def write_data_dir(data_dir: Path, **tables: Iterable[dict]) -> str:
    """Write all raw tables to ``data_dir``; omitted tables are written empty."""
    for table_name in raw.TABLES:
        append_data_file(data_dir, table_name, tables.get(table_name, []))
    return str(data_dir)


def list_data_files(directory: Path | str) -> set[Path]:
    """Recursively list all Parquet files under ``directory``."""
    return {path for path in Path(directory).rglob("*.parquet") if path.is_file()}
