"""Message and table schemas, declared as ordered mappings of column name to SQL type."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

import pyarrow
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

Schema = Mapping[str, str]

MESSAGE_ID = {"partition_id": "bigint", "msg_offset": "bigint"}
MESSAGE = {
    "msg_key": "binary",
    "msg_value": "binary",
    "topic": "string",
    **MESSAGE_ID,
    "broker_time": "timestamp",
}

TRADE = {
    "symbol": "string",
    "price": "double",
    "trade_size": "int",
    "exchange_code": "string",
    "event_time": "timestamp",
    "ingested_at": "timestamp",
}
QUOTE = {
    "symbol": "string",
    "bid_price": "double",
    "ask_price": "double",
    "bid_size": "int",
    "ask_size": "int",
    "event_time": "timestamp",
    "ingested_at": "timestamp",
}
WINDOW_METRICS = {
    "window_start": "timestamp",
    "window_end": "timestamp",
    "symbol": "string",
    "vwap": "double",
    "avg_price": "double",
    "min_price": "double",
    "max_price": "double",
    "total_volume": "bigint",
    "trade_count": "bigint",
}
WINDOW_KEY = ("symbol", "window_start")

RAW_TRADES = {**TRADE, "loaded_at": "timestamp"}
RAW_QUOTES = {**QUOTE, "loaded_at": "timestamp"}
RAW_TRADE_METRICS = {**WINDOW_METRICS, "processed_at": "timestamp"}
TRACKED_SYMBOLS = {"symbol": "string", "base_price": "double"}

PERFORMANCE_MART = {
    "symbol": "string",
    "hour": "timestamp",
    "avg_vwap": "double",
    "avg_price": "double",
    "session_low": "double",
    "session_high": "double",
    "total_volume": "bigint",
    "total_trades": "bigint",
    "avg_volatility_pct": "double",
    "price_range": "double",
}
ANOMALY_MART = {
    "window_start": "timestamp",
    "window_end": "timestamp",
    "symbol": "string",
    "vwap": "double",
    "mean_vwap": "double",
    "stddev_vwap": "double",
    "deviation": "double",
    "is_anomaly": "boolean",
}


class MissingColumnsError(ValueError):
    """Raised when a DataFrame is missing columns required by its declared schema."""


def to_ddl(schema: Schema) -> str:
    """Convert ``schema`` to a DDL string for Spark readers."""
    return ", ".join(f"`{name}` {dtype}" for name, dtype in schema.items())


def conform_to_schema(df: DataFrame, schema: Schema, source: str) -> DataFrame:
    """Select and cast the ``schema`` columns in order; ``source`` identifies ``df`` in errors."""
    existing_columns = set(df.columns)
    if missing := [name for name in schema if name not in existing_columns]:
        raise MissingColumnsError(f"{source} lacks the columns {', '.join(missing)}")
    return df.selectExpr(
        *(f"CAST(`{name}` AS {dtype}) `{name}`" for name, dtype in schema.items())
    )


def create_small_dataframe(
    spark: SparkSession, schema: Schema, rows: Iterable[Sequence] = ()
) -> DataFrame:
    """Create a small or empty DataFrame via Arrow, so reading it needs no Python worker."""
    spark_schema = StructType.fromDDL(to_ddl(schema))
    records = [dict(zip(schema, row)) for row in rows]
    arrow_table = pyarrow.Table.from_pylist(records, to_arrow_schema(spark_schema))
    return spark.createDataFrame(arrow_table, spark_schema)
