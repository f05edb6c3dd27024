"""Readers for a data directory, which stores each table as a ``<name>.parquet`` file or directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tickloom.functions import ticks
from tickloom.sources import schemas

TABLES = {
    "raw_trades": schemas.RAW_TRADES,
    "raw_quotes": schemas.RAW_QUOTES,
    "raw_trade_metrics": schemas.RAW_TRADE_METRICS,
    "tracked_symbols": schemas.TRACKED_SYMBOLS,
    "trade_messages": schemas.MESSAGE,
    "quote_messages": schemas.MESSAGE,
}


def table_path(data_dir: str, name: str) -> str:
    """Return the path of table ``name`` in a data directory."""
    return f"{str(data_dir).rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table's declared columns. A missing column raises instead of reading as nulls."""
    return schemas.conform_to_schema(
        spark.read.parquet(table_path(data_dir, name)), TABLES[name], name
    )


def trades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all raw trades, including invalid ones."""
    return read_table(spark, data_dir, "raw_trades")


def timed_trades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read valid trades with a non-null event time, the input to all market analytics."""
    return trades(spark, data_dir).filter(ticks.is_timed_trade())


def quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all raw quotes, including invalid ones."""
    return read_table(spark, data_dir, "raw_quotes")


def valid_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read quotes that have a symbol, an event time and a positive bid below the ask."""
    return quotes(spark, data_dir).filter(ticks.is_valid_quote())


def read_event_times(
    spark: SparkSession, data_dir: str, *table_names: str
) -> DataFrame:
    """Read only the ``event_time`` column from the given tick tables."""
    paths = (table_path(data_dir, name) for name in table_names)
    return spark.read.schema("event_time timestamp").parquet(
        *paths, recursiveFileLookup="true"
    )


def read_metric_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the metrics log, which contains one snapshot per window update."""
    return read_table(spark, data_dir, "raw_trade_metrics")


def tracked_symbols(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the symbols expected in the feeds."""
    return read_table(spark, data_dir, "tracked_symbols")


def trade_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the messages captured from the trade topic."""
    return read_table(spark, data_dir, "trade_messages")


def quote_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the messages captured from the quote topic."""
    return read_table(spark, data_dir, "quote_messages")
