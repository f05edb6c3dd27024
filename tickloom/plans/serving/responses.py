"""Precomputed JSON responses to be served by a cache or static file server."""

from __future__ import annotations

from http import HTTPStatus

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickloom.plans.serving.lookups import NOT_FOUND, RECENT_HOURS

RESPONSE_SCHEMA = {
    "symbol": "string",
    "status": "int",
    "row_count": "int",
    "body": "string",
}


def to_json_text(column: Column | str, fractions: bool = False) -> Column:
    """Serialize a struct or array of structs to JSON, with explicit nulls and UTC timestamps."""
    time_format = "yyyy-MM-dd HH:mm:ss" + (".SSSSSS" if fractions else "")
    options = {
        "ignoreNullFields": "false",
        "timeZone": "UTC",
        "timestampFormat": time_format,
    }
    return F.to_json(column, options)


def to_record_struct(df: DataFrame) -> Column:
    """Pack all columns of ``df`` into a struct with lowercase field names."""
    return F.struct(*(F.col(f"`{name}`").alias(name.lower()) for name in df.columns))


def to_json_lines(df: DataFrame) -> DataFrame:
    """Serialize each row to a JSON object in the ``body`` column."""
    return df.select(to_json_text(to_record_struct(df), fractions=True).alias("body"))


def performance_responses(
    mart: DataFrame, tracked_symbols: DataFrame, limit: int = RECENT_HOURS
) -> DataFrame:
    """Build a JSON array of each tracked symbol's latest hourly rows, or a 404 response."""
    recency_window = Window.partitionBy("symbol").orderBy(F.desc("hour"))
    ranked_rows = F.sort_array(
        F.collect_list(F.struct("place", to_record_struct(mart).alias("row")))
    )
    payloads = (
        mart.withColumn("place", F.row_number().over(recency_window))
        .filter(F.col("place") <= limit)
        .groupBy("symbol")
        .agg(
            F.count("*").alias("row_count"),
            to_json_text(ranked_rows["row"]).alias("body"),
        )
    )
    return _build_responses(tracked_symbols, payloads)


def latest_trade_responses(
    latest_trades: DataFrame, tracked_symbols: DataFrame
) -> DataFrame:
    """Build a JSON object for each tracked symbol's latest trade, or a 404 response."""
    body = to_json_text(to_record_struct(latest_trades), fractions=True).alias("body")
    return _build_responses(
        tracked_symbols,
        latest_trades.select("symbol", F.lit(1).alias("row_count"), body),
    )


def _build_responses(tracked_symbols: DataFrame, payloads: DataFrame) -> DataFrame:
    not_found_body = F.to_json(
        F.struct(F.concat(F.lit(NOT_FOUND), "wanted").alias("detail"))
    )
    status = F.when(F.isnull("body"), HTTPStatus.NOT_FOUND.value).otherwise(
        HTTPStatus.OK.value
    )
    return (
        tracked_symbols.select("symbol", F.upper("symbol").alias("wanted"))
        .join(payloads.withColumnRenamed("symbol", "wanted"), "wanted", "left")
        .select(
            "symbol",
            status.alias("status"),
            F.zeroifnull("row_count").cast("int").alias("row_count"),
            F.coalesce("body", not_found_body).alias("body"),
        )
    )
