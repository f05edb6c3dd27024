"""Trade deduplication. Ticks have no ID, so all six trade columns form the deduplication key."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickloom.functions import clock
from tickloom.sources import schemas
from tickloom.sources.folders import Folder, cached
from tickloom.sources.tables import AppendTable

ARCHIVE = {"trade_date": "date", **schemas.RAW_TRADES, "copies": "bigint"}

_IDENTITY = list(schemas.TRADE)
# Maximum number of incoming trades whose hashes are broadcast (eight bytes each).
_SMALL_LOAD = 1_000_000


def insert_new(trades: DataFrame, table: AppendTable, load_id: str) -> None:
    """Append distinct trades under ``load_id``, skipping those already stored by another load.

    Incoming and existing trades are deduplicated in a single aggregation, so partial aggregation
    collapses heavily duplicated rows before the shuffle.
    """
    with cached(trades.select(*_IDENTITY)) as incoming:
        existing = _read_duplicate_candidates(incoming, table, load_id).withColumn(
            "is_new", F.lit(False)
        )
        new_trades = (
            incoming.withColumn("is_new", F.lit(True))
            .unionByName(existing)
            .groupBy(*_IDENTITY)
            .agg(F.every("is_new").alias("is_new"))
            .filter("is_new")
        )
        table.append(new_trades.withColumn("loaded_at", F.current_timestamp()), load_id)


def write_archive(trades: DataFrame, folder: Folder, day: date | None = None) -> None:
    """Write deduplicated trades partitioned by date, with their occurrence count in ``copies``.

    Only the partitions written are overwritten: ``day`` if given, otherwise every date in
    ``trades``. Each file covers few hours and is sorted by symbol and time for data skipping.
    """
    if day is not None:
        start = clock.day_start(day)
        end = clock.day_start(day + clock.DAY)
        trades = trades.filter(
            (F.col("event_time") >= start) & (F.col("event_time") < end)
        )
    (
        trades.groupBy(clock.utc_date("event_time").alias("trade_date"), *_IDENTITY)
        .agg(F.min("loaded_at").alias("loaded_at"), F.count("*").alias("copies"))
        .withColumn("hour", clock.floor_time("event_time", clock.HOUR))
        .hint("rebalance", "hour")
        .drop("hour")
        .sortWithinPartitions("trade_date", "symbol", "event_time")
        .write.option("partitionOverwriteMode", "dynamic")
        .parquet(folder.path, mode="overwrite", partitionBy="trade_date")
    )


def read_archive(folder: Folder) -> DataFrame:
    """Read the trade archive. Filtering on ``trade_date`` enables partition pruning."""
    return (
        folder.spark.read.schema(schemas.to_ddl(ARCHIVE))
        .parquet(folder.path)
        .select(*ARCHIVE)
    )


def _read_duplicate_candidates(
    incoming: DataFrame, table: AppendTable, load_id: str
) -> DataFrame:
    """Read the existing trades that could match an incoming trade.

    The scan is limited to the date partitions and ``ingested_at`` range of ``incoming``. For small
    loads, a broadcast semi-join on the row hash removes almost all remaining non-matches.
    """
    row_count, days, *ingestion_bounds = incoming.agg(
        F.count("*"),
        F.collect_set(F.struct(clock.utc_date("event_time"))),
        F.unix_micros(F.min("ingested_at")),
        F.unix_micros(F.max("ingested_at")),
    ).first()
    in_range = F.col("ingested_at").between(*map(clock.from_micros, ingestion_bounds))
    existing = table.read([day for (day,) in days], loads=F.col("load_id") != load_id)
    existing = existing.filter(in_range | F.isnull("ingested_at"))
    if row_count <= _SMALL_LOAD:
        row_hash = F.xxhash64(*_IDENTITY).alias("fingerprint")
        incoming_hashes = F.broadcast(incoming.select(row_hash))
        existing = existing.select("*", row_hash).join(
            incoming_hashes, "fingerprint", "left_semi"
        )
    return existing.select(*_IDENTITY)
