"""Detect lost messages from offset gaps in topic partitions."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickloom.operators.lookup import build_lookup
from tickloom.sources.folders import materialize

_PARTITION_KEYS = ["feed", "partition_id"]
# Offsets are counted in pages of 2**6 and sorted in blocks of 2**20.
_PAGE_BITS = 6
_BLOCK_BITS = 20


def find_gaps(messages: DataFrame) -> DataFrame:
    """Find missing offset ranges per ``feed`` and partition, with the adjacent broker times.

    Offsets are unique, so each block has a bounded size. Gaps within a block are found by sorting
    its contiguous runs; only its first and last runs are then compared with neighbouring blocks.
    """
    block_window = Window.partitionBy(*_PARTITION_KEYS, "block").orderBy("first_offset")
    previous_end = F.lag(F.struct("last_offset", "last_time")).over(block_window)
    follows_gap = "before.last_offset + 1 < first_offset"
    return (
        _find_contiguous_runs(messages)
        .withColumn("block", F.shiftright("first_offset", _BLOCK_BITS))
        .withColumns(
            {"before": previous_end, "after": F.lead("first_offset").over(block_window)}
        )
        .withColumn("is_edge", F.expr("before IS NULL OR after IS NULL"))
        .filter(f"is_edge OR {follows_gap}")
        .withColumn("block", F.expr("if(is_edge, NULL, block)"))
        .withColumn("before", F.coalesce("before", previous_end))
        .filter(follows_gap)
        .selectExpr(
            *_PARTITION_KEYS,
            "before.last_offset + 1 AS first_missing",
            "first_offset - 1 AS last_missing",
            "first_offset - 1 - before.last_offset AS missing_count",
            "before.last_time AS time_before",
            "first_time AS time_after",
        )
    )


def _find_contiguous_runs(messages: DataFrame) -> DataFrame:
    """Group all messages into runs of consecutive offsets, with their first and last broker times.

    Most pages have no gaps, which a row count confirms, and collapse to a single run. Only pages
    with gaps keep one row per message.
    """
    page_keys = [*_PARTITION_KEYS, "page"]
    paged_messages = messages.withColumn("page", F.shiftright("msg_offset", _PAGE_BITS))
    pages = materialize(
        paged_messages.groupBy(*page_keys).agg(
            F.min("msg_offset").alias("first_offset"),
            F.max("msg_offset").alias("last_offset"),
            F.min_by("broker_time", "msg_offset").alias("first_time"),
            F.max_by("broker_time", "msg_offset").alias("last_time"),
            F.expr("count(*) > max(msg_offset) - min(msg_offset) AS is_run"),
        )
    )
    single_offset_runs = paged_messages.join(
        build_lookup(pages.filter("NOT is_run").select(*page_keys)).rows, page_keys
    ).selectExpr(
        *page_keys,
        "msg_offset AS first_offset",
        "msg_offset AS last_offset",
        "broker_time AS first_time",
        "broker_time AS last_time",
    )
    return pages.filter("is_run").drop("is_run").unionByName(single_offset_runs)
