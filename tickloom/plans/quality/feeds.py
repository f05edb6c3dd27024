"""Feed quality metrics: symbol coverage, late data loss and duplicate trades."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickloom.functions import clock
from tickloom.operators.running import add_running_aggregates
from tickloom.operators.slices import TimeSlices
from tickloom.sources import schemas
from tickloom.sources.arrivals import IncrementalRead
from tickloom.sources.folders import materialize
from tickloom.sources.tables import VersionedTable
from tickloom.sources.warehouse import Warehouse

DELAYS_SECONDS = (0, 30, 120, 600, 3600)
DAILY_SKETCH_SCHEMA = {"load_date": "date", "row_count": "bigint", "sketch": "binary"}

# 2**14 registers: at most 16 kB per day, with a standard error of 0.8%.
_SKETCH_BITS = 14


def symbol_coverage(
    tracked: DataFrame, trades: DataFrame, quotes: DataFrame
) -> DataFrame:
    """Count each symbol's trades and quotes and label it covered, partial, missing or untracked."""
    symbol_sources = (
        tracked.selectExpr("symbol", "'tracked' AS seen_in")
        .unionByName(trades.selectExpr("symbol", "'trades' AS seen_in"))
        .unionByName(quotes.selectExpr("symbol", "'quotes' AS seen_in"))
    )
    status = (
        F.when(F.expr("NOT is_tracked"), "untracked")
        .when(F.expr("trade_rows > 0 AND quote_rows > 0"), "covered")
        .when(F.expr("trade_rows = 0 AND quote_rows = 0"), "missing")
        .otherwise("partial")
    )
    return (
        symbol_sources.filter("symbol IS NOT NULL")
        .groupBy("symbol")
        .agg(
            F.expr("count_if(seen_in = 'trades') AS trade_rows"),
            F.expr("count_if(seen_in = 'quotes') AS quote_rows"),
            F.expr("bool_or(seen_in = 'tracked') AS is_tracked"),
        )
        .select("symbol", "trade_rows", "quote_rows", status.alias("status"))
    )


def watermark_loss(
    trades: DataFrame, delays: Sequence[int] = DELAYS_SECONDS
) -> DataFrame:
    """Count the trades that each watermark delay would drop from one or both of their windows.

    ``trades`` must include ``broker_time``, which determines the 30-second micro-batch in which
    the streaming job would have read them. Trades are pre-aggregated by batch and window slide.
    """
    slide = clock.WINDOW_SLIDE
    batch_stats = materialize(
        trades.filter("event_time IS NOT NULL")
        .groupBy(
            clock.floor_time("broker_time", clock.HALF_MINUTE).alias("batch"),
            clock.floor_time("event_time", slide).alias("slide_start"),
        )
        .agg(F.count("*").alias("trades"), F.max("event_time").alias("newest"))
    )
    # A batch's event times only advance the watermark for subsequent batches.
    watermark_updates = batch_stats.select(
        clock.shift("batch", clock.HALF_MINUTE).alias("batch"), "newest"
    )
    timeline = batch_stats.drop("newest").unionByName(
        watermark_updates, allowMissingColumns=True
    )
    lateness = add_running_aggregates(
        timeline,
        [],
        TimeSlices.of(batch_stats, "batch"),
        {"frontier": (F.max, F.col("newest"))},
    ).selectExpr("trades", "unix_micros(frontier) - unix_micros(slide_start) AS behind")

    def dropped_count_sql(min_windows: int, delay: int) -> str:
        threshold_us = delay * 10**6 + min_windows * clock.micros(slide)
        return f"zeroifnull(sum(trades) FILTER (WHERE behind >= {threshold_us}))"

    loss_exprs = (
        f"struct({delay} AS delay_seconds, zeroifnull(sum(trades)) AS total_trades,"
        f" {dropped_count_sql(1, delay)} - {dropped_count_sql(2, delay)} AS partly_lost,"
        f" {dropped_count_sql(2, delay)} AS fully_lost)"
        for delay in map(int, delays)
    )
    loss_counts = lateness.agg(F.array(*map(F.expr, loss_exprs)).alias("outcomes"))
    return loss_counts.select(F.inline("outcomes"))


def build_daily_sketches(trades: DataFrame) -> DataFrame:
    """Compute the row count and a HyperLogLog sketch of distinct trades per load date."""
    # xxhash64 skips nulls, so add null flags to distinguish (null, x) from (x, null).
    row_hash = F.xxhash64(*schemas.TRADE, *map(F.isnull, schemas.TRADE))
    return trades.groupBy(clock.utc_date("loaded_at").alias("load_date")).agg(
        F.count("*").alias("row_count"),
        F.hll_sketch_agg(row_hash, _SKETCH_BITS).alias("sketch"),
    )


def trade_sketches(warehouse: Warehouse) -> VersionedTable:
    """Return the table that stores one sketch per load date."""
    return warehouse.versioned_table(
        "trade_sketches", DAILY_SKETCH_SCHEMA, ["load_date"]
    )


def refresh_sketches(trades: IncrementalRead, table: VersionedTable) -> None:
    """Rebuild and upsert the sketches for the range of load dates spanned by the new trades."""
    load_day_us = F.unix_micros(clock.floor_time("loaded_at", clock.DAY))
    first_day_us, last_day_us = trades.new.agg(
        F.min(load_day_us), F.max(load_day_us)
    ).first()
    if first_day_us is not None:
        bounds = map(
            clock.from_micros, (first_day_us, last_day_us + clock.micros(clock.DAY) - 1)
        )
        table.upsert(
            build_daily_sketches(
                trades.rows.filter(F.col("loaded_at").between(*bounds))
            )
        )


def estimate_distinct_trades(sketches: DataFrame) -> DataFrame:
    """Estimate distinct trades per load date from the sketches, plus a total with a null date."""
    aggregates = [
        F.expr("zeroifnull(sum(row_count)) AS row_count"),
        F.expr("hll_sketch_estimate(hll_union_agg(sketch)) AS distinct_trades"),
    ]
    daily = sketches.groupBy("load_date").agg(*aggregates)
    return daily.unionByName(sketches.agg(*aggregates), allowMissingColumns=True)
