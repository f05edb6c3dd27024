"""Freshness checks and load latency metrics for trades."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickloom.functions import clock
from tickloom.operators.running import add_running_aggregates
from tickloom.operators.slices import TimeSlices
from tickloom.sources.folders import materialize

MAX_AGE = timedelta(minutes=10)
CHECK_INTERVAL = timedelta(minutes=15)

# Approximate latency quantiles have a relative rank error of at most 1/accuracy.
_LATENCY_ACCURACY = 5000


def is_recent(as_of: datetime, max_age: timedelta = MAX_AGE) -> Column:
    """Return a predicate matching rows loaded at or after ``as_of - max_age``."""
    return F.col("loaded_at") >= clock.timestamp_lit(as_of - max_age)


def check_symbol_freshness(
    trades: DataFrame, tracked: DataFrame, as_of: datetime, max_age: timedelta = MAX_AGE
) -> DataFrame:
    """Check freshness per tracked symbol, so that active feeds cannot mask a stale one."""
    load_stats = trades.groupBy("symbol").agg(
        F.max("loaded_at").alias("last_loaded_at"),
        F.count_if(is_recent(as_of, max_age)).alias("recent_rows"),
    )
    return (
        tracked.select("symbol")
        .join(load_stats, "symbol", "left")
        .fillna({"recent_rows": 0})
        .withColumn("is_fresh", F.expr("recent_rows > 0"))
    )


def freshness_history(
    trades: DataFrame,
    interval: timedelta = CHECK_INTERVAL,
    max_age: timedelta = MAX_AGE,
) -> DataFrame:
    """Replay the freshness check at each ``interval`` of every day on which rows were loaded.

    Each row is counted once, at the first check at or after its load time. The remaining steps
    operate on one aggregated row per check.
    """
    if max_age >= interval or clock.DAY % interval:
        raise ValueError(
            "the check interval must divide a day and be longer than max_age"
        )
    first_check = clock.floor_time(
        clock.shift("loaded_at", interval - timedelta.resolution), interval
    )
    load_counts = materialize(
        trades.withColumn("check_time", first_check)
        .groupBy(clock.floor_time("loaded_at", clock.DAY).alias("day"), "check_time")
        .agg(
            F.count("*").alias("new_rows"),
            F.count_if(clock.shift("loaded_at", max_age) >= F.col("check_time")).alias(
                "recent"
            ),
        )
    )
    last_check = F.unix_micros(clock.shift("day", clock.DAY - interval))
    check_times = F.sequence(
        F.unix_micros("day"), last_check, F.lit(clock.micros(interval))
    )
    schedule = (
        load_counts.select("day")
        .distinct()
        .select(F.explode(check_times).alias("micros"))
        .selectExpr("timestamp_micros(micros) AS check_time", "true AS scheduled")
    )
    checks = (
        load_counts.unionByName(schedule, allowMissingColumns=True)
        .groupBy("check_time")
        .agg(
            F.zeroifnull(F.sum("new_rows")).alias("new_rows"),
            F.zeroifnull(F.sum("recent")).alias("recent_rows"),
            F.bool_or("scheduled").alias("scheduled"),
        )
    )
    slices = TimeSlices.of(load_counts, "check_time")
    return (
        add_running_aggregates(
            checks, [], slices, {"total_rows": (F.sum, F.col("new_rows"))}
        )
        .filter("scheduled")
        .selectExpr(
            "check_time", "recent_rows", "total_rows", "recent_rows > 0 AS passed"
        )
    )


def compute_load_latency(trades: DataFrame) -> DataFrame:
    """Compute p50, p99 and maximum event-to-load latency per exchange and load hour."""
    quantiles = F.percentile_approx("latency", [0.5, 0.99], _LATENCY_ACCURACY)
    return (
        trades.filter("event_time IS NOT NULL")
        .withColumn(
            "latency", F.expr("unix_micros(loaded_at) - unix_micros(event_time)")
        )
        .groupBy(
            "exchange_code",
            clock.floor_time("loaded_at", clock.HOUR).alias("load_hour"),
        )
        .agg(
            F.count("*").alias("row_count"),
            quantiles[0].alias("p50_us"),
            quantiles[1].alias("p99_us"),
            F.max("latency").alias("max_us"),
        )
    )
