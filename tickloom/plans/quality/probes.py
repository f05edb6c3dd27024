"""Health checks for the raw tables. Each returns one row: ``task``, ``observed``, ``passed``."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickloom.plans.quality.freshness import MAX_AGE, is_recent


def is_incomplete_snapshot() -> Column:
    """Return a predicate matching snapshots with a null VWAP or key column."""
    return F.expr("vwap IS NULL OR symbol IS NULL OR window_start IS NULL")


def count_trades(trades: DataFrame) -> DataFrame:
    """Count the stored trades. Passes whenever the table is readable."""
    return _build_probe_result("count_trades", trades, "true")


def check_freshness(
    trades: DataFrame, as_of: datetime, max_age: timedelta = MAX_AGE
) -> DataFrame:
    """Count recently loaded trades. Fails if there are none, which indicates stalled ingestion."""
    return _build_probe_result(
        "check_freshness", trades.filter(is_recent(as_of, max_age)), "observed > 0"
    )


def validate_metrics(snapshots: DataFrame) -> DataFrame:
    """Count incomplete window snapshots. Fails if there are any."""
    return _build_probe_result(
        "validate_metrics", snapshots.filter(is_incomplete_snapshot()), "observed = 0"
    )


def _build_probe_result(task: str, df: DataFrame, pass_condition: str) -> DataFrame:
    result = df.agg(F.lit(task).alias("task"), F.count("*").alias("observed"))
    return result.withColumn("passed", F.expr(pass_condition))
