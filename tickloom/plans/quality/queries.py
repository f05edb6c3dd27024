"""Data quality tests and monitoring queries for the tables in a data directory.

With ``strict``, a query raises ``ChecksFailed`` instead of returning a report with failures.
"""

from __future__ import annotations

from datetime import datetime, timezone
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickloom.plans.models.staging import stage_metrics, stage_trades
from tickloom.plans.quality import (
    checks,
    feeds,
    freshness,
    offsets,
    probes,
    reconciliation,
    records,
    refresh,
    repair,
)
from tickloom.sources import raw
from tickloom.sources.arrivals import arrivals
from tickloom.sources.messages import decode
from tickloom.sources.warehouse import Warehouse

# Default reference time for freshness checks. Scheduled runs pass their own.
AS_OF = datetime(2026, 1, 15, 21, tzinfo=timezone.utc)


def model_tests(
    spark: SparkSession,
    data_dir: str,
    strict: bool = False,
    warehouse_dir: str | None = None,
) -> DataFrame:
    """Run the six not-null and accepted-values tests on the staging models.

    If ``warehouse_dir`` is set, test the data that the streaming jobs wrote there.
    """
    tracked = raw.tracked_symbols(spark, data_dir)
    if warehouse_dir:
        report = refresh.run_data_tests(Warehouse(spark, warehouse_dir), tracked)
    else:
        trades = raw.trades(spark, data_dir)
        snapshots = raw.read_metric_snapshots(spark, data_dir)
        report = checks.run_staging_checks(
            stage_trades(trades), stage_metrics(snapshots), tracked
        )
    if strict:
        checks.require_passed(report)
    return report


def symbol_repair(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Return valid trades with normalized symbols, quarantining those with untracked symbols."""
    warehouse = Warehouse(spark, warehouse_dir)
    trades = stage_trades(raw.trades(spark, data_dir))
    repair.repair_symbols(trades, raw.tracked_symbols(spark, data_dir), warehouse)
    return repair.repaired_trades(warehouse).read()


def raw_tick_checks(
    spark: SparkSession, data_dir: str, strict: bool = False
) -> DataFrame:
    """Check the stored ticks for required fields, positive prices and sizes, and ask above bid."""
    report = checks.run_raw_tick_checks(
        raw.trades(spark, data_dir), raw.quotes(spark, data_dir)
    )
    if strict:
        checks.require_passed(report)
    return report


def trade_total(spark: SparkSession, data_dir: str) -> DataFrame:
    """Confirm that the raw trades can be read, and count them."""
    return probes.count_trades(raw.trades(spark, data_dir))


def freshness_check(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Check that at least one trade was loaded in the last ten minutes."""
    return probes.check_freshness(raw.trades(spark, data_dir), as_of)


def null_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that every window snapshot has a non-null symbol, window start and VWAP."""
    return probes.validate_metrics(raw.read_metric_snapshots(spark, data_dir))


def monitored_refresh(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    as_of: datetime = AS_OF,
    strict: bool = False,
) -> DataFrame:
    """Count trades, check freshness and validate metrics; rebuild the marts if all checks pass."""
    read_source = partial(raw.read_table, spark, data_dir)
    report = refresh.monitored_refresh(
        read_source, Warehouse(spark, warehouse_dir), as_of
    )
    if strict:
        refresh.require_healthy(report)
    return report


def quarantined_refresh(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Quarantine incomplete snapshots, rebuild the marts and return the performance mart."""
    warehouse = Warehouse(spark, warehouse_dir)
    refresh.quarantined_refresh(raw.read_metric_snapshots(spark, data_dir), warehouse)
    return warehouse.performance_mart.read()


def trade_message_checks(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Store valid trade messages, quarantine invalid ones and return each rejection reason."""
    warehouse = Warehouse(spark, warehouse_dir)
    records.route_trade_messages(raw.trade_messages(spark, data_dir), warehouse)
    return (
        records.trade_quarantine(warehouse)
        .read()
        .select("partition_id", "msg_offset", "reason")
    )


def quote_message_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count valid, locked, crossed and malformed quote messages per symbol."""
    return records.count_quote_outcomes(raw.quote_messages(spark, data_dir))


def symbol_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report coverage per symbol, flagging missing trades or quotes and untracked symbols."""
    return feeds.symbol_coverage(
        raw.tracked_symbols(spark, data_dir),
        raw.trades(spark, data_dir),
        raw.quotes(spark, data_dir),
    )


def freshness_by_symbol(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Run the ten-minute freshness check for each tracked symbol."""
    tracked = raw.tracked_symbols(spark, data_dir)
    return freshness.check_symbol_freshness(raw.trades(spark, data_dir), tracked, as_of)


def freshness_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the freshness check at 15-minute intervals over the load history."""
    return freshness.freshness_history(raw.trades(spark, data_dir))


def approx_load_latency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate median and tail event-to-load latency per exchange and load hour."""
    return freshness.compute_load_latency(raw.trades(spark, data_dir))


def approx_distinct_trades(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Store a sketch per load date and estimate distinct trades to monitor the duplicate rate."""
    sketches = feeds.trade_sketches(Warehouse(spark, warehouse_dir))
    with arrivals(data_dir, "raw_trades", sketches) as trades:
        feeds.refresh_sketches(trades, sketches)
    return feeds.estimate_distinct_trades(sketches.read())


def offset_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report messages lost by consumers as missing offset ranges per topic partition."""
    trades = raw.trade_messages(spark, data_dir).withColumn("feed", F.lit("trades"))
    quotes = raw.quote_messages(spark, data_dir).withColumn("feed", F.lit("quotes"))
    return offsets.find_gaps(trades.unionByName(quotes))


def watermark_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the late trades the window metrics would drop under each of five watermark delays."""
    messages = raw.trade_messages(spark, data_dir)
    return feeds.watermark_loss(
        decode(messages, {"event_time": "timestamp"}, ["broker_time"])
    )


def metrics_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the stored window metrics against the raw trades, per symbol and day."""
    snapshots = raw.read_metric_snapshots(spark, data_dir)
    return reconciliation.reconcile_counts(snapshots, raw.trades(spark, data_dir))


def hourly_overcount(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare actual hourly volumes with the mart's, which count each trade multiple times."""
    return reconciliation.compute_hourly_overcount(
        raw.read_metric_snapshots(spark, data_dir)
    )
