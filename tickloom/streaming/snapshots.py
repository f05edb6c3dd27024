"""Metrics log with a snapshot of each changed window per 30-second interval.

Intervals follow broker time, not Spark micro-batches, so a batch containing a whole day produces
the same log as the live job, regardless of message order. Trades are first reduced to one partial
aggregate per window and interval, and a snapshot is the running total of its window's partial
aggregates.
"""

from __future__ import annotations

import logging
from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tickloom.functions import clock, exact
from tickloom.functions.exact import MeanSums
from tickloom.operators.lookup import build_lookup
from tickloom.sources.folders import cached
from tickloom.sources.messages import decode_trade_prices
from tickloom.sources.tables import VersionedTable
from tickloom.sources.warehouse import Warehouse
from tickloom.streaming import runner
from tickloom.streaming.runner import Pace

log = logging.getLogger(__name__)

SNAPSHOT_INTERVAL = clock.HALF_MINUTE

_WINDOW_COLUMNS = ("symbol", "window_start", "window_end")
_VWAP, _MEAN = (
    MeanSums(*(f"{prefix}_{name}" for name in MeanSums._fields))
    for prefix in ("vwap", "mean")
)
# Partial aggregate column -> (SQL aggregate over trades, function that merges partials).
_TOTALS = {
    **{
        name: (sql, F.sum)
        for name, sql in zip(_VWAP, MeanSums.of("price", "trade_size"))
    },
    **{name: (sql, F.sum) for name, sql in zip(_MEAN, MeanSums.of("price"))},
    "min_price": ("min(price)", F.min),
    "max_price": ("max(price)", F.max),
    "total_volume": ("sum(trade_size)", F.sum),
    "trade_count": ("count(*)", F.sum),
    "newest": ("max(event_time)", F.max),
}
OPEN_WINDOW = {
    "symbol": "string",
    **dict.fromkeys(
        ("window_start", "window_end", "processed_at", "newest"), "timestamp"
    ),
    **dict(zip(_VWAP + _MEAN, exact.MEAN_SUM_TYPES * 2)),
    **dict.fromkeys(("min_price", "max_price"), "double"),
    **dict.fromkeys(("total_volume", "trade_count"), "bigint"),
}


def open_windows(warehouse: Warehouse) -> VersionedTable:
    """Return the state table of running totals for windows that can still receive trades."""
    return warehouse.versioned_table("open_windows", OPEN_WINDOW)


def start_metrics_log(
    messages: DataFrame, warehouse: Warehouse, pace: Pace
) -> StreamingQuery:
    """Start appending snapshots of changed windows to the metrics log, retaining earlier ones."""
    trades = decode_trade_prices(messages, ["broker_time"]).filter(
        "event_time IS NOT NULL"
    )

    def write_batch(batch: DataFrame, load_id: str) -> None:
        log_snapshots(batch, warehouse, load_id, pace.lateness)

    return runner.start("metrics_log", trades, "append", write_batch, warehouse, pace)


def log_snapshots(
    trades: DataFrame, warehouse: Warehouse, load_id: str, lateness: timedelta | None
) -> None:
    """Append one batch's snapshots to the metrics log, then evict closed windows from state.

    ``processed_at`` is the end of the 30-second interval. A message in an already logged interval
    is stamped one microsecond after the last snapshot, so later snapshots always have higher
    counts. A window closes once it ends ``lateness`` before the max event time of prior intervals.
    """
    state = open_windows(warehouse)
    if state.last_label() == load_id:
        return
    stored_windows = state.read()
    last_logged_at = clock.from_micros(
        stored_windows.agg(F.unix_micros(F.max("processed_at"))).first()[0]
    )
    interval_end = clock.shift(
        clock.floor_time("broker_time", SNAPSHOT_INTERVAL), SNAPSHOT_INTERVAL
    )
    processed_at = F.greatest(
        interval_end, clock.shift(last_logged_at, timedelta(microseconds=1))
    )
    new_partials = (
        trades.withColumn("processed_at", processed_at)
        .groupBy("symbol", clock.sliding_window("event_time"), "processed_at")
        .agg(*(F.expr(sql).alias(name) for name, (sql, _) in _TOTALS.items()))
        .selectExpr(
            "* EXCEPT (window)",
            "window.start AS window_start",
            "window.end AS window_end",
        )
    )
    with cached(new_partials.unionByName(stored_windows)) as partials:
        is_new = F.coalesce(F.col("processed_at") > last_logged_at, F.lit(True))
        flagged = _with_late_flag(partials, lateness).withColumn(
            "is_late", is_new & F.col("is_late")
        )
        update_count, late_count, max_event_micros = flagged.agg(
            F.count_if(is_new), F.count_if("is_late"), F.unix_micros(F.max("newest"))
        ).first()
        if late_count:
            log.warning(
                "metrics log: dropped %d of %d window updates as late",
                late_count,
                update_count,
            )
        if update_count == late_count:
            return
        on_time = flagged.filter("NOT is_late")
        warehouse.metrics_log.append(
            _compute_snapshots(on_time).filter(is_new), load_id
        )
        if lateness is not None:
            watermark = clock.shift(clock.from_micros(max_event_micros), -lateness)
            on_time = on_time.filter(F.col("window_end") > watermark)
        agg_exprs = (
            merge_fn(name).alias(name) for name, (_, merge_fn) in _TOTALS.items()
        )
        max_processed_at = F.max("processed_at").alias("processed_at")
        state.replace(
            on_time.groupBy(*_WINDOW_COLUMNS).agg(max_processed_at, *agg_exprs), load_id
        )


def _with_late_flag(partials: DataFrame, lateness: timedelta | None) -> DataFrame:
    """Add ``is_late``. The unpartitioned running max processes only one row per interval."""
    if lateness is None:
        return partials.withColumn("is_late", F.lit(False))
    prior_intervals = Window.orderBy("processed_at").rowsBetween(
        Window.unboundedPreceding, -1
    )
    watermarks = partials.groupBy("processed_at").agg(
        clock.shift(F.max(F.max("newest")).over(prior_intervals), -lateness).alias(
            "watermark"
        )
    )
    is_late = F.expr("coalesce(window_end <= watermark, false)")
    return partials.join(build_lookup(watermarks).rows, "processed_at").withColumn(
        "is_late", is_late
    )


def _compute_snapshots(partials: DataFrame) -> DataFrame:
    window_spec = Window.partitionBy(*_WINDOW_COLUMNS).orderBy("processed_at")
    running_totals = {
        name: merge_fn(name).over(window_spec)
        for name, (_, merge_fn) in _TOTALS.items()
    }
    prices = {name: exact.round_half_up(name) for name in ("min_price", "max_price")}
    prices |= {"vwap": _VWAP.rounded_mean(), "avg_price": _MEAN.rounded_mean()}
    return partials.withColumns(running_totals).withColumns(prices)
