"""Streaming alerts for anomalous windows and single-trade price spikes."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tickloom.functions import clock, exact, ticks
from tickloom.operators.keyed import semi_join
from tickloom.operators.running import numbered
from tickloom.operators.slices import SLICE_COLUMN, TimeSlices
from tickloom.operators.trailing import TrailingWindow
from tickloom.plans.models import anomalies
from tickloom.plans.models.metrics import window_metrics
from tickloom.sources.folders import cached
from tickloom.sources.messages import decode_trade_prices
from tickloom.sources.schemas import MESSAGE_ID, WINDOW_KEY
from tickloom.sources.tables import AppendTable, VersionedTable
from tickloom.sources.warehouse import Warehouse
from tickloom.streaming import runner
from tickloom.streaming.runner import Pace

SPIKE_LOOKBACK = 20

BASELINE = {"symbol": "string", "mean_vwap": "double", "stddev_vwap": "double"}
WINDOW_ALERT = {
    "symbol": "string",
    "window_start": "timestamp",
    "vwap": "double",
    "mean_vwap": "double",
    "stddev_vwap": "double",
    "deviation": "double",
}
PRICE_SPIKE = {
    **MESSAGE_ID,
    "symbol": "string",
    "event_time": "timestamp",
    "price": "double",
    "mean_price": "double",
    "stddev_price": "double",
}
RECENT_PRICE = {"symbol": "string", "place": "bigint", "price": "double"}

_TRADES_PER_BLOCK = 50_000


def alert_baselines(warehouse: Warehouse) -> VersionedTable:
    """Return the table of baselines used to score live windows. Streams never modify it."""
    return warehouse.versioned_table("alert_baselines", BASELINE)


def window_alerts(warehouse: Warehouse) -> VersionedTable:
    """Return the table of windows whose current VWAP is anomalous."""
    return warehouse.versioned_table("window_alerts", WINDOW_ALERT, WINDOW_KEY)


def price_spikes(warehouse: Warehouse) -> AppendTable:
    """Return the table of trades that are outliers relative to the preceding prices."""
    return warehouse.append_table("price_spikes", PRICE_SPIKE)


def store_baselines(snapshots: DataFrame, warehouse: Warehouse) -> None:
    """Compute and store the window alert baselines from historical window metrics."""
    alert_baselines(warehouse).replace(
        anomalies.baselines(snapshots.filter("symbol IS NOT NULL"))
    )


def start_window_alerts(
    messages: DataFrame, warehouse: Warehouse, pace: Pace
) -> StreamingQuery:
    """Alert as soon as a window's VWAP is anomalous, and retract if it returns to normal."""
    baselines_table = alert_baselines(warehouse)
    alerts_table = window_alerts(warehouse)
    if not baselines_table.exists():
        raise ValueError("store the baselines before starting window alerts")
    trades = decode_trade_prices(messages).filter(ticks.is_timed_trade())

    @runner.unless_empty
    def write_batch(batch_df: DataFrame, load_id: str) -> None:
        scored_df = anomalies.score_windows(batch_df, baseline=baselines_table.read())
        min_start_micros = batch_df.agg(F.unix_micros(F.min("window_start"))).first()[0]
        recent_alerts = alerts_table.read().filter(
            F.col("window_start") >= clock.from_micros(min_start_micros)
        )
        retracted_alerts = semi_join(
            recent_alerts, scored_df.filter("NOT is_anomaly"), WINDOW_KEY
        )
        alerts_table.upsert(
            scored_df.filter("is_anomaly"), load_id, remove=retracted_alerts
        )

    vwap_df = pace.windowed(trades, window_metrics).select(*WINDOW_KEY, "vwap")
    return runner.start(
        "window_alerts", vwap_df, "update", write_batch, warehouse, pace
    )


def start_price_spikes(
    messages: DataFrame, warehouse: Warehouse, pace: Pace
) -> StreamingQuery:
    """Flag trades over two standard deviations from the mean of the symbol's previous 20 prices."""
    trades = decode_trade_prices(messages, [*MESSAGE_ID, "broker_time"]).filter(
        ticks.is_timed_trade()
    )
    trades = trades.select(*MESSAGE_ID, "broker_time", "symbol", "event_time", "price")

    def write_batch(batch_df: DataFrame, load_id: str) -> None:
        flag_spikes(batch_df, warehouse, load_id)

    return runner.start("price_spikes", trades, "append", write_batch, warehouse, pace)


def flag_spikes(trades: DataFrame, warehouse: Warehouse, load_id: str) -> None:
    """Write a batch's price spikes, then save each symbol's latest prices for the next batch.

    Keyed streaming state would route all of a symbol's trades through one task. Instead, trades
    are numbered from 1, saved prices take positions up to 0, and blocks are processed in parallel.
    """
    state_table = warehouse.versioned_table("recent_prices", RECENT_PRICE)
    if state_table.last_label() == load_id:
        return
    lookback_window = TrailingWindow(
        ["symbol"], "place", SPIKE_LOOKBACK, _TRADES_PER_BLOCK
    )
    recency_window = Window.partitionBy("symbol").orderBy(F.desc("place"))
    with cached(trades):
        if not trades.count():
            return
        prices_df = _number_by_arrival_order(trades).unionByName(
            state_table.read(), allowMissingColumns=True
        )
        with cached(prices_df):
            spikes = (
                lookback_window.add(
                    prices_df, {"before": lookback_window.preceding_moments("price")}
                )
                .filter(f"place > 0 AND before.count = {SPIKE_LOOKBACK}")
                .filter(exact.is_outlier("price", "before", anomalies.SIGMAS))
                .selectExpr(
                    "*", "before.mean AS mean_price", "before.stddev AS stddev_price"
                )
            )
            price_spikes(warehouse).append(spikes, load_id)
            latest_prices_df = (
                prices_df.withColumn("age", F.row_number().over(recency_window))
                .filter(F.col("age") <= SPIKE_LOOKBACK)
                .selectExpr("symbol", "1 - age AS place", "price")
            )
            state_table.replace(latest_prices_df, load_id)


def _number_by_arrival_order(trades: DataFrame) -> DataFrame:
    slices = TimeSlices.of(trades, "broker_time")
    # When many messages share a broker timestamp, order and split them by offset to limit skew.
    offset_block = F.expr(
        f"struct(partition_id, floor(msg_offset / {_TRADES_PER_BLOCK}))"
    )
    block_key = F.struct(SLICE_COLUMN, F.when(slices.is_crowded(), offset_block))
    keyed_df = slices.assign(trades).withColumn("block", block_key)
    order_columns = ["broker_time", *MESSAGE_ID]
    return numbered(keyed_df, ["symbol"], ["block"], order_columns, "place").drop(
        SLICE_COLUMN, "block"
    )
