"""Tests for streaming queries across micro-batches, restarts and failures."""

from __future__ import annotations

import itertools
import logging
import time
from concurrent.futures import ThreadPoolExecutor
from datetime import timedelta
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from tests.compare import (
    assert_matches_sql,
    assert_same_rows,
    collect_records,
    collect_rows,
    run_sql,
)
from tests.rows import (
    append_data_file,
    at,
    list_data_files,
    write_data_dir,
    message,
    quote,
    make_snapshot,
    make_snapshots_df,
    trade,
    make_trades_df,
)
from tickloom.operators.keyed import get_latest_per_key
from tickloom.plans.models.metrics import get_latest_snapshots, window_metrics
from tickloom.sources import raw, topics
from tickloom.sources.schemas import MESSAGE_ID, WINDOW_KEY
from tickloom.sources.tables import VersionedTable
from tickloom.sources.warehouse import Warehouse
from tickloom.streaming import (
    aggregates,
    alerts,
    ingest,
    landing,
    matching,
    queries,
    runner,
    sessions,
    snapshots,
    sql,
)

NUM_BATCHES = 3


class Market:
    """Test harness with two file-backed input topics and an output warehouse."""

    def __init__(self, folder: Path, warehouse: Warehouse) -> None:
        self.folder = write_data_dir(folder)
        self.warehouse = warehouse
        self.offsets = itertools.count()

    def send(self, *ticks, topic="trade_messages", **overrides) -> None:
        messages = [message(tick, next(self.offsets), **overrides) for tick in ticks]
        append_data_file(self.folder, topic, messages)

    def run(self, *stream_names: str, pace=runner.CATCH_UP) -> None:
        ingest.run_streams(
            topics.folder_feeds(self.folder), self.warehouse, pace, stream_names
        )


@pytest.fixture
def market(tmp_path, warehouse) -> Market:
    return Market(tmp_path / "topics", warehouse)


def read_stream_outputs(warehouse: Warehouse) -> dict[str, list[tuple]]:
    """Return each stream's output rows, excluding load and processing timestamps."""
    return {
        name: collect_rows(
            stream.table(warehouse).read().drop("loaded_at", "processed_at")
        )
        for name, stream in ingest.STREAMS.items()
    }


def store_baseline_of_ten(market: Market) -> None:
    history = [make_snapshot(vwap=vwap) for vwap in (9.0, 10.0, 11.0)]
    alerts.store_baselines(
        make_snapshots_df(market.warehouse.spark, history), market.warehouse
    )


def test_out_of_order_micro_batches_match_batch_results(market, spark, awkward_dir):
    for topic in ("trade_messages", "quote_messages"):
        unordered_messages = collect_records(raw.read_table(spark, awkward_dir, topic))
        for batch_index in range(NUM_BATCHES):
            append_data_file(
                market.folder, topic, unordered_messages[batch_index::NUM_BATCHES]
            )
    sql_by_stream = {
        "distinct_trades": sql.STREAM_DEDUP_TRADES,
        "current_metrics": sql.STREAM_TRADES_AND_METRICS,
        "quote_metrics": sql.STREAM_QUOTE_METRICS,
        "window_alerts": sql.STREAM_ANOMALY_ALERTS,
        "activity_sessions": sql.STREAM_ACTIVITY_SESSIONS,
        "matched_trades": sql.STREAM_TRADE_QUOTE_MATCH,
    }
    alerts.store_baselines(
        raw.read_metric_snapshots(spark, awkward_dir), market.warehouse
    )
    feeds = topics.folder_feeds(market.folder, maxFilesPerTrigger="1")
    long_watermark_config = runner.Pace(every=None, lateness=timedelta(days=1))
    ingest.run_streams(
        feeds, market.warehouse, long_watermark_config, list(sql_by_stream)
    )

    outputs = read_stream_outputs(market.warehouse)
    for name, statement in sql_by_stream.items():
        assert outputs[name]
        assert_same_rows(outputs[name], collect_rows(run_sql(awkward_dir, statement)))


def test_replaying_uncommitted_batch_is_idempotent(market, monkeypatch):
    store_baseline_of_ten(market)
    market.send(
        *(trade(price=10 + n % 2 / 100) for n in range(20)), trade("14:35:00", 20.0)
    )
    market.send(quote(), topic="quote_messages")
    original_start = runner.start
    crashed_load_ids = set()

    def start_with_crash_injection(name, df, mode, write_batch, *args):
        def write_and_crash(batch_df, load_id):
            write_batch(batch_df, load_id)
            if load_id not in crashed_load_ids:
                crashed_load_ids.add(load_id)
                raise RuntimeError("lost before the commit")

        return original_start(name, df, mode, write_and_crash, *args)

    def restart_until_done(name: str) -> int:
        for restarts in range(4):
            try:
                market.run(name)
                return restarts
            except StreamingQueryException as exc:
                assert "lost before the commit" in str(exc)
        pytest.fail(f"{name} made no progress")

    monkeypatch.setattr(runner, "start", start_with_crash_injection)
    with ThreadPoolExecutor(max_workers=6) as pool:
        assert all(pool.map(restart_until_done, ingest.STREAMS))

    outputs = read_stream_outputs(market.warehouse)
    assert {name: len(rows) for name, rows in outputs.items()} == {
        "raw_trades": 21,
        "raw_quotes": 1,
        "distinct_trades": 3,
        "current_metrics": 4,
        "metrics_log": 4,
        "quote_metrics": 2,
        "minute_bars": 1,
        "latest_trades": 1,
        "window_alerts": 2,
        "price_spikes": 1,
        "activity_sessions": 1,
        "matched_trades": 20,
    }
    assert sum(window[-1] for window in outputs["current_metrics"]) == 2 * 21
    assert outputs["latest_trades"] == [("A", 20.0, at("14:35:00"), 21)]
    assert outputs["activity_sessions"] == [
        ("A", at("14:30:00"), at("14:35:00"), 21, 21)
    ]


def test_empty_batch_writes_no_data_files(market):
    store_baseline_of_ten(market)
    files_before = list_data_files(market.warehouse.root.path)
    market.run(*ingest.STREAMS)
    assert list_data_files(market.warehouse.root.path) == files_before


def test_window_state_and_watermark_survive_restart(market, spark, caplog):
    caplog.set_level(logging.INFO, runner.log.name)
    stream_names = "raw_trades", "current_metrics", "metrics_log", "minute_bars"
    market.send(trade("14:30:10"), trade("14:31:30"))
    market.run(*stream_names)
    market.send(
        trade("14:30:20"), trade("14:30:40"), trade("14:31:10", 7.0), trade("14:32:30")
    )
    market.run(*stream_names)

    window_starts = [at("14:29:30") + n * timedelta(seconds=30) for n in range(7)]
    expected = list(zip(window_starts, [1, 1, 2, 2, 1, 1, 1]))
    metrics_log = raw.read_metric_snapshots(spark, market.warehouse.root.path)
    for windows in (
        market.warehouse.current_metrics.read(),
        get_latest_snapshots(metrics_log),
    ):
        assert_same_rows(windows.select("window_start", "trade_count"), expected)
    assert metrics_log.count() == len(expected) + 1
    assert "read 4 messages, dropped 2 late window updates" in caplog.text
    assert market.warehouse.raw_trades.read().count() == 6
    assert_same_rows(
        aggregates.minute_bars(market.warehouse).read(),
        [
            ("A", at("14:30:00"), 10.0, 10.0, 10.0, 10.0, 1, 1),
            ("A", at("14:31:00"), 7.0, 10.0, 7.0, 10.0, 2, 2),
        ],
    )
    state = spark.read.load(
        market.warehouse.checkpoint("current_metrics"), "statestore"
    )
    expected_open_windows = [
        (start + runner.STATE_CLOCK_LEAD,) for start in window_starts[-3:]
    ]
    assert_same_rows(state.select("key.window.start"), expected_open_windows)


@pytest.mark.parametrize(
    "is_live", [False, True], ids=["one batch", "a batch per half minute"]
)
def test_metrics_log_snapshots_updated_open_windows_every_30_seconds(
    market, is_live, caplog
):
    arrivals = {
        "14:30:29": ["14:30:10", "14:30:20"],
        "14:30:30": ["14:30:25", "14:31:00"],
        "14:31:05": ["14:30:29", None],
    }
    for broker_time, event_times in arrivals.items():
        market.send(*map(trade, event_times), broker_time=at(broker_time))
        if is_live:
            market.run("metrics_log")
    market.run("metrics_log")

    def make_log_rows(processed_at: str, counts: dict[str, int]) -> list[tuple]:
        return [(at(processed_at), at(start), count) for start, count in counts.items()]

    assert_same_rows(
        market.warehouse.metrics_log.read().select(
            "processed_at", "window_start", "trade_count"
        ),
        make_log_rows("14:30:30", {"14:29:30": 2, "14:30:00": 2})
        + make_log_rows(
            "14:31:00", {"14:29:30": 3, "14:30:00": 3, "14:30:30": 1, "14:31:00": 1}
        )
        + make_log_rows("14:31:30", {"14:30:00": 4}),
    )
    assert "dropped 1 of" in caplog.text
    assert snapshots.open_windows(market.warehouse).read().count() == 3


def test_out_of_order_backlog_logs_final_metrics_last(market, spark, awkward_dir):
    messages = collect_records(raw.trade_messages(spark, awkward_dir))
    for batch_index in range(2):
        append_data_file(market.folder, "trade_messages", messages[batch_index::2])
        market.run("metrics_log", pace=runner.BACKLOG)
    final_metrics = get_latest_per_key(
        market.warehouse.metrics_log.read(), WINDOW_KEY, "processed_at"
    )
    assert_matches_sql(
        final_metrics.drop("processed_at"), awkward_dir, sql.STREAM_TRADES_AND_METRICS
    )


def test_pre_epoch_ticks_use_same_windows_as_batch(market, spark):
    event_times = ["1969-12-31 23:58:10", "1901-02-03 04:05:06", "14:30:00", "14:40:00"]
    market.send(*map(trade, event_times))
    market.send(*map(quote, event_times), topic="quote_messages")
    market.run("current_metrics", "metrics_log", "quote_metrics", "minute_bars")
    outputs = read_stream_outputs(market.warehouse)
    expected = collect_rows(
        window_metrics(make_trades_df(spark, map(trade, event_times)))
    )
    assert_same_rows(outputs["current_metrics"], expected)
    assert_same_rows(outputs["metrics_log"], expected)
    assert {row[1] for row in outputs["quote_metrics"]} == {row[0] for row in expected}
    assert {row[1] for row in outputs["minute_bars"]} == {
        at(t).replace(second=0) for t in event_times[:3]
    }


def test_window_state_is_stored_in_rocksdb(market):
    market.send(trade())
    market.run("current_metrics", pace=runner.BACKLOG)
    assert list(
        Path(market.warehouse.checkpoint("current_metrics")).rglob("*.changelog")
    )


def test_new_file_stream_can_start_from_latest_offsets(market):
    for price in (1.0, 2.0, 3.0):
        market.send(trade(price=price))
        market.send(trade(price=-price), partition_id=int(price), msg_offset=0)
        feeds = topics.folder_feeds(market.folder, "latest")
        ingest.run_streams(feeds, market.warehouse, runner.CATCH_UP, ["raw_trades"])
    ingested = market.warehouse.raw_trades.read().select("price")
    assert_same_rows(ingested, [(2.0,), (-2.0,), (3.0,), (-3.0,)])


def test_multi_file_topic_is_ingested_in_micro_batches_without_copying(market, spark):
    for price in range(8):
        market.send(trade(price=float(price)))
    ingested = queries.stream_raw_trades(
        spark, market.folder, market.warehouse.root.path
    )
    assert_same_rows(ingested.select("price"), [(float(price),) for price in range(8)])
    assert market.warehouse.root.names() == ["checkpoints", "raw_trades.parquet"]
    assert (market.warehouse.root / "checkpoints/raw_trades/commits").names() == [
        "0",
        "1",
        "2",
    ]


def test_rate_limited_backlog_preserves_all_trade_quote_matches(
    market, spark, data_dir
):
    for topic in ("trade_messages", "quote_messages"):
        messages = collect_records(
            raw.read_table(spark, data_dir, topic).orderBy(*MESSAGE_ID)
        )
        for batch in (messages[: len(messages) // 2], messages[len(messages) // 2 :]):
            append_data_file(market.folder, topic, batch)
    feeds = topics.folder_feeds(market.folder, maxFilesPerTrigger="1")
    ingest.run_streams(feeds, market.warehouse, runner.BACKLOG, ["matched_trades"])
    matches = matching.matched_trades(market.warehouse).read()
    assert_matches_sql(matches, data_dir, sql.STREAM_TRADE_QUOTE_MATCH)


def test_idle_topic_does_not_block_state_eviction_and_late_ticks_are_counted(
    market, caplog
):
    market.send(quote("10:00:00"), topic="quote_messages")
    market.send(*(trade(at("10:00:00") + timedelta(minutes=2 * n)) for n in range(100)))
    market.run("matched_trades")
    assert matching.open_ticks(market.warehouse).read().count() == 3

    market.send(
        quote("10:02:00"), quote("10:04:00"), quote("13:18:00"), topic="quote_messages"
    )
    market.send(trade("10:00:01"))
    market.run("matched_trades")
    assert "dropped 2 late quotes; 1 late trades" in caplog.text
    assert matching.matched_trades(market.warehouse).read().count() == 2


def test_late_trades_are_counted_and_deduplicated_without_overwriting_latest(market):
    latest_trade = trade("15:00:00", 2.0)
    old_trade = trade("2000-01-01 00:00:00", ingested_at=None)
    for ticks in (
        [latest_trade, latest_trade, old_trade],
        [old_trade, latest_trade, trade("09:00:00")],
    ):
        market.send(*ticks)
        market.run("distinct_trades", "latest_trades")
    assert landing.distinct_trades(market.warehouse).read().count() == 3
    latest_df = aggregates.latest_trades(market.warehouse).read()
    assert collect_rows(latest_df) == [("A", 2.0, at("15:00:00"), 6)]


def test_alert_is_retracted_when_window_returns_to_normal(market):
    store_baseline_of_ten(market)
    alerted_windows = []
    for ticks in ([trade(price=13.0), trade(symbol="new")], [trade("14:30:40", 11.0)]):
        market.send(*ticks)
        market.run("window_alerts")
        alerted_windows.append(
            {
                row[1]
                for row in collect_rows(alerts.window_alerts(market.warehouse).read())
            }
        )
    assert alerted_windows == [{at("14:29:30"), at("14:30:00")}, {at("14:29:30")}]


def test_price_history_is_retained_when_symbol_is_absent_from_batch(market):
    baseline_trades = [trade(price=10.0 + n % 2) for n in range(10)]
    for ticks in (
        baseline_trades,
        [trade(symbol="B")],
        [*baseline_trades, trade(price=12.0), trade(price=11.0)],
    ):
        market.send(*ticks)
        market.run("price_spikes")
    spikes = alerts.price_spikes(market.warehouse).read()
    assert_same_rows(
        spikes, [(0, 21, "A", at("14:30:00"), 12.0, 10.5, (5 / 19) ** 0.5)]
    )


def test_late_trade_merges_two_sessions(market):
    for event_times in (
        ["14:10:00", "14:30:00", "14:40:00.000001"],
        ["14:20:00", "14:05:00"],
    ):
        market.send(*map(trade, event_times))
        market.run("activity_sessions")
    assert_same_rows(
        sessions.activity_sessions(market.warehouse).read(),
        [
            ("A", at("14:05:00"), at("14:30:00"), 4, 4),
            ("A", at("14:40:00.000001"), at("14:40:00.000001"), 1, 1),
        ],
    )


def test_later_quote_updates_match_and_old_ticks_expire(market):
    batches = [
        ([trade("14:30:30"), trade("14:30:31")], [quote("14:30:00", 1.0)]),
        (
            [trade("14:30:10"), trade("15:00:00")],
            [quote("14:30:20", 2.0), quote("15:00:01")],
        ),
    ]
    for trades, quotes in batches:
        market.send(*trades)
        market.send(*quotes, topic="quote_messages")
        market.run("matched_trades")
    assert_same_rows(
        matching.matched_trades(market.warehouse)
        .read()
        .select("event_time", "bid_price"),
        [(at("14:30:10"), 1.0), (at("14:30:30"), 2.0), (at("14:30:31"), 2.0)],
    )
    buffered_ticks = matching.open_ticks(market.warehouse).read().select("event_time")
    assert_same_rows(buffered_ticks, [(at("15:00:00"),), (at("15:00:01"),)])


@pytest.mark.parametrize(
    "query", [queries.messages_to_marts, queries.stream_raw_trades]
)
def test_rerun_on_same_warehouse_is_idempotent(market, spark, query):
    market.send(trade(), trade("15:10:00", 11.0), None)
    first_run, second_run = (
        collect_rows(query(spark, market.folder, market.warehouse.root.path))
        for _ in range(2)
    )
    assert first_run
    assert_same_rows(first_run, second_run)
    assert market.warehouse.raw_trades.read().count() == 3


def test_stream_failure_stops_all_streams(market, spark, monkeypatch):
    def raise_disk_full(*_):
        raise OSError("disk full")

    monkeypatch.setattr(VersionedTable, "upsert", raise_disk_full)
    market.send(trade())
    with pytest.raises(StreamingQueryException, match="disk full"):
        market.run(*ingest.MAIN_STREAMS, pace=runner.LIVE)
    assert not spark.streams.active


def test_live_streams_process_new_messages_and_stop_together(market, spark):
    fast_trigger_config = runner.Pace(
        every=timedelta(milliseconds=200), lateness=runner.LATENESS
    )
    deadline = time.monotonic() + 120
    with ThreadPoolExecutor(max_workers=1) as pool:
        future = pool.submit(market.run, *ingest.MAIN_STREAMS, pace=fast_trigger_config)
        while len(spark.streams.active) < 2 and time.monotonic() < deadline:
            time.sleep(0.1)
        market.send(trade())
        while (
            not market.warehouse.current_metrics.exists()
            and time.monotonic() < deadline
        ):
            time.sleep(0.1)
        spark.streams.active[0].stop()
        future.result()
    assert market.warehouse.current_metrics.read().count() == 2
    assert not spark.streams.active
