"""Tests that maintenance jobs are idempotent and rewrite only the affected data."""

from __future__ import annotations

import pytest

from tests.compare import assert_same_rows, collect_rows
from tests.rows import (
    append_data_file,
    at,
    list_data_files,
    write_data_dir,
    message,
    make_snapshot,
    trade,
)
from tickloom.plans.models.queries import mart_symbol_performance
from tickloom.plans.upkeep import queries, trades
from tickloom.plans.upkeep.windows import incremental_mart


@pytest.mark.parametrize("small_load", [0, 1000], ids=["large load", "small load"])
def test_trade_merge_is_idempotent(spark, tmp_path, warehouse, monkeypatch, small_load):
    monkeypatch.setattr(trades, "_SMALL_LOAD", small_load)
    existing = [trade(), trade(), trade(None, None)]
    incoming = [*existing, trade(price=11.0), trade(price=11.0), trade(None), None]
    folder = write_data_dir(
        tmp_path,
        raw_trades=existing,
        trade_messages=map(message, incoming, range(len(incoming))),
    )
    runs = (
        queries.trades_merge_new(spark, folder, warehouse.root.path) for _ in range(2)
    )
    assert [inserted.count() for inserted in runs] == [2, 0]
    assert warehouse.raw_trades.read().count() == 5


def test_archive_overwrites_only_requested_date_partition(spark, tmp_path, warehouse):
    ticks = [trade("2026-01-12 23:59:59"), trade("2026-01-13 00:00:00"), trade(None)]
    folder = write_data_dir(tmp_path, raw_trades=ticks)
    queries.trades_daily_archive(spark, folder, warehouse.root.path)
    files_before = list_data_files(warehouse.root.path)

    append_data_file(folder, "raw_trades", ticks)
    first_day, second_day = (tick["event_time"].date() for tick in ticks[:2])
    archive = queries.trades_daily_archive(
        spark, folder, warehouse.root.path, day=second_day
    )
    assert_same_rows(
        archive.select("trade_date", "copies"),
        [(first_day, 1), (second_day, 2), (None, 1)],
    )
    replaced_files = files_before - list_data_files(warehouse.root.path)
    assert {path.parent.name for path in replaced_files} == {"trade_date=2026-01-13"}


def test_compaction_preserves_all_fields_of_latest_snapshot(spark, tmp_path, warehouse):
    post_restart_snapshot = make_snapshot(
        vwap=None, trade_count=1, processed_at=at("14:40:00")
    )
    metrics_log = [
        post_restart_snapshot,
        make_snapshot(trade_count=9),
        post_restart_snapshot,
    ]
    folder = write_data_dir(tmp_path, raw_trade_metrics=metrics_log)
    for _ in range(2):
        compacted = queries.metrics_compaction(spark, folder, warehouse.root.path)
        assert collect_rows(compacted) == [(*post_restart_snapshot.values(), 3)]


def test_metrics_backfill_merge_is_idempotent(spark, tmp_path, warehouse):
    existing = [make_snapshot("14:00:00", 1.0), make_snapshot("14:30:00", 1.0)]
    folder = write_data_dir(
        tmp_path, raw_trades=[trade(price=2.0)], raw_trade_metrics=existing
    )
    first_run = queries.metrics_backfill_merge(spark, folder, warehouse.root.path)
    second_run = queries.metrics_backfill_merge(spark, folder, warehouse.root.path)
    expected_actions = [(1.0, "kept"), (2.0, "inserted"), (2.0, "replaced")]
    assert_same_rows(first_run.select("vwap", "action"), expected_actions)
    assert_same_rows(second_run.drop("action"), collect_rows(first_run.drop("action")))


def test_incremental_refresh_rewrites_only_changed_hours_once(
    spark, tmp_path, warehouse
):
    history = [
        make_snapshot("13:00:00"),
        make_snapshot("14:00:00"),
        make_snapshot("14:00:00", symbol="B"),
    ]
    folder = write_data_dir(tmp_path, raw_trade_metrics=history)

    def run_refresh():
        mart_path = incremental_mart(warehouse).folder.path
        files_before = list_data_files(mart_path)
        mart = queries.mart_performance_incremental(spark, folder, warehouse.root.path)
        new_files = list_data_files(mart_path) - files_before
        return mart, sum(spark.read.parquet(str(path)).count() for path in new_files)

    assert run_refresh()[1] == 3
    append_data_file(
        folder,
        "raw_trade_metrics",
        [make_snapshot("14:00:00", 20.0, processed_at=at("16:00:00"))],
    )
    mart, rows_written = run_refresh()
    assert rows_written == 1
    assert_same_rows(
        mart.drop("refreshed"), collect_rows(mart_symbol_performance(spark, folder))
    )
    assert run_refresh()[1] == 0


def test_backdated_snapshot_updates_incremental_mart(spark, tmp_path, warehouse):
    folder = write_data_dir(tmp_path, raw_trade_metrics=[make_snapshot("14:00:00")])
    queries.mart_performance_incremental(spark, folder, warehouse.root.path)
    append_data_file(folder, "raw_trade_metrics", [make_snapshot("09:00:00")])
    mart = queries.mart_performance_incremental(spark, folder, warehouse.root.path)
    expected = [(at("09:00:00"), True), (at("14:00:00"), False)]
    assert_same_rows(mart.select("hour", "refreshed"), expected)


def test_merge_without_new_trades_leaves_files_unchanged(spark, tmp_path, warehouse):
    folder = write_data_dir(
        tmp_path, raw_trades=[trade()], trade_messages=[message(trade())]
    )
    files_per_run = []
    for _ in range(2):
        assert queries.trades_merge_new(spark, folder, warehouse.root.path).isEmpty()
        files_per_run.append(list_data_files(warehouse.root.path))
    assert files_per_run[0] == files_per_run[1] != set()
