"""Tests for data quality checks, validated refreshes and approximate-metric error bounds."""

from __future__ import annotations

import itertools
import math
from collections import defaultdict

import pytest

from tests.compare import (
    assert_quantile,
    assert_same_rows,
    collect_records,
    collect_rows,
)
from tests.rows import (
    append_data_file,
    at,
    write_data_dir,
    frame,
    message,
    make_snapshot,
    trade,
    make_trades_df,
)
from tickloom.plans.quality import checks, queries, records, refresh, repair
from tickloom.sources import raw, schemas


def test_checks_count_failed_rows_and_raise_on_failure(spark):
    trades = make_trades_df(
        spark, [trade(), trade(price=0.0, symbol="a"), trade(symbol=None)]
    )
    trade_checks = [
        checks.not_null("price"),
        checks.not_null("symbol"),
        checks.positive("price"),
        checks.accepted_values("symbol", ["A", "B"]),
    ]
    report = checks.run_checks("trades", trades, trade_checks)
    assert [row.failed_rows for row in report.collect()] == [0, 1, 1, 1]
    checks.require_passed(report.filter("failed_rows = 0"))
    with pytest.raises(checks.ChecksFailed, match="accepted_values"):
        checks.require_passed(report)


def test_marts_are_rebuilt_only_after_all_checks_pass(spark, tmp_path, warehouse):
    folder = write_data_dir(
        tmp_path, raw_trades=[trade("14:30:00")], raw_trade_metrics=[make_snapshot()]
    )

    def run_refresh(as_of: str, strict: bool = False) -> list[str]:
        report = queries.monitored_refresh(
            spark, folder, warehouse.root.path, at(as_of), strict
        )
        return [row.status for row in report.collect()]

    assert run_refresh("14:40:00", strict=True) == ["passed"] * 4
    append_data_file(
        folder, "raw_trade_metrics", [make_snapshot(symbol="B", vwap=None)]
    )
    assert run_refresh("14:40:00.000001") == ["passed", "failed", "skipped", "skipped"]
    assert run_refresh("14:40:00") == ["passed", "passed", "failed", "skipped"]
    with pytest.raises(checks.ChecksFailed, match="validate_metrics"):
        run_refresh("14:40:00", strict=True)
    assert collect_rows(warehouse.performance_mart.read().select("symbol")) == [("A",)]


def test_unreadable_table_is_reported_as_failed_task(spark, tmp_path):
    report = queries.monitored_refresh(spark, str(tmp_path / "nowhere"))
    assert [row.status for row in report.collect()] == [
        "failed",
        "skipped",
        "skipped",
        "skipped",
    ]


def test_incomplete_snapshots_are_quarantined_unchanged(spark, tmp_path, warehouse):
    incomplete = [
        make_snapshot(vwap=None),
        make_snapshot(vwap=None),
        make_snapshot(symbol=None),
    ]
    folder = write_data_dir(
        tmp_path, raw_trade_metrics=[make_snapshot("14:31:00"), *incomplete]
    )
    mart = queries.quarantined_refresh(spark, folder, warehouse.root.path)
    assert collect_rows(mart.select("total_trades")) == [(1,)]
    assert warehouse.anomaly_mart.exists()
    assert collect_records(refresh.metrics_quarantine(warehouse).read()) == incomplete


def test_messages_are_accepted_or_quarantined_with_first_failure_reason(
    spark, warehouse
):
    # Synthetic messages that violate each validation rule in turn.
    invalid_cases = [
        (message(b"\xff{"), "broken"),
        (message(trade(price=-1.0, exchange_code=None)), "bad_field"),
        (message(trade(symbol=7203)), "bad_field"),
        (message(trade(price=0.0, size=0)), "bad_price"),
        (message(trade(size=0), msg_key=None), "bad_size"),
        (message(trade(), msg_key=b"a"), "bad_key"),
    ]
    valid_messages = [message(trade(symbol=symbol)) for symbol in ("", "7203", "Ａ")]
    messages = frame(
        spark,
        schemas.MESSAGE,
        [*valid_messages, *(record for record, _ in invalid_cases)],
    )
    records.route_trade_messages(messages, warehouse)
    accepted = records.accepted_trades(warehouse).read()
    assert_same_rows(accepted.select("symbol"), [("",), ("7203",), ("Ａ",)])
    assert_same_rows(
        records.trade_quarantine(warehouse).read(),
        [(*record.values(), reason) for record, reason in invalid_cases],
    )


def test_latency_quantiles_are_within_rank_error(spark, any_dir):
    latencies = defaultdict(list)
    for row in collect_records(raw.trades(spark, any_dir).dropna(subset="event_time")):
        hour = row["loaded_at"].replace(minute=0, second=0, microsecond=0)
        delay = row["loaded_at"] - row["event_time"]
        latencies[row["exchange_code"], hour].append(delay // delay.resolution)
    for *group_key, count, median, p99, max_latency in collect_rows(
        queries.approx_load_latency(spark, any_dir)
    ):
        values = latencies.pop(tuple(group_key))
        assert (count, max_latency) == (len(values), max(values))
        assert_quantile(median, values, 0.5, error=0.001)
        assert_quantile(p99, values, 0.99, error=0.001)
    assert not latencies


def test_distinct_trades_are_estimated_within_five_percent(spark, any_dir):
    keys_by_day = defaultdict(list)
    for *trade_key, loaded_at in collect_rows(raw.trades(spark, any_dir)):
        for day in (loaded_at.date(), None):
            keys_by_day[day].append(tuple(trade_key))
    for day, count, estimate in collect_rows(
        queries.approx_distinct_trades(spark, any_dir)
    ):
        trade_keys = keys_by_day.pop(day)
        assert count == len(trade_keys)
        assert math.isclose(estimate, len(set(trade_keys)), rel_tol=0.05, abs_tol=2)
    assert not keys_by_day


def test_stored_sketches_are_reused_for_completed_days(spark, tmp_path, warehouse):
    monday, tuesday, wednesday = (at(f"2026-01-{day} 12:00:00") for day in (12, 13, 14))
    first_load = [trade(loaded_at=monday), trade(price=1.0, loaded_at=tuesday)]
    later_load = [
        first_load[1],
        trade(price=2.0, loaded_at=tuesday),
        trade(loaded_at=wednesday),
    ]
    for name, trades in {"first": first_load, "later": later_load}.items():
        folder = write_data_dir(tmp_path / name, raw_trades=trades)
        estimates = queries.approx_distinct_trades(spark, folder, warehouse.root.path)
    assert_same_rows(
        estimates,
        [
            (monday.date(), 1, 1),
            (tuesday.date(), 2, 2),
            (wednesday.date(), 1, 1),
            (None, 4, 3),
        ],
    )


def test_backdated_trade_updates_its_daily_sketch(spark, tmp_path, warehouse):
    monday = at("2026-01-12 12:00:00")
    tuesday = at("2026-01-13 12:00:00")
    folder = write_data_dir(
        tmp_path, raw_trades=[trade(loaded_at=monday), trade(loaded_at=tuesday)]
    )
    queries.approx_distinct_trades(spark, folder, warehouse.root.path)
    append_data_file(folder, "raw_trades", [trade(price=1.0, loaded_at=monday)])
    estimates = queries.approx_distinct_trades(spark, folder, warehouse.root.path)
    assert_same_rows(
        estimates, [(monday.date(), 2, 2), (tuesday.date(), 1, 1), (None, 3, 2)]
    )


def test_symbol_repair_normalizes_known_symbols_and_quarantines_unknown(
    spark, tmp_path, warehouse
):
    expected_repairs = {"AB": "AB", " ab  ": "AB", "ａＢ\u3000": "AB", "cd": "cd"}
    unknown_symbols = ["A B", "AB\t", "ABC", "", "CD", " cd"]
    folder = write_data_dir(
        tmp_path,
        raw_trades=[
            trade(price=0.0),
            *(trade(symbol=s) for s in [*expected_repairs, *unknown_symbols, None]),
        ],
        tracked_symbols=[
            {"symbol": symbol, "base_price": 1.0} for symbol in ("AB", "cd")
        ],
    )
    repaired = queries.symbol_repair(spark, folder, warehouse.root.path)
    assert_same_rows(repaired.select("raw_symbol", "symbol"), expected_repairs.items())
    expected_quarantine = [
        tuple(trade(symbol=symbol).values()) for symbol in unknown_symbols
    ]
    assert_same_rows(repair.symbol_quarantine(warehouse).read(), expected_quarantine)


def test_offset_gaps_are_detected_at_page_block_and_int64_boundaries(spark, tmp_path):
    boundary = 2**20
    min_offset = -(2**63)
    max_offset = 2**63 - 1
    missing_offsets = {
        boundary - 130,
        boundary - 64,
        boundary - 1,
        boundary,
        *range(boundary + 64, boundary + 192),
    }
    partitions = [
        [
            offset
            for offset in range(boundary - 300, boundary + 300)
            if offset not in missing_offsets
        ],
        [min_offset, min_offset + 2, -1, 1],
        [max_offset - 2, max_offset],
    ]
    messages = [
        message(None, offset % 1000, partition_id=partition_id, msg_offset=offset)
        for partition_id, offsets in enumerate(partitions)
        for offset in offsets
    ]
    expected = []
    for previous, current in itertools.pairwise(messages):
        gap_start = previous["msg_offset"] + 1
        gap_end = current["msg_offset"] - 1
        if previous["partition_id"] == current["partition_id"] and gap_start <= gap_end:
            times = previous["broker_time"], current["broker_time"]
            expected.append(
                (
                    "quotes",
                    previous["partition_id"],
                    gap_start,
                    gap_end,
                    gap_end - gap_start + 1,
                    *times,
                )
            )
    folder = write_data_dir(tmp_path, quote_messages=messages)
    assert_same_rows(queries.offset_gaps(spark, folder), expected)
