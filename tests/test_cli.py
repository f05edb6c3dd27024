"""End-to-end tests for CLI arguments, output and exit codes."""

from __future__ import annotations

import json

from tests.compare import assert_same_rows, collect_rows
from tests.rows import write_data_dir, message, make_snapshot, trade
from tickloom.catalog import QUERIES
from tickloom.cli import main
from tickloom.streaming.alerts import alert_baselines


def test_list_prints_all_queries(capsys):
    assert main(["list"]) == 0
    assert set(QUERIES) <= set(capsys.readouterr().out.split())


def test_run_accepts_query_parameters_as_options(spark, tmp_path, capsys):
    input_dir = write_data_dir(
        tmp_path, raw_trade_metrics=[make_snapshot(avg_price=None)]
    )
    run_args = [
        "run",
        "performance_by_symbol",
        "--data-dir",
        input_dir,
        "--required",
        "--symbol",
    ]
    assert (
        main([*run_args, "a", "--out", str(tmp_path / "out"), "--format", "json"]) == 0
    )
    record = json.loads(
        "".join(part.read_text() for part in (tmp_path / "out").glob("part-*"))
    )
    assert (
        record["hour"] == "2026-01-12 14:00:00.000000" and record["avg_price"] is None
    )

    assert main([*run_args, "zzz"]) == 1
    assert "No data found for ZZZ" in capsys.readouterr().err


def test_stream_refresh_and_sql_end_to_end(spark, tmp_path, warehouse, capsys):
    ticks = [trade(price=10.0), trade(price=20.0, size=3), trade(symbol=None)]
    input_dir = write_data_dir(tmp_path, trade_messages=map(message, ticks, range(3)))
    warehouse_dir = warehouse.root.path
    assert (
        main(
            [
                "stream",
                "--data-dir",
                input_dir,
                "--warehouse-dir",
                warehouse_dir,
                "--pace=backlog",
            ]
        )
        == 0
    )
    refresh_args = [
        "refresh",
        "--warehouse-dir",
        warehouse_dir,
        "--baselines",
        "--schema",
        "marts",
    ]
    assert main(refresh_args) == 1
    assert not warehouse.performance_mart.exists()
    assert main([*refresh_args, "--quarantine"]) == 0
    assert (
        spark.newSession().table("marts.mart_symbol_performance").first().avg_vwap
        == 17.5
    )
    assert alert_baselines(warehouse).read().first().mean_vwap == 17.5

    query = (
        "SELECT max(avg_vwap) + count(*) FROM mart_symbol_performance JOIN stg_trades"
    )
    assert (
        main(["sql", "--warehouse-dir", warehouse_dir, f"{query} USING (symbol)"]) == 0
    )
    assert "19.5" in capsys.readouterr().out


def test_data_tests_and_dashboard_run_on_streamed_data(
    spark, tmp_path, warehouse, capsys
):
    ticks = [trade(price=10.0), trade(price=20.0, size=3), trade(symbol="stray")]
    input_dir = write_data_dir(
        tmp_path,
        trade_messages=map(message, ticks, range(3)),
        tracked_symbols=[{"symbol": "A", "base_price": 10.0}],
    )
    warehouse_args = ["--warehouse-dir", warehouse.root.path]
    assert (
        main(["stream", "--data-dir", input_dir, *warehouse_args, "--pace=catch-up"])
        == 0
    )
    assert main(["refresh", *warehouse_args, "--test-against", input_dir]) == 1
    assert "accepted_values" in capsys.readouterr().err

    test_results = QUERIES["model_tests"](
        spark, input_dir, warehouse_dir=warehouse.root.path
    )
    assert sorted(collect_rows(test_results.select("failed_rows"))) == [(0,)] * 5 + [
        (1,)
    ]
    dashboard_df = QUERIES["dashboard_by_symbol"](
        spark, input_dir, marts_dir=warehouse.root.path
    )
    assert_same_rows(
        dashboard_df, [("A", 17.5, 8, 10.0, 66.6667), ("stray", 10.0, 2, 0.0, 0.0)]
    )

    assert (
        main(["compact", *warehouse_args]) == main(["obsolete", *warehouse_args]) == 0
    )
    (obsolete_path,) = capsys.readouterr().out.split()
    assert "/data_tests/commit=" in obsolete_path
