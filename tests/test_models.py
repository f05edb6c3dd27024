"""Tests for the data models, using hand-computed examples, and for the model build."""

from __future__ import annotations

import pytest

from tests.compare import assert_same_rows, collect_rows
from tests.rows import at, make_snapshot, make_snapshots_df, trade, make_trades_df
from tickloom.plans.models import build
from tickloom.plans.models.anomalies import anomaly_mart
from tickloom.plans.models.metrics import window_metrics
from tickloom.plans.models.performance import performance_mart
from tickloom.plans.models.staging import stage_metrics, stage_trades

ONE_OUTLIER = [make_snapshot(f"14:3{n}:00") for n in range(9)] + [
    make_snapshot("14:39:00", 100.0)
]


def test_trade_falls_in_two_sliding_windows_with_exclusive_end(spark):
    trades = [trade("00:00:45", 10.0, 1), trade("00:01:00", 20.0, 3), trade(None)]
    assert_same_rows(
        window_metrics(make_trades_df(spark, trades)),
        [
            (at("00:00:00"), at("00:01:00"), "A", 10.0, 10.0, 10.0, 10.0, 1, 1),
            (at("00:00:30"), at("00:01:30"), "A", 17.5, 15.0, 10.0, 20.0, 4, 2),
            (at("00:01:00"), at("00:02:00"), "A", 20.0, 20.0, 20.0, 20.0, 3, 1),
        ],
    )


def test_window_metrics_do_not_filter_invalid_trades(spark):
    trades = [
        trade(price=5.0, size=0, symbol="no volume"),
        trade(price=5.0, size=10, symbol=None),
        trade(price=None, size=10, symbol=None),
    ]
    metrics = window_metrics(make_trades_df(spark, trades)).select(
        "symbol", "vwap", "avg_price"
    )
    assert_same_rows(metrics, [("no volume", None, 5.0), (None, 2.5, 5.0)] * 2)


def test_staging_keeps_only_valid_trades(spark):
    invalid_fields = [
        {"price": 0.0},
        {"price": -1.0},
        {"price": None},
        {"size": 0},
        {"symbol": None},
    ]
    trades = [
        trade(None, 2.5, 4, ""),
        *(trade(**overrides) for overrides in invalid_fields),
    ]
    staged = stage_trades(make_trades_df(spark, trades))
    assert collect_rows(staged.select("symbol", "trade_value")) == [("", 10.0)]


def test_performance_mart_counts_every_snapshot(spark):
    snapshots = [
        make_snapshot(
            "14:59:30", 10.0001, min_price=9.0, max_price=11.0, avg_price=10.0
        ),
        make_snapshot("14:59:30", 10.0002, avg_price=0.0, processed_at=at("15:01:00")),
        make_snapshot(symbol=None),
    ]
    mart = performance_mart(stage_metrics(make_snapshots_df(spark, snapshots)))
    assert collect_rows(mart) == [
        ("A", at("14:00:00"), 10.0002, 5.0, 9.0, 11.0, 2, 2, 20.0, 2.0)
    ]


def test_anomalies_require_nonzero_variance(spark):
    constant_snapshots = [
        make_snapshot(symbol="single"),
        *[make_snapshot(vwap=0.1, symbol="flat")] * 5,
    ]
    snapshots = make_snapshots_df(
        spark, [*ONE_OUTLIER, make_snapshot(vwap=None), *constant_snapshots]
    )
    assert collect_rows(anomaly_mart(stage_metrics(snapshots))) == [
        (at("14:39:00"), at("14:40:00"), "A", 100.0, 19.0, 28.4605, 81.0, True)
    ]


def test_rebuild_overwrites_marts_and_publishes_all_models(spark, warehouse):
    for snapshots in ([make_snapshot(symbol="gone")], ONE_OUTLIER):
        sources = {
            "raw_trades": make_trades_df(spark, [trade()]),
            "raw_trade_metrics": make_snapshots_df(spark, snapshots),
        }
        build.build_all(sources.get, warehouse)
    assert [spark.table(model.name).count() for model in build.MODELS] == [1, 10, 1, 1]
    assert collect_rows(warehouse.performance_mart.read().select("symbol")) == [("A",)]


def test_model_failure_skips_only_downstream_models(spark, warehouse):
    sources = {
        "raw_trades": make_trades_df(spark, [trade(symbol="still built")]),
        "raw_trade_metrics": make_snapshots_df(spark, ONE_OUTLIER).drop("max_price"),
    }
    with pytest.raises(build.BuildFailed) as exc_info:
        build.build_all(sources.get, warehouse)
    assert list(exc_info.value.failed) == ["stg_trade_metrics"]
    assert exc_info.value.skipped == ["mart_symbol_performance", "mart_anomalies"]
    assert spark.table("stg_trades").first().symbol == "still built"
    assert not warehouse.performance_mart.exists()
