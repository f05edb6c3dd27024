"""Query tests on small synthetic datasets with hand-calculated expected results."""

from __future__ import annotations

import math
from datetime import timedelta

import pytest

from tests.compare import assert_same_rows
from tests.rows import at, write_data_dir, message, quote, make_snapshot, trade
from tickloom.catalog import QUERIES
from tickloom.plans.quality.checks import ChecksFailed

TRACKED_SYMBOLS = [{"symbol": symbol, "base_price": 1.0} for symbol in "ABC"]


@pytest.fixture
def run(spark, tmp_path):
    return lambda name, **tables: QUERIES[name](
        spark, write_data_dir(tmp_path, **tables)
    )


def make_minute_trades(
    prices: list[float], start: str = "14:00:00", **overrides
) -> list[dict]:
    return [
        trade(at(start) + timedelta(minutes=n), price, **overrides)
        for n, price in enumerate(prices)
    ]


def test_symbol_coverage_assigns_all_four_statuses(run):
    result = run(
        "symbol_coverage",
        tracked_symbols=TRACKED_SYMBOLS,
        raw_trades=[
            trade(symbol=symbol, price=-1.0) for symbol in ("A", "A", "c", None)
        ],
        raw_quotes=[quote(symbol=symbol) for symbol in "AB"],
    )
    expected = [("A", 2, 1, "covered"), ("B", 0, 1, "partial"), ("C", 0, 0, "missing")]
    assert_same_rows(result, [*expected, ("c", 1, 0, "untracked")])


def test_hourly_spread_is_time_weighted(run):
    quotes = [quote("14:20:00", 10.0, 10.1), quote("14:20:00", 9.0, 9.9)]
    quotes += [quote("14:30:00", 10.0, 10.0), quote("14:50:00", 10.0, 10.5)]
    # The spread is 0.1 for 30 minutes and 0.5 for 10 minutes.
    expected = [("A", at("14:00:00"), 3, 0.5, 0.2)]
    assert_same_rows(run("quote_spread_hourly", raw_quotes=quotes), expected)


def test_execution_quality_is_measured_against_mid_price(run):
    trades = [
        trade("14:30:00", 100.0, 2),
        trade("14:30:30", 101.0),
        trade("14:31:00", 97.0),
    ]
    trades.append(trade("14:31:01", 100.0))
    result = run(
        "execution_quality", raw_trades=trades, raw_quotes=[quote(bid=99.0, ask=101.0)]
    )
    # Effective spreads: two shares at 0 bps, one at 200 bps and one at 600 bps.
    assert_same_rows(result, [("X", at("14:30:00").date(), 4, 3, 1, 1, 200.0)])


def test_price_outliers_exceed_five_median_absolute_deviations(run):
    prices = [9.5, 9.9, 9.9, 9.9, 10.0, 10.0, 10.1, 10.1, 10.1, 10.51]
    trades = make_minute_trades(prices) + make_minute_trades(
        prices[1:], symbol="too few"
    )
    expected = [("A", at("14:09:00"), 10.51, 1, 10.0, 0.1)]
    assert_same_rows(run("robust_price_outliers", raw_trades=trades), expected)


def test_sigma_clipping_removes_outlier_masked_by_larger_outlier(run):
    vwaps = [9.0, 11.0] * 10 + [10.0, 30.0, 1000.0]
    snapshots = [
        make_snapshot(tick["event_time"], tick["price"])
        for tick in make_minute_trades(vwaps)
    ]
    expected = [("A", 2, 21, 2, 10.0, 1.0)]
    assert_same_rows(run("sigma_clipped_stats", raw_trade_metrics=snapshots), expected)


def test_longer_watermark_delays_drop_fewer_window_updates(run):
    late_times = ["14:29:45", "14:29:15", "14:27:45", "14:00:00", None]
    messages = [message(trade("14:30:00"))]
    messages += [
        message(trade(t), n, broker_time=at("14:30:30"))
        for n, t in enumerate(late_times, start=1)
    ]
    assert_same_rows(
        run("watermark_loss", trade_messages=messages),
        [(0, 5, 1, 3), (30, 5, 1, 2), (120, 5, 1, 1), (600, 5, 0, 1), (3600, 5, 0, 0)],
    )


def test_ten_minute_freshness_window_has_inclusive_bounds(run):
    load_times = ["14:04:59", "14:05:00", "14:15:00", "14:15:01"]
    history = run(
        "freshness_history",
        raw_trades=[trade(loaded_at=at(time)) for time in load_times],
    )
    check_times = [at("00:00:00") + timedelta(minutes=15 * n) for n in range(96)]
    before = [(t, 0, 0, False) for t in check_times[:57]]
    after = [(t, 0, 4, False) for t in check_times[58:]]
    assert_same_rows(history, [*before, (at("14:15:00"), 2, 3, True), *after])


def test_beta_is_measured_against_mean_market_return(run):
    levels = [0, 1, 3, 2, 2, 5, 4, 1, 0, 2, 3]
    trades = [
        trade(f"{hour:02}:00:00", math.exp(slope * level / 100), symbol=symbol)
        for symbol, slope in {"A": 1, "B": 2, "C": 3}.items()
        for hour, level in enumerate(levels)
    ]
    expected = [
        (symbol, 10, 0.0, beta, 1.0)
        for symbol, beta in {"A": 0.5, "B": 1.0, "C": 1.5}.items()
    ]
    assert_same_rows(run("market_beta", raw_trades=trades), expected)


def test_top_movers_breaks_ties_by_symbol_and_keeps_top_five(run):
    moves = {"F": (0.3, 0.33), "G": (1.0, 1.0), "H": (4.0, 3.0), "I": (1.0, 2.0)}
    moves |= dict.fromkeys("ABCD", (10.0, 11.0))
    trades = [
        tick
        for symbol, prices in moves.items()
        for tick in make_minute_trades(prices, symbol=symbol)
    ]
    ranked = [("up", 1, "I", 100.0), ("down", 1, "H", -25.0)]
    ranked += [
        ("up", rank, symbol, 10.0) for rank, symbol in enumerate("ABCD", start=2)
    ]
    assert_same_rows(
        run("top_movers", raw_trades=trades),
        [
            (at("14:00:00"), direction, rank, symbol, *moves[symbol], pct)
            for direction, rank, symbol, pct in ranked
        ],
    )


def test_anomaly_backtest_has_no_lookahead_bias(run):
    baseline = [
        make_snapshot(tick["event_time"]) for tick in make_minute_trades([10.0] * 8)
    ]
    # The second snapshot is processed exactly on the 15-minute boundary, so it is not visible until the next refresh.
    price_moves = [make_snapshot("14:10:00", 19.0), make_snapshot("14:14:00", 9.5)]
    result = run("anomaly_backtest", raw_trade_metrics=baseline + price_moves)
    assert_same_rows(result, [("A", at("14:15:00"), 19.0, 11.0, 3.0, 9.5, 50.0)])


def test_warehouse_report_returns_failures_or_raises_in_strict_mode(
    spark, tmp_path, warehouse
):
    ticks = [trade(price=10.0), trade(price=20.0, size=3), trade(symbol="B", size=0)]
    ticks += [trade(None, symbol="stray"), None]
    messages = map(message, ticks, range(len(ticks)))
    folder = write_data_dir(
        tmp_path, trade_messages=messages, tracked_symbols=TRACKED_SYMBOLS
    )
    with pytest.raises(ChecksFailed, match="accepted_values"):
        QUERIES["live_warehouse_report"](
            spark, folder, warehouse.root.path, strict=True
        )
    assert_same_rows(
        QUERIES["live_warehouse_report"](spark, folder, warehouse.root.path),
        [
            ("A", 17.5, 8, 10.0, 66.6667, 0, 0),
            ("B", None, 0, 0.0, 0.0, 2, 0),
            ("stray", None, None, None, None, 0, 1),
        ],
    )
