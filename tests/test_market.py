"""Tests for market queries that return approximate or sampled results."""

from __future__ import annotations

import statistics
from collections import Counter, defaultdict

import pytest

from tests.compare import assert_quantile, collect_rows
from tickloom.plans.market import queries
from tickloom.sources import raw


@pytest.fixture
def trades(spark, any_dir) -> list[tuple]:
    valid_df = raw.timed_trades(spark, any_dir)
    return collect_rows(valid_df.select("symbol", "event_time", "price", "trade_size"))


def test_price_quantiles_are_within_rank_error_bound(spark, any_dir, trades):
    prices = defaultdict(list)
    for symbol, time, price, _ in trades:
        prices[symbol, time.date()].append(price)
    for symbol, day, count, *estimates in collect_rows(
        queries.approx_price_quantiles(spark, any_dir)
    ):
        values = prices.pop((symbol, day))
        assert count == len(values)
        for estimate, quantile in zip(estimates, (0.05, 0.5, 0.95), strict=True):
            assert_quantile(estimate, values, quantile, error=0.005)
    assert not prices


def test_stratified_sample_is_unbiased_and_weighted_per_symbol(spark, any_dir, trades):
    sample = collect_rows(queries.trade_sample(spark, any_dir))
    assert Counter(row[:4] for row in sample) <= Counter(trades)

    times_by_symbol = defaultdict(list)
    for symbol, time, _, _ in trades:
        times_by_symbol[symbol].append(time)
    sizes = {symbol: min(len(times), 100) for symbol, times in times_by_symbol.items()}
    weights = Counter((symbol, weight) for symbol, *_, weight in sample)
    assert weights == {
        (symbol, len(times_by_symbol[symbol]) / n): n for symbol, n in sizes.items()
    }

    residuals = []
    for symbol, times in times_by_symbol.items():
        if len(times) > 100:
            median = statistics.median_low(times)
            expected_fraction = statistics.fmean(time < median for time in times)
            residuals += [
                (row[1] < median) - expected_fraction
                for row in sample
                if row[0] == symbol
            ]
    assert abs(statistics.fmean(residuals)) < 2 / len(residuals) ** 0.5
