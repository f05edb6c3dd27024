"""Test the ML models on holdout accuracy and on recovering known patterns in synthetic series."""

from __future__ import annotations

import itertools
import math
import random
from datetime import timedelta

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tests.compare import assert_same_rows, collect_records, collect_rows
from tests.rows import (
    at,
    quote,
    make_quotes_df,
    make_snapshot,
    make_snapshots_df,
    trade,
    make_trades_df,
)
from tickloom.functions import clock
from tickloom.plans.learning import clusters, forecasts, oddness, queries, regimes
from tickloom.plans.market.bars import hourly_returns
from tickloom.plans.models.metrics import get_latest_snapshots
from tickloom.sources import raw

HOLDOUT_START = at("2026-01-15 00:00:00")


def to_pandas(df) -> pd.DataFrame:
    return pd.DataFrame(collect_records(df))


def area_under_curve(scores: pd.Series, labels: pd.Series) -> float:
    return (scores.rank()[labels].mean() - (labels.sum() + 1) / 2) / (~labels).sum()


def test_volatility_forecast_beats_previous_hour_baseline(spark, data_dir):
    trades = to_pandas(raw.timed_trades(spark, data_dir))
    prices = trades.groupby(["symbol", trades.event_time.dt.floor("h")]).price
    actual = (100 * (prices.max() - prices.min()) / prices.mean()).to_dict()
    expected = [
        (symbol, hour.to_pydatetime(), value, actual[symbol, hour - clock.HOUR])
        for (symbol, hour), value in actual.items()
        if hour >= HOLDOUT_START and (symbol, hour - clock.HOUR) in actual
    ]
    forecast = queries.volatility_forecast(spark, data_dir)
    assert_same_rows(forecast.drop("predicted_pct"), expected)

    predictions = to_pandas(forecast)
    mae = (
        predictions[["predicted_pct", "previous_pct"]]
        .sub(predictions.actual_pct, axis=0)
        .abs()
        .mean()
    )
    assert predictions.predicted_pct.between(0, math.inf, inclusive="left").all()
    assert mae.predicted_pct < 0.95 * mae.previous_pct


def test_forecast_matches_median_when_most_hours_have_price_spikes(spark):
    rng = random.Random(0)
    trades = []
    for symbol, hours in itertools.product("ABCDEFGHIJ", range(-200, 40)):
        time = HOLDOUT_START + hours * clock.HOUR
        max_price = rng.choices([100.1, 120.0], [1, 3])[0]
        trades += [trade(time, price, symbol=symbol) for price in (100.0, max_price)]
    hours = to_pandas(
        forecasts.forecast_volatility(make_trades_df(spark, trades), HOLDOUT_START)
    )
    assert hours.predicted_pct.median() == pytest.approx(
        hours.actual_pct.median(), rel=0.15
    )


def test_volatility_forecast_has_no_lookahead_bias(spark, data_dir):
    cutoff = clock.timestamp_lit(at("2026-01-15 18:00:00"))
    trades = raw.timed_trades(spark, data_dir)
    future_trades = trades.where(F.col("event_time") >= cutoff).withColumn(
        "price", F.lit(5000.0)
    )
    baseline, perturbed = (
        forecasts.forecast_volatility(df, HOLDOUT_START).where(F.col("hour") <= cutoff)
        for df in (trades, trades.unionByName(future_trades))
    )
    assert_same_rows(
        perturbed.drop("actual_pct"), collect_rows(baseline.drop("actual_pct"))
    )


def test_direction_model_meets_holdout_auc_and_brier_baselines(spark, data_dir):
    predictions = to_pandas(queries.quote_direction_model(spark, data_dir))
    assert len(predictions) >= 200
    model_auc, imbalance_auc = (
        area_under_curve(predictions[name], predictions.went_up)
        for name in ("up_probability", "imbalance")
    )
    assert model_auc >= imbalance_auc - 0.02
    assert (
        (predictions.up_probability - predictions.went_up) ** 2
    ).mean() <= predictions.went_up.var() + 0.005


def test_direction_examples_require_mid_price_change_in_next_minute(spark):
    quotes = [
        quote("14:30:10", 5.0, 6.0),
        quote("14:30:20", 0.1, 0.5),
        quote("14:31:00", 0.2, 0.4, bid_size=3),
        quote("14:32:00", 0.2, 0.5),
        quote("14:34:00", 0.1, 0.2),
    ]
    untrained_forecast = forecasts.forecast_direction(
        make_quotes_df(spark, quotes), at("00:00:00")
    )
    assert collect_rows(untrained_forecast) == [("A", at("14:31:00"), 0.5, True, 0.5)]


def test_symbols_are_assigned_to_nearest_centroid(spark, any_dir):
    trades = to_pandas(raw.timed_trades(spark, any_dir))
    counts = pd.crosstab(trades.symbol, trades.event_time.dt.hour)
    counts = counts[counts.sum(axis=1) >= 20]
    profiles = counts.div(counts.sum(axis=1), axis=0)
    result = queries.symbol_clusters(spark, any_dir)
    assignments = to_pandas(result).set_index("symbol").sort_index()
    assert assignments.trade_count.to_dict() == counts.sum(axis=1).to_dict()

    centroids = profiles.groupby(assignments.cluster_symbol).mean()
    distances = np.linalg.norm(
        profiles.to_numpy()[:, None] - centroids.to_numpy(), axis=2
    )
    assert list(centroids.index) == list(
        assignments.drop_duplicates("cluster_symbol").index
    )
    assert len(centroids) == 4
    assert assignments.distance.to_numpy() == pytest.approx(
        distances.min(axis=1), abs=1e-6
    )

    reordered = clusters.build_trading_profiles(
        raw.timed_trades(spark, any_dir).repartition(3)
    )
    assert_same_rows(clusters.cluster_symbols(reordered), collect_rows(result))


def test_cluster_count_does_not_exceed_distinct_profiles(spark):
    times = {"A": "14:00:00", "B": "15:00:00", "C": "14:30:00"}
    trades = make_trades_df(
        spark, [trade(time, symbol=name) for name, time in times.items()] * 20
    )
    assert_same_rows(
        clusters.cluster_symbols(clusters.build_trading_profiles(trades)),
        [("A", 20, "A", 0.0), ("B", 20, "B", 0.0), ("C", 20, "A", 0.0)],
    )


def test_factors_match_principal_components_of_returns(spark, any_dir):
    returns = to_pandas(hourly_returns(raw.timed_trades(spark, any_dir)))
    matrix = returns.pivot(index="hour", columns="symbol", values="log_return")
    matrix = matrix.dropna(axis=1, thresh=10).dropna(how="all").fillna(0.0)
    _, singular_values, vectors = np.linalg.svd(matrix - matrix.mean())

    factors = to_pandas(queries.return_factors(spark, any_dir))
    loadings = factors.pivot(index="factor", columns="symbol", values="loading")
    variance_ratios = factors.groupby("factor").variance_share.first().to_numpy()
    assert list(loadings.columns) == list(matrix.columns)
    assert np.abs(loadings.to_numpy() @ vectors[:3].T) == pytest.approx(
        np.eye(3), abs=1e-8
    )
    assert variance_ratios == pytest.approx(
        singular_values[:3] ** 2 / np.sum(singular_values**2)
    )


def test_injected_outlier_windows_get_highest_scores(spark):
    rng = random.Random(0)
    windows = []
    for i in range(400):
        count = rng.randint(10, 40)
        vwap = 100 + rng.gauss(0, 0.05)
        totals = {"trade_count": count, "total_volume": count * rng.randint(90, 110)}
        start = at("10:00:00") + i * clock.WINDOW_SLIDE
        windows.append(
            make_snapshot(
                start, vwap, max_price=vwap + rng.uniform(0.05, 0.15), **totals
            )
        )
    windows[100]["max_price"] = 120.0
    # Multivariate outlier: neither value is unusual on its own.
    windows[200] |= {"trade_count": 10, "total_volume": 4000}
    outlier_starts = {windows[100]["window_start"], windows[200]["window_start"]}
    windows.append(
        make_snapshot(symbol="new", vwap=None, total_volume=None, trade_count=24)
    )

    scored_df = oddness.score_outliers(
        oddness.build_window_features(make_snapshots_df(spark, windows))
    )
    scores = to_pandas(scored_df).set_index("window_start")
    assert len(scores) == len(windows) and np.isfinite(scores.outlier_score).all()
    assert set(scores.index[scores.is_outlier]) == outlier_starts
    assert scores.oddest_feature[min(outlier_starts)] == "range_pct"


def test_outlier_threshold_yields_target_rate(spark):
    inlier_scores = np.random.default_rng(0).lognormal(0.5, 0.6, 200_000)
    scores_df = spark.createDataFrame(pa.table({"score": inlier_scores}))
    flags = inlier_scores > oddness._estimate_threshold(
        scores_df, oddness.OUTLIER_SHARE
    )
    assert flags.mean() == pytest.approx(oddness.OUTLIER_SHARE, rel=0.1)


def test_realistic_windows_are_flagged_above_fitted_lognormal_threshold(
    spark, data_dir
):
    scores = to_pandas(queries.window_outlier_model(spark, data_dir))
    log_median, log_q3 = np.log(scores.outlier_score.quantile([0.5, 0.75]))
    threshold = max(
        oddness.NORMAL_SCORE,
        math.exp(log_median + 2.5758 * (log_q3 - log_median) / 0.6745),
    )
    assert scores.is_outlier.sum() == pytest.approx(
        (scores.outlier_score > threshold).sum(), rel=0.02
    )


def test_consecutive_outlier_windows_are_all_flagged(spark):
    rng = random.Random(0)
    windows = []
    for i in range(1000):
        count = rng.randint(10, 40)
        vwap = 100 + rng.gauss(0, 0.05)
        totals = {"trade_count": count, "total_volume": count * rng.randint(90, 110)}
        start = at("10:00:00") + i * clock.WINDOW_SLIDE
        windows.append(
            make_snapshot(
                start, vwap, max_price=vwap + rng.uniform(0.05, 0.15), **totals
            )
        )
    for window in (outliers := windows[500:520]):
        window["max_price"] = rng.uniform(110, 120)

    scored_df = oddness.score_outliers(
        oddness.build_window_features(make_snapshots_df(spark, windows))
    )
    scores = to_pandas(scored_df).set_index("window_start")
    assert set(scores.index[scores.is_outlier]) == {
        window["window_start"] for window in outliers
    }


def test_both_regimes_are_persistent_on_realistic_data(spark, data_dir):
    windows = get_latest_snapshots(raw.read_metric_snapshots(spark, data_dir))
    model = regimes.fit(regimes.build_daily_sequences(windows))
    assert (model.persistence > 0.5).all() and model.scale[1] > 3 * model.scale[0]


def test_day_boundary_does_not_affect_regime_labels(spark, monkeypatch):
    model = regimes.RegimeModel(np.array([1.0, 4.0]), np.array([0.9, 0.8]))
    monkeypatch.setattr(regimes, "fit", lambda daily_sequences: model)
    vwaps = [100 + (-1) ** n * (1 if 8 < n < 13 else 0.2) for n in range(20)]
    windows = [
        make_snapshot(at(start) + n * clock.WINDOW_SLIDE, vwap, symbol)
        for symbol, start in {"noon": "11:55:00", "night": "23:55:00"}.items()
        for n, vwap in enumerate(vwaps)
    ]
    labels = to_pandas(regimes.label_regimes(make_snapshots_df(spark, windows)))
    labels_by_symbol = labels.sort_values("window_start").groupby("symbol")
    night, noon = labels_by_symbol.turbulent_probability.agg(list)
    assert night == pytest.approx(noon)
    assert min(noon) < 0.1 and max(noon) > 0.9


@pytest.mark.parametrize("repeated_share", [0, 1 / 3])
def test_recovers_synthetic_regimes_for_low_and_high_volatility_symbols(
    spark, repeated_share
):
    rng = random.Random(0)
    windows = [make_snapshot(symbol="unpriced", vwap=None)]
    true_regimes = {}
    for symbol, scale in {"quiet": 1e-4, "lively": 1e-3}.items():
        vwap = 100.0
        for i in range(900):
            start = at("20:00:00") + i * timedelta(seconds=30)
            is_turbulent = i // 60 % 3 == 1
            true_regimes[symbol, start] = "turbulent" if is_turbulent else "calm"
            if not repeated_share or rng.random() > repeated_share:
                vwap *= math.exp(rng.gauss(0, scale * (5 if is_turbulent else 1)))
            windows.append(
                make_snapshot(
                    start, rng.choices([vwap, None, -1.0], [98, 1, 1])[0], symbol
                )
            )
    labels = collect_records(regimes.label_regimes(make_snapshots_df(spark, windows)))
    num_correct = sum(
        true_regimes.get((row["symbol"], row["window_start"])) == row["regime"]
        for row in labels
    )
    assert len(labels) == len(windows)
    assert all(0 <= row["turbulent_probability"] <= 1 for row in labels)
    assert num_correct > 0.93 * len(true_regimes)
