"""Outlier detection with baselines that are robust to drift and extreme values."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickloom.functions import clock, exact
from tickloom.operators.keyed import get_latest_per_key
from tickloom.operators.lookup import build_lookup
from tickloom.plans.market.trends import build_trailing_window
from tickloom.sources.folders import cached


def detect_rolling_anomalies(
    series: DataFrame,
    lookback: timedelta = clock.HOUR,
    min_windows: int = 10,
    sigmas: float = 2,
) -> DataFrame:
    """Return windows whose VWAP is an outlier relative to the symbol's preceding ``lookback``."""
    trailing_window = build_trailing_window(lookback)
    return (
        trailing_window.add(
            series, {"baseline": trailing_window.preceding_moments("vwap")}
        )
        .filter(F.col("baseline.count") >= min_windows)
        .filter(exact.is_outlier("vwap", "baseline", sigmas))
        .selectExpr(
            *series.columns,
            "baseline.count AS baseline_windows",
            "baseline.mean AS mean_vwap",
            "baseline.stddev AS stddev_vwap",
        )
    )


def detect_price_outliers(
    trades: DataFrame, min_trades: int = 10, mads: float = 5
) -> DataFrame:
    """Return trades over ``mads`` median absolute deviations from the symbol's hourly median price.

    Both medians are exact. They are computed from each hour's histogram of price levels, so the
    work after the first aggregation scales with the number of distinct prices, not of trades.
    """
    hour_keys = ["symbol", "hour"]
    columns = ["symbol", "event_time", "price", "trade_size"]
    trades = trades.select(
        *columns, clock.floor_time("event_time", clock.HOUR).alias("hour")
    )
    levels = _with_weighted_median(
        trades.groupBy(*hour_keys, "price").count(), hour_keys, "price", "median_price"
    )
    levels = levels.withColumn(
        "distance", F.abs(exact.difference("price", "median_price"))
    )
    medians = (
        _with_weighted_median(levels, hour_keys, "distance", "mad")
        .groupBy(*hour_keys, "median_price", "mad")
        .agg(F.sum("count").alias("trades"))
        .filter(F.col("trades") >= min_trades)
    )
    return (
        trades.join(build_lookup(medians).rows, hour_keys)
        .filter(exact.exceeds_deviation("price", "median_price", "mad", mads))
        .select(*columns, "median_price", "mad")
    )


def compute_sigma_clipped_baselines(
    series: DataFrame, sigmas: float = 3, max_iterations: int = 10
) -> DataFrame:
    """Compute each symbol's VWAP mean and standard deviation with iterative sigma clipping.

    The retained values always form an interval, so the state between iterations is one row per
    symbol. Each iteration scans the values and aggregates the symbols that changed in the last one.
    """
    aggregates = [
        exact.moments("vwap").alias("kept"),
        F.min("vwap").alias("low"),
        F.max("vwap").alias("high"),
    ]
    is_inlier = F.expr("vwap BETWEEN low AND high") & ~exact.is_outlier(
        "vwap", "kept", sigmas
    )
    with cached(series.select("symbol", "vwap")) as values:
        states = [build_lookup(values.groupBy("symbol").agg(*aggregates))]
        while len(states) <= max_iterations and not states[-1].is_empty:
            clipped = (
                values.join(states[-1].rows, "symbol")
                .filter(is_inlier)
                .groupBy("symbol", F.col("kept.count").alias("count_before"))
                .agg(*aggregates)
            )
            states.append(
                build_lookup(
                    clipped.filter("kept.count < count_before").drop("count_before")
                )
            )
    history = (
        state.rows.selectExpr(
            "symbol",
            f"{iteration} AS rounds",
            "kept.count AS kept_windows",
            "kept.mean AS mean_vwap",
            "kept.stddev AS stddev_vwap",
        )
        for iteration, state in enumerate(states)
    )
    removed = F.expr("max(kept_windows) - min(kept_windows) AS removed_windows")
    final = get_latest_per_key(
        reduce(DataFrame.unionByName, history), ["symbol"], "rounds", removed
    )
    return final.select(
        "symbol",
        "rounds",
        "kept_windows",
        "removed_windows",
        "mean_vwap",
        "stddev_vwap",
    )


def _with_weighted_median(
    levels: DataFrame, keys: Sequence[str], value_col: str, output_col: str
) -> DataFrame:
    """Add ``output_col`` with the median of ``value_col`` per key, weighted by ``count``."""
    key_window = Window.partitionBy(*keys)
    median_bounds = {
        "_lower": F.expr(f"min(if(2 * _through >= _total, {value_col}, NULL))").over(
            key_window
        ),
        "_upper": F.expr(f"min(if(2 * _through > _total, {value_col}, NULL))").over(
            key_window
        ),
    }
    return (
        levels.withColumn(
            "_through", F.sum("count").over(key_window.orderBy(value_col))
        )
        .withColumn("_total", F.sum("count").over(key_window))
        .withColumns(median_bounds)
        .select(*levels.columns, exact.midpoint("_lower", "_upper").alias(output_col))
    )
