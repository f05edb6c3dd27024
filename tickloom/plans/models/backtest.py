"""Point-in-time backtest of the anomaly rule: alerts per scheduled refresh and their outcomes."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickloom.functions import clock, exact
from tickloom.functions.exact import MeanSums, SquareSums
from tickloom.plans.models.anomalies import SIGMAS

REFRESH_INTERVAL = timedelta(minutes=15)

_MEAN = MeanSums(*MeanSums._fields)
_SQUARES = SquareSums(*SquareSums._fields)


def backtest(
    snapshots: DataFrame, sigmas: float = SIGMAS, interval: timedelta = REFRESH_INTERVAL
) -> DataFrame:
    """Return the refreshes where a symbol's latest VWAP was anomalous, without look-ahead bias.

    ``next_vwap`` is the VWAP at the next refresh, or null if that refresh had no new VWAP.
    ``reversion_pct`` is the percentage move from ``vwap`` to ``next_vwap`` toward the mean.
    """
    by_refresh = Window.partitionBy("symbol").orderBy("refresh_time")
    has_next = F.lead("refresh_time").over(by_refresh) == clock.shift(
        "refresh_time", interval
    )
    signed_pct_scale = F.expr("if(vwap > mean_vwap, -100, 100)")
    reversion_pct = signed_pct_scale * exact.relative_change("next_vwap", "vwap")
    return (
        _compute_running_baselines(
            snapshots.dropna(subset=["symbol", "vwap"]), interval
        )
        .withColumn("next_vwap", F.when(has_next, F.lead("vwap").over(by_refresh)))
        .filter(exact.exceeds_deviation("vwap", "mean_vwap", "stddev_vwap", sigmas))
        .withColumn(
            "reversion_pct", F.when(F.expr("vwap > 0 AND next_vwap > 0"), reversion_pct)
        )
    )


def _compute_running_baselines(snapshots: DataFrame, interval: timedelta) -> DataFrame:
    """Compute the latest VWAP and cumulative statistics per symbol and refresh with new rows.

    Snapshots are pre-aggregated per refresh to reduce the input to the running totals.
    """
    sums = dict(zip(_MEAN + _SQUARES, MeanSums.of("vwap") + SquareSums.of("vwap")))
    refresh_time = clock.shift(clock.floor_time("processed_at", interval), interval)
    summaries = snapshots.groupBy("symbol", refresh_time.alias("refresh_time")).agg(
        F.expr("max_by(vwap, struct(window_start, processed_at)) AS newest"),
        F.expr(
            "struct(count(vwap) AS size, avg(vwap) AS mean, var_pop(vwap) AS variance) AS own"
        ),
        *(F.expr(sql).alias(name) for name, sql in sums.items()),
    )
    by_refresh = Window.partitionBy("symbol").orderBy("refresh_time")
    # Center on the first mean to keep the squared terms small and avoid catastrophic cancellation.
    offset = F.col("own.mean") - F.first("own.mean").over(by_refresh)
    moments = {
        "drift": "own.size * offset",
        "scatter": "own.size * (own.variance + offset * offset)",
    }
    running_sums = {
        name: F.sum(F.expr(moments.get(name, name))).over(by_refresh)
        for name in sums | moments
    }
    stddev = "sqrt(try_divide(greatest(scatter - drift * drift / size, 0), size - 1))"
    return (
        summaries.withColumn("offset", offset)
        .withColumns(running_sums)
        .withColumn("stddev", F.expr(stddev))
        .select(
            "symbol",
            "refresh_time",
            F.col("newest").alias("vwap"),
            _MEAN.rounded_mean().alias("mean_vwap"),
            _SQUARES.rounded_stddev("stddev", "estimate / size").alias("stddev_vwap"),
        )
    )
