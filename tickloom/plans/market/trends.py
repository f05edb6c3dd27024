"""Moving averages over VWAP series with one row per symbol and ``window_start``."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickloom.functions import clock
from tickloom.operators.smoothing import ewma
from tickloom.operators.trailing import TrailingWindow

AVERAGE_MINUTES = (5, 60)
EWMA_ALPHA = 0.1


def build_trailing_window(lookback: timedelta) -> TrailingWindow:
    """Build a per-symbol trailing window in microseconds, using time buckets of at least a day."""
    lookback_us = clock.micros(lookback)
    bucket_us = clock.micros(max(clock.DAY, 8 * lookback))
    return TrailingWindow(
        ["symbol"], "unix_micros(window_start)", lookback_us, bucket_us
    )


def rolling_averages(
    series: DataFrame, minutes: Sequence[int] = AVERAGE_MINUTES
) -> DataFrame:
    """Add the mean VWAP and window count over each trailing time range in ``minutes``."""
    trailing_window = build_trailing_window(max(minutes) * clock.MINUTE)
    columns = {}
    for length in minutes:
        frame = trailing_window.frame(1 - clock.micros(length * clock.MINUTE))
        columns[f"avg_{length}m"] = F.avg("vwap").over(frame)
        columns[f"windows_{length}m"] = F.count("*").over(frame)
    return trailing_window.add(series, columns)


def compute_ewma_vwap(series: DataFrame, alpha: float = EWMA_ALPHA) -> DataFrame:
    """Compute the EWMA of positive VWAPs. Weights decay per row, regardless of time gaps."""
    return ewma(series.filter("vwap > 0"), ["symbol"], "window_start", "vwap", alpha)
