"""Tiled correlation matrix computation for many series with missing values."""

from __future__ import annotations

import math
import sys

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickloom.operators.slices import get_shuffle_partitions
from tickloom.sources.folders import materialize

# Pickle the tile function by value so executors don't need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

SERIES_PER_BAND = 128
POINTS_PER_BAND = 2_000_000

_PAIRS_SCHEMA = "series_a string, series_b string, shared bigint, correlation double"


def pairwise_correlations(
    points: DataFrame,
    min_shared_steps: int,
    series_per_band: int = SERIES_PER_BAND,
    at_least: float = -1.0,
) -> DataFrame:
    """Compute the Pearson correlation of each pair of series over their shared steps.

    ``points`` has one ``value`` per ``series`` and ``step``. The result has ``series_a`` <
    ``series_b``, ``shared`` and ``correlation`` for pairs with at least ``min_shared_steps`` shared
    steps, over which neither series is constant. Correlations below ``at_least`` are filtered out
    within the task.

    A self-join on step would emit every pair once per step. Instead, series are hashed into bands
    of bounded size, and each task computes the matrix tile for two bands with vectorized
    operations. Only one row, the result, is produced per pair.
    """
    points = materialize(points.select("series", "step", "value"))
    num_bands = _compute_band_count(points, series_per_band)
    num_partitions = min(
        num_bands * (num_bands + 1) // 2, get_shuffle_partitions(points)
    )

    def correlate(key: tuple, tile: pd.DataFrame) -> pd.DataFrame:
        pairs = _correlate_tile(tile, key[0] == key[1], min_shared_steps)
        return pairs[pairs["correlation"] >= at_least]

    return (
        points.selectExpr(
            "*",
            f"pmod(hash(series), {num_bands}) AS band",
            f"explode(sequence(0, {num_bands - 1})) AS other",
        )
        .selectExpr(
            "*",
            "least(band, other) AS tile_row",
            "greatest(band, other) AS tile_column",
        )
        .repartition(num_partitions, "tile_row", "tile_column")
        .groupBy("tile_row", "tile_column")
        .applyInPandas(correlate, _PAIRS_SCHEMA)
    )


def _compute_band_count(points: DataFrame, series_per_band: int) -> int:
    """Return the number of hash bands needed for each band to fit in a task's memory."""
    num_series, num_points = points.agg(
        F.approx_count_distinct("series"), F.count("*")
    ).first()
    return max(
        1, math.ceil(max(num_series / series_per_band, num_points / POINTS_PER_BAND))
    )


def _correlate_tile(
    tile: pd.DataFrame, on_diagonal: bool, min_shared_steps: int
) -> pd.DataFrame:
    pivoted = tile.pivot(index="series", columns="step", values="value").sort_index()
    names = pivoted.index.to_numpy()
    values = pivoted.to_numpy()
    bands = tile.groupby("series")["band"].first().reindex(names).to_numpy()
    has_value = ~np.isnan(values)
    results = []
    for row in range(len(names)):
        step_mask = has_value[row]
        shared_counts = has_value[:, step_mask].sum(axis=1)
        is_candidate = (shared_counts >= max(min_shared_steps, 2)) & (
            on_diagonal | (bands != bands[row])
        )
        candidates = np.flatnonzero(is_candidate[row + 1 :]) + row + 1
        right = values[candidates][:, step_mask]
        left = np.where(np.isnan(right), np.nan, values[row, step_mask])
        correlation = _pearson(left, right)
        is_defined = ~np.isnan(correlation)
        candidates = candidates[is_defined]
        results.append(
            (
                np.full(len(candidates), row),
                candidates,
                shared_counts[candidates],
                correlation[is_defined],
            )
        )
    left_idx, right_idx, shared_counts, correlation = map(np.concatenate, zip(*results))
    return pd.DataFrame(
        {
            "series_a": names[left_idx],
            "series_b": names[right_idx],
            "shared": shared_counts,
            "correlation": correlation,
        }
    )


def _pearson(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Correlate two matrices with the same NaN mask row by row. Constant rows return NaN."""
    x, y = _centre_rows(left), _centre_rows(right)
    with np.errstate(invalid="ignore"):
        ratio = (x * y).sum(axis=1) / np.sqrt((x * x).sum(axis=1) * (y * y).sum(axis=1))
    return np.clip(ratio, -1.0, 1.0)


def _centre_rows(values: np.ndarray) -> np.ndarray:
    # Subtract the minimum first so a constant row is exactly zero; its mean may have rounding error.
    shifted = values - np.nanmin(values, axis=1, keepdims=True)
    return np.nan_to_num(shifted - np.nanmean(shifted, axis=1, keepdims=True))
