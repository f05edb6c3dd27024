"""Detect calm and turbulent regimes with a two-state hidden Markov model.

A window's move is the absolute log change of its VWAP divided by the square root of elapsed time.
Normalized by the symbol's median move, it follows a Student's t distribution with one scale per
regime; the heavy tails keep a single outlier from forcing a regime switch. Overlapping windows
often contain the same trades, so an unchanged VWAP is treated as a missing observation. All symbols
share one model, which is fitted by expectation-maximization (Baum-Welch) until convergence.

A symbol's history is one continuous sequence, but no task holds more than a day of its windows:
each day is reduced to a few 2 x 2 matrices, which are then multiplied in order per symbol.
"""

from __future__ import annotations

import logging
import sys
from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickloom.functions import clock
from tickloom.operators.lookup import build_lookup
from tickloom.sources.folders import cached, materialize

# Pickle the NumPy helpers by value so executors don't need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

log = logging.getLogger(__name__)

TOLERANCE = 0.002
DEGREES_OF_FREEDOM = 4

_VALUES_PER_STEP = 100_000
# Array shape for a segment of consecutive windows: its emission-weighted transition matrix,
# followed by that matrix weighted by each of the four sufficient statistics per regime.
_STRETCH = (1 + 4 * 2, 2, 2)


class RegimeModel(NamedTuple):
    """Hidden Markov model parameters. Each field is ordered as (calm, turbulent)."""

    scale: np.ndarray
    persistence: np.ndarray

    def steady_state(self) -> np.ndarray:
        """Return the stationary distribution over regimes."""
        switch_probs = 1 - self.persistence
        return switch_probs[::-1] / switch_probs.sum()


def label_regimes(windows: DataFrame) -> DataFrame:
    """Compute ``move_bps``, ``regime`` and ``turbulent_probability`` for each window.

    Labels use the symbol's full history, including later windows. The regime of a window with no
    observed move is inferred from its neighbours.
    """
    days = build_daily_sequences(windows)
    model = fit(days)

    def compute_day_boundaries(segments: np.ndarray, row_ids: np.ndarray) -> np.ndarray:
        boundaries = np.tile([*model.steady_state(), 1, 1], (row_ids[-1] + 1, 1))
        return _forward_backward(segments[:, 0], row_ids, boundaries)

    def compute_turbulent_probs(
        sizes: np.ndarray, row_ids: np.ndarray, boundaries: np.ndarray
    ) -> np.ndarray:
        transitions = _build_window_segments(sizes, model)[:, 0]
        forward, backward = np.hsplit(
            _forward_backward(transitions, row_ids, boundaries), 2
        )
        posterior = (forward[:, None] @ transitions)[:, 0] * backward
        return posterior[:, 1] / posterior.sum(axis=1)

    day_boundaries = (
        _build_symbol_histories(days, model)
        .withColumn(
            "around", _make_element_udf(compute_day_boundaries, _STRETCH)("stretches")
        )
        .selectExpr(
            "symbol",
            "inline(transform(days, (d, n) -> (d, slice(around, 4 * n + 1, 4))))",
        )
        .toDF("symbol", "day", "around")
    )
    return (
        days.join(day_boundaries, ["symbol", "day"])
        .select(
            "symbol",
            "moves",
            _make_element_udf(compute_turbulent_probs, ())("sizes", "around").alias(
                "chance"
            ),
        )
        .selectExpr("symbol", "inline(arrays_zip(moves, chance))")
        .selectExpr(
            "symbol",
            "moves.window_start",
            "moves.vwap",
            "moves.move_bps",
            "if(chance > 0.5, 'turbulent', 'calm') AS regime",
            "chance AS turbulent_probability",
        )
    )


def build_daily_sequences(windows: DataFrame) -> DataFrame:
    """Return one row per symbol and day with its windows (at most 2,880) in time order."""
    day = clock.utc_date("window_start").alias("day")
    windows = windows.select("symbol", "window_start", "vwap", day)
    valid_price = F.expr("if(vwap > 0, struct(window_start, vwap), NULL)")
    prev_close = F.lag(F.max(valid_price)).over(
        Window.partitionBy("symbol").orderBy("day")
    )
    closes = (
        windows.where("vwap > 0")
        .groupBy("symbol", "day")
        .agg(prev_close.alias("overnight"))
    )
    preceding_rows = (
        Window.partitionBy("symbol", "day")
        .orderBy("window_start")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    elapsed_minutes = (
        "(unix_micros(window_start) - unix_micros(previous.window_start)) / 6e7"
    )
    move = F.expr(f"1e4 * abs(ln(vwap) - ln(previous.vwap)) / sqrt({elapsed_minutes})")
    moves = (
        windows.join(closes, ["symbol", "day"], "left")
        .withColumn(
            "previous",
            F.coalesce(F.last(valid_price, True).over(preceding_rows), "overnight"),
        )
        .withColumn("move_bps", move)
        .drop("previous", "overnight")
    )
    size = "nullif(move_bps, 0) / typical"
    sorted_moves = f"sort_array(collect_list(struct(window_start, vwap, move_bps, {size} AS size)))"
    median_move = F.expr("percentile_approx(nullif(move_bps, 0), 0.5) AS typical")
    with cached(moves):
        return materialize(
            moves.join(
                build_lookup(moves.groupBy("symbol").agg(median_move)).rows, "symbol"
            )
            .groupBy("symbol", "day")
            .agg(F.expr(sorted_moves).alias("moves"))
            .selectExpr("symbol", "day", "moves", "moves.size AS sizes")
        )


def fit(days: DataFrame) -> RegimeModel:
    """Fit the model to the ``sizes`` of all days. Each EM step collects four sums per regime."""
    model = RegimeModel(scale=np.array([1.0, 3.0]), persistence=np.array([0.95, 0.9]))
    while not np.allclose(model, updated := _run_em_step(days, model), rtol=TOLERANCE):
        model = updated
    regime_order = np.argsort(updated.scale)
    model = RegimeModel(*(values[regime_order] for values in updated))
    log.info("regimes converged at %s", model)
    return model


def _run_em_step(days: DataFrame, model: RegimeModel) -> RegimeModel:
    def compute_stats(segments: np.ndarray, row_ids: np.ndarray) -> np.ndarray:
        totals = (model.steady_state() @ _merge_segments(segments, row_ids)).sum(
            axis=-1
        )
        return totals[:, 1:] / totals[:, :1]

    symbol_stats = _build_symbol_histories(days, model).select(
        _make_row_udf(compute_stats, _STRETCH)("stretches").alias("n")
    )
    sums = symbol_stats.selectExpr(
        *(f"zeroifnull(sum(n[{i}]))" for i in range(8))
    ).first()
    weight, squares, self_transitions, total_transitions = np.reshape(
        tuple(sums), (4, 2)
    )
    # A pseudo-observation at the previous scale keeps an unused regime well defined, and
    # Laplace smoothing keeps every transition probability above zero.
    return RegimeModel(
        np.sqrt((squares + model.scale**2) / (weight + 1)),
        (self_transitions + 1) / (total_transitions + 2),
    )


def _build_symbol_histories(days: DataFrame, model: RegimeModel) -> DataFrame:
    """Return each symbol's sorted ``days`` and their segments, flattened into ``stretches``."""
    segment_udf = _make_row_udf(
        lambda sizes, row_ids: _merge_segments(
            _build_window_segments(sizes, model), row_ids
        ),
        (),
    )
    return (
        days.select("symbol", "day", segment_udf("sizes").alias("stretch"))
        .groupBy("symbol")
        .agg(F.expr("sort_array(collect_list(struct(day, stretch))) AS history"))
        .selectExpr(
            "symbol", "history.day AS days", "flatten(history.stretch) AS stretches"
        )
    )


def _build_window_segments(sizes: np.ndarray, model: RegimeModel) -> np.ndarray:
    """Build one segment per window. NaN in ``sizes`` marks a missing observation."""
    (calm, turbulent), dof = model.persistence, DEGREES_OF_FREEDOM
    squares = np.nan_to_num(sizes[:, None] ** 2)
    weight = np.nan_to_num((dof + 1) / (dof + (sizes[:, None] / model.scale) ** 2))
    density = np.where(
        np.isnan(sizes[:, None]), 1, weight ** ((dof + 1) / 2) / model.scale
    )
    density /= density.sum(axis=1, keepdims=True)
    transitions = (
        np.array([[calm, 1 - calm], [1 - turbulent, turbulent]]) * density[:, None]
    )

    to_state = np.eye(2)[:, None, :]
    from_state = np.eye(2)[:, :, None]
    factors = [
        to_state * values[..., None, None] for values in (weight, weight * squares)
    ]
    factors += [from_state * to_state, from_state]
    return np.concatenate(
        [transitions[:, None] * factor for factor in [1, *factors]], axis=1
    )


def _merge_segments(segments: np.ndarray, row_ids: np.ndarray) -> np.ndarray:
    """Reduce each row's segments to one by repeatedly merging adjacent pairs."""
    while (has_next := np.append(row_ids[1:] == row_ids[:-1], False)).any():
        is_even = (np.arange(len(row_ids)) - np.searchsorted(row_ids, row_ids)) % 2 == 0
        left = np.flatnonzero(is_even & has_next)
        first, second = segments[left], segments[left + 1]
        merged = first @ second[:, :1]
        merged[:, 1:] += first[:, :1] @ second[:, 1:]
        segments[left] = merged / merged[:, :1].sum(axis=(2, 3), keepdims=True)
        segments = segments[is_even]
        row_ids = row_ids[is_even]
    return segments


def _forward_backward(
    transitions: np.ndarray, row_ids: np.ndarray, boundaries: np.ndarray
) -> np.ndarray:
    """Return the normalized forward and backward messages for each segment and regime.

    The forward message is the regime distribution before the segment; the backward message is the
    likelihood of all later observations. ``boundaries`` holds the same four values for each row's
    sequence as a whole.
    """
    forward = boundaries[row_ids, None, :2] @ _exclusive_prefix_products(
        transitions, row_ids
    )
    suffix_products = _exclusive_prefix_products(
        transitions[::-1].transpose(0, 2, 1), row_ids[::-1]
    )[::-1]
    messages = np.hstack([forward, boundaries[row_ids, None, 2:] @ suffix_products])
    return (messages / messages.sum(axis=2, keepdims=True)).reshape(-1, 4)


def _exclusive_prefix_products(matrices: np.ndarray, row_ids: np.ndarray) -> np.ndarray:
    """Return the exclusive prefix products of ``matrices`` per row ID, up to a scale factor."""
    products, stride = np.roll(matrices, 1, axis=0), 1
    products[np.diff(row_ids, prepend=-1) != 0] = np.eye(2)
    while len(left := np.flatnonzero(row_ids[stride:] == row_ids[:-stride])):
        combined = products[left] @ products[left + stride]
        products[left + stride] = combined / combined.sum(axis=(1, 2), keepdims=True)
        stride *= 2
    return products


def _make_row_udf(
    function: Callable[..., np.ndarray], shape: tuple
) -> Callable[..., Column]:
    """Wrap ``function(elements, row_ids)``, which returns one result per row, in a pandas UDF."""

    @F.pandas_udf("array<double>")
    def apply(arrays: pd.Series) -> pd.Series:
        results = (
            result for chunk in _parts(arrays, shape) for result in function(*chunk[:2])
        )
        return pd.Series([result.ravel() for result in results], dtype=object)

    return apply


def _make_element_udf(
    function: Callable[..., np.ndarray], shape: tuple
) -> Callable[..., Column]:
    """Like ``_make_row_udf``, but ``function`` returns one result per array element.

    Additional array columns are passed as 2-D arrays with one row per input row.
    """

    @F.pandas_udf("array<double>")
    def apply(*columns: pd.Series) -> pd.Series:
        results = []
        for elements, row_ids, index in _parts(columns[0], shape):
            flat = function(
                elements, row_ids, *(np.stack(column[index]) for column in columns[1:])
            )
            results += np.split(flat, np.flatnonzero(np.diff(row_ids)) + 1)
        return pd.Series([result.ravel() for result in results], dtype=object)

    return apply


def _parts(
    arrays: pd.Series, shape: tuple
) -> Iterator[tuple[np.ndarray, np.ndarray, pd.Index]]:
    """Yield bounded chunks of rows as (elements, row ID of each element, pandas index)."""
    for _, chunk in arrays.groupby(arrays.map(len).cumsum() // _VALUES_PER_STEP):
        elements = [np.asarray(array, float).reshape(-1, *shape) for array in chunk]
        row_ids = np.repeat(np.arange(len(chunk)), [len(row) for row in elements])
        yield np.concatenate(elements), row_ids, chunk.index
