"""Test the operators against brute-force Python reference implementations."""

from __future__ import annotations

import itertools
import random
import statistics
from collections import Counter
from datetime import timedelta

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.compare import assert_same_rows, get_physical_plan, collect_rows
from tests.rows import at, frame
from tickloom.functions import clock
from tickloom.operators import pca
from tickloom.operators.asof import asof_join
from tickloom.operators.components import connected_components
from tickloom.operators.correlation import pairwise_correlations
from tickloom.operators.keyed import get_latest_per_key, semi_join, anti_join
from tickloom.operators.lookup import build_lookup
from tickloom.operators.pca import principal_components
from tickloom.operators.running import numbered, add_running_aggregates
from tickloom.operators.sampling import sample_per_key
from tickloom.operators.slices import SLICE_COLUMN, TimeSlices
from tickloom.operators.smoothing import ewma
from tickloom.operators.spans import sessionize
from tickloom.operators.trailing import TrailingWindow

EVENT_SCHEMA = {"key": "string", "time": "timestamp", "value": "double"}
POINT_SCHEMA = {"series": "string", "step": "bigint", "value": "double"}


def second(offset: float):
    return at("23:59:30") + timedelta(seconds=offset)


def make_time_slices(boundaries=(), crowded=()) -> TimeSlices:
    micros = (
        tuple(clock.epoch_micros(second(n)) for n in group)
        for group in (boundaries, crowded)
    )
    return TimeSlices("time", *micros)


def random_events(count: int, seed: int) -> list[tuple]:
    rng = random.Random(seed)
    keys = rng.choices("abc", [20, 4, 1], k=count)
    return [(key, second(rng.randrange(60)), float(rng.randrange(9))) for key in keys]


def random_points(series: int, steps: int) -> list[tuple]:
    rng = random.Random(3)
    cells = [
        cell
        for cell in itertools.product(range(series), range(steps))
        if rng.random() < 0.7
    ]
    return [(f"s{n:02}", step, rng.gauss(n % 3, 1 + n % 4)) for n, step in cells]


parametrize_slices = pytest.mark.parametrize(
    "slices",
    [
        make_time_slices(),
        make_time_slices(range(0, 70, 2)),
        make_time_slices([10, 40], crowded=[0, 20, 21, 59]),
    ],
    ids=["one slice", "many slices", "crowded instants"],
)


@parametrize_slices
def test_running_sum_and_max(spark, slices):
    events = random_events(300, seed=0)
    aggregates = {"total": (F.sum, F.col("value")), "peak": (F.max, F.col("value"))}
    expected = []
    for key, time, value in events:
        window_values = [v for k, t, v in events if k == key and t <= time]
        expected.append((key, time, value, sum(window_values), max(window_values)))
    assert_same_rows(
        add_running_aggregates(
            frame(spark, EVENT_SCHEMA, events), ["key"], slices, aggregates
        ),
        expected,
    )


@parametrize_slices
@pytest.mark.parametrize(
    "max_age", [timedelta(seconds=3), clock.DAY], ids=["3 seconds", "a day"]
)
def test_asof_join_matches_latest_event(spark, slices, max_age):
    left_rows = [*random_events(400, seed=1), ("never quoted", second(20), 0.0)]
    events = random_events(60, seed=2)
    right_df = frame(spark, EVENT_SCHEMA, events).withColumn(
        "event", F.struct("time", "value")
    )
    joined = asof_join(
        frame(spark, EVENT_SCHEMA, left_rows),
        right_df,
        ["key"],
        slices,
        "event",
        max_age,
    )
    expected = []
    for key, time, value in left_rows:
        candidates = [
            (t, v) for k, t, v in events if k == key and time - max_age <= t <= time
        ]
        expected.append((key, time, value, *max(candidates, default=(None, None))))
    assert_same_rows(
        joined.selectExpr(*EVENT_SCHEMA, "event.time AS t", "event.value AS v"),
        expected,
    )


def test_slices_balance_bursts_and_isolate_skewed_timestamps(spark):
    time_expr = "CASE id % 3 WHEN 0 THEN 5000000 WHEN 1 THEN id ELSE id * 1000000 END"
    df = spark.range(300_000).selectExpr(f"timestamp_micros({time_expr}) AS event_time")
    slices = TimeSlices.of(df)
    sizes = slices.assign(df).filter(~slices.is_crowded()).groupBy(SLICE_COLUMN).count()
    assert slices.crowded == (5_000_000,)
    assert sizes.agg(F.max("count")).first()[0] < 300_000 / 16


def test_rows_are_numbered_across_blocks(spark):
    df = spark.range(100).selectExpr("id % 2 AS key", "id div 7 AS block", "id")
    result = numbered(df, ["key"], ["block"], ["id"], "place").select("id", "place")
    assert_same_rows(result, [(row_id, row_id // 2 + 1) for row_id in range(100)])


@pytest.mark.parametrize("block", [5, 7, 1000])
def test_trailing_window_frames_span_block_boundaries(spark, block):
    positions = random.Random(0).sample(range(-40, 40), 50)
    window = TrailingWindow([], "place", reach=5, block=block)
    df = frame(spark, {"place": "bigint"}, [(pos,) for pos in positions])
    assert_same_rows(
        window.add(df, {"total": F.sum("place").over(window.frame(-5))}),
        [(pos, sum(p for p in positions if pos - 5 <= p <= pos)) for pos in positions],
    )


@pytest.mark.parametrize("alpha", [0.001, 0.1, 0.999])
def test_ewma_matches_recurrence_across_days(spark, alpha):
    rng = random.Random(0)
    gaps_by_key = {"busy": [15] * 6000, "sparse": [90_000] * 300, "single": [1]}
    expected = []
    for key, gaps in gaps_by_key.items():
        smoothed = None
        for elapsed in itertools.accumulate(gaps):
            value = rng.choices([rng.uniform(1, 2), 1e9], [199, 1])[0]
            smoothed = (
                value if smoothed is None else alpha * value + (1 - alpha) * smoothed
            )
            expected.append((key, second(elapsed), value, smoothed))
    df = frame(spark, EVENT_SCHEMA, [row[:3] for row in expected])
    assert_same_rows(ewma(df, ["key"], "time", "value", alpha), expected)


def test_sessions_span_midnight(spark):
    seconds = [-500, -100, -40, 20, 80, 141, 5000, 86_400, 86_460]
    df = frame(spark, EVENT_SCHEMA, [("a", second(n), 1.0) for n in seconds])
    sessions = sessionize(
        df, ["key"], "time", clock.MINUTE, [F.sum("value").alias("value")]
    )
    expected = [
        (-500, -500, 1),
        (-100, 80, 4),
        (141, 141, 1),
        (5000, 5000, 1),
        (86_400, 86_460, 2),
    ]
    assert_same_rows(
        sessions, [("a", second(a), second(b), float(n)) for a, b, n in expected]
    )


def test_connected_components_of_path_and_star_graphs(spark):
    path = random.Random(0).sample(range(100), 100)
    edges = [*itertools.pairwise(path), *((199, leaf) for leaf in range(100, 120))]
    result = connected_components(
        frame(spark, {"a": "int", "b": "int"}, edges), "a", "b"
    )
    nodes = set(itertools.chain(*edges))
    assert_same_rows(result, [(node, node // 100 * 100) for node in nodes])


@pytest.mark.parametrize("series_per_band", [3, 128])
def test_correlations_use_pairwise_complete_observations(spark, series_per_band):
    points = random_points(series=10, steps=20) + [
        ("flat", step, 0.1) for step in range(20)
    ]
    series = {name: {s: v for n, s, v in points if n == name} for name, _, _ in points}
    expected = []
    for a, b in itertools.combinations(sorted(series.keys() - {"flat"}), 2):
        if len(shared_steps := series[a].keys() & series[b].keys()) >= 10:
            values = ([series[name][step] for step in shared_steps] for name in (a, b))
            expected.append((a, b, len(shared_steps), statistics.correlation(*values)))
    result = pairwise_correlations(
        frame(spark, POINT_SCHEMA, points), 10, series_per_band
    )
    assert 0 < len(expected) < 45
    assert_same_rows(result, expected)


@pytest.mark.parametrize(
    "cells_per_pass", [2**20, 400], ids=["one pass", "several passes"]
)
def test_pca_matches_numpy_svd(spark, cells_per_pass):
    points = random_points(series=60, steps=40)
    matrix = np.zeros((40, 60))
    for name, step, value in points:
        matrix[step, int(name[1:])] = value
    _, singular_values, vectors = np.linalg.svd(matrix - matrix.mean(axis=0))
    result = sorted(
        collect_rows(
            principal_components(frame(spark, POINT_SCHEMA, points), 3, cells_per_pass)
        )
    )
    variance_ratios, loadings = (
        np.reshape([row[n] for row in result], (3, 60)) for n in (2, 3)
    )
    assert variance_ratios[:, 0] == pytest.approx(
        singular_values[:3] ** 2 / np.sum(singular_values**2)
    )
    signs = np.sign(vectors[:3].sum(axis=1, keepdims=True))
    assert loadings == pytest.approx(vectors[:3] * signs, abs=1e-7)


def test_pca_converges_on_long_series_with_basis_restarts(spark, monkeypatch):
    monkeypatch.setattr(pca, "BASIS_BLOCKS", 4)
    monkeypatch.setattr(pca, "CELLS_PER_BAND", 50_000)
    rng = np.random.default_rng(0)
    matrix = rng.normal(size=(5000, 3)) @ rng.normal(size=(3, 30)) + rng.normal(
        size=(5000, 30)
    )
    points = [
        (f"s{series:02}", step, value)
        for (step, series), value in np.ndenumerate(matrix)
    ]
    result = sorted(
        collect_rows(principal_components(frame(spark, POINT_SCHEMA, points), 3, 1))
    )
    vectors = np.linalg.svd(matrix - matrix.mean(axis=0), full_matrices=False)[2][:3]
    expected = vectors * np.sign(vectors.sum(axis=1, keepdims=True))
    assert [row[3] for row in result] == pytest.approx(expected.ravel(), abs=1e-7)


def test_pca_drops_zero_variance_components(spark):
    slopes = {"up": 3.0, "steep": 4.0, "flat": 0.0}
    points = [
        (name, n, 0.1 + slope * n) for name, slope in slopes.items() for n in range(6)
    ]
    assert_same_rows(
        principal_components(frame(spark, POINT_SCHEMA, points), 3),
        [(1, name, 1.0, slope / 5) for name, slope in slopes.items()],
    )


def test_sampling_is_deterministic_and_preserves_duplicate_proportions(spark):
    duplicate_row = ("hot", second(0), -1.0)
    rare_key_rows = [("quiet", second(0), 1.0)] * 3 + [("quiet", None, None)]
    events = (
        [("hot", second(n), float(n)) for n in range(2000)]
        + [duplicate_row] * 1000
        + rare_key_rows
    )
    sample = collect_rows(
        sample_per_key(frame(spark, EVENT_SCHEMA, events), ["key"], 90)
    )
    reordered = frame(spark, EVENT_SCHEMA, events[::-1]).repartition(5)
    assert_same_rows(sample_per_key(reordered, ["key"], 90), sample)
    assert set(collect_rows(sample_per_key(reordered, ["key"], 90, seed=1))) != set(
        sample
    )

    sample_counts = Counter(row[:3] for row in sample)
    assert Counter(rare_key_rows) <= sample_counts <= Counter(events)
    assert sample_counts[duplicate_row] == 30
    assert Counter((row[0], row[3]) for row in sample) == {
        ("hot", 3000 / 90): 90,
        ("quiet", 1): 4,
    }


def test_keyed_operators_are_null_safe(spark):
    old = (None, second(1), 1.0)
    new = (None, second(2), None)
    other = ("a", second(0), 3.0)
    df = frame(spark, EVENT_SCHEMA, [old, new, other])
    null_key_df = frame(spark, EVENT_SCHEMA, [old])
    assert_same_rows(get_latest_per_key(df, ["key"], "time"), [new, other])
    assert_same_rows(semi_join(df, null_key_df, ["key"]), [old, new])
    assert_same_rows(anti_join(df, null_key_df, ["key"]), [other])


@pytest.mark.parametrize(("limit", "is_broadcast"), [(2**20, True), (100, False)])
def test_lookup_is_broadcast_only_within_size_limit(spark, limit, is_broadcast):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    joined = session.range(1000).join(build_lookup(session.range(50), limit).rows, "id")
    assert ("BroadcastHashJoin" in get_physical_plan(joined)) == is_broadcast
    assert joined.count() == 50
