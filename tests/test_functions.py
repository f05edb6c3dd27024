"""Test time and decimal functions against Python's datetime and exact arithmetic."""

from __future__ import annotations

import random
import statistics
from datetime import datetime, timedelta, timezone
from decimal import ROUND_HALF_UP, Decimal

import pytest
from pyspark.sql import functions as F

from tests.compare import assert_same_rows, collect_rows
from tests.rows import at, frame
from tickloom.functions import clock, exact
from tickloom.operators.trailing import TrailingWindow

VALUE_SCHEMA = {"sample": "int", "value": "double", "weight": "int"}


def to_four_decimals(value: Decimal) -> float:
    return float(value.quantize(Decimal("0.0001"), ROUND_HALF_UP))


def test_time_functions_use_utc_before_and_after_epoch(spark):
    times = [
        at("23:59:59.999999"),
        at("00:00:00"),
        at("1969-12-31 23:45:00"),
        datetime(1, 1, 1, 1),
    ]
    result = frame(spark, {"time": "timestamp"}, [(time,) for time in times]).select(
        clock.floor_time("time", clock.HOUR),
        clock.utc_date("time"),
        clock.slot_of_day("time", timedelta(minutes=30)),
    )
    assert collect_rows(result) == [
        (
            t.replace(minute=0, second=0, microsecond=0),
            t.date(),
            t.hour * 2 + t.minute // 30,
        )
        for t in times
    ]


def test_naive_datetime_is_treated_as_utc():
    paris_time = datetime(2026, 1, 12, 15, 30, tzinfo=timezone(timedelta(hours=1)))
    assert clock.epoch_micros(at("14:30:00")) == clock.epoch_micros(paris_time)


def test_mean_and_stddev_match_decimal_rounding(spark):
    rng = random.Random(0)
    samples = []
    for _ in range(600):
        level = rng.choice([-1, 1]) * rng.randrange(10**7)
        values = [
            Decimal(level + rng.randrange(4)) / 10**4 for _ in range(rng.choice([2, 4]))
        ]
        samples.append([(value, rng.choice([1, 1, 3, 2**31 - 1])) for value in values])
    rows = [
        (sample_id, float(v), w)
        for sample_id, sample in enumerate(samples)
        for v, w in sample
    ]
    result = (
        frame(spark, VALUE_SCHEMA, rows)
        .groupBy("sample")
        .agg(
            exact.rounded_mean("value"),
            exact.rounded_mean("value", "weight"),
            exact.rounded_stddev("value"),
        )
    )
    assert sorted(collect_rows(result)) == [
        (
            sample_id,
            to_four_decimals(statistics.mean(v for v, _ in sample)),
            to_four_decimals(sum(v * w for v, w in sample) / sum(w for _, w in sample)),
            to_four_decimals(statistics.stdev(v for v, _ in sample)),
        )
        for sample_id, sample in enumerate(samples)
    ]


@pytest.mark.parametrize(
    "level, places, weight",
    [(187, 7, 2**31 - 1), (-3, 14, 2**31 - 1), (5 * 10**9, 5, 10**8 + 1)],
)
def test_ties_round_half_up_for_high_precision_and_large_prices(
    spark, level, places, weight
):
    rng, samples = random.Random(0), []
    for _ in range(300):
        mean, stddev = (Decimal(rng.randrange(1, 10**4, 2)) / 20_000 for _ in range(2))
        offset = Decimal(rng.randrange(10**places)) / 10**places
        samples.append([level + mean - offset, level + mean + offset])
        samples.append([level + offset + stddev * step for step in (-1, 0, 1)])
    rows = [
        (n, float(value), weight)
        for n, sample in enumerate(samples)
        for value in sample
    ]
    means = exact.rounded_mean("value"), exact.rounded_mean("value", "weight")
    result = (
        frame(spark, VALUE_SCHEMA, rows)
        .groupBy("sample")
        .agg(*means, exact.rounded_stddev("value"))
    )
    reference_funcs = statistics.mean, statistics.mean, statistics.stdev
    assert sorted(collect_rows(result)) == [
        (n, *(to_four_decimals(func(sample)) for func in reference_funcs))
        for n, sample in enumerate(samples)
    ]


def test_row_arithmetic_is_exact_beyond_six_decimals(spark):
    sample = [(0, value, 1) for value in (187.0380739, 187.0480739, 187.0580739)]
    moments_df = frame(spark, VALUE_SCHEMA, sample).agg(
        exact.moments("value").alias("seen")
    )
    result = moments_df.select(
        exact.difference("187.0490261D", "187.0480739D"),
        exact.rounded_range_pct("80.0010001D", "80.0000001D", "80D"),
        *(
            exact.exceeds_deviation(v, "0.1000001D", "0.15D", 2)
            for v in ("0.4000001D", "0.4000002D")
        ),
        *(
            exact.is_outlier(v, "seen", 2)
            for v in ("187.0280739D", "187.0680739D", "187.068074D")
        ),
    )
    assert collect_rows(result) == [
        (0.0009522, 0.0013, False, True, False, False, True)
    ]


def test_rounding_tie_is_detected_when_sum_exceeds_64_bits(spark):
    df = spark.range(100_000).selectExpr(
        "(-9990001 - id % 2) / 1e4 value", "2147483647 weight"
    )
    assert df.agg(exact.rounded_mean("value", "weight")).first()[0] == -999.0002


def test_aggregates_include_values_beyond_decimal_precision(spark):
    samples = [[1 / 3, 2.0], [1e15, 3e15], [1e-300, 1.0], [-1e100, 1e100]]
    rows = [
        (sample_id, value, 1)
        for sample_id, sample in enumerate(samples)
        for value in sample
    ]
    aggregates = exact.rounded_mean("value"), exact.rounded_stddev("value")
    assert_same_rows(
        frame(spark, VALUE_SCHEMA, rows).groupBy("sample").agg(*aggregates),
        [
            (
                sample_id,
                round(statistics.mean(sample), 4),
                round(statistics.stdev(sample), 4),
            )
            for sample_id, sample in enumerate(samples)
        ],
    )


def test_row_arithmetic_has_no_floating_point_error(spark):
    result = spark.range(1).select(
        exact.difference("100.03D", "100.01D"),
        exact.midpoint("0.1D", "0.2D"),
        exact.relative_change("0.33D", "0.3D"),
        exact.round_half_up("-2.00005D"),
        exact.rounded_range_pct("80.001D", "80D", "80D"),
        exact.exceeds_deviation("0.4D", "0.1D", "0.15D", 2),
        exact.exceeds_deviation("0.4001D", "0.1D", "0.15D", 2),
    )
    assert collect_rows(result) == [(0.02, 0.15, 0.1, -2.0001, 0.0013, False, True)]


@pytest.mark.parametrize("sliding", [False, True])
def test_value_exactly_at_threshold_is_not_an_outlier(spark, sliding):
    # Three values one cent apart have a standard deviation of exactly one cent.
    levels = range(-50_000, 5_000_000, 9973)
    steps = (-1, 0, 1, 2)
    df = frame(
        spark, VALUE_SCHEMA, [(c, (c + n) / 100, n) for c in levels for n in steps]
    )
    if sliding:
        window = TrailingWindow(["sample"], "bigint(weight)", reach=3, block=3)
        moments_df = window.add(df, {"seen": window.preceding_moments("value")}).filter(
            "weight = 2"
        )
    else:
        moments = exact.moments("value").alias("seen")
        moments_df = df.filter("weight < 2").groupBy("sample").agg(moments)
    candidates = moments_df.withColumns(
        {
            "on": F.expr("(sample + 2) / 100"),
            "beyond": F.expr("(sample * 1e4 + 20001) / 1e6"),
        }
    )
    flags = candidates.select(
        *(exact.is_outlier(name, "seen", 2) for name in ("`on`", "beyond"))
    )
    assert collect_rows(flags) == [(False, True)] * len(levels)
