"""Range partitioning by time into slices with roughly equal row counts.

A window partitioned by symbol sends the busiest symbol to a single task, and fixed hour or minute
buckets are still skewed at peak times. Slice boundaries adapt to the data instead. Ordered
operations run within each (symbol, slice), and one summary row per slice carries state forward.

Boundaries are estimated from a sample. They affect only load balancing, never the results.
"""

from __future__ import annotations

import math
from collections import Counter
from dataclasses import dataclass

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SLICE_COLUMN = "_slice"

_MAX_SLICES = 65_536
_SLICES_PER_PARTITION = 4
_SAMPLES_PER_PART = 64


@dataclass(frozen=True)
class TimeSlices:
    """Range partitions of the non-null timestamp column ``time``, with lower bounds ``cuts``.

    ``crowded`` lists skewed timestamps that each have more rows than the target slice size, for
    example due to a stuck clock or mass duplicates. No boundary can split these, so operators
    aggregate their rows instead of sorting them. Both lists are in epoch microseconds.
    """

    time: str
    cuts: tuple[int, ...] = ()
    crowded: tuple[int, ...] = ()

    @classmethod
    def of(cls, df: DataFrame, time_col: str = "event_time") -> TimeSlices:
        """Build slices from the timestamp distribution of ``df`` and the shuffle partition count."""
        num_slices = min(
            get_shuffle_partitions(df) * _SLICES_PER_PARTITION, _MAX_SLICES
        )
        quantile_counts = Counter(estimate_time_quantiles(df, time_col, num_slices))
        # Beyond 2**52 microseconds, doubles can't reliably distinguish adjacent timestamps.
        skewed_times = [
            ts for ts, count in quantile_counts.items() if count > 1 and abs(ts) < 2**52
        ]
        return cls(time_col, tuple(quantile_counts), tuple(skewed_times))

    def assign(self, df: DataFrame) -> DataFrame:
        """Add ``SLICE_COLUMN``, a 0-based slice index that is non-decreasing over time."""
        if not self.cuts and not self.crowded:
            return df.withColumn(SLICE_COLUMN, F.lit(0))
        splits = [-math.inf, *self._starts(), math.inf]
        bucketed_df = Bucketizer(
            splits=splits, inputCol="_micros", outputCol="_bucket", handleInvalid="keep"
        ).transform(df.withColumn("_micros", F.unix_micros(self.time)))
        return bucketed_df.selectExpr(*df.columns, f"int(_bucket) AS {SLICE_COLUMN}")

    def is_crowded(self) -> Column:
        """Return a predicate matching skewed timestamps, each of which has its own slice."""
        return (
            F.unix_micros(self.time).isin(*self.crowded)
            if self.crowded
            else F.lit(False)
        )

    def assign_merged(self, df: DataFrame, weight_col: str) -> DataFrame:
        """Like ``assign``, but on crowded instants rows equal but for ``weight`` are summed."""
        if self.crowded:
            group_cols = [name for name in df.columns if name != weight_col]
            merged_df = (
                df.filter(self.is_crowded())
                .groupBy(*group_cols)
                .agg(F.sum(weight_col).alias(weight_col))
            )
            df = df.filter(~self.is_crowded()).unionByName(merged_df)
        return self.assign(df)

    def _starts(self) -> list[float]:
        skewed_ends = (ts + 1 for ts in self.crowded)
        return sorted(
            {float(boundary) for boundary in (*self.cuts, *self.crowded, *skewed_ends)}
        )


def get_shuffle_partitions(df: DataFrame) -> int:
    """Return the number of shuffle partitions configured for the session of ``df``."""
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def estimate_time_quantiles(
    df: DataFrame, time_col: str, num_buckets: int
) -> list[int]:
    """Estimate boundaries, in epoch microseconds, that split ``df`` into equal-sized buckets.

    Rows are counted first so that the sample size depends only on ``num_buckets``. Returns an
    empty list for empty input.
    """
    row_count = df.count() if num_buckets > 1 else 0
    if not row_count:
        return []
    times_df = df.select(F.unix_micros(time_col).alias("micros"))
    sample_df = times_df.sample(
        min(1.0, num_buckets * _SAMPLES_PER_PART / row_count), seed=0
    )
    probabilities = [i / num_buckets for i in range(1, num_buckets)]
    return [
        int(ts)
        for ts in sample_df.approxQuantile("micros", probabilities, 0.1 / num_buckets)
    ]
