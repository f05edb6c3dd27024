"""Mergeable quantile sketches for non-negative values, represented as DataFrames.

A sketch counts values in buckets whose bounds grow geometrically (DDSketch; Masson, Rim and Lee,
2019), so every quantile is accurate to within ``RELATIVE_ERROR`` and a few hundred rows cover any
number of values. Merging sums the counts. It is lossless and order-independent, so sketches of
partitions, days or sources combine into exactly the sketch of their union.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

RELATIVE_ERROR = 0.01

_BUCKET_GROWTH_FACTOR = (1 + RELATIVE_ERROR) / (1 - RELATIVE_ERROR)


def sketch(df: DataFrame, keys: Sequence[str], value_col: str) -> DataFrame:
    """Count values by ``keys`` and ``bucket``. Zero maps to the null bucket; nulls are ignored."""
    bucket = F.ceil(F.ln(value_col) / math.log(_BUCKET_GROWTH_FACTOR)).alias("bucket")
    return df.filter(F.isnotnull(value_col)).groupBy(*keys, bucket).count()


def merge(sketches: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Merge sketches that share the same ``keys`` by summing their bucket counts."""
    return sketches.groupBy(*keys, "bucket").agg(F.sum("count").alias("count"))


def quantiles(
    sketches: DataFrame, keys: Sequence[str], probabilities: Mapping[str, float]
) -> DataFrame:
    """Return the total ``count`` and a named quantile column per probability, grouped by ``keys``."""
    window = Window.partitionBy(*keys)
    cumulative_count = F.sum("count").over(window.orderBy(F.asc_nulls_first("bucket")))
    estimate = F.coalesce(
        2 * F.pow(F.lit(_BUCKET_GROWTH_FACTOR), "bucket") / (_BUCKET_GROWTH_FACTOR + 1),
        F.lit(0.0),
    )
    quantile_cols = (
        F.min(F.when(F.col("share") >= p, estimate)).alias(name)
        for name, p in probabilities.items()
    )
    return (
        merge(sketches, keys)
        .withColumn("share", cumulative_count / F.sum("count").over(window))
        .groupBy(*keys)
        .agg(F.sum("count").alias("count"), *quantile_cols)
    )
