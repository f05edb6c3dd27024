"""Deterministic fixed-size sampling per key, for data with no row ID and possible duplicates."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickloom.operators.lookup import build_lookup
from tickloom.operators.slices import get_shuffle_partitions

_BUCKETS_PER_DRAW = 8


def sample_per_key(
    df: DataFrame, keys: Sequence[str], size: int, seed: int = 0
) -> DataFrame:
    """Sample up to ``size`` rows per non-null key, with equal probability and without replacement.

    Adds ``weight``, the number of input rows that each sampled row represents.

    Uses systematic sampling: each key's rows are ordered by a hash of their values, and evenly
    spaced positions are selected from a random offset. The result is independent of input order
    and partitioning, and duplicates are sampled in proportion to their frequency. To avoid a full
    sort, rows are counted by hash prefix and only buckets with a sampled position are shuffled.
    """
    prefix_bits = max(size * _BUCKETS_PER_DRAW, get_shuffle_partitions(df)).bit_length()
    hashed_df = df.withColumn("_hash", F.xxhash64(F.lit(seed), *df.columns))
    hashed_df = hashed_df.withColumn("_bucket", F.shiftright("_hash", 64 - prefix_bits))

    key_window = Window.partitionBy(*keys)
    sampled_buckets_df = (
        hashed_df.groupBy(*keys, "_bucket")
        .agg(F.count("*").alias("_rows"))
        .withColumn("_through", F.sum("_rows").over(key_window.orderBy("_bucket")))
        .withColumn("_total", F.sum("_rows").over(key_window))
        .withColumn("_start", F.pmod(F.xxhash64(F.lit(seed), *keys), "_total"))
        .filter(_count_draws(size) > 0)
        .selectExpr(*keys, "_bucket", "_total", "_start", "_through - _rows AS _before")
    )
    bucket_window = Window.partitionBy(*keys, "_bucket").orderBy("_hash", *df.columns)
    return (
        hashed_df.join(build_lookup(sampled_buckets_df).rows, [*keys, "_bucket"])
        .groupBy(*hashed_df.columns, "_total", "_start", "_before")
        .agg(F.count("*").alias("_rows"))
        .withColumn("_through", F.col("_before") + F.sum("_rows").over(bucket_window))
        .withColumn("weight", F.greatest(F.col("_total") / size, F.lit(1.0)))
        .select(
            *df.columns,
            F.explode(F.array_repeat("weight", _count_draws(size))).alias("weight"),
        )
    )


def _count_draws(size: int) -> Column:
    """Count the sampled positions in the range ``(_through - _rows, _through]``."""

    def count_draws_up_to(position: str) -> str:
        return f"(({position}) * least(_total, {int(size)}) + _start) div _total"

    return F.expr(
        f"int({count_draws_up_to('_through')} - {count_draws_up_to('_through - _rows')})"
    )
