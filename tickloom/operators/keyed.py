"""Null-safe deduplication and filtering by key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def get_latest_per_key(
    df: DataFrame, keys: Sequence[str], version_col: str, *extra_aggs: Column
) -> DataFrame:
    """Return the row with the highest ``version_col`` per key, with ``extra_aggs`` appended.

    ``version_col`` must not be null, and rows with the same key and version must be identical.
    Each column can then be aggregated independently, keeping this a hash aggregation with no sort.
    """
    latest_cols = [
        F.max_by(name, version_col).alias(name)
        for name in df.columns
        if name not in keys
    ]
    latest_df = df.groupBy(*keys).agg(*latest_cols, *extra_aggs)
    return latest_df.select(*df.columns, *latest_df.columns[len(df.columns) :])


def semi_join(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the rows of ``left`` with a null-safe key match in ``right``."""
    return _join_on_keys(left, right, keys, "left_semi")


def anti_join(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the rows of ``left`` with no null-safe key match in ``right``."""
    return _join_on_keys(left, right, keys, "left_anti")


def _join_on_keys(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    right_keys = right.selectExpr(*(f"`{key}` AS `_other_{key}`" for key in keys))
    join_condition = " AND ".join(f"`{key}` <=> `_other_{key}`" for key in keys)
    return left.join(right_keys, F.expr(join_condition), how)
