"""Prefilter ticks to the candidates for first or last in their group.

Taking the min or max of a struct breaks ties, but makes Spark sort every row. The min and max
timestamps alone need only a hash aggregation, leaving just the rows at those timestamps to sort.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickloom.operators.lookup import build_lookup


def prefilter_extremes(
    df: DataFrame,
    keys: Sequence[str],
    order_col: Column,
    *agg_funcs: Callable[[Column], Column],
) -> DataFrame:
    """Keep at least the rows where ``order_col`` equals one of ``agg_funcs`` over their group.

    This costs a second scan, so it is most useful with few groups. If there are too many groups to
    broadcast, ``df`` is returned unfiltered, since a local sort is cheaper than a shuffle.
    """
    extreme_hashes = F.array(
        *(F.xxhash64(*keys, agg_func(order_col)) for agg_func in agg_funcs)
    ).alias("_marks")
    lookup = build_lookup(
        df.groupBy(*keys).agg(extreme_hashes).select(F.explode("_marks").alias("_mark"))
    )
    if not lookup.is_broadcast:
        return df
    return df.join(
        lookup.rows, F.xxhash64(*keys, order_col) == F.col("_mark"), "left_semi"
    )
