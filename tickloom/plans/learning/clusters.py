"""K-means clustering of symbols by intraday trading profile."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickloom.functions import clock
from tickloom.sources.folders import materialize

CLUSTERS = 4
MIN_TRADES = 20

_HOURS = 24
_MAX_ITERATIONS = 300
_MAX_STARTS = 20
# K-means initialization depends on input partitioning, so pin it for reproducibility.
_PARTITIONS = 8


def build_trading_profiles(
    trades_df: DataFrame, min_trades: int = MIN_TRADES
) -> DataFrame:
    """Compute each symbol's ``profile``, the fraction of its trades in each hour of the day.

    Symbols with fewer than ``min_trades`` trades are excluded.
    """
    hourly_counts = F.map_from_entries(F.collect_list(F.struct("slot", "count")))
    return (
        trades_df.groupBy(
            "symbol", clock.slot_of_day("event_time", clock.HOUR).alias("slot")
        )
        .count()
        .groupBy("symbol")
        .agg(F.sum("count").alias("trade_count"), hourly_counts.alias("counts"))
        .filter(F.col("trade_count") >= min_trades)
        .selectExpr(
            "symbol",
            "trade_count",
            f"transform(sequence(0, {_HOURS - 1}), slot -> coalesce(counts[slot], 0) / trade_count)"
            " AS profile",
        )
    )


def cluster_symbols(profiles_df: DataFrame, num_clusters: int = CLUSTERS) -> DataFrame:
    """Cluster the profiles deterministically by running k-means to convergence.

    Each cluster is labelled with its lexicographically smallest symbol. ``distance`` is the
    Euclidean distance to the cluster centroid.
    """
    partitioned_df = profiles_df.repartition(
        _PARTITIONS, "symbol"
    ).sortWithinPartitions("symbol")
    clustered_df = _assign_clusters(materialize(partitioned_df), num_clusters)
    centroids_df = clustered_df.groupBy("cluster").agg(
        F.min("symbol").alias("cluster_symbol"),
        F.array(*(F.expr(f"avg(profile[{hour}])") for hour in range(_HOURS))).alias(
            "centre"
        ),
    )
    squared_diffs = "zip_with(profile, centre, (own, mean) -> pow(own - mean, 2))"
    return clustered_df.join(centroids_df, "cluster").selectExpr(
        "symbol",
        "trade_count",
        "cluster_symbol",
        f"sqrt(aggregate({squared_diffs}, 0D, (total, square) -> total + square)) AS distance",
    )


def _assign_clusters(profiles_df: DataFrame, num_clusters: int) -> DataFrame:
    """Add ``cluster``, retrying with a new seed if k-means produces an empty cluster."""
    if profiles_df.select("profile").distinct().count() <= num_clusters:
        return profiles_df.withColumn("cluster", F.col("profile"))
    features_df = profiles_df.withColumn("features", array_to_vector("profile"))
    for seed in range(_MAX_STARTS):
        kmeans = KMeans(k=num_clusters, seed=seed, tol=1e-9, maxIter=_MAX_ITERATIONS)
        model = kmeans.setPredictionCol("cluster").fit(features_df)
        if sum(size > 0 for size in model.summary.clusterSizes) == num_clusters:
            return model.transform(features_df)
    raise RuntimeError(f"k-means left a cluster empty in each of {_MAX_STARTS} starts")
