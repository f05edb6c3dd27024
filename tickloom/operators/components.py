"""Connected components of an undirected graph."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickloom.sources.folders import materialize_as_table


def connected_components(df: DataFrame, src_col: str, dst_col: str) -> DataFrame:
    """Return each linked ``node`` and its ``component``, labelled by the component's minimum node.

    Edges are rewired towards smaller nodes until each component is a star centred on its minimum.
    This uses the alternating large-star and small-star steps of Kiveris et al., "Connected
    Components in MapReduce and Beyond" (2014): the edge count never grows, and each iteration
    roughly halves the length of every path.
    """
    endpoints = F.greatest(src_col, dst_col).alias("high"), F.least(
        src_col, dst_col
    ).alias("low")
    edges = df.select(*endpoints).filter("high <> low")
    while True:
        edges = materialize_as_table(
            _small_star(materialize_as_table(_large_star(edges)))
        )
        nodes = (
            edges.selectExpr("stack(2, high, low, low, low) AS (node, centre)")
            .groupBy("node")
            .agg(F.min("centre").alias("component"), F.max("centre").alias("rival"))
        )
        if nodes.filter("component < rival").isEmpty():
            return nodes.drop("rival")


def _large_star(edges: DataFrame) -> DataFrame:
    """Reconnect each node's larger neighbours to its minimum neighbour, if it has a smaller one."""
    edges_with_min = edges.join(
        _find_min_neighbours(edges).toDF("low", "least"), "low", "left"
    )
    return edges_with_min.selectExpr("high", "coalesce(least, low) AS low")


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the minimum among them."""
    edges_with_min = edges.join(_find_min_neighbours(edges), "high")
    return edges_with_min.selectExpr(
        "if(low = least, high, low) AS high", "least AS low"
    ).distinct()


def _find_min_neighbours(edges: DataFrame) -> DataFrame:
    # Materialize the aggregate so the join can split a high-degree node's edges across tasks.
    return materialize_as_table(edges.groupBy("high").agg(F.min("low").alias("least")))
