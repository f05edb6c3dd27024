"""Return correlations and market beta, computed from ``bars.hourly_returns``."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickloom.operators.components import connected_components
from tickloom.operators.correlation import pairwise_correlations
from tickloom.sources.folders import materialize

MIN_RETURNS = 10
MIN_MARKET_SYMBOLS = 3
LINK_CORRELATION = 0.75


def to_return_points(returns: DataFrame, min_returns: int = MIN_RETURNS) -> DataFrame:
    """Select ``series``, ``step`` and ``value`` for symbols with enough non-null returns."""
    return (
        returns.filter("log_return IS NOT NULL")
        .withColumn("returns", F.count("*").over(Window.partitionBy("symbol")))
        .filter(F.col("returns") >= min_returns)
        .selectExpr(
            "symbol AS series", "unix_micros(hour) AS step", "log_return AS value"
        )
    )


def compute_correlations(
    returns: DataFrame, min_overlap: int = MIN_RETURNS, at_least: float = -1.0
) -> DataFrame:
    """Compute the correlation of each symbol pair over the hours in which both have a return."""
    pairs = pairwise_correlations(
        to_return_points(returns, min_overlap), min_overlap, at_least=at_least
    )
    return pairs.toDF("symbol_a", "symbol_b", "shared_returns", "correlation")


def find_correlation_groups(
    returns: DataFrame, threshold: float = LINK_CORRELATION
) -> DataFrame:
    """Group symbols into connected components, with an edge where correlation >= ``threshold``."""
    returns = materialize(returns)
    edges = materialize(compute_correlations(returns, at_least=threshold))
    components = connected_components(edges, "symbol_a", "symbol_b")
    sizes = components.groupBy("component").agg(F.count("*").alias("group_size"))
    degrees = (
        edges.selectExpr("explode(array(symbol_a, symbol_b)) AS symbol")
        .groupBy("symbol")
        .agg(F.count("*").alias("link_count"))
    )
    members = components.join(sizes, "component").withColumnRenamed("node", "symbol")
    return (
        returns.select("symbol")
        .distinct()
        .join(members.join(degrees, "symbol"), "symbol", "left")
        .selectExpr(
            "symbol",
            "coalesce(component, symbol) AS group_symbol",
            "coalesce(group_size, 1) AS group_size",
            "coalesce(link_count, 0) AS link_count",
        )
    )


def market_beta(
    returns: DataFrame,
    min_returns: int = MIN_RETURNS,
    min_symbols: int = MIN_MARKET_SYMBOLS,
) -> DataFrame:
    """Regress each symbol's returns on the equal-weighted market return using least squares."""
    hour_window = Window.partitionBy("hour")
    # A decimal sum doesn't depend on row order, so hours with the same returns get exactly the
    # same market return.
    total = (
        F.expr("sum(CAST(log_return AS DECIMAL(28, 22)))")
        .over(hour_window)
        .cast("double")
    )
    return (
        returns.filter("log_return IS NOT NULL")
        .withColumns({"symbols": F.count("*").over(hour_window), "total": total})
        .filter(F.col("symbols") >= min_symbols)
        .withColumn("market", F.expr("total / symbols"))
        .groupBy("symbol")
        .agg(
            F.count("*").alias("return_count"),
            F.regr_intercept("log_return", "market").alias("alpha"),
            F.regr_slope("log_return", "market").alias("beta"),
            F.regr_r2("log_return", "market").alias("r_squared"),
            F.expr(
                "min(log_return) < max(log_return) AND min(market) < max(market) AS varies"
            ),
        )
        .filter(F.col("varies") & (F.col("return_count") >= min_returns))
        .drop("varies")
    )
