"""Multivariate outlier detection for metric windows, relative to each symbol's baseline."""

from __future__ import annotations

from statistics import NormalDist

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickloom.functions import clock
from tickloom.operators.lookup import build_lookup
from tickloom.sources.folders import materialize

# Scale of each feature's asinh transform. Larger absolute values are compressed logarithmically.
FEATURES = {
    "change_pct": 0.1,
    "range_pct": 0.1,
    "total_volume": 100.0,
    "trade_count": 1.0,
}
# Normally distributed windows exceed this score once in 10,000 (chi-squared, 4 degrees of freedom).
NORMAL_SCORE = 4.849
# Real data has heavier tails, so the threshold is raised to match this fitted tail probability.
OUTLIER_SHARE = 0.005

# A symbol's own statistics outweigh the market prior once it has more windows than this.
_PRIOR_WINDOWS = 20
_RIDGE = 1e-3
_RANK_ERROR = 5e-5


def build_window_features(windows_df: DataFrame) -> DataFrame:
    """Compute VWAP change, price range, volume and trade count features for each window.

    The change is relative to the symbol's previous positive VWAP on the same UTC day.
    """
    preceding_window = (
        Window.partitionBy("symbol", clock.utc_date("window_start"))
        .orderBy("window_start")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    prev_vwap = F.last(F.expr("if(vwap > 0, vwap, NULL)"), ignorenulls=True).over(
        preceding_window
    )
    return windows_df.withColumn("previous", prev_vwap).selectExpr(
        "symbol",
        "window_start",
        "100 * (vwap / previous - 1) AS change_pct",
        "100 * try_divide(max_price - min_price, abs(avg_price)) AS range_pct",
        "total_volume",
        "trade_count",
    )


def score_outliers(
    features_df: DataFrame, tail_probability: float = OUTLIER_SHARE
) -> DataFrame:
    """Add ``outlier_score``, ``is_outlier`` and ``oddest_feature`` to every window.

    Features are standardized per symbol and scored by Mahalanobis distance, using correlations
    pooled across symbols. This also detects unusual combinations, such as high volume with very
    few trades. Correlations are fitted twice, with outliers from the first fit excluded from the
    second. Missing features are imputed with the mean.

    A window is an outlier if its score exceeds both ``NORMAL_SCORE`` and the
    ``1 - tail_probability`` quantile of a distribution fitted to the bulk of the scores. The
    flagged fraction is not fixed and grows with the number of anomalous windows.
    """
    features_df = materialize(features_df)
    standardized_df = _standardize(features_df)
    score = _mahalanobis_distance(standardized_df)
    score = _mahalanobis_distance(standardized_df.filter(score <= NORMAL_SCORE))
    threshold = _estimate_threshold(
        standardized_df.select(score.alias("score")), tail_probability
    )
    abs_z_scores = (
        F.struct(F.abs(f"z_{name}"), F.lit(name).alias("name")) for name in FEATURES
    )
    return standardized_df.select(
        *features_df.columns,
        score.alias("outlier_score"),
        (score > threshold).alias("is_outlier"),
        F.greatest(*abs_z_scores)["name"].alias("oddest_feature"),
    )


def _estimate_threshold(scores_df: DataFrame, tail_probability: float) -> float:
    """Estimate the threshold from a robust log-normal fit to the median and upper quartile."""
    quantiles = scores_df.filter("score > 0").approxQuantile(
        "score", [0.5, 0.75], _RANK_ERROR
    )
    if not quantiles:
        return NORMAL_SCORE
    median, upper_quartile = quantiles
    z_ratio = NormalDist().inv_cdf(1 - tail_probability) / NormalDist().inv_cdf(0.75)
    return max(NORMAL_SCORE, median * (upper_quartile / median) ** z_ratio)


def _standardize(features_df: DataFrame) -> DataFrame:
    """Add ``z_<feature>`` z-scores, shrinking per-symbol statistics toward the market prior."""
    scaled_df = features_df.selectExpr(
        "*",
        *(
            f"sign({name}) * asinh(least(abs({name} / {scale}D), 1e100)) AS z_{name}"
            for name, scale in FEATURES.items()
        ),
    )
    z_cols = [f"z_{name}" for name in FEATURES]
    market_stats = scaled_df.selectExpr(
        *(f"struct(zeroifnull(avg({z})), zeroifnull(var_pop({z})))" for z in z_cols)
    ).first()

    agg_exprs = []
    for z, (mean, variance) in zip(z_cols, market_stats):
        weight = f"(count({z}) + {_PRIOR_WINDOWS})"
        total = f"zeroifnull(sum({z})) + {_PRIOR_WINDOWS * mean:.17e}"
        scatter = (
            f"zeroifnull(count({z}) * var_pop({z})) + {_PRIOR_WINDOWS * variance:.17e}"
        )
        agg_exprs += [
            f"({total}) / {weight} AS {z}_mean",
            f"sqrt(({scatter}) / {weight}) {z}_sd",
        ]
    symbol_stats = build_lookup(
        scaled_df.groupBy("symbol").agg(*map(F.expr, agg_exprs))
    )
    return scaled_df.join(symbol_stats.rows, "symbol").withColumns(
        {
            z: F.expr(f"zeroifnull(({z} - {z}_mean) / greatest({z}_sd, 1e-6))")
            for z in z_cols
        }
    )


def _mahalanobis_distance(standardized_df: DataFrame) -> Column:
    """Return the Mahalanobis distance from zero, using the second moments of ``standardized_df``."""
    z_cols = [f"z_{name}" for name in FEATURES]
    moments = standardized_df.selectExpr(
        *(f"zeroifnull(avg({left} * {right}))" for left in z_cols for right in z_cols)
    ).first()
    identity = np.eye(len(z_cols))
    covariance = np.array(tuple(moments)).reshape(identity.shape) + _RIDGE * identity
    whitened = (
        " + ".join(f"{weight:.17e} * {z}" for weight, z in zip(weights, z_cols))
        for weights in np.linalg.inv(np.linalg.cholesky(covariance))
    )
    return F.sqrt(F.expr(" + ".join(f"pow({component}, 2)" for component in whitened)))
