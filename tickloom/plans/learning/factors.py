"""PCA factor model of symbol returns, computed from ``bars.hourly_returns``."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tickloom.operators.pca import principal_components
from tickloom.plans.market.comovement import MIN_RETURNS, to_return_points

FACTORS = 3


def compute_return_factors(
    returns_df: DataFrame, num_factors: int = FACTORS, min_returns: int = MIN_RETURNS
) -> DataFrame:
    """Compute each symbol's loadings on the top principal components of hourly returns.

    The first factor usually represents the overall market, and subsequent factors represent
    sectors. Missing hourly returns are treated as zero.
    """
    components_df = principal_components(
        to_return_points(returns_df, min_returns), num_factors
    )
    return components_df.toDF("factor", "symbol", "variance_share", "loading")
