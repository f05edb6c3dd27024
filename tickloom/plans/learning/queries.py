"""Queries that train and apply the models on the tables in a data directory."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession

from tickloom.plans.learning import clusters, factors, forecasts, oddness, regimes
from tickloom.plans.market.bars import hourly_returns
from tickloom.plans.models.metrics import get_latest_snapshots
from tickloom.sources import raw

TRAIN_UNTIL = datetime(2026, 1, 15, tzinfo=timezone.utc)


def volatility_forecast(
    spark: SparkSession, data_dir: str, train_until: datetime = TRAIN_UNTIL
) -> DataFrame:
    """Forecast each symbol's next-hour price volatility from its trading history."""
    return forecasts.forecast_volatility(raw.timed_trades(spark, data_dir), train_until)


def quote_direction_model(
    spark: SparkSession, data_dir: str, train_until: datetime = TRAIN_UNTIL
) -> DataFrame:
    """Predict the direction of the next minute's mid price move from bid/ask size imbalance."""
    return forecasts.forecast_direction(raw.valid_quotes(spark, data_dir), train_until)


def symbol_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group symbols into four clusters by intraday profile, so similar symbols can share limits."""
    return clusters.cluster_symbols(
        clusters.build_trading_profiles(raw.timed_trades(spark, data_dir))
    )


def return_factors(
    spark: SparkSession, data_dir: str, count: int = factors.FACTORS
) -> DataFrame:
    """Compute the top PCA factors of hourly returns and each symbol's factor loadings."""
    return factors.compute_return_factors(
        hourly_returns(raw.timed_trades(spark, data_dir)), count
    )


def window_outlier_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each window's outlier score from price change, range, volume and trade count."""
    windows_df = get_latest_snapshots(raw.read_metric_snapshots(spark, data_dir))
    return oddness.score_outliers(oddness.build_window_features(windows_df))


def volatility_regimes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each window as calm or turbulent using a hidden Markov model of price changes."""
    return regimes.label_regimes(
        get_latest_snapshots(raw.read_metric_snapshots(spark, data_dir))
    )
