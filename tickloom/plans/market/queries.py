"""Market analytics queries over the tables in a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tickloom.operators.slices import TimeSlices
from tickloom.plans.market import (
    bars,
    comovement,
    distribution,
    outliers,
    quotes,
    trends,
    volume,
)
from tickloom.plans.models.metrics import get_vwap_series
from tickloom.plans.models.staging import stage_trades
from tickloom.sources import raw


def vwap_by_symbol(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each symbol's volume-weighted average price and trade totals."""
    return volume.compute_symbol_vwap(stage_trades(raw.trades(spark, data_dir)))


def exchange_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each exchange's volume share and prices per symbol and day."""
    return volume.compute_exchange_share(raw.timed_trades(spark, data_dir))


def intraday_volume_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each symbol's typical half-hourly volume profile, for scheduling order execution."""
    return volume.compute_intraday_profile(raw.timed_trades(spark, data_dir))


def ohlcv_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return open, high, low, close and volume bars at 1-, 5- and 60-minute intervals."""
    return bars.ohlcv_bars(raw.timed_trades(spark, data_dir))


def daily_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the daily open, close, overnight gap and close-to-close return per symbol."""
    return bars.compute_daily_returns(raw.timed_trades(spark, data_dir))


def filled_minute_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a forward-filled minute price series per symbol and day."""
    return bars.forward_fill_minute_prices(raw.timed_trades(spark, data_dir))


def realized_volatility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each symbol's daily realized volatility, computed from minute returns."""
    return bars.compute_realized_volatility(raw.timed_trades(spark, data_dir))


def quote_spread_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return simple and time-weighted average bid-ask spreads per symbol and hour."""
    slices = _build_time_slices(spark, data_dir, "raw_quotes")
    return quotes.compute_hourly_spreads(raw.valid_quotes(spark, data_dir), slices)


def trade_quote_asof(spark: SparkSession, data_dir: str) -> DataFrame:
    """As-of join each stored trade to its prevailing quote."""
    trades = raw.timed_trades(spark, data_dir)
    slices = _build_time_slices(spark, data_dir, "raw_trades", "raw_quotes")
    return quotes.join_trades_to_quotes(
        trades, raw.valid_quotes(spark, data_dir), slices
    )


def execution_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each exchange's trade prices with the prevailing quotes."""
    trades = raw.timed_trades(spark, data_dir)
    slices = _build_time_slices(spark, data_dir, "raw_trades", "raw_quotes")
    return quotes.execution_quality(trades, raw.valid_quotes(spark, data_dir), slices)


def rolling_averages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return trailing five-minute and one-hour averages of each symbol's window VWAP."""
    return trends.rolling_averages(
        get_vwap_series(raw.read_metric_snapshots(spark, data_dir))
    )


def ewma_vwap(
    spark: SparkSession, data_dir: str, alpha: float = trends.EWMA_ALPHA
) -> DataFrame:
    """Return the exponentially weighted moving average of VWAP over each symbol's full history."""
    return trends.compute_ewma_vwap(
        get_vwap_series(raw.read_metric_snapshots(spark, data_dir)), alpha
    )


def rolling_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect anomalous windows against a trailing one-hour baseline, which tolerates slow drift."""
    return outliers.detect_rolling_anomalies(
        get_vwap_series(raw.read_metric_snapshots(spark, data_dir))
    )


def robust_price_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect bad prints: trades far from their symbol's hourly median price."""
    return outliers.detect_price_outliers(raw.timed_trades(spark, data_dir))


def sigma_clipped_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return anomaly baselines with outlier windows removed by iterative sigma clipping."""
    return outliers.compute_sigma_clipped_baselines(
        get_vwap_series(raw.read_metric_snapshots(spark, data_dir))
    )


def approx_price_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the 5th, 50th and 95th price percentiles per symbol and day."""
    return distribution.estimate_daily_price_quantiles(
        raw.timed_trades(spark, data_dir)
    )


def heavy_price_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the most frequently traded (symbol, price) pairs across the market."""
    return distribution.find_heavy_price_levels(raw.timed_trades(spark, data_dir))


def trade_sample(
    spark: SparkSession,
    data_dir: str,
    size: int = distribution.SAMPLE_SIZE,
    seed: int = 0,
) -> DataFrame:
    """Return a reproducible random sample of each symbol's trades, with weights, for plotting."""
    return distribution.sample_trades(raw.timed_trades(spark, data_dir), size, seed)


def return_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise correlations between symbols' hourly returns."""
    return comovement.compute_correlations(
        bars.hourly_returns(raw.timed_trades(spark, data_dir))
    )


def correlation_groups(
    spark: SparkSession, data_dir: str, threshold: float = comovement.LINK_CORRELATION
) -> DataFrame:
    """Group symbols that are linked by high correlations, directly or transitively."""
    returns = bars.hourly_returns(raw.timed_trades(spark, data_dir))
    return comovement.find_correlation_groups(returns, threshold)


def market_beta(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each symbol's beta relative to the equal-weighted market."""
    return comovement.market_beta(
        bars.hourly_returns(raw.timed_trades(spark, data_dir))
    )


def _build_time_slices(spark: SparkSession, data_dir: str, *tables: str) -> TimeSlices:
    """Build time slices for ``tables``. Invalid ticks are included to avoid reading full rows."""
    return TimeSlices.of(raw.read_event_times(spark, data_dir, *tables))
