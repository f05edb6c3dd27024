"""Out-of-sample volatility and price direction forecasts using a time-based train/test split."""

from __future__ import annotations

from datetime import datetime

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickloom.functions import clock, exact
from tickloom.operators.lookup import build_lookup
from tickloom.plans.market.quotes import mid_price
from tickloom.sources.folders import materialize

RECENT_HOURS = 24
RECENT_DAYS = 10

# Offset, in percent, added before the log transform because quiet hours have zero volatility.
_VOLATILITY_FLOOR = 0.2
# Log-scale predictions are calibrated in bins of this width. A bin with _SHRINKAGE_PRIOR_HOURS
# training hours receives half of its correction.
_BAND_WIDTH = 0.25
_SHRINKAGE_PRIOR_HOURS = 20


def forecast_volatility(trades_df: DataFrame, train_until: datetime) -> DataFrame:
    """Return actual, previous-hour and predicted volatility for each hour from ``train_until`` on.

    Volatility is the hourly price range as a percentage of the mean price. The model is a ridge
    regression fitted on a log scale, so occasional bad prints don't dominate, and calibrated to
    the median. If there is no training data, the forecast falls back to the previous hour's value.
    """
    examples_df = materialize(_build_volatility_examples(trades_df))
    train_df = examples_df.filter(
        F.col("hour") <= clock.timestamp_lit(train_until - clock.HOUR)
    )
    test_df = examples_df.filter(F.col("hour") >= clock.timestamp_lit(train_until))
    predicted_pct = F.col("previous_pct")
    if not train_df.isEmpty():
        model = LinearRegression(regParam=1e-3).fit(train_df)
        test_df = _apply_median_correction(
            model.transform(test_df), model.transform(train_df)
        )
        capped_prediction = F.exp(F.least("prediction", F.lit(700.0)))
        predicted_pct = F.greatest(capped_prediction - _VOLATILITY_FLOOR, F.lit(0.0))
    return test_df.select(
        "symbol",
        "hour",
        "actual_pct",
        "previous_pct",
        predicted_pct.alias("predicted_pct"),
    )


def forecast_direction(quotes_df: DataFrame, train_until: datetime) -> DataFrame:
    """Predict the probability that the mid price rises in the next minute, given that it changes.

    The model is a logistic regression on the size imbalance of each minute's last quote, trained
    on minutes whose outcome was known by ``train_until``. If there is no training data, the
    probability defaults to 0.5.
    """
    examples_df = materialize(_build_direction_examples(quotes_df))
    train_df = examples_df.filter(
        F.col("minute_start") <= clock.timestamp_lit(train_until - 2 * clock.MINUTE)
    )
    test_df = examples_df.filter(
        F.col("minute_start") >= clock.timestamp_lit(train_until)
    )
    probability = F.lit(0.5)
    if not train_df.isEmpty():
        model = LogisticRegression(family="binomial", regParam=1e-3, tol=1e-4).fit(
            train_df
        )
        test_df = model.transform(test_df)
        probability = vector_to_array("probability")[1]
    return test_df.select(
        "symbol",
        "minute_start",
        "imbalance",
        "went_up",
        probability.alias("up_probability"),
    )


def _apply_median_correction(test_df: DataFrame, train_df: DataFrame) -> DataFrame:
    """Adjust each ``prediction`` by its bin's median training residual, shrunk toward zero.

    Least squares predicts the mean, but the median minimizes absolute error. The two differ
    substantially for symbols that have bad prints in only some hours.
    """
    prediction_bin = F.floor(F.col("prediction") / _BAND_WIDTH).alias("band")
    shrinkage_factor = F.count("*") / (F.count("*") + _SHRINKAGE_PRIOR_HOURS)
    median_residual = F.expr("percentile_approx(label - prediction, 0.5)")
    corrections_df = train_df.groupBy(prediction_bin).agg(
        (shrinkage_factor * median_residual).alias("shift")
    )
    return (
        test_df.select("*", prediction_bin)
        .join(build_lookup(corrections_df).rows, "band", "left")
        .withColumn("prediction", F.expr("prediction + zeroifnull(shift)"))
    )


def _build_volatility_examples(trades_df: DataFrame) -> DataFrame:
    """Build examples for hours that directly follow a traded hour, with no lookahead in features."""
    hourly_df = trades_df.groupBy(
        "symbol", clock.floor_time("event_time", clock.HOUR).alias("hour")
    ).agg(
        (exact.difference("max(price)", "min(price)") / F.avg("price") * 100).alias(
            "actual_pct"
        ),
        F.log(F.count("*")).alias("activity"),
    )
    symbol_window = Window.partitionBy("symbol").orderBy("hour")
    recent_window = symbol_window.rowsBetween(-RECENT_HOURS, -1)
    seasonal_window = (
        Window.partitionBy("symbol", "slot")
        .orderBy("hour")
        .rowsBetween(-RECENT_DAYS, -1)
    )
    median_label = F.percentile_approx("label", 0.5)
    lag_features = F.array(
        F.lag("label").over(symbol_window),
        median_label.over(recent_window),
        F.coalesce(
            median_label.over(seasonal_window), median_label.over(recent_window)
        ),
        F.lag("activity").over(symbol_window),
        F.avg("activity").over(recent_window),
        F.zeroifnull(F.avg("activity").over(seasonal_window)),
    )
    hour_one_hot = F.expr("transform(sequence(0, 23), other -> double(other = slot))")
    return (
        hourly_df.withColumn("label", F.log(F.col("actual_pct") + _VOLATILITY_FLOOR))
        .withColumn("slot", clock.slot_of_day("hour", clock.HOUR))
        .withColumns(
            {
                "previous_hour": F.lag("hour").over(symbol_window),
                "previous_pct": F.lag("actual_pct").over(symbol_window),
                "history": lag_features,
            }
        )
        .filter(F.col("previous_hour") == clock.shift("hour", -clock.HOUR))
        .withColumn("features", array_to_vector(F.concat("history", hour_one_hot)))
        .select("symbol", "hour", "actual_pct", "previous_pct", "label", "features")
    )


def _build_direction_examples(quotes_df: DataFrame) -> DataFrame:
    """Build examples for minutes whose closing mid price differs from the next minute's."""
    last_quote = F.max(
        F.struct("event_time", "bid_price", "ask_price", "bid_size", "ask_size")
    )
    minute_start = clock.floor_time("event_time", clock.MINUTE).alias("minute_start")
    minutes_df = (
        quotes_df.filter("bid_size > 0 AND ask_size > 0")
        .groupBy("symbol", minute_start)
        .agg(last_quote.alias("closing"))
        .select("symbol", "minute_start", "closing.*")
        .select(
            "symbol",
            "minute_start",
            mid_price().alias("mid"),
            F.expr(
                "(bid_size - ask_size) / (double(bid_size) + ask_size) AS imbalance"
            ),
        )
    )
    next_minute_df = minutes_df.select(
        "symbol",
        clock.shift("minute_start", -clock.MINUTE).alias("minute_start"),
        F.col("mid").alias("next_mid"),
    )
    return (
        minutes_df.join(next_minute_df, ["symbol", "minute_start"])
        .filter("next_mid <> mid")
        .selectExpr("symbol", "minute_start", "imbalance", "next_mid > mid AS went_up")
        .withColumns(
            {
                "label": F.expr("double(went_up)"),
                "features": array_to_vector(F.array("imbalance")),
            }
        )
    )
