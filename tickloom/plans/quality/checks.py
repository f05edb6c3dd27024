"""Row-level data quality checks. Reports have one row per check and scan each table once."""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickloom.operators.lookup import build_lookup

TEST_RESULT_SCHEMA = {
    "model": "string",
    "column_name": "string",
    "test": "string",
    "failed_rows": "bigint",
    "total_rows": "bigint",
    "passed": "boolean",
}

_MAX_REPORTED_FAILURES = 20


class ChecksFailed(ValueError):
    """Raised when a report contains failed checks."""


class Check(NamedTuple):
    """A named check on a column; rows where ``fails`` is true count as failures."""

    column: str
    test: str
    fails: Column


def not_null(column: str) -> Check:
    """Check that the column contains no nulls."""
    return Check(column, "not_null", F.isnull(column))


def positive(column: str) -> Check:
    """Check that values are greater than zero. Nulls pass; use ``not_null`` to catch them."""
    return Check(column, "positive", F.col(column) <= 0)


def accepted_values(column: str, values: Sequence | DataFrame) -> Check:
    """Check that non-null values are in ``values``, a list or a DataFrame with the same column."""
    if isinstance(values, DataFrame):
        is_accepted = F.col(column).isin(
            build_lookup(values.select(column).dropna()).rows
        )
    else:
        is_accepted = F.col(column).isin(list(values))
    return Check(
        column, "accepted_values", F.isnotnull(column) & ~is_accepted.eqNullSafe(True)
    )


def run_checks(model_name: str, df: DataFrame, checks: Sequence[Check]) -> DataFrame:
    """Count failures for all ``checks`` in one pass over ``df``, labeled with ``model_name``."""
    flag_cols = [f"fails_{i}" for i in range(len(checks))]
    result_structs = (
        F.struct(
            F.lit(check.column).alias("column_name"),
            F.lit(check.test).alias("test"),
            F.count_if(flag_col).alias("failed_rows"),
        )
        for check, flag_col in zip(checks, flag_cols)
    )
    return (
        df.select(
            *(check.fails.alias(flag_col) for check, flag_col in zip(checks, flag_cols))
        )
        .agg(
            F.array(*result_structs).alias("outcomes"), F.count("*").alias("total_rows")
        )
        .select(F.lit(model_name).alias("model"), F.inline("outcomes"), "total_rows")
        .withColumn("passed", F.expr("failed_rows = 0"))
    )


def require_passed(report: DataFrame, condition: Column | str = "passed") -> None:
    """Raise ``ChecksFailed``, listing the first failures, unless every row of ``report`` passed."""
    passed = F.expr(condition) if isinstance(condition, str) else condition
    failures = report.filter(~F.coalesce(passed, F.lit(False))).take(
        _MAX_REPORTED_FAILURES
    )
    if failures:
        raise ChecksFailed("; ".join(str(row.asDict()) for row in failures))


def run_staging_checks(
    trades: DataFrame, metrics: DataFrame, tracked_symbols: DataFrame
) -> DataFrame:
    """Run the data quality checks for both staging models."""
    trade_checks = [
        *map(not_null, ("symbol", "price", "trade_size")),
        accepted_values("symbol", tracked_symbols),
    ]
    return run_checks("stg_trades", trades, trade_checks).unionByName(
        run_checks("stg_trade_metrics", metrics, [not_null("symbol"), not_null("vwap")])
    )


def run_raw_tick_checks(trades: DataFrame, quotes: DataFrame) -> DataFrame:
    """Run row-level checks on raw trades and quotes, which are stored without validation."""
    trade_checks = [
        *map(not_null, trades.columns),
        positive("price"),
        positive("trade_size"),
    ]
    quote_checks = [
        *map(not_null, quotes.columns),
        *map(positive, ("bid_price", "bid_size", "ask_size")),
        Check("ask_price", "above_bid", F.expr("ask_price <= bid_price")),
    ]
    return run_checks("raw_trades", trades, trade_checks).unionByName(
        run_checks("raw_quotes", quotes, quote_checks)
    )
