"""Normalize symbols that differ from a tracked symbol only in case, padding or Unicode form."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickloom.operators.lookup import build_lookup
from tickloom.plans.quality import checks
from tickloom.sources import schemas
from tickloom.sources.tables import VersionedTable
from tickloom.sources.warehouse import Warehouse

REPAIRED_TRADE_SCHEMA = {
    "symbol": "string",
    "raw_symbol": "string",
    **schemas.RAW_TRADES,
}


def repaired_trades(warehouse: Warehouse) -> VersionedTable:
    """Return the table of trades with their tracked ``symbol`` and original ``raw_symbol``."""
    return warehouse.versioned_table("repaired_trades", REPAIRED_TRADE_SCHEMA)


def symbol_quarantine(warehouse: Warehouse) -> VersionedTable:
    """Return the table of unmodified trades that could not be matched to a tracked symbol."""
    return warehouse.versioned_table("symbol_quarantine", schemas.RAW_TRADES)


def repair_symbols(trades: DataFrame, tracked: DataFrame, warehouse: Warehouse) -> None:
    """Route trades to the repaired or quarantine table; raise if a repaired symbol is untracked."""
    mapping = build_lookup(build_symbol_mapping(trades, tracked)).rows
    joined = trades.withColumnRenamed("symbol", "raw_symbol").join(
        mapping, "raw_symbol", "left"
    )
    unmatched = joined.where("symbol IS NULL").withColumn("symbol", F.col("raw_symbol"))
    symbol_quarantine(warehouse).replace(unmatched)
    repaired = repaired_trades(warehouse)
    repaired.replace(joined.where("symbol IS NOT NULL"))
    symbol_check = checks.accepted_values("symbol", tracked)
    checks.require_passed(
        checks.run_checks("repaired_trades", repaired.read(), [symbol_check])
    )


def build_symbol_mapping(trades: DataFrame, tracked: DataFrame) -> DataFrame:
    """Map each ``raw_symbol`` to the tracked ``symbol`` it matches exactly or after normalization.

    Normalization applies Unicode NFKC, trims spaces and upper-cases. There is no fuzzy matching.
    """

    # Spark has no built-in Unicode normalization. The UDF only runs on distinct symbols.
    @F.pandas_udf("string")
    def normalize_nfkc(symbols: pd.Series) -> pd.Series:
        return symbols.str.normalize("NFKC")

    def select_tracked_symbols(alias: str) -> DataFrame:
        return tracked.select(F.col("symbol").alias(alias)).distinct()

    return (
        trades.selectExpr("symbol AS raw_symbol")
        .distinct()
        .withColumn("cleaned", F.upper(F.trim(normalize_nfkc("raw_symbol"))))
        .join(
            select_tracked_symbols("as_stored"),
            F.expr("raw_symbol = as_stored"),
            "left",
        )
        .join(
            select_tracked_symbols("as_cleaned"), F.expr("cleaned = as_cleaned"), "left"
        )
        .selectExpr("raw_symbol", "coalesce(as_stored, as_cleaned) AS symbol")
        .where("symbol IS NOT NULL")
    )
