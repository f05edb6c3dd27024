"""Build the staging views and marts in dependency order."""

from __future__ import annotations

import logging
from collections.abc import Callable, Mapping
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickloom.plans.models import staging
from tickloom.plans.models.anomalies import anomaly_mart
from tickloom.plans.models.performance import performance_mart
from tickloom.sources.tables import VersionedTable
from tickloom.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

ReadSource = Callable[[str], DataFrame]


@dataclass(frozen=True)
class Model:
    """A transform of one raw table or upstream model; a view unless ``table`` is set."""

    name: str
    layer: str
    source: str
    transform: Callable[[DataFrame], DataFrame]
    table: Callable[[Warehouse], VersionedTable] | None = None

    def build(self, source: DataFrame, warehouse: Warehouse | None = None) -> DataFrame:
        """Register the model as a temp view, first writing it to ``warehouse`` if it is a table."""
        df = self.transform(source)
        if self.table is not None:
            self.table(warehouse).replace(df)
            df = self.table(warehouse).read()
        return staging.publish_view(self.name, df)


STG_TRADES = Model("stg_trades", "staging", "raw_trades", staging.stage_trades)
STG_METRICS = Model(
    "stg_trade_metrics", "staging", "raw_trade_metrics", staging.stage_metrics
)
PERFORMANCE = Model(
    "mart_symbol_performance",
    "marts",
    STG_METRICS.name,
    performance_mart,
    lambda warehouse: warehouse.performance_mart,
)
ANOMALIES = Model(
    "mart_anomalies",
    "marts",
    STG_METRICS.name,
    anomaly_mart,
    lambda warehouse: warehouse.anomaly_mart,
)
MODELS = (STG_TRADES, STG_METRICS, PERFORMANCE, ANOMALIES)


class BuildFailed(RuntimeError):
    """Raised when models fail to build. Their dependents are skipped; all others are built."""

    def __init__(self, failed: Mapping[str, Exception], skipped: list[str]) -> None:
        reasons = "; ".join(f"{name}: {error}" for name, error in failed.items())
        super().__init__(f"failed {reasons}; skipped {', '.join(skipped) or 'nothing'}")
        self.failed, self.skipped = dict(failed), skipped


def build_all(read_source: ReadSource, warehouse: Warehouse) -> dict[str, DataFrame]:
    """Build every model, using ``read_source`` to load raw tables by name."""
    built: dict[str, DataFrame] = {}
    failed: dict[str, Exception] = {}
    skipped: list[str] = []
    for model in MODELS:
        if model.source in failed or model.source in skipped:
            skipped.append(model.name)
            continue
        try:
            source = (
                built[model.source]
                if model.source in built
                else read_source(model.source)
            )
            built[model.name] = model.build(source, warehouse)
            log.info("built %s", model.name)
        except Exception as error:
            log.error("could not build %s: %s", model.name, error)
            failed[model.name] = error
    if failed:
        raise BuildFailed(failed, skipped) from next(iter(failed.values()))
    return built


def rebuild_marts(snapshots: DataFrame, warehouse: Warehouse) -> None:
    """Run a full refresh of both marts from ``snapshots``."""
    staged = staging.stage_metrics(snapshots)
    PERFORMANCE.build(staged, warehouse)
    ANOMALIES.build(staged, warehouse)


def publish_models(warehouse: Warehouse) -> None:
    """Register all models as temp views without rebuilding the marts."""
    for model in MODELS:
        if model.table is None:
            model.build(warehouse.read_source(model.source))
        else:
            staging.publish_view(model.name, model.table(warehouse).read())


def register_marts(warehouse: Warehouse, schema: str) -> None:
    """Register the current version of each mart in a catalog ``schema`` for dashboards to query."""
    warehouse.spark.sql(f"CREATE SCHEMA IF NOT EXISTS {schema}")
    for model in (PERFORMANCE, ANOMALIES):
        model.table(warehouse).register(f"{schema}.{model.name}")


def build_report(built: Mapping[str, DataFrame]) -> DataFrame:
    """Return one row per model with its layer, materialization and row count."""
    counts = (
        built[model.name].agg(
            F.lit(model.name).alias("model"),
            F.lit(model.layer).alias("layer"),
            F.lit("view" if model.table is None else "table").alias("materialized"),
            F.count("*").alias("row_count"),
        )
        for model in MODELS
    )
    return reduce(DataFrame.unionByName, counts)
