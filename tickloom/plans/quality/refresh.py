"""Mart refreshes gated by data quality checks, intended to be scheduled every 15 minutes."""

from __future__ import annotations

import logging
from collections.abc import Callable
from datetime import datetime
from functools import cache

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickloom.plans.models.build import (
    STG_METRICS,
    STG_TRADES,
    ReadSource,
    rebuild_marts,
)
from tickloom.plans.quality import probes
from tickloom.plans.quality.checks import (
    TEST_RESULT_SCHEMA,
    ChecksFailed,
    require_passed,
    run_staging_checks,
)
from tickloom.sources import schemas
from tickloom.sources.tables import VersionedTable
from tickloom.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

RUN_REPORT_SCHEMA = {
    "step": "int",
    "task": "string",
    "observed": "bigint",
    "status": "string",
}


def monitored_refresh(
    read_source: ReadSource, warehouse: Warehouse, as_of: datetime
) -> DataFrame:
    """Check the raw tables, rebuild the marts and report each task's status and observed value.

    A task fails if its check does not pass or Spark cannot run it. Downstream tasks are then
    skipped, leaving the marts unchanged. The report is returned either way.
    """
    # List each table's files once, so the marts are built from the same rows that were validated.
    cached_read = cache(read_source)
    tasks = {
        "count_trades": lambda: probes.count_trades(cached_read("raw_trades")),
        "check_freshness": lambda: probes.check_freshness(
            cached_read("raw_trades"), as_of
        ),
        "validate_metrics": lambda: probes.validate_metrics(
            cached_read("raw_trade_metrics")
        ),
        "rebuild_marts": lambda: rebuild_marts(
            cached_read("raw_trade_metrics"), warehouse
        ),
    }
    report = []
    status = "passed"
    for step, (name, task) in enumerate(tasks.items(), start=1):
        observed, status = (
            _run_task(name, task) if status == "passed" else (None, "skipped")
        )
        log.info("task %s %s, observed %s", name, status, observed)
        report.append((step, name, observed, status))
    return schemas.create_small_dataframe(warehouse.spark, RUN_REPORT_SCHEMA, report)


def require_healthy(report: DataFrame) -> None:
    """Raise ``ChecksFailed`` if any task in a monitored refresh failed."""
    require_passed(report, "status <> 'failed'")


def run_data_tests(warehouse: Warehouse, tracked: DataFrame) -> DataFrame:
    """Run the declared tests on a warehouse's staging views; log, store and return the results."""
    trades, metrics = (
        model.build(warehouse.read_source(model.source))
        for model in (STG_TRADES, STG_METRICS)
    )
    results_table = warehouse.versioned_table("data_tests", TEST_RESULT_SCHEMA)
    results_table.replace(run_staging_checks(trades, metrics, tracked))
    for result in results_table.read().toArrow().to_pylist():
        message = "%(model)s.%(column_name)s %(test)s: %(failed_rows)d of %(total_rows)d rows fail"
        log.log(logging.INFO if result["passed"] else logging.WARNING, message, result)
    return results_table.read()


def metrics_quarantine(warehouse: Warehouse) -> VersionedTable:
    """Return the table of snapshots rejected by the most recent quarantined refresh."""
    return warehouse.versioned_table("metrics_quarantine", schemas.RAW_TRADE_METRICS)


def quarantined_refresh(snapshots: DataFrame, warehouse: Warehouse) -> None:
    """Quarantine the snapshots that fail the null check and rebuild the marts from the rest."""
    rebuild_marts(quarantine_incomplete_snapshots(snapshots, warehouse), warehouse)


def quarantine_incomplete_snapshots(
    snapshots: DataFrame, warehouse: Warehouse
) -> DataFrame:
    """Quarantine the snapshots that fail the null check, and return the rest.

    Raises ``ChecksFailed`` if any remaining row fails the check, or if the remaining and
    quarantined row counts do not add up to the input count.
    """
    is_incomplete = probes.is_incomplete_snapshot()
    quarantine = metrics_quarantine(warehouse)
    quarantine.replace(snapshots.filter(is_incomplete))
    remaining = snapshots.filter(~is_incomplete)

    remaining_count, incomplete_count = remaining.agg(
        F.count("*"), F.count_if(is_incomplete)
    ).first()
    quarantined_count = quarantine.read().count()
    total_count = snapshots.count()
    if incomplete_count or remaining_count + quarantined_count != total_count:
        raise ChecksFailed(
            f"of {total_count} snapshots, {quarantined_count} are quarantined and {remaining_count} remain,"
            f" {incomplete_count} of them incomplete"
        )
    log.info("quarantined %d of %d snapshots", quarantined_count, total_count)
    return remaining


def _run_task(
    name: str, task: Callable[[], DataFrame | None]
) -> tuple[int | None, str]:
    """Run a task and return its observed value and status. Tasks return a probe result or None."""
    try:
        probe = task()
        if probe is None:
            return None, "passed"
        result = probe.first()
    except (PySparkException, Py4JJavaError, schemas.MissingColumnsError):
        log.exception("task %s could not run", name)
        return None, "failed"
    return result.observed, "passed" if result.passed else "failed"
