"""Staging tables for an operator's intermediate results.

Tables are written to shared storage, so losing an executor reruns at most the current step. Each
step releases its shuffle files on completion, so a job only needs enough disk for its largest step.
"""

from __future__ import annotations

import itertools
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from tickloom.sources.folders import Folder, new_scratch_folder, temporary_folder

Stage = Callable[[DataFrame], DataFrame]

_SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def materialize_to_storage(df: DataFrame) -> DataFrame:
    """Materialize ``df`` as a Parquet table that lasts as long as the run's shared directory."""
    return _write(df, new_scratch_folder(df.sparkSession, "rows"))


@contextmanager
def staging(spark: SparkSession) -> Iterator[Stage]:
    """Yield a function like ``materialize_to_storage`` whose tables are deleted on exit."""
    step_counter = itertools.count()
    with temporary_folder(spark, "staging") as folder:
        yield lambda df: _write(df, folder / f"step-{next(step_counter)}")


def write_if_absent(folder: Folder, write_fn: Callable[[str], object]) -> str:
    """Return the path of a completed table in ``folder``, writing one if none exists.

    ``write_fn`` is called with a new path. Partial output from interrupted attempts is neither
    read nor deleted.
    """
    attempts = (folder / f"attempt-{number}" for number in itertools.count(1))
    target = next(
        attempt
        for attempt in attempts
        if not attempt.exists() or (attempt / "_SUCCESS").exists()
    )
    if not target.exists():
        with releasing_shuffles(folder.spark):
            write_fn(target.path)
    return target.path


@contextmanager
def releasing_shuffles(spark: SparkSession) -> Iterator[None]:
    """Within this context, delete shuffle files on job completion instead of at garbage collection."""
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP)
    spark.conf.set(_SHUFFLE_CLEANUP, "true")
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP, previous_value)


def _write(df: DataFrame, folder: Folder) -> DataFrame:
    with releasing_shuffles(folder.spark):
        df.write.parquet(folder.path)
    return folder.spark.read.schema(df.schema).parquet(folder.path)
