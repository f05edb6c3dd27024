"""Replay a captured topic in batches, with stream restarts in between."""

from __future__ import annotations

import math
import re
from collections.abc import Callable, Sequence
from datetime import datetime
from urllib.parse import unquote

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tickloom.functions import clock
from tickloom.sources.topics import FolderTopic, stream_files
from tickloom.sources.warehouse import Warehouse
from tickloom.streaming import runner
from tickloom.streaming.runner import Pace

DEFAULT_NUM_BATCHES = 3

Job = Callable[[DataFrame, Warehouse, Pace], StreamingQuery]


def replay_files(
    job: Job,
    topic: FolderTopic,
    warehouse: Warehouse,
    num_batches: int = DEFAULT_NUM_BATCHES,
) -> None:
    """Run an order-independent ``job`` over the topic's files without copying them.

    The first run reads one file and the second reads the rest in the remaining batches. Spark
    never splits a file across batches, so a single-file topic falls back to ``replay``.
    """
    messages = topic.read(warehouse.spark)
    files = messages.inputFiles()
    if len(files) == 1 and num_batches > 1:
        replay(job, messages, warehouse, num_batches)
        return
    files_per_batch = str(max(math.ceil((len(files) - 1) / max(num_batches - 1, 1)), 1))
    first_file = unquote(min(files, default="").rpartition("/")[2])
    for path_glob in (re.sub(r"[^\w.-]", "?", first_file), "*"):
        options = {
            **topic.options,
            "pathGlobFilter": path_glob,
            "maxFilesPerTrigger": files_per_batch,
        }
        _run(
            job,
            FolderTopic(topic.name, topic.path, options).stream(warehouse.spark),
            warehouse,
        )


def replay(
    job: Job,
    messages: DataFrame,
    warehouse: Warehouse,
    batches: int | Sequence[datetime] = DEFAULT_NUM_BATCHES,
) -> None:
    """Run ``job`` over ``messages`` in broker-time order.

    ``batches`` is either a number of roughly equal batches or the broker times to split at. The
    messages are written once, partitioned by batch, and each run reads one more partition. An
    interrupted replay resumes from its checkpoint.
    """
    replay_dir = warehouse.root / "replays" / job.__name__
    if not (completion_marker := replay_dir / "_complete").exists():
        boundaries = _compute_batch_boundaries(messages, batches)
        batch_index = sum(
            (
                (F.unix_micros("broker_time") >= boundary).cast("int")
                for boundary in boundaries
            ),
            F.lit(0),
        )
        writer = messages.withColumn("delivery", batch_index).write
        writer.option("partitionOverwriteMode", "dynamic").parquet(
            replay_dir.path, mode="overwrite", partitionBy="delivery"
        )
        completion_marker.write_bytes(b"")

    partitions = [name for name in replay_dir.names() if name.startswith("delivery=")]
    partitions.sort(key=lambda name: int(name.partition("=")[2]))
    for count in range(1, len(partitions) + 1):
        path_glob = replay_dir / f"{{{','.join(partitions[:count])}}}"
        _run(job, stream_files(warehouse.spark, path_glob.path), warehouse)


def _compute_batch_boundaries(
    messages: DataFrame, batches: int | Sequence[datetime]
) -> list[int]:
    if not isinstance(batches, int):
        return [clock.epoch_micros(timestamp) for timestamp in batches]
    percentiles = [i / batches for i in range(batches)]
    batch_starts = messages.agg(
        F.percentile_approx(F.unix_micros("broker_time"), percentiles)
    ).first()[0]
    return (batch_starts or [])[1:]


def _run(job: Job, stream: DataFrame, warehouse: Warehouse) -> None:
    runner.run(runner.CATCH_UP, lambda: job(stream, warehouse, runner.CATCH_UP))
