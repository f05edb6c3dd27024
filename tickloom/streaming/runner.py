"""Start streaming queries and await their termination."""

from __future__ import annotations

import logging
import math
from collections.abc import Callable
from contextlib import ExitStack
from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tickloom.functions import clock
from tickloom.sources.folders import cached
from tickloom.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

LATENESS = timedelta(seconds=30)
# Large enough to shift year 0 past the Unix epoch.
STATE_CLOCK_LEAD = timedelta(days=720_000)
# Use off-heap state with changelog checkpointing unless the Spark session overrides it.
STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Tracking the state row count costs an extra read for every write.
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}

_POLL_SECONDS = 0.2
_ROWS_PER_WRITING_TASK = 200_000


@dataclass(frozen=True)
class Pace:
    """A stream's trigger interval (``every``) and watermark delay (``lateness``).

    Without ``every``, the stream processes the available data and stops. Without ``lateness``,
    windows never close, so no tick is dropped regardless of message order.
    """

    every: timedelta | None
    lateness: timedelta | None

    def windowed(
        self, ticks: DataFrame, aggregate: Callable[[DataFrame], DataFrame]
    ) -> DataFrame:
        """Apply the event-time window ``aggregate`` to ``ticks`` with the configured watermark.

        Spark's watermark starts at the Unix epoch and would drop earlier ticks as late, so event
        times are shifted forward by whole days and all result timestamps are shifted back.
        """
        shifted = ticks.withColumn(
            "event_time", clock.shift("event_time", STATE_CLOCK_LEAD)
        )
        if self.lateness is not None:
            shifted = shifted.withWatermark(
                "event_time", clock.format_duration(self.lateness)
            )
        windows = aggregate(shifted)
        timestamp_cols = (
            name for name, dtype in windows.dtypes if dtype == "timestamp"
        )
        return windows.withColumns(
            {name: clock.shift(name, -STATE_CLOCK_LEAD) for name in timestamp_cols}
        )


LIVE = Pace(every=timedelta(seconds=30), lateness=LATENESS)
CATCH_UP = Pace(every=None, lateness=LATENESS)
BACKLOG = Pace(every=None, lateness=None)

BatchWriter = Callable[[DataFrame, str], None]
StreamStarter = Callable[[], StreamingQuery]


def start(
    name: str,
    rows: DataFrame,
    mode: str,
    write: BatchWriter,
    warehouse: Warehouse,
    pace: Pace,
) -> StreamingQuery:
    """Start the stream ``name``, passing each micro-batch and its load ID to ``write``.

    A batch replayed after a failure has the same rows and load ID as before. The ID includes the
    checkpoint's query ID, so a stream with a fresh checkpoint can't collide with earlier loads.
    """

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        query_id = batch.sparkSession.sparkContext.getLocalProperty(
            "sql.streaming.queryId"
        )
        write(batch, f"{query_id}-{batch_id}")

    conf = rows.sparkSession.conf
    for key, value in STATE_SETTINGS.items():
        conf.set(key, conf.get(key, value))
    writer = rows.writeStream.outputMode(mode).foreachBatch(write_batch)
    if pace.every is None:
        writer = writer.trigger(availableNow=True)
    else:
        writer = writer.trigger(processingTime=clock.format_duration(pace.every))
    writer = writer.queryName(f"{name} in {warehouse.root.path}")
    return writer.start(checkpointLocation=warehouse.checkpoint(name))


def unless_empty(write: BatchWriter) -> BatchWriter:
    """Wrap ``write`` to skip empty batches and coalesce the rest based on row count.

    A stateful batch has one partition per state store, regardless of how many rows changed.
    """

    def write_if_nonempty(batch: DataFrame, load_id: str) -> None:
        # count() evaluates every partition, which a stateful batch needs to commit its state.
        with cached(batch):
            if row_count := batch.count():
                write(
                    batch.coalesce(math.ceil(row_count / _ROWS_PER_WRITING_TASK)),
                    load_id,
                )

    return write_if_nonempty


def run(pace: Pace, *starters: StreamStarter) -> None:
    """Start a group of streams and block until they terminate.

    If one fails, the others are stopped and its error is raised. Stopping one live stream also
    stops the rest, whereas ``availableNow`` streams each run to completion.
    """
    with ExitStack() as cleanup:
        monitors = []
        for start_query in starters:
            query = start_query()
            cleanup.callback(query.stop)
            monitors.append(_QueryMonitor(query))
        is_done = all if pace.every is None else any
        while not is_done([monitor.has_ended() for monitor in monitors]):
            pass


@dataclass
class _QueryMonitor:
    query: StreamingQuery
    logged_batch: int = -1

    def has_ended(self) -> bool:
        """Poll for query termination and log the latest batch's progress if not yet logged."""
        terminated = self.query.awaitTermination(_POLL_SECONDS)
        progress = self.query.lastProgress if log.isEnabledFor(logging.INFO) else None
        if (
            progress
            and "addBatch" in progress.durationMs
            and progress.batchId > self.logged_batch
        ):
            self.logged_batch = progress.batchId
            log.info(
                "%s: batch %d read %d messages, dropped %d late window updates and took %d ms",
                progress.name,
                progress.batchId,
                progress.numInputRows,
                sum(
                    operator.numRowsDroppedByWatermark
                    for operator in progress.stateOperators
                ),
                progress.batchDuration,
            )
        return terminated
