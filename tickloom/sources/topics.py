"""Message topics backed by Kafka or by Parquet files. Both expose the same schema."""

from __future__ import annotations

import json
from collections.abc import Mapping
from dataclasses import dataclass, field
from typing import NamedTuple, Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickloom.sources import raw, schemas
from tickloom.sources.folders import Folder
from tickloom.sources.messages import QUOTE_TOPIC, TRADE_TOPIC

# Maps Spark's Kafka source columns to message schema columns.
KAFKA_COLUMNS = {
    "key": "msg_key",
    "value": "msg_value",
    "partition": "partition_id",
    "offset": "msg_offset",
    "timestamp": "broker_time",
}


class Topic(Protocol):
    """A source and sink for messages that conform to ``schemas.MESSAGE``."""

    def stream(self, spark: SparkSession, checkpoint: str | None = None) -> DataFrame:
        """Return a streaming DataFrame of messages for the query that uses ``checkpoint``."""

    def read(self, spark: SparkSession) -> DataFrame:
        """Read all messages currently in the topic as a batch."""

    def publish(self, messages: DataFrame) -> None:
        """Publish the ``msg_key`` and ``msg_value`` of every row."""


@dataclass(frozen=True)
class KafkaTopic:
    """A Kafka topic. Requires Spark's ``spark-sql-kafka-0-10`` package on the classpath.

    A new stream starts at ``starting_offsets``; a restarted one resumes from its checkpoint.
    ``options`` are passed to the connector unchanged.
    """

    name: str
    servers: str
    starting_offsets: str = "latest"
    options: Mapping[str, str] = field(default_factory=dict)

    def stream(self, spark: SparkSession, checkpoint: str | None = None) -> DataFrame:
        options = self._options(
            **self._subscription(spark), startingOffsets=self.starting_offsets
        )
        return self._messages(spark.readStream.load(format="kafka", **options))

    def read(self, spark: SparkSession) -> DataFrame:
        options = self._options(**self._subscription(spark))
        return self._messages(spark.read.load(format="kafka", **options))

    def publish(self, messages: DataFrame) -> None:
        kafka_df = messages.selectExpr("msg_key AS key", "msg_value AS value")
        kafka_df.write.save(format="kafka", **self._options(topic=self.name))

    def _subscription(self, spark: SparkSession) -> dict[str, str]:
        # Messages are keyed by symbol, so a hot symbol's skewed partition needs several tasks.
        min_partitions = spark.conf.get("spark.sql.shuffle.partitions")
        return {"subscribe": self.name, "minPartitions": min_partitions}

    def _options(self, **extra_options: str) -> dict[str, str]:
        return {
            "kafka.bootstrap.servers": self.servers,
            **extra_options,
            **self.options,
        }

    def _messages(self, kafka_df: DataFrame) -> DataFrame:
        renamed_df = kafka_df.withColumnsRenamed(KAFKA_COLUMNS)
        return schemas.conform_to_schema(renamed_df, schemas.MESSAGE, self.name)


@dataclass(frozen=True)
class FolderTopic:
    """A topic backed by a Parquet file or directory. A stream reads each file once, oldest first.

    ``options``, such as ``maxBytesPerTrigger``, are passed to Spark's file source. A new stream
    starts at the 'earliest' or 'latest' offsets; a restarted one resumes from its checkpoint.
    """

    name: str
    path: str
    options: Mapping[str, str] = field(default_factory=dict)
    starting_offsets: str = "earliest"

    def __post_init__(self) -> None:
        if self.starting_offsets not in ("earliest", "latest"):
            raise ValueError(
                "a folder topic starts at its 'earliest' or 'latest' offsets"
            )

    def stream(self, spark: SparkSession, checkpoint: str | None = None) -> DataFrame:
        if not Folder(spark, self.path).exists():
            raise FileNotFoundError(f"topic {self.name} has no messages at {self.path}")
        # The file source rejects a single file's path, but accepts a glob that matches it.
        path = self.path.rstrip("/")
        messages = stream_files(spark, f"{path[:-1]}[{path[-1]}]", **self.options)
        if not (skipped_offsets := self._skipped_offsets(spark, checkpoint)):
            return messages
        offset_map = F.create_map(
            *(F.lit(n).cast("bigint") for pair in skipped_offsets for n in pair)
        )
        is_new_message = F.col("msg_offset") > F.try_element_at(
            offset_map, "partition_id"
        )
        return messages.filter(F.coalesce(is_new_message, F.lit(True)))

    def read(self, spark: SparkSession) -> DataFrame:
        reader = spark.read.schema(schemas.to_ddl(schemas.MESSAGE))
        return reader.parquet(self.path, recursiveFileLookup="true")

    def publish(self, messages: DataFrame) -> None:
        """Append the messages; each task writes a new topic partition, starting at offset 0."""
        spark = messages.sparkSession
        next_partition_id = 0
        if Folder(spark, self.path).exists():
            next_partition_id = (
                self.read(spark).agg(F.max("partition_id") + 1).first()[0] or 0
            )
        messages.select(
            "msg_key",
            "msg_value",
            F.lit(self.name).alias("topic"),
            (F.spark_partition_id().cast("bigint") + next_partition_id).alias(
                "partition_id"
            ),
            (F.monotonically_increasing_id() % 2**33).alias("msg_offset"),
            F.current_timestamp().alias("broker_time"),
        ).write.parquet(self.path, mode="append")

    def _skipped_offsets(
        self, spark: SparkSession, checkpoint: str | None
    ) -> list[list[int]]:
        """Return ``[partition, last offset to skip]`` pairs, fixed when the stream first starts."""
        checkpoint_dir = Folder(spark, checkpoint) if checkpoint else None
        if checkpoint_dir and (checkpoint_dir / f"start-{self.name}").exists():
            return json.loads((checkpoint_dir / f"start-{self.name}").read_bytes())
        if self.starting_offsets == "earliest" or (
            checkpoint_dir and (checkpoint_dir / "offsets").names()
        ):
            return []
        max_offsets_df = (
            self.read(spark).groupBy("partition_id").agg(F.max("msg_offset"))
        )
        skipped_offsets = [
            list(row.values()) for row in max_offsets_df.toArrow().to_pylist()
        ]
        if checkpoint_dir:
            (checkpoint_dir / "start-draft").write_bytes(
                json.dumps(skipped_offsets).encode()
            )
            (checkpoint_dir / "start-draft").move_to(
                checkpoint_dir / f"start-{self.name}"
            )
        return skipped_offsets


class Feeds(NamedTuple):
    """The trade and quote topics of the market feed."""

    trades: Topic
    quotes: Topic


def stream_files(spark: SparkSession, path_glob: str, **options: str) -> DataFrame:
    """Stream messages recursively from the Parquet files at the paths matching ``path_glob``."""
    # By default, Spark ignores files more than a week older than the latest one it has read.
    options = {"recursiveFileLookup": "true", "maxFileAge": "36500d", **options}
    return (
        spark.readStream.schema(schemas.to_ddl(schemas.MESSAGE))
        .options(**options)
        .parquet(path_glob)
    )


def folder_feeds(
    data_dir: str, starting_offsets: str = "earliest", **options: str
) -> Feeds:
    """Return the file-backed trade and quote topics in a data directory."""
    trades_path, quotes_path = (
        raw.table_path(data_dir, f"{feed}_messages") for feed in ("trade", "quote")
    )
    return Feeds(
        FolderTopic(TRADE_TOPIC, trades_path, options, starting_offsets),
        FolderTopic(QUOTE_TOPIC, quotes_path, options, starting_offsets),
    )


def kafka_feeds(
    bootstrap_servers: str, starting_offsets: str = "latest", **options: str
) -> Feeds:
    """Return the trade and quote topics on the given Kafka cluster."""
    return Feeds(
        KafkaTopic(TRADE_TOPIC, bootstrap_servers, starting_offsets, options),
        KafkaTopic(QUOTE_TOPIC, bootstrap_servers, starting_offsets, options),
    )
