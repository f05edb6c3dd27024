"""Hadoop file system helpers and storage for intermediate results."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import closing, contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from tickloom.session import is_local


@dataclass(frozen=True)
class Folder:
    """A path or URI with file operations that the DataFrame API doesn't provide."""

    spark: SparkSession
    path: str

    def __truediv__(self, name: str) -> Folder:
        return Folder(self.spark, f"{self.path.rstrip('/')}/{name}")

    def uri(self) -> str:
        """Return the fully qualified URI, including the file system scheme."""
        fs, path = self._locate()
        return fs.makeQualified(path).toString()

    def exists(self) -> bool:
        """Return whether a file or directory exists at this path."""
        fs, path = self._locate()
        return fs.exists(path)

    def names(self) -> list[str]:
        """Return the sorted entry names, or an empty list if the directory doesn't exist."""
        fs, path = self._locate()
        if not fs.exists(path):
            return []
        return sorted(status.getPath().getName() for status in fs.listStatus(path))

    def create(self) -> None:
        """Create the directory and its parents if they don't exist."""
        fs, path = self._locate()
        fs.mkdirs(path)

    def read_bytes(self) -> bytes:
        """Read the file at this path into memory. Intended for small files."""
        fs, path = self._locate()
        with closing(fs.open(path)) as stream:
            return bytes(stream.readAllBytes())

    def write_bytes(self, content: bytes) -> None:
        """Write a small file at this path, overwriting any existing file."""
        fs, path = self._locate()
        with closing(fs.create(path, True)) as stream:
            stream.write(content)

    def move_to(self, target: Folder) -> None:
        """Rename this file or directory to ``target``, which must not already exist."""
        fs, path = self._locate()
        if target.exists() or not fs.rename(path, target._locate()[1]):
            raise OSError(f"could not move {self.path} to {target.path}")

    def _locate(self):
        # Look up the fully qualified class name to avoid a Py4J round trip per package segment.
        path = getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")(self.path)
        return path.getFileSystem(self.spark._jsc.hadoopConfiguration()), path


def get_checkpoint_folder(spark: SparkSession) -> Folder:
    """The folder for intermediate data that every executor reaches: ``spark.checkpoint.dir``.

    Only a session in local mode gets a temporary folder when the setting is absent.
    """
    sc = spark.sparkContext
    configured_dir = spark.conf.get("spark.checkpoint.dir", None)
    current_dir = sc.getCheckpointDir()
    if configured_dir:
        if not current_dir or not current_dir.startswith(
            f"{Folder(spark, configured_dir).uri()}/"
        ):
            sc.setCheckpointDir(configured_dir)
    elif not current_dir:
        if not is_local(sc.master):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="tickloom-"))
    return Folder(spark, sc.getCheckpointDir())


def new_scratch_folder(spark: SparkSession, purpose: str) -> Folder:
    """Return a unique path under the checkpoint directory."""
    return get_checkpoint_folder(spark) / f"{purpose}-{uuid.uuid4().hex}"


@contextmanager
def temporary_folder(spark: SparkSession, purpose: str) -> Iterator[Folder]:
    """Create a directory under the checkpoint directory and delete it recursively on exit."""
    folder = new_scratch_folder(spark, purpose)
    folder.create()
    try:
        yield folder
    finally:
        fs, path = folder._locate()
        fs.delete(path, True)


def materialize(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``rows`` to shared storage so that the result survives executor loss."""
    get_checkpoint_folder(rows.sparkSession)
    # Fresh attribute IDs avoid ambiguous columns when joining the result back to its source.
    return rows.toDF(*rows.columns).checkpoint()


def materialize_as_table(rows: DataFrame) -> DataFrame:
    """Like ``materialize``, but write Parquet so that Spark has accurate size statistics.

    A checkpoint inherits its plan's size estimate. Iterative self-joins square that estimate on
    every iteration, until computing it takes longer than the job itself.
    """
    path = new_scratch_folder(rows.sparkSession, "rows").path
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist ``rows`` and unpersist on exit. Lost partitions are recomputed from lineage."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()
