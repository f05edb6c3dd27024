"""Detection of unprocessed source rows for incremental jobs.

No column works as a high-water mark: a reload or slow writer can add rows with timestamps earlier
than the latest already seen. Processed files are tracked in a manifest instead.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickloom.functions import clock
from tickloom.sources import raw
from tickloom.sources.folders import Folder
from tickloom.sources.tables import VersionedTable

_FILE_SCHEMA = {"path": "string", "length": "bigint", "modificationTime": "timestamp"}


class IncrementalRead(NamedTuple):
    """A table's full contents (``rows``) and the potentially unprocessed subset (``new``)."""

    rows: DataFrame
    new: DataFrame


@contextmanager
def arrivals(
    data_dir: str, name: str, target: VersionedTable
) -> Iterator[IncrementalRead]:
    """Read table ``name`` incrementally for ``target``, marking its files processed on success.

    ``new`` may include already processed rows, for example after a failure, so the caller must
    recompute the affected results rather than add to them.
    """
    spark = target.folder.spark
    manifest = VersionedTable(
        Folder(spark, f"{target.folder.path}_applied_files"), _FILE_SCHEMA
    )
    # List files before reading rows so that a file arriving in between isn't marked processed.
    path = raw.table_path(data_dir, name)
    files = spark.read.load(path, "binaryFile", recursiveFileLookup=True).select(
        *_FILE_SCHEMA
    )
    source_df = raw.read_table(spark, data_dir, name)
    new_files = files.join(manifest.read(), list(_FILE_SCHEMA), "left_anti")
    min_mtime_micros = new_files.agg(F.unix_micros(F.min("modificationTime"))).first()[
        0
    ]
    is_new = F.col("_metadata.file_modification_time") >= clock.from_micros(
        min_mtime_micros
    )
    yield IncrementalRead(source_df, source_df.filter(is_new))
    if min_mtime_micros is not None:
        manifest.replace(files)
