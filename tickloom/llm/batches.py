"""Helpers for running vectorized code on executors over size-bounded Arrow batches."""

from __future__ import annotations

import io
import itertools
import zipfile
from collections.abc import Callable, Iterable, Iterator
from importlib import resources
from importlib.resources.abc import Traversable
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tickloom.sources.folders import new_scratch_folder

SUB_BATCH_BYTES = 2 * 2**20

_shipped_to: set[str] = set()


class EncodedWords(NamedTuple):
    """Dictionary-encoded words: text i contains ``distinct[codes[offsets[i]:offsets[i + 1]]]``."""

    distinct: pa.Array
    codes: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> EncodedWords:
        """Split non-null texts on ASCII whitespace and dictionary-encode the words."""
        tokens = pc.ascii_split_whitespace(texts)
        is_non_empty = pc.not_equal(tokens.values, "")
        encoded = tokens.values.filter(is_non_empty).dictionary_encode()
        offsets = lengths_to_offsets(is_non_empty.to_numpy(zero_copy_only=False))[
            tokens.offsets.to_numpy()
        ]
        return cls(encoded.dictionary, encoded.indices.to_numpy(), offsets)


def map_sub_batches(
    df: DataFrame,
    payload_col: str,
    func: Callable[[pa.RecordBatch], dict],
    schema: str,
    target_bytes: int = SUB_BATCH_BYTES,
) -> DataFrame:
    """Apply ``func`` to the sub-batches that ``split_batches`` yields for each partition.

    ``func`` must return a dict of output columns keyed by name.
    """
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for sub_batch in split_batches(batches, payload_col, target_bytes):
            yield pa.RecordBatch.from_pydict(func(sub_batch), arrow_schema)

    ship_library(df.sparkSession)
    return df.mapInArrow(process_partition, schema)


def split_batches(
    batches: Iterable[pa.RecordBatch],
    payload_col: str,
    target_bytes: int = SUB_BATCH_BYTES,
) -> Iterator[pa.RecordBatch]:
    """Split batches so that ``payload_col`` exceeds ``target_bytes`` by at most one value."""
    for batch in batches:
        byte_offsets = lengths_to_offsets(
            pc.binary_length(batch[payload_col]).to_numpy()
        )[:-1]
        start_rows = np.flatnonzero(np.diff(byte_offsets // target_bytes, prepend=-1))
        for start, stop in itertools.pairwise([*start_rows, len(batch)]):
            yield batch.slice(start, stop - start)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert run lengths to start offsets, followed by the end offset of the last run."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def positions_in_runs(lengths: np.ndarray) -> np.ndarray:
    """Return the 0-based position of each element within its run."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) - np.repeat(offsets[:-1], lengths)


def split_runs(lengths: np.ndarray, limit: int) -> tuple[np.ndarray, np.ndarray]:
    """Split runs into parts of at most ``limit``; return the part lengths and counts per run."""
    counts = -(-lengths // limit)
    return (
        np.minimum(
            np.repeat(lengths, counts) - positions_in_runs(counts) * limit, limit
        ),
        counts,
    )


def list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow list array with one list per run of ``values``."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def to_binary(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array holding the raw bytes of each run of ``values``."""
    byte_offsets = pa.array(offsets * values.itemsize, pa.int32())
    buffers = [None, byte_offsets.buffers()[1], pa.py_buffer(values)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def from_binary(column: pa.Array, dtype: str) -> tuple[np.ndarray, np.ndarray]:
    """Invert ``to_binary``, returning values and offsets. Strings are read as UTF-8 bytes."""
    binary = column.cast(pa.large_binary())
    _, offsets_buffer, data = binary.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64)[
        binary.offset : binary.offset + len(binary) + 1
    ]
    values = np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]].view(dtype)
    return values, (offsets - offsets[0]) // values.itemsize


def ship_library(spark: SparkSession) -> None:
    """Distribute this library to the executors so they can import it without installing it."""
    sc = spark.sparkContext
    if sc.applicationId in _shipped_to:
        return
    package = __name__.partition(".")[0]
    zip_buffer = io.BytesIO()
    with zipfile.ZipFile(zip_buffer, "w") as archive:
        for name, source in _iter_source_files(resources.files(package), package):
            archive.writestr(name, source)
    folder = new_scratch_folder(spark, "library")
    zip_path = folder / f"{folder.path.rpartition('/')[2]}.zip"
    zip_path.write_bytes(zip_buffer.getvalue())
    sc.addPyFile(zip_path.uri())
    _shipped_to.add(sc.applicationId)


def _iter_source_files(folder: Traversable, path: str) -> Iterator[tuple[str, bytes]]:
    for entry in folder.iterdir():
        if entry.is_dir():
            yield from _iter_source_files(entry, f"{path}/{entry.name}")
        elif entry.name.endswith(".py"):
            yield f"{path}/{entry.name}", entry.read_bytes()
