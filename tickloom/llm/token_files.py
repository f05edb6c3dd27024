"""Read and write a corpus as files of Simple-8b encoded token ids, in ascending ``doc_id`` order.

Each file is a shard with one record per document:

    shard          shard number; lower shards hold lower document ids
    shard_start    token offset of the document within its shard
    doc_id
    n_tokens       token count, including the end-of-document token
    words          token ids packed into little-endian 64-bit Simple-8b words
    block_offsets  word offset of each block of ``BLOCK_IDS`` tokens, plus the final end offset

Records are stored as uncompressed Parquet, so Spark's commit protocol publishes either all shards
or none, regardless of the file system or task retries.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickloom.llm import batches, simple8b
from tickloom.llm.columns import select_texts
from tickloom.llm.staging import releasing_shuffles
from tickloom.llm.tokenizing import TokenizerFile
from tickloom.operators.lookup import build_lookup

BLOCK_IDS = 256

_RECORD_SCHEMA = (
    "shard int, shard_start bigint, doc_id bigint, n_tokens bigint,"
    " words binary, block_offsets array<int>"
)
_DECODED_SCHEMA = "doc_id bigint, start bigint, n_tokens bigint, ids binary"


def write_token_ids(
    docs: DataFrame,
    path: str,
    tokenizer: TokenizerFile,
    end_id: int,
    by_word: bool = False,
) -> None:
    """Tokenize each text, append ``end_id`` and write the shards to a new directory at ``path``.

    ``by_word`` is several times faster. It requires that no token spans a word and the whitespace
    after it, which holds for most tokenizers; a tokenizer found to violate this is rejected.

    Null or empty text is encoded as just ``end_id``. Null ids sort last, different texts with the
    same id are ordered by hash, and duplicate rows are preserved. Other columns are ignored, and
    empty input produces a directory with no records.
    """
    encode = tokenizer.encoder(by_word)

    def encode_partition(
        partition: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        tokens_written = 0
        for piece in batches.split_batches(partition, "text"):
            ids = encode(piece["text"])
            offsets = ids.offsets.to_numpy().astype(np.int64)
            lengths = np.diff(offsets) + 1
            packed = _pack_token_ids(
                np.insert(ids.values.to_numpy(), offsets[1:], end_id), lengths
            )
            starts = tokens_written + batches.lengths_to_offsets(lengths)
            tokens_written = starts[-1]
            metadata = {
                "shard": piece["shard"],
                "shard_start": starts[:-1],
                "doc_id": piece["doc_id"],
            }
            yield pa.record_batch({**metadata, "n_tokens": lengths, **packed})

    # The source partition id acts as a salt, so a heavily duplicated row can span several shards.
    sort_keys = F.asc_nulls_last("doc_id"), "text_hash", "origin"
    sorted_docs = (
        select_texts(docs)
        .withColumns(
            {"text_hash": F.xxhash64("text"), "origin": F.spark_partition_id()}
        )
        .repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
        .select(F.spark_partition_id().alias("shard"), "doc_id", "text")
    )
    batches.ship_library(docs.sparkSession)
    with releasing_shuffles(docs.sparkSession):
        sorted_docs.mapInArrow(encode_partition, _RECORD_SCHEMA).write.parquet(
            path, compression="none"
        )


def read_token_ids(spark: SparkSession, path: str) -> DataFrame:
    """Decode the shards into ``doc_id``, ``start``, ``n_tokens`` and ``ids`` for each document.

    ``start`` is the document's token offset in the corpus, and ``ids`` holds little-endian unsigned
    32-bit integers. The read fails if a record's decoded length doesn't match its ``n_tokens``.
    """
    records = _read_records(spark, path).select("doc_id", "start", "n_tokens", "words")
    return batches.map_sub_batches(records, "words", _decode_records, _DECODED_SCHEMA)


def read_token_range(
    spark: SparkSession, path: str, start: int, stop: int
) -> DataFrame:
    """Like ``read_token_ids``, but limited to the corpus token offsets ``[start, stop)``.

    Only the blocks that overlap the range are decoded, regardless of document length.
    """
    first_token = F.greatest(F.lit(start) - F.col("start"), F.lit(0))
    last_token = F.least(F.lit(stop) - F.col("start"), "n_tokens") - 1
    start_word = F.get("block_offsets", F.floor(first_token / BLOCK_IDS).cast("int"))
    end_word = F.get("block_offsets", F.floor(last_token / BLOCK_IDS).cast("int") + 1)
    blocks = (
        _read_records(spark, path)
        .filter(first_token <= last_token)
        .select(
            "doc_id",
            (F.col("start") + first_token).alias("start"),
            (last_token - first_token + 1).alias("n_tokens"),
            (first_token % BLOCK_IDS).alias("skip"),
            F.col("words")
            .substr(start_word * 8 + 1, (end_word - start_word) * 8)
            .alias("words"),
        )
    )
    return batches.map_sub_batches(blocks, "words", _decode_blocks, _DECODED_SCHEMA)


def _pack_token_ids(ids: np.ndarray, lengths: np.ndarray) -> dict[str, pa.Array]:
    """Pack consecutive documents of the given lengths into ``words`` and ``block_offsets``."""
    block_sizes, block_counts = batches.split_runs(lengths, BLOCK_IDS)
    words, block_starts = simple8b.pack(ids, block_sizes)
    first_blocks = batches.lengths_to_offsets(block_counts)
    base_blocks = np.repeat(first_blocks[:-1], block_counts + 1)
    relative_offsets = (
        block_starts[base_blocks + batches.positions_in_runs(block_counts + 1)]
        - block_starts[base_blocks]
    )
    return {
        "words": batches.to_binary(
            words.astype("<u8", copy=False), block_starts[first_blocks]
        ),
        "block_offsets": batches.list_array(
            np.int32(relative_offsets), batches.lengths_to_offsets(block_counts + 1)
        ),
    }


def _read_records(spark: SparkSession, path: str) -> DataFrame:
    """Read records and add their corpus offset ``start``. The window has only one row per shard."""
    records = spark.read.schema(_RECORD_SCHEMA).parquet(path)
    shard_sizes = records.groupBy("shard").agg(F.sum("n_tokens").alias("size"))
    shard_offset = F.sum("size").over(Window.orderBy("shard")) - F.col("size")
    with_offsets = records.join(
        build_lookup(shard_sizes.select("shard", shard_offset.alias("before"))).rows,
        "shard",
    )
    return with_offsets.withColumn("start", F.col("before") + F.col("shard_start"))


def _decode_records(piece: pa.RecordBatch) -> dict:
    ids, offsets = _unpack_token_ids(piece)
    if not np.array_equal(np.diff(offsets), piece["n_tokens"].to_numpy()):
        raise ValueError(
            "damaged token file: a record doesn't hold the ids that it declares"
        )
    return _build_decoded_batch(piece, ids, offsets)


def _decode_blocks(piece: pa.RecordBatch) -> dict:
    ids, offsets = _unpack_token_ids(piece)
    lengths = piece["n_tokens"].to_numpy()
    starts = np.repeat(offsets[:-1] + piece["skip"].to_numpy(), lengths)
    selected_ids = ids[starts + batches.positions_in_runs(lengths)]
    return _build_decoded_batch(
        piece, selected_ids, batches.lengths_to_offsets(lengths)
    )


def _unpack_token_ids(piece: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    words, word_offsets = batches.from_binary(piece["words"], "<u8")
    ids, token_offsets = simple8b.unpack(words)
    return ids, token_offsets[word_offsets]


def _build_decoded_batch(
    piece: pa.RecordBatch, ids: np.ndarray, offsets: np.ndarray
) -> dict:
    return {
        "doc_id": piece["doc_id"],
        "start": piece["start"],
        "n_tokens": np.diff(offsets),
        "ids": batches.to_binary(ids.astype("<u4"), offsets),
    }
