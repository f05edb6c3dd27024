"""Queries that run each corpus operator with production settings on a data directory's tables."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickloom.llm import token_files
from tickloom.llm.columns import null_to_empty
from tickloom.llm.decontamination import find_contamination
from tickloom.llm.jaccard_join import jaccard_join
from tickloom.llm.labelled_pages import labelled_pages
from tickloom.llm.language_model import score_texts, train_language_model
from tickloom.llm.licenses import scan_licenses
from tickloom.llm.main_text import extract_main_text, train_block_tree
from tickloom.llm.mixing import cycling_weights, plan_mix
from tickloom.llm.quality import evaluate_quality
from tickloom.llm.substring_dedup import remove_repeated_passages
from tickloom.llm.token_counts import count_tokens
from tickloom.llm.tokenizing import TokenizerFile
from tickloom.sources.folders import new_scratch_folder
from tickloom.sources.raw import table_path

TRAINING_TOKENIZER = "word_bpe_49k.json"
END_ID = 2
COUNTING_TOKENIZER = "byte_bpe_50k.json"
CONTEXT_TOKENS = 1024
SOURCE_WEIGHTS = (1, 2, 3)
FOLDS = 7
HELD_OUT_FOLD = 2

log = logging.getLogger(__name__)


def packed_token_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents to token files and return per-document metadata from those files."""
    return export_token_ids(read_table(spark, data_dir, "documents"))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text from each web page."""
    tree = train_block_tree(labelled_pages(spark))
    return extract_main_text(read_table(spark, data_dir, "pages"), tree)


def license_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scan each document for license notices."""
    return scan_licenses(read_table(spark, data_dir, "documents"))


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate each document against the quality thresholds for its language and source."""
    return evaluate_quality(read_table(spark, data_dir, "documents"))


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count tokens per document and flag documents that exceed the context length."""
    tokenizer = TokenizerFile.read(COUNTING_TOKENIZER)
    counts_df = count_tokens(
        read_table(spark, data_dir, "documents"), tokenizer, by_word=True
    )
    return counts_df.withColumn("over_limit", F.col("n_tokens") > CONTEXT_TOKENS)


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute how many words to sample from each document for a mix the size of the corpus."""
    docs = read_table(spark, data_dir, "documents")
    return plan_mix(docs, cycling_weights(docs, SOURCE_WEIGHTS))


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure benchmark contamination per document, with a digest of the matched item IDs."""
    docs, benchmark = (
        read_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    item_ids_csv = F.array_join(
        F.sort_array(F.col("item_ids").cast("array<string>")), ","
    )
    return find_contamination(docs, benchmark).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("bigint").alias("n_items"),
        F.sha2(item_ids_csv, 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's probability under a language model trained on six of seven folds.

    Folds are assigned by a checksum of the ID. A null ID is treated as the empty string and falls
    in the training set.
    """
    docs = read_table(spark, data_dir, "documents")
    checksum = F.crc32(null_to_empty("doc_id").cast("binary"))
    is_held_out = checksum % FOLDS == HELD_OUT_FOLD
    model = train_language_model(docs.filter(~is_held_out))
    return score_texts(docs, model).select(
        "doc_id",
        is_held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        F.lit(model.n_tokens).cast("bigint").alias("train_tokens"),
        "base_score",
        "score",
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate passages across the corpus, keeping the first occurrence of each."""
    return remove_repeated_passages(read_table(spark, data_dir, "documents"))


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster and its number of direct matches."""
    return jaccard_join(read_table(spark, data_dir, "documents"))


def export_token_ids(docs: DataFrame, out_dir: str | None = None) -> DataFrame:
    """Write ``docs`` to token files and read back each document's offset, length and checksum.

    ``out_dir`` defaults to a new scratch directory in shared storage. The output path is logged.
    """
    output_path = out_dir or new_scratch_folder(docs.sparkSession, "tokens").path
    tokenizer = TokenizerFile.read(TRAINING_TOKENIZER)
    token_files.write_token_ids(docs, output_path, tokenizer, END_ID, by_word=True)
    log.info("token files are in %s", output_path)
    decoded_df = token_files.read_token_ids(docs.sparkSession, output_path)
    return decoded_df.select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read all columns of the Parquet table ``name`` from ``data_dir``."""
    return spark.read.parquet(table_path(data_dir, name))
