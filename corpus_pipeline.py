"""Turn raw documents into training tokens: filter, deduplicate, decontaminate, mix and encode.

Each stage takes a Spark session, the previous stage's output and the data directory. All stages
except the last preserve the input columns. Nulls, duplicate rows and empty tables are handled by
the underlying operator.

``run`` does not retain intermediate results. ``build``, which also backs this module's CLI,
persists the output of every stage and can be resumed.
"""

from __future__ import annotations

import argparse
import hashlib
from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tickloom.llm.decontamination import drop_contaminated
from tickloom.llm.jaccard_join import drop_near_duplicates
from tickloom.llm.mixing import cycling_weights, mix
from tickloom.llm.quality import filter_by_quality
from tickloom.llm.queries import SOURCE_WEIGHTS, export_token_ids, read_table
from tickloom.llm.staging import staging, write_if_absent
from tickloom.session import build_session
from tickloom.sources.folders import Folder


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the quality rules for their language and source."""
    return filter_by_quality(docs)


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document from each group of exact and near duplicates."""
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that overlap with the benchmark."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample documents to match the target source weights."""
    return mix(docs, cycling_weights(docs, SOURCE_WEIGHTS))


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Write the token files and return each document's location, length and checksum."""
    return export_token_ids(docs)


STAGES = [
    ("quality_rules", filter_quality),
    ("jaccard_join", deduplicate),
    ("decontamination", decontaminate),
    ("source_mix", mix_sources),
    ("token_ids", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, materializing the output between stages."""
    docs = read_table(spark, sf_dir, "documents")
    *filter_stages, (_, final_stage) = STAGES
    with staging(spark) as materialize:
        for _, function in filter_stages:
            docs = materialize(function(spark, docs, sf_dir))
        return final_stage(spark, docs, sf_dir)


def build(spark: SparkSession, data_dir: str, work_dir: str) -> DataFrame:
    """Like ``run``, but persist each stage's output in ``work_dir`` and skip completed stages.

    Returns one row per ``stage`` with its ``documents`` count and output ``path``; the last path
    holds the token files. After a failure, the same call resumes from the interrupted stage.
    Raises ``ValueError`` if ``work_dir`` was initialized with different input files.
    """
    docs = read_table(spark, data_dir, "documents")
    work_folder = Folder(spark, work_dir)
    _validate_input_fingerprint(
        work_folder,
        [*docs.inputFiles(), *read_table(spark, data_dir, "benchmark").inputFiles()],
    )
    *filter_stages, (final_stage_name, _) = STAGES
    report = []
    for name, function in filter_stages:
        path = write_if_absent(
            work_folder / name, partial(_write_stage, function, docs, data_dir)
        )
        docs = spark.read.schema(docs.schema).parquet(path)
        report.append((name, docs.count(), path))
    path = write_if_absent(
        work_folder / final_stage_name, partial(export_token_ids, docs)
    )
    report.append((final_stage_name, spark.read.parquet(path).count(), path))
    return spark.createDataFrame(report, "stage string, documents bigint, path string")


def main(argv: Sequence[str] | None = None) -> None:
    """Build the corpus from command-line arguments and print a per-stage summary."""
    parser = argparse.ArgumentParser(
        description="Turn raw documents into training tokens."
    )
    parser.add_argument(
        "--master", help="a Spark master URL; not needed under spark-submit"
    )
    parser.add_argument(
        "--data-dir", required=True, help="holds the documents and the benchmark"
    )
    parser.add_argument("--work-dir", required=True, help="gets each stage's result")
    args = parser.parse_args(argv)
    spark = SparkSession.getActiveSession() or build_session(args.master)
    build(spark, args.data_dir, args.work_dir).show(truncate=False)


def _write_stage(function: Callable, docs: DataFrame, data_dir: str, path: str) -> None:
    function(docs.sparkSession, docs, data_dir).write.parquet(path)


def _validate_input_fingerprint(
    work_folder: Folder, input_files: Sequence[str]
) -> None:
    digest = (
        hashlib.sha256("\n".join(sorted(input_files)).encode()).hexdigest().encode()
    )
    fingerprint_file = work_folder / "input.sha256"
    if not fingerprint_file.exists():
        fingerprint_file.write_bytes(digest)
    elif fingerprint_file.read_bytes() != digest:
        raise ValueError(f"{work_folder.path} holds the results of other input files")


if __name__ == "__main__":
    main()
