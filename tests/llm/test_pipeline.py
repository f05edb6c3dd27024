"""Tests for the end-to-end pipeline and derived query columns. The small corpus is synthetic."""

from __future__ import annotations

import hashlib
import zlib
from collections import Counter

import numpy as np
import pytest

import corpus_pipeline
from tests.compare import assert_same_rows, collect_records, collect_rows
from tests.llm.corpus import EDGE_CASE_ROWS, documents, replace_words, random_text
from tickloom.llm import queries
from tickloom.llm.staging import materialize_to_storage
from tickloom.llm.token_files import read_token_ids
from tickloom.llm.tokenizing import TokenizerFile

QUESTION = random_text(900, 20)
CLEAN_DOCS = [
    (n, random_text(n, 100), "en", "web" if n < 140 else "books")
    for n in range(100, 150)
]
LOW_QUALITY_DOC = (200, random_text(200, 100).replace(" ", " | "), "en", "web")
DUPLICATE_DOCS = [
    (201, CLEAN_DOCS[0][1], "en", "web"),
    (202, replace_words(CLEAN_DOCS[1][1], 50), "en", "books"),
]
CONTAMINATED_DOC = (203, f"{random_text(203, 80)} {QUESTION}", "en", "web")


def write_data_dir(spark, directory, rows) -> str:
    documents(spark, rows).write.parquet(str(directory / "documents.parquet"))
    benchmark_df = spark.createDataFrame(
        [(2, QUESTION), (10, QUESTION)], "item_id bigint, text string"
    )
    benchmark_df.write.parquet(str(directory / "benchmark.parquet"))
    return str(directory)


@pytest.fixture(scope="module")
def planted_dir(spark, tmp_path_factory) -> str:
    rows = [
        *EDGE_CASE_ROWS,
        *CLEAN_DOCS,
        LOW_QUALITY_DOC,
        *DUPLICATE_DOCS,
        CONTAMINATED_DOC,
    ]
    return write_data_dir(spark, tmp_path_factory.mktemp("planted"), rows)


def test_each_stage_processes_previous_stage_output(spark, planted_dir):
    tables = [queries.read_table(spark, planted_dir, "documents")]
    for _, stage in corpus_pipeline.STAGES[:-1]:
        tables.append(materialize_to_storage(stage(spark, tables[-1], planted_dir)))
        assert tables[-1].dtypes == tables[0].dtypes
    id_counts = [Counter(row[0] for row in collect_rows(table)) for table in tables]
    tracked_ids = set(range(100, 300))
    dropped_ids = [
        (before.keys() - after.keys()) & tracked_ids
        for before, after in zip(id_counts, id_counts[1:4])
    ]
    assert dropped_ids == [{200}, {201, 202}, {203}]
    assert max(id_counts[4][doc_id] for doc_id in tracked_ids) > 1

    def expected_token_summary(doc_id: int | None, text: str) -> tuple:
        tokenizer = TokenizerFile.read(queries.TRAINING_TOKENIZER).load()
        tokens = [*tokenizer.encode(text, add_special_tokens=False).ids, queries.END_ID]
        return doc_id, len(tokens), zlib.crc32(np.array(tokens, "<u4").tobytes())

    expected = [expected_token_summary(*row[:2]) for row in collect_rows(tables[-1])]
    assert_same_rows(corpus_pipeline.run(spark, planted_dir).drop("start"), expected)


def test_build_resumes_from_failed_stage(spark, planted_dir, tmp_path, monkeypatch):
    calls = []

    def first_stage(spark, docs, data_dir):
        calls.append("first")
        return docs.filter("doc_id BETWEEN 100 AND 149")

    def second_stage(spark, docs, data_dir):
        calls.append("second")
        return docs.filter(
            "doc_id < 110" if len(calls) > 2 else "raise_error('crash') IS NULL"
        )

    stages = [
        ("first", first_stage),
        ("second", second_stage),
        corpus_pipeline.STAGES[-1],
    ]
    monkeypatch.setattr(corpus_pipeline, "STAGES", stages)
    work_dir = str(tmp_path / "work")
    with pytest.raises(Exception, match="crash"):
        corpus_pipeline.main(["--data-dir", planted_dir, "--work-dir", work_dir])
    report = collect_rows(corpus_pipeline.build(spark, planted_dir, work_dir))
    assert [row[:2] for row in report] == [
        ("first", 50),
        ("second", 10),
        ("token_ids", 10),
    ]
    assert read_token_ids(spark, report[-1][2]).count() == 10
    assert collect_rows(corpus_pipeline.build(spark, planted_dir, work_dir)) == report
    assert calls == ["first", "second", "second"]
    with pytest.raises(ValueError, match="other input files"):
        corpus_pipeline.build(
            spark, write_data_dir(spark, tmp_path, CLEAN_DOCS), work_dir
        )


def test_downstream_stages_handle_unfiltered_edge_case_rows(spark, planted_dir):
    docs = documents(spark, EDGE_CASE_ROWS)
    assert corpus_pipeline.encode(spark, docs, planted_dir).count() == len(
        EDGE_CASE_ROWS
    )
    mixed_rows = collect_rows(corpus_pipeline.mix_sources(spark, docs, planted_dir))
    assert mixed_rows and set(mixed_rows) <= {
        row for row in collect_rows(docs) if row[1] and row[1].strip()
    }


def test_empty_corpus_passes_through_all_stages(spark, tmp_path):
    result = corpus_pipeline.run(spark, write_data_dir(spark, tmp_path, []))
    assert result.columns == ["doc_id", "start", "n_tokens", "ids_crc32"]
    assert result.isEmpty()


def test_matched_benchmark_ids_are_hashed_in_lexicographic_order(spark, planted_dir):
    result = queries.benchmark_overlap(spark, planted_dir).filter(
        "doc_id IN (100, 203)"
    )
    empty_digest, matched_digest = (
        hashlib.sha256(ids).hexdigest() for ids in (b"", b"10,2")
    )
    assert_same_rows(
        result,
        [
            (100, 100, 0, 0, empty_digest, False),
            (203, 100, 20, 2, matched_digest, True),
        ],
    )


def test_only_long_document_exceeds_context_limit(spark, planted_dir):
    over_limit_df = queries.token_counts(spark, planted_dir).filter("over_limit")
    assert collect_rows(over_limit_df.select("doc_id")) == [(10,)]


def test_language_model_outperforms_unigram_baseline_on_held_out_documents(
    spark, data_dir
):
    rows = collect_records(queries.language_model_scores(spark, data_dir))
    assert all(
        row["held_out"] == (zlib.crc32(b"%d" % row["doc_id"]) % 7 == 2) for row in rows
    )
    assert rows[0]["train_tokens"] == sum(
        row["n_tokens"] for row in rows if not row["held_out"]
    )
    beats_baseline = [
        row["score"] > row["base_score"] for row in rows if row["held_out"]
    ]
    assert np.mean(beats_baseline) > 0.9
