"""Test benchmark decontamination against a brute-force search. All test data is synthetic."""

from __future__ import annotations

import random
import re

import pytest
from pyspark.sql import functions as F

from tests.compare import assert_same_rows, collect_rows
from tests.llm.corpus import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    ascii_lower,
    documents,
    numbered,
    random_text,
)
from tickloom.llm.decontamination import (
    drop_contaminated,
    find_contamination,
    remove_contaminated_spans,
)
from tickloom.sources.schemas import create_small_dataframe

QUESTION = random_text(50, 14)
BENCHMARK_ITEMS = [
    (2, QUESTION),
    (10, f"{QUESTION} and more"),
    (10, "a b a"),
    (3, "b, B; b"),
    (3, "b, B; b"),
    (4, " ".join(LONG_TEXT.split()[-11:])),
    (5, "ONE"),
    (6, "é é"),
    (7, None),
    (8, "?!"),
    (None, "line two"),
]


def benchmark(spark, items=BENCHMARK_ITEMS):
    return create_small_dataframe(
        spark, {"item_id": "bigint", "text": "string", "words": "int"}, items
    )


def brute_force_contamination(doc_id: int | None, text: str | None) -> tuple:
    def tokenize(content: str | None) -> list[str]:
        return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", ascii_lower(content))

    words = tokenize(text)
    matched_positions = set()
    matched_item_ids = set()
    for item_id, item_words in (
        (item_id, tokenize(content)) for item_id, content in BENCHMARK_ITEMS
    ):
        ngram_size = min(len(item_words), 10)
        ngrams = [
            item_words[i : i + ngram_size]
            for i in range(len(item_words) - ngram_size + 1)
            if item_words
        ]
        for i in range(len(words)):
            if words[i : i + ngram_size] in ngrams:
                matched_positions.update(range(i, i + ngram_size))
                matched_item_ids.add(item_id)
    return doc_id, len(words), len(matched_positions), sorted(matched_item_ids - {None})


@pytest.fixture(scope="module")
def rows() -> list[tuple]:
    rng, words = random.Random(0), QUESTION.split()
    overlapping_texts = [
        " ".join(words[:9]),
        " ".join(words[2:12]),
        "_".join(words * 2).replace("a", "A"),
    ]
    repetitive_texts = [" ".join(rng.choices("abc", k=length)) for length in range(30)]
    return EDGE_CASE_ROWS + numbered(overlapping_texts + repetitive_texts)


@pytest.mark.parametrize("broadcast_bytes", [2**20, 2000], ids=["one scan", "in parts"])
def test_find_contamination_matches_brute_force(spark, rows, broadcast_bytes):
    result = find_contamination(
        documents(spark, rows), benchmark(spark), 10, broadcast_bytes
    )
    assert_same_rows(
        result.drop("spans"), [brute_force_contamination(*row[:2]) for row in rows]
    )


def test_hash_collisions_cause_no_false_positives(spark, rows, monkeypatch):
    monkeypatch.setattr(F, "xxhash64", lambda words: F.pmod(F.hash(words), F.lit(2)))
    result = find_contamination(documents(spark, rows), benchmark(spark))
    assert_same_rows(
        result.drop("spans"), [brute_force_contamination(*row[:2]) for row in rows]
    )


def test_drop_contaminated_keeps_exactly_the_clean_rows(spark, rows):
    docs = documents(spark, rows + [(1, QUESTION), (None, QUESTION)])
    clean_rows = [
        row for row in collect_rows(docs) if not brute_force_contamination(*row[:2])[2]
    ]
    assert_same_rows(drop_contaminated(docs, benchmark(spark)), clean_rows)


def test_span_removal_preserves_remaining_text(spark):
    input_texts = [
        f'"Quiz: {QUESTION}?\nYes, A b-a B a... end',
        QUESTION,
        " as  it was. ",
        None,
    ]
    expected_texts = ['"Quiz: Yes, end', "", " as  it was. ", None]
    cleaned_df = remove_contaminated_spans(
        documents(spark, numbered(input_texts)), benchmark(spark)
    )
    assert_same_rows(
        cleaned_df, collect_rows(documents(spark, numbered(expected_texts)))
    )


def test_empty_tables_produce_no_matches(spark):
    assert find_contamination(documents(spark, []), benchmark(spark)).isEmpty()
    result = find_contamination(documents(spark, [(1, QUESTION)]), benchmark(spark, []))
    assert collect_rows(result) == [(1, 14, 0, [], [])]
