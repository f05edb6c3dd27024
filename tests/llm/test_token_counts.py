"""Tests that chunked token counts match whole-text tokenization."""

from __future__ import annotations

import random

import pytest

from tests.compare import assert_same_rows
from tests.llm.corpus import EDGE_CASE_ROWS, documents, numbered, random_text
from tickloom.llm import token_counts
from tickloom.llm.token_counts import count_tokens
from tickloom.llm.tokenizing import TokenizerFile

# Synthetic fragments whose tokenization is sensitive to chunk boundaries.
FRAGMENTS = [
    "<|endoftext|>",
    "'ll",
    "'",
    "  ",
    " ",
    "\n\n",
    "1234567",
    "漢字",
    "é",
    "ab",
    "!?",
]


def expected_counts(tokenizer: TokenizerFile, rows: list[tuple]) -> list[tuple]:
    encode = tokenizer.load().encode
    return [
        (
            doc_id,
            len((text or "").encode()),
            len(encode(text or "", add_special_tokens=False)),
        )
        for doc_id, text, *_ in rows
    ]


@pytest.fixture
def attempts(monkeypatch) -> list:
    """Spy on ``_splice``, recording one entry per overlap size attempted."""
    calls, original_splice = [], token_counts._splice
    monkeypatch.setattr(
        token_counts,
        "_splice",
        lambda chunks: calls.append(1) or original_splice(chunks),
    )
    return calls


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_counts_are_exact_regardless_of_chunk_boundaries(spark, name):
    tokenizer = TokenizerFile.read(name)
    rng = random.Random(0)
    adversarial_texts = [
        "".join(rng.choices(FRAGMENTS, k=length)) for length in range(30, 400, 3)
    ]
    rows = [row for row in EDGE_CASE_ROWS if row[0] != 11] + numbered(adversarial_texts)
    counts = count_tokens(
        documents(spark, rows), tokenizer, chunk_chars=150, overlap_chars=64
    )
    assert_same_rows(counts, expected_counts(tokenizer, rows))


def test_typical_text_is_spliced_without_retry(spark, attempts):
    tokenizer = TokenizerFile.read("byte_bpe_50k.json")
    counts = count_tokens(documents(spark, EDGE_CASE_ROWS), tokenizer, by_word=True)
    assert_same_rows(counts, expected_counts(tokenizer, EDGE_CASE_ROWS))
    assert len(attempts) == 1


def test_retries_with_larger_overlap_for_long_words(spark, attempts):
    tokenizer = TokenizerFile.read("byte_bpe_50k.json")
    rows = numbered(
        [
            f"{random_text(1, 300)} {'ab' * 150} {random_text(2, 300)}",
            "a" * 3001,
            " " * 700,
        ]
    )
    counts = count_tokens(
        documents(spark, rows), tokenizer, chunk_chars=200, overlap_chars=64
    )
    assert_same_rows(counts, expected_counts(tokenizer, rows))
    assert len(attempts) == 3


def test_empty_input_returns_no_rows(spark):
    counts = count_tokens(documents(spark, []), TokenizerFile.read("byte_bpe_50k.json"))
    assert counts.dtypes == [
        ("doc_id", "bigint"),
        ("n_bytes", "bigint"),
        ("n_tokens", "bigint"),
    ]
    assert counts.isEmpty()
