"""Tests for quality metrics and per-group thresholds. The low-quality samples are synthetic."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import pytest

from tests.compare import assert_same_rows, get_physical_plan, collect_rows
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    collect_by_id,
    documents,
    numbered,
    random_text,
    split_words,
)
from tickloom.llm import quantile_sketch
from tickloom.llm.quality import (
    adaptive_thresholds,
    evaluate_quality,
    filter_by_quality,
    signal_sketches,
)
from tickloom.llm.queries import quality_verdicts, read_table


def expected_base_counts(doc_id: int | None, text: str | None) -> tuple:
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    ngrams = [tuple(words[start : start + 5]) for start in range(len(words) - 4)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        start + i
        for start, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for i in range(5)
    }
    symbol_count = len(re.findall(r"[#*$%&|<>]", text or ""))
    failed = len(words) < 10 or 100 * len(repeated_positions) > 20 * len(words)
    duplicate_line_count = len(lines) - len(set(lines))
    return (
        doc_id,
        len(words),
        len("".join(words)),
        symbol_count,
        duplicate_line_count,
        len(repeated_positions),
        failed,
    )


def with_symbols(text: str) -> str:
    return text.replace("a", "$")


def test_counts_match_python_reference(spark):
    rng = random.Random(0)
    repetitive_texts = [" ".join(rng.choices("ab\n", k=length)) for length in range(60)]
    boundary_texts = [
        f"a b c d e {random_text(1, length)} a b c d e" for length in (39, 40)
    ]
    rows = EDGE_CASE_ROWS + numbered(repetitive_texts + boundary_texts)
    result = evaluate_quality(documents(spark, rows))
    assert_same_rows(
        result.drop("kept", "outside"), [expected_base_counts(*row[:2]) for row in rows]
    )
    assert result.where("kept IS NULL OR (kept AND base_failed)").isEmpty()
    assert not re.search("Python|Pandas|Arrow", get_physical_plan(result))


def test_applies_thresholds_per_group(spark):
    rows = [(n, random_text(n, 120), "en", "news") for n in range(100)]
    rows += [
        (n + 100, with_symbols(random_text(n, 120)), None, None) for n in range(100)
    ]
    rows += [(n + 200, random_text(n, 120), "de", "news") for n in range(300)]
    groups = [
        ("en", "news"),
        (None, None),
        (None, "tiny"),
        ("en", "tiny"),
        ("tiny", "tiny"),
    ]
    rows += [
        (-n - 1, with_symbols(random_text(999, 120)), *group)
        for n, group in enumerate(groups)
    ]
    outlier_signals = collect_by_id(
        evaluate_quality(documents(spark, rows)).where("NOT kept"), "outside"
    )
    assert outlier_signals == {-1: ["symbols"], -4: ["symbols"], -5: ["symbols"]}


def test_each_signal_flags_low_quality_text_and_clean_rows_pass_unchanged(spark):
    text = random_text(500, 120)
    low_quality_texts = {
        "word_length": " ".join(word * 3 for word in text.split()),
        "capitals": text.upper(),
        "non_letters": re.sub("[aeiou]", "7", text),
        "doubled_words": " ".join(f"{word} {word}" for word in text.split()),
        "duplicate_lines": text + "".join(f"\nhome\n{n}\nmenu\nhelp" for n in range(5)),
    }
    clean_docs = documents(spark, [(n, random_text(n, 10 + 3 * n)) for n in range(60)])
    docs = clean_docs.unionByName(
        documents(spark, numbered(list(low_quality_texts.values())))
    )
    thresholds = adaptive_thresholds(signal_sketches(docs))
    outlier_signals = collect_by_id(evaluate_quality(docs, thresholds), "outside")
    assert all(
        signal in outlier_signals[doc_id]
        for doc_id, signal in numbered(list(low_quality_texts))
    )
    assert_same_rows(filter_by_quality(docs, thresholds), collect_rows(clean_docs))


def test_merged_sketches_estimate_quantiles_of_union(spark):
    rng = random.Random(0)
    values = sorted([0.0] * 200 + [rng.lognormvariate(0, 3) for _ in range(1800)])
    df = spark.createDataFrame(list(enumerate([*values, None])), "n int, value double")
    sketches = quantile_sketch.sketch(
        df.selectExpr("n div 700 AS part", "value"), ["part"], "value"
    )
    probabilities = {"a": 0.05, "b": 0.25, "c": 0.5, "d": 0.99}
    ((count, *estimates),) = collect_rows(
        quantile_sketch.quantiles(sketches, [], probabilities)
    )
    exact = [
        values[math.ceil(probability * len(values)) - 1]
        for probability in probabilities.values()
    ]
    assert count == len(values)
    assert estimates == pytest.approx(exact, rel=quantile_sketch.RELATIVE_ERROR)


def test_quality_verdicts_agree_with_unseen_labels(spark, data_dir):
    labels_df = read_table(spark, data_dir, "labels")
    labelled_df = quality_verdicts(spark, data_dir).join(labels_df, "doc_id")
    confusion_matrix = Counter(
        collect_rows(labelled_df.where("NOT base_failed").select("quality", "kept"))
    )
    assert confusion_matrix[1, True] > 200 * confusion_matrix[1, False]
    assert confusion_matrix[0, False] > 20 * confusion_matrix[0, True]


def test_empty_input_returns_no_rows(spark):
    assert evaluate_quality(documents(spark, [])).isEmpty()
