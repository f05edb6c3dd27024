"""Test signature trees and the Jaccard join against an all-pairs comparison of synthetic texts."""

from __future__ import annotations

import itertools
import random

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.compare import assert_same_rows, collect_rows
from tests.llm.corpus import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    documents,
    replace_words,
    numbered,
    random_text,
    split_words,
)
from tickloom.llm import signature_tree
from tickloom.llm.jaccard_join import Similarity, drop_near_duplicates, jaccard_join

TOKEN_SETS = st.lists(
    st.frozensets(st.integers(0, 7), min_size=1), min_size=1, max_size=25
)
SMALL_BLOCKS = Similarity(block_sets=7, block_shingles=5000)


def meets_jaccard_threshold(left: frozenset, right: frozenset, percent: int) -> bool:
    return bool(left) and 100 * len(left & right) >= percent * len(left | right)


def to_list_array(token_sets: list) -> pa.Array:
    return pa.array([sorted(tokens) for tokens in token_sets], pa.list_(pa.int64()))


def brute_force_jaccard_join(rows: list[tuple], similarity: Similarity) -> list[tuple]:
    """Return each row's id, shingle count, component id, degree and component row indices."""
    shingle_size = similarity.shingle_words
    shingle_sets = []
    for words in (split_words(row[1], lower=True) for row in rows):
        starts = range(max(len(words) - shingle_size + 1, 1) if words else 0)
        shingle_sets.append(
            frozenset(tuple(words[i : i + shingle_size]) for i in starts)
        )
    components = [frozenset([i]) for i in range(len(rows))]
    degrees = [0] * len(rows)
    for a, b in itertools.combinations(range(len(rows)), 2):
        if meets_jaccard_threshold(
            shingle_sets[a], shingle_sets[b], similarity.percent
        ):
            degrees[a], degrees[b] = degrees[a] + 1, degrees[b] + 1
            for member in (merged := components[a] | components[b]):
                components[member] = merged
    component_ids = [
        min({rows[i][0] for i in indices} - {None}, default=None)
        for indices in components
    ]
    return list(
        zip(
            (row[0] for row in rows),
            map(len, shingle_sets),
            component_ids,
            degrees,
            components,
        )
    )


@pytest.fixture(scope="module")
def rows() -> list[tuple]:
    rng = random.Random(0)
    base_text = random_text(20, 110)
    prefix = random_text(21, 25)
    near_duplicates = [
        replace_words(base_text, *rng.sample(range(110), rng.randint(0, 4)))
        for _ in range(45)
    ]
    sliding_windows = [
        " ".join(random_text(22, 400).split()[i : i + 100]) for i in range(0, 300, 12)
    ]
    # Sharing 75 of 100 shingles meets the threshold; sharing 74 does not.
    boundary_texts = [
        random_text(23, 104),
        random_text(23, 79),
        random_text(24, 104),
        random_text(24, 78),
    ]
    shared_prefix_texts = [f"{prefix} {random_text(n, n)}" for n in range(30)]
    short_texts = [" ".join(rng.choices("aB", k=rng.randint(1, 9))) for _ in range(60)]
    long_texts = [
        replace_words(LONG_TEXT, 5, 11_999),
        " ".join(shared_prefix_texts + boundary_texts),
    ]
    texts = (
        near_duplicates
        + sliding_windows
        + boundary_texts
        + shared_prefix_texts
        + short_texts
        + long_texts
    )
    rng.shuffle(texts)
    return EDGE_CASE_ROWS + numbered(texts)


@given(TOKEN_SETS, TOKEN_SETS, st.sampled_from([1, 50, 75, 100]))
@settings(deadline=None, database=None)
def test_similar_pairs_match_brute_force(left, right, percent):
    def brute_force_pairs(other_sets: list) -> list[tuple]:
        pairs = itertools.product(range(len(left)), range(len(other_sets)))
        return [
            (a, b)
            for a, b in pairs
            if meets_jaccard_threshold(left[a], other_sets[b], percent)
        ]

    join_pairs = signature_tree.similar_pairs(
        to_list_array(left), to_list_array(right), percent
    )
    self_join_pairs = signature_tree.similar_pairs(to_list_array(left), None, percent)
    assert sorted(zip(*join_pairs)) == brute_force_pairs(right)
    assert sorted(zip(*self_join_pairs)) == [
        (a, b) for a, b in brute_force_pairs(left) if a < b
    ]


def test_unrelated_subtrees_are_pruned(monkeypatch):
    comparison_counts = []
    original_common_bits = signature_tree.common_bits

    def common_bits_spy(left, left_indices, right, right_indices):
        comparison_counts.append(len(left_indices))
        return original_common_bits(left, left_indices, right, right_indices)

    monkeypatch.setattr(signature_tree, "common_bits", common_bits_spy)
    duplicated_sets = to_list_array(
        [range(n // 2 * 30, n // 2 * 30 + 30) for n in range(512)]
    )
    assert len(signature_tree.similar_pairs(duplicated_sets, None, 75)[0]) == 256
    assert sum(comparison_counts) < 4 * len(duplicated_sets)


@pytest.mark.parametrize(
    "similarity",
    [Similarity(), SMALL_BLOCKS, Similarity(shingle_words=2, percent=40)],
    ids=["default", "small blocks", "loose"],
)
def test_components_and_degrees_match_brute_force(spark, rows, similarity):
    expected = [row[:4] for row in brute_force_jaccard_join(rows, similarity)]
    assert_same_rows(jaccard_join(documents(spark, rows), similarity), expected)


def test_deduplication_keeps_lowest_id_per_component(spark, rows):
    components = {row[4] for row in brute_force_jaccard_join(rows, SMALL_BLOCKS)}
    component_rows = [[rows[i] for i in indices] for indices in components]
    representatives = [
        min(group, key=lambda row: (row[0] is None, row[0])) for group in component_rows
    ]
    duplicate_rows = [(0, "a row that comes three times")]
    deduplicated_df = drop_near_duplicates(
        documents(spark, rows + duplicate_rows * 3), SMALL_BLOCKS
    )
    assert_same_rows(
        deduplicated_df,
        collect_rows(documents(spark, representatives + duplicate_rows)),
    )


def test_empty_input_returns_no_rows(spark):
    assert jaccard_join(documents(spark, [])).isEmpty()
