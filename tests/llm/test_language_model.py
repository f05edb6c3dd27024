"""Test HMM forward-backward against a sum over all paths, and model training on synthetic text."""

from __future__ import annotations

import itertools
import math
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from tests.compare import assert_same_rows, collect_rows
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    collect_by_id,
    documents,
    numbered,
    split_words,
)
from tickloom.llm import hmm
from tickloom.llm.language_model import (
    END,
    SPELLING_CLASSES,
    TrainingConfig,
    score_texts,
    train_language_model,
)


@pytest.mark.parametrize("lane_length", [1, 2, 3, 100])
def test_forward_backward_matches_brute_force_for_any_lane_length(
    monkeypatch, lane_length
):
    monkeypatch.setattr(hmm, "LANE_LENGTH", lane_length)
    rng = np.random.default_rng(0)
    start = rng.dirichlet([1] * 3)
    transition = rng.dirichlet([1] * 3, size=3)
    model = hmm.Hmm(start, transition, rng.dirichlet([1] * 4, size=3))
    lengths = np.array([1, 7, 3, 6, 2])
    sequences = [rng.integers(4, size=length) for length in lengths]

    expected_counts = model.refilled(np.zeros_like(model.flattened()))
    log_likelihoods = []
    for symbols in sequences:
        paths = np.array(list(itertools.product(range(3), repeat=len(symbols))))
        path_probs = start[paths[:, 0]] * transition[paths[:, :-1], paths[:, 1:]].prod(
            axis=1
        )
        path_probs *= model.emission[paths, symbols].prod(axis=1)
        log_likelihoods.append(math.log10(path_probs.sum()))
        for path, weight in zip(paths, path_probs / path_probs.sum()):
            expected_counts.start[path[0]] += weight
            np.add.at(expected_counts.transition, (path[:-1], path[1:]), weight)
            np.add.at(expected_counts.emission, (path, symbols), weight)

    symbols = np.concatenate(sequences)
    counts, total_log_likelihood = hmm.expected_counts(model, symbols, lengths)
    assert hmm.log10_likelihoods(model, symbols, lengths) == pytest.approx(
        log_likelihoods
    )
    assert counts.flattened() == pytest.approx(expected_counts.flattened())
    assert total_log_likelihood == pytest.approx(sum(log_likelihoods))


def test_long_sequence_does_not_underflow():
    model = hmm.Hmm(np.full(2, 0.5), np.full((2, 2), 0.5), np.full((2, 1000), 1e-3))
    log_likelihood = hmm.log10_likelihoods(
        model, np.zeros(300_000, int), np.array([300_000])
    )
    assert log_likelihood == pytest.approx([-900_000])


@pytest.mark.parametrize("listed", [5, 2**18], ids=["joined", "broadcast"])
def test_scores_match_token_by_token_reference(spark, listed):
    config = TrainingConfig(states=3, passes=1, own_symbols=5, listed_tokens=listed)
    training_rows = [row for row in EDGE_CASE_ROWS if row[0] not in (5, 10)]
    model = train_language_model(documents(spark, training_rows), config)
    counts = Counter(
        token
        for row in training_rows
        for token in [*split_words(row[1], lower=True), END]
    )
    assert (model.n_tokens, model.n_distinct) == (counts.total(), len(counts))
    assert len(model.lexicon.tokens) <= listed

    # A symbol's probability mass is split among its tokens, plus one unseen token per spelling class.
    masses = np.float64(np.arange(len(model.lexicon.masses)) < SPELLING_CLASSES)
    np.add.at(
        masses,
        model.lexicon.look_up(pa.array(counts))[0],
        np.array([*counts.values()]) + 1,
    )
    assert model.chain.emission.sum(axis=1) == pytest.approx([1, 1, 1])

    def compute_expected_scores(doc_id: int | None, text: str | None) -> tuple:
        tokens = [*split_words(text, lower=True), END]
        state_probs = model.chain.start
        base_score = 0.0
        score = 0.0
        for token, symbol in zip(tokens, model.lexicon.look_up(pa.array(tokens))[0]):
            joint_probs = (
                state_probs
                * model.chain.emission[:, symbol]
                * (counts[token] + 1)
                / masses[symbol]
            )
            state_probs = joint_probs / joint_probs.sum() @ model.chain.transition
            score += math.log10(joint_probs.sum())
            base_score += math.log10(
                (counts[token] + 1) / (model.n_tokens + len(counts) + 1)
            )
        return (
            doc_id,
            len(tokens),
            sum(token in counts for token in tokens),
            base_score,
            score,
        )

    result = score_texts(documents(spark, EDGE_CASE_ROWS), model)
    assert_same_rows(
        result, [compute_expected_scores(*row[:2]) for row in EDGE_CASE_ROWS]
    )


def test_hidden_states_capture_context_beyond_unigram_counts(spark):
    rng = random.Random(0)
    vocabularies = [[f"{letter}{n}" for n in range(20)] for letter in "ab"]
    monolingual_texts = [
        " ".join(rng.choices(vocabularies[n % 2], k=80)) for n in range(101)
    ]
    mixed_text = " ".join(rng.choices(vocabularies[0] + vocabularies[1], k=80))
    model = train_language_model(
        documents(spark, numbered(monolingual_texts[1:])), TrainingConfig(states=4)
    )
    result = score_texts(
        documents(spark, [(1, monolingual_texts[0]), (2, mixed_text)]), model
    )
    gain = collect_by_id(
        result.selectExpr("doc_id", "(score - base_score) / n_tokens AS gain"), "gain"
    )
    assert gain[1] == pytest.approx(math.log10(2), abs=0.04)
    assert gain[2] < 0


@pytest.mark.parametrize("passes, converges", [(50, True), (2, False)])
def test_training_stops_at_convergence_or_logs_non_convergence(
    spark, caplog, passes, converges
):
    rng = random.Random(0)
    texts = [" ".join(rng.choices("abc" if n % 2 else "xyz", k=80)) for n in range(40)]
    with caplog.at_level("INFO", "tickloom.llm.language_model"):
        train_language_model(
            documents(spark, numbered(texts)), TrainingConfig(2, passes)
        )
    per_token_scores = [
        record.args[1] for record in caplog.records if "per token" in record.msg
    ]
    *earlier_gains, last_gain = np.diff(per_token_scores)
    assert all(gain >= TrainingConfig.tolerance for gain in earlier_gains)
    assert (
        (last_gain < TrainingConfig.tolerance)
        == converges
        == ("not converged" not in caplog.text)
    )


def test_model_trained_on_empty_table_can_score_texts(spark):
    model = train_language_model(documents(spark, []), TrainingConfig(passes=1))
    ((*leading_fields, score),) = collect_rows(
        score_texts(documents(spark, [(1, "a b")]), model)
    )
    assert leading_fields == [1, 3, 0, 0.0]
    assert score == pytest.approx(-3 * math.log10(SPELLING_CLASSES))
    assert score_texts(documents(spark, []), model).isEmpty()
