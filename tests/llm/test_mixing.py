"""Tests that source mixing targets match an exact reference and that samples meet them."""

from __future__ import annotations

import random
from collections import Counter, defaultdict
from fractions import Fraction

import pytest

from tests.compare import assert_same_rows, collect_records, collect_rows
from tests.llm.corpus import EDGE_CASE_ROWS, collect_by_id, documents, split_words
from tickloom.llm.mixing import TOLERANCE, cycling_weights, fill_targets, mix, plan_mix
from tickloom.sources.schemas import create_small_dataframe

SOURCE_SCHEMA = {"source": "string", "source_size": "bigint", "weight": "double"}


def water_filling_targets(sizes: dict, weights: dict, share: float = 1) -> dict:
    targets, remaining_budget = {}, Fraction(share) * sum(sizes.values())
    while uncapped := {
        source: weights[source] for source in sizes if source not in targets
    }:
        allocations = {
            source: remaining_budget * weight / sum(uncapped.values())
            for source, weight in uncapped.items()
        }
        capped = {
            source: 3 * sizes[source]
            for source in uncapped
            if allocations[source] > 3 * sizes[source]
        }
        targets |= capped or allocations
        remaining_budget -= sum(capped.values())
    return {source: float(target) for source, target in targets.items()}


def make_weights_df(spark, **weights):
    return create_small_dataframe(
        spark, {"source": "string", "weight": "double"}, weights.items()
    )


@pytest.fixture(scope="module")
def lopsided(spark):
    rng = random.Random(0)
    sources = ["hot"] * 2000 + ["middle"] * 500 + ["small"] * 20 + ["unwanted"] * 30
    rows = [
        (n, "w " * rng.randint(1, 40), "en", source) for n, source in enumerate(sources)
    ]
    return documents(spark, rows), make_weights_df(
        spark, hot=1, middle=1, small=2, absent=5
    )


def test_weights_cycle_by_code_point_with_null_last(spark):
    names = [
        "",
        "B",
        "a",
        "src10",
        "src2",
        "\N{FULLWIDTH TILDE}",
        "\N{GRINNING FACE}",
        None,
    ]
    docs = documents(spark, [(1, "", "en", name) for name in reversed(names * 2)])
    expected = dict(zip(names, [1, 2, 3] * 3))
    assert collect_by_id(cycling_weights(docs, (1, 2, 3)), "weight") == expected


@pytest.mark.parametrize("share", [0, 0.5, 1, 2.9, 5])
def test_redistributes_excess_until_no_source_exceeds_cap(spark, share):
    sizes = {"a": 1000, "b": 0, "c": 10, "d": 110, "e": 160, "f": 400}
    weights = {"a": 1, "b": 2, "c": 3, "d": 2, "e": 2, "f": 1}
    sources_df = create_small_dataframe(
        spark, SOURCE_SCHEMA, [(name, sizes[name], weights[name]) for name in sizes]
    )
    targets = collect_by_id(fill_targets(sources_df, share, 3), "target")
    assert targets == pytest.approx(water_filling_targets(sizes, weights, share))


def test_sampled_size_is_within_half_a_document_of_target(lopsided):
    rows_by_source = defaultdict(list)
    for row in collect_records(plan_mix(*lopsided)):
        rows_by_source[row["source"]].append(row)
    for rows in rows_by_source.values():
        assert abs(sum(row["taken"] for row in rows) - rows[0]["target"]) <= 20
    copies = {
        source: {row["copies"] for row in rows}
        for source, rows in rows_by_source.items()
    }
    assert copies == {"hot": {0, 1}, "middle": {2, 3}, "small": {3}, "unwanted": {0}}


def test_small_sources_meet_targets_despite_long_documents(spark):
    sizes = [900, 700, 500] + [n % 30 + 1 for n in range(150)]
    sources = "abcdef"
    rows = [
        (n, f"{s} " * size, "en", s) for s in sources for n, size in enumerate(sizes)
    ]
    rows += [(1, "w " * 3000, "en", "one long"), (2, "w " * 5, "en", "one long")]
    weights = make_weights_df(spark, **dict.fromkeys([*sources, "one long"], 1))
    plan = plan_mix(documents(spark, rows), weights, share=0.5)
    (target,) = set(collect_by_id(plan, "target").values())
    sampled_sizes = collect_by_id(plan.groupBy("source").sum("taken"), "sum(taken)")
    assert sampled_sizes.pop("one long") == 3005
    assert sampled_sizes == pytest.approx(dict.fromkeys(sources, target), rel=TOLERANCE)


def test_mix_depends_on_seed_but_not_partitioning(lopsided):
    docs, weights = lopsided
    copies = collect_by_id(plan_mix(docs, weights), "copies")
    expected = [row for row in collect_rows(docs) for _ in range(copies[row[0]])]
    assert_same_rows(mix(docs.repartition(5), weights), expected)
    assert collect_by_id(plan_mix(docs, weights, seed=1), "copies") != copies


def test_plan_computes_sizes_and_targets_for_edge_case_rows(spark):
    docs = documents(spark, EDGE_CASE_ROWS)
    sizes = Counter()
    for _, text, _, source in EDGE_CASE_ROWS:
        sizes[source] += len(split_words(text))
    weights = cycling_weights(docs, (1, 2, 3))
    targets = water_filling_targets(
        sizes, {name: int(weight) for name, weight in collect_rows(weights)}
    )
    expected = [
        (n, len(split_words(text)), sizes[s], targets[s])
        for n, text, _, s in EDGE_CASE_ROWS
    ]
    plan = plan_mix(docs, weights)
    assert_same_rows(plan.select("doc_id", "size", "source_size", "target"), expected)
    assert plan.filter(
        "taken IS NULL OR taken > 3 * size OR (size = 0 AND copies > 0)"
    ).isEmpty()


def test_empty_input_returns_no_rows(spark):
    docs = documents(spark, [])
    assert plan_mix(docs, cycling_weights(docs, (1, 2, 3))).isEmpty()
