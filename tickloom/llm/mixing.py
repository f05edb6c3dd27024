"""Mix data sources according to target weights, with a cap on epochs per source.

Sizes are word counts. Capped water-filling converts the weights into a target size per source. Each
source contributes all its documents once per full epoch. For the fractional epoch, documents are
sampled in the order of a seeded hash (the ``draw`` column) as long as they fit within the target.
"""

from __future__ import annotations

import functools
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickloom.llm.columns import null_to_empty, nest_docs, with_columns_once, words
from tickloom.llm.staging import materialize_to_storage
from tickloom.operators.lookup import build_lookup
from tickloom.operators.running import numbered

MAX_EPOCHS = 3
# Acceptable deviation from a source's target size, as a fraction of the target.
TOLERANCE = 0.005

_BITS_PER_PASS = 8
_IN_DRAW_RANGE = (
    "exists(stretches, s -> draw >= s.first AND draw <= s.last AND size <= s.largest)"
)


def cycling_weights(docs: DataFrame, cycle: Sequence[float]) -> DataFrame:
    """Assign each ``source`` a ``weight`` round-robin, in code point order with nulls last."""
    source_order = F.asc_nulls_last("source")
    sources = docs.select("source").distinct().repartitionByRange(source_order)
    partitioned = materialize_to_storage(
        sources.withColumn("block", F.spark_partition_id())
    )
    cycle_index = ((F.col("rank") - 1) % len(cycle)).cast("int")
    weight = F.get(F.lit([float(weight) for weight in cycle]), cycle_index).alias(
        "weight"
    )
    return numbered(partitioned, [], ["block"], [source_order], "rank").select(
        "source", weight
    )


def plan_mix(
    docs: DataFrame,
    weights: DataFrame,
    share: float = 1.0,
    max_epochs: float = MAX_EPOCHS,
    seed: int = 0,
) -> DataFrame:
    """Compute the number of copies of each row in a mix of ``share`` times the corpus size.

    Returns ``doc_id``, ``size``, ``source_size``, ``target`` (per source), ``taken`` (words across
    all copies), ``copies`` and ``source``. A source deviates from its target by at most half a
    document, and by at most ``TOLERANCE`` while short documents remain. The result is deterministic
    for the same rows and seed.

    ``weights`` has ``source`` and ``weight`` columns. Null is treated as its own source, and
    sources without a positive weight contribute nothing. A null or wordless text has size 0 and is
    never sampled. Rows with the same id and text are all counted and are sampled as one unit. Other
    columns are ignored, and empty input returns no rows.
    """
    doc_sizes = _compute_doc_sizes(docs, seed)
    plan = _with_copies(
        doc_sizes, _compute_quotas(doc_sizes, weights, share, max_epochs)
    )
    sampled_words = (F.col("copies") * F.col("size")).alias("taken")
    return plan.select(
        "doc_id", "size", "source_size", "target", sampled_words, "copies", "source"
    )


def mix(
    docs: DataFrame,
    weights: DataFrame,
    share: float = 1.0,
    max_epochs: float = MAX_EPOCHS,
    seed: int = 0,
) -> DataFrame:
    """Replicate each row by its ``plan_mix`` copy count, without shuffling text by id."""
    quotas = _compute_quotas(_compute_doc_sizes(docs, seed), weights, share, max_epochs)
    plan = _with_copies(_with_size_and_draw(docs, seed), quotas)
    exploded_copies = F.explode(F.array_repeat(F.lit(0), F.col("copies").cast("int")))
    return plan.select("doc", exploded_copies).select("doc.*")


def fill_targets(sources: DataFrame, share: float, max_epochs: float) -> DataFrame:
    """Add a ``target`` column, computed from ``source_size`` and ``weight`` by water-filling.

    Each allocation is capped at ``max_epochs`` times the source size. The excess is redistributed
    to the other sources by weight until none exceeds its cap. If every source is capped, the mix is
    smaller than requested.
    """
    weight = F.col("weight")
    cap = F.col("source_size") * float(max_epochs)
    water_level, n_clamped = 0.0, -1
    while True:
        is_clamped = cap < weight * water_level
        remaining_budget = F.sum("source_size") * share - F.sum(
            F.when(is_clamped, cap).otherwise(0)
        )
        totals = sources.agg(
            F.count_if(is_clamped).alias("clamped"),
            remaining_budget.alias("rest"),
            F.sum(F.when(~is_clamped, weight)).alias("free_weight"),
        ).first()
        if totals.clamped == n_clamped or not totals.free_weight:
            return sources.withColumn("target", F.least(cap, weight * water_level))
        water_level = max(water_level, totals.rest / totals.free_weight)
        n_clamped = totals.clamped


def _with_size_and_draw(docs: DataFrame, seed: int) -> DataFrame:
    return with_columns_once(
        nest_docs(docs),
        source=F.col("doc.source"),
        size=F.size(words("doc.text")).cast("bigint"),
        draw=F.xxhash64(
            F.lit(seed), F.col("doc.doc_id").cast("bigint"), null_to_empty("doc.text")
        ),
    )


def _compute_doc_sizes(docs: DataFrame, seed: int) -> DataFrame:
    projected = docs.select("doc_id", "text", "source")
    return materialize_to_storage(
        _with_size_and_draw(projected, seed).select(
            "doc.doc_id", "source", "size", "draw"
        )
    )


def _compute_quotas(
    doc_sizes: DataFrame, weights: DataFrame, share: float, max_epochs: float
) -> DataFrame:
    """Compute each source's size, target, number of full ``epochs`` and fractional epoch plan."""
    if share < 0 or max_epochs < 0:
        raise ValueError("neither the share nor the number of epochs can be negative")
    source_sizes = doc_sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    weighted = _join_by_source(
        source_sizes, weights.groupBy("source").agg(F.sum("weight").alias("weight"))
    )
    sources = materialize_to_storage(
        weighted.withColumn("weight", F.greatest("weight", F.lit(0.0)))
    )
    full_epochs = F.coalesce(F.floor(F.try_divide("target", "source_size")), F.lit(0))
    quotas = fill_targets(sources, share, max_epochs).withColumn("epochs", full_epochs)
    remainder = F.expr("floor(target + 0.5) - epochs * source_size AS rest")
    remainders = quotas.select("source", "target", remainder).filter("rest > 0")
    return _join_by_source(quotas, _plan_last_epoch(doc_sizes, remainders))


def _plan_last_epoch(doc_sizes: DataFrame, remainders: DataFrame) -> DataFrame:
    """Select the documents that fill each source's remaining word budget, ``rest``.

    Returns draw ranges (``stretches``) and one ``closing_draw`` per source. Each range selects
    documents in draw order until one doesn't fit, skipping any larger than the budget at the start
    of the range. A large source is within ``TOLERANCE`` after one range. ``closing_draw`` then adds
    the document that brings the total closest to the target, if any reduces the gap.
    """
    doc_groups = doc_sizes.filter("size > 0").groupBy("source", "draw", "size")
    doc_groups = materialize_to_storage(doc_groups.agg(F.sum("size").alias("words")))
    draw_ranges = []
    pending = build_lookup(remainders.withColumn("first", F.lit(-(2**63))))
    while not draw_ranges or not pending.is_empty:
        draw_ranges.append(_select_next_draw_ranges(doc_groups, pending.rows))
        under_target = draw_ranges[-1].filter(
            f"rest > {TOLERANCE} * target AND cut < {2**63 - 1}"
        )
        pending = build_lookup(
            under_target.selectExpr("source", "target", "rest", "cut + 1 AS first")
        )

    ranges_by_source = (
        functools.reduce(DataFrame.unionByName, draw_ranges)
        .groupBy("source")
        .agg(
            F.expr("collect_list((first, last, largest)) AS stretches"),
            F.expr("min(rest) gap"),
        )
    )
    range_lookup = build_lookup(
        _join_by_source(remainders, ranges_by_source).withColumn(
            "gap", F.coalesce("gap", "rest")
        )
    )
    closing_draws = (
        _join_by_source(doc_groups, range_lookup.rows)
        .filter(f"{_IN_DRAW_RANGE} IS NOT TRUE AND words <= 2 * gap")
        .groupBy("source")
        .agg(F.expr("min((abs(words - gap), draw)).draw AS closing_draw"))
    )
    return _join_by_source(
        range_lookup.rows.select("source", "stretches"), closing_draws
    )


def _select_next_draw_ranges(doc_groups: DataFrame, pending: DataFrame) -> DataFrame:
    """Return each source's next draw range, ``first`` to ``cut``, and leftover budget, ``rest``.

    Uses radix selection: each pass buckets documents by the next bits of the draw and keeps the
    bucket where the cumulative word count exceeds ``rest``. This avoids sorting a source's
    documents or moving them into a single task.
    """
    group_cols = "source", "target", "first", "largest"
    search_ranges = pending.selectExpr(
        "*", "rest AS largest", "first AS low", f"{2**63 - 1} AS high"
    )
    draw_bounds = F.min("draw").alias("low"), F.max("draw").alias("high")
    window = Window.partitionBy("source").orderBy("low")
    for shift in range(64 - _BITS_PER_PASS, -1, -_BITS_PER_PASS):
        buckets = (
            _join_by_source(doc_groups, search_ranges)
            .filter("draw BETWEEN low AND high AND size <= largest")
            .groupBy(*group_cols, "rest", F.shiftright("draw", shift))
            .agg(F.sum("words").alias("cell"), *draw_bounds)
            .withColumn("is_last", F.isnull(F.lead("cell").over(window)))
            .withColumn(
                "rest", F.col("rest") - F.sum("cell").over(window) + F.col("cell")
            )
            .filter("rest >= 0 AND (rest < cell OR is_last)")
        )
        search_ranges = build_lookup(
            buckets.select(*group_cols, "rest", "low", "high", "cell")
        ).rows
        if search_ranges.filter("low < high").isEmpty():
            break
    fits_budget = F.expr("cell <= rest")
    return search_ranges.select(
        *group_cols,
        F.col("low").alias("cut"),
        F.when(fits_budget, F.col("low"))
        .otherwise(F.try_subtract("low", F.lit(1)))
        .alias("last"),
        (F.col("rest") - F.when(fits_budget, F.col("cell")).otherwise(0)).alias("rest"),
    )


def _with_copies(doc_sizes: DataFrame, quotas: DataFrame) -> DataFrame:
    copies = F.expr(
        f"if(size > 0, epochs + if({_IN_DRAW_RANGE} OR draw = closing_draw, 1, 0), 0)"
    )
    return _join_by_source(doc_sizes, build_lookup(quotas).rows).withColumn(
        "copies", copies
    )


def _join_by_source(left: DataFrame, right: DataFrame) -> DataFrame:
    renamed = right.withColumnRenamed("source", "fact_source")
    return left.join(renamed, F.expr("source <=> fact_source"), "left").drop(
        "fact_source"
    )
