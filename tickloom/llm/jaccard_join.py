"""Exact self-join of documents on the Jaccard similarity of their word shingles.

Two sets are *linked* if they meet the similarity threshold. Signature trees verify every link, but
their OR-ed bitmaps would saturate on a full corpus, so Spark first groups the candidates using
filters that produce no false negatives:

1. Deduplicate identical shingle sets.
2. Apply the extended prefix filter (Wang, Li and Feng, 2012): linked sets share several of their
   lowest hashes, so a set whose lowest hashes are mostly unique is pruned. This removes most sets.
3. Group by rare shingles, since linked sets also share one of their rarest. Each shingle's *group*
   key is the minimum id of the sets containing it, and a set is assigned to the few groups of its
   rarest shingles. Frequent lines and passages are not among those, so they add no candidates.
4. Split each group into blocks of bounded size, and run one tree traversal per pair of blocks.

A traversal returns one row per linked set, not per pair. Shingles are compared by 64-bit hashes.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickloom.llm import batches, signature_tree
from tickloom.llm.columns import document_key, nest_docs_with_key, select_texts
from tickloom.llm.shingles import shingle_sets
from tickloom.llm.staging import Stage, staging, materialize_to_storage
from tickloom.operators.components import connected_components
from tickloom.operators.lookup import build_lookup

# Extend the prefix by one hash for every this many shingles in the set.
_PREFIX_EXTENSION = 6
_LEADER_BLOCK = -1
_LINK_SCHEMA = "group bigint, set_id bigint, root bigint, links bigint"


@dataclass(frozen=True)
class Similarity:
    """Configuration for the Jaccard similarity join.

    Documents are linked if their sets of ``shingle_words``-word shingles have a Jaccard similarity
    of at least ``percent`` percent.

    A block holds about ``block_sets`` sets or ``block_shingles`` shingles, whichever limit is
    reached first. These limits bound task memory and do not affect the result.
    """

    shingle_words: int = 5
    percent: int = 75
    block_sets: int = 512
    block_shingles: int = 250_000

    def __post_init__(self) -> None:
        if self.shingle_words < 1 or not 0 < self.percent <= 100:
            raise ValueError(
                "shingles need a word, and the percentage must be from 1 to 100"
            )

    def least_overlap(self) -> Column:
        """Return the minimum overlap that a set of size ``n_shingles`` needs to be linked."""
        return F.expr(f"(n_shingles * {self.percent} + 99) div 100")


def jaccard_join(docs: DataFrame, similarity: Similarity = Similarity()) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``n_links`` for each input row.

    ``component_id`` is the minimum id in the row's connected component, and ``n_links`` is the
    number of other rows directly linked to it. Counting links requires comparing every pair of
    blocks in a group of near-duplicates.

    A null or wordless text has no shingles or links and forms its own component. Every row is a
    node: duplicate rows link to each other, but equal ids alone do not create a link. A component
    whose ids are all null has a null id. Other columns are ignored, and empty input returns no rows.
    """
    with staging(docs.sparkSession) as stage:
        components = _assign_components(docs, similarity, stage, count_links=True)
        return materialize_to_storage(
            components.select("doc_id", "n_shingles", "component_id", "n_links")
        )


def drop_near_duplicates(
    docs: DataFrame, similarity: Similarity = Similarity()
) -> DataFrame:
    """Deduplicate ``docs``, keeping the row with the minimum id in each ``jaccard_join`` component.

    Links are not counted, so sets linked to their group's leader (its minimum set id) need not be
    compared with each other, and a large cluster of near-duplicates takes linear time.

    Null ids sort last, and ties are broken by text digest. Texts without words have no links, so
    they are all kept. Rows with the same id and text are reduced to one.
    """
    with staging(docs.sparkSession) as stage:
        components = _assign_components(docs, similarity, stage, count_links=False)
        key_counts = components.groupBy("key", "is_first").count()
        duplicate_keys = build_lookup(
            key_counts.filter("NOT is_first OR count > 1").drop("count")
        ).rows
    unique_docs = nest_docs_with_key(docs).join(duplicate_keys, "key", "left_anti")
    keys_to_deduplicate = duplicate_keys.filter("is_first")
    if keys_to_deduplicate.isEmpty():
        return unique_docs.select("doc.*")
    deduplicated = (
        nest_docs_with_key(docs)
        .join(keys_to_deduplicate, "key", "left_semi")
        .dropDuplicates(["key"])
    )
    return unique_docs.unionByName(deduplicated).select("doc.*")


def _assign_components(
    docs: DataFrame, similarity: Similarity, stage: Stage, count_links: bool
) -> DataFrame:
    """Assign each row to a connected component.

    Return the ``jaccard_join`` columns plus the row's ``key`` and ``is_first``, which marks the
    component's representative.
    """
    docs = select_texts(docs).withColumn("key", document_key())
    summaries = stage(_summarise_sets(docs, similarity))
    distinct_sets = stage(
        summaries.filter("n_shingles > 0")
        .groupBy("digest", "n_shingles")
        .agg(F.min("row").alias("set_id"), F.count("*").alias("copies"))
    )
    candidate_keys = stage(_filter_by_prefix(summaries, distinct_sets, similarity))
    candidates = stage(_with_shingles(candidate_keys, docs, similarity))
    members = stage(_assign_groups(candidates, similarity, stage))
    links = _compute_links(members, candidates, similarity, stage, count_links)

    components = connected_components(links, "set_id", "root").toDF(
        "set_id", "component"
    )
    degrees = links.groupBy("set_id").agg(F.sum("links").alias("links"))
    linked_sets = stage(
        distinct_sets.join(components, "set_id", "left")
        .join(degrees, "set_id", "left")
        .filter("copies > 1 OR component IS NOT NULL")
        .selectExpr(
            "digest",
            "coalesce(component, set_id) AS component",
            "copies - 1 + zeroifnull(links) AS n_links",
        )
    )
    summaries = summaries.select("row", "key", "doc_id", "n_shingles", "digest")
    linked_rows = stage(summaries.join(linked_sets, "digest"))
    sort_key = F.struct(F.isnull("doc_id").alias("has_no_id"), "doc_id", "key")
    representatives = stage(
        linked_rows.groupBy("component").agg(F.min(sort_key).alias("first"))
    )
    assignments = linked_rows.join(representatives, "component").select(
        "row", "first", "n_links"
    )
    return summaries.join(assignments, "row", "left").selectExpr(
        "key",
        "doc_id",
        "n_shingles",
        "coalesce(first.doc_id, doc_id) AS component_id",
        "zeroifnull(n_links) AS n_links",
        "first IS NULL OR first.key = key AS is_first",
    )


def _summarise_sets(docs: DataFrame, similarity: Similarity) -> DataFrame:
    """Assign row ids and compute each shingle set's size, ``digest`` and extended ``prefix``."""

    def summarise_batch(batch: pa.RecordBatch) -> dict:
        sets = shingle_sets(batch["text"], similarity.shingle_words)
        sizes = np.array([len(shingles) for shingles in sets])
        prefix_lengths = (
            sizes * (100 - similarity.percent) // 100 + sizes // _PREFIX_EXTENSION + 1
        )
        return {
            "key": batch["key"],
            "doc_id": batch["doc_id"],
            "n_shingles": sizes,
            "digest": [xxhash.xxh3_128_digest(shingles.tobytes()) for shingles in sets],
            "prefix": [
                shingles[:length] for shingles, length in zip(sets, prefix_lengths)
            ],
        }

    schema = "key binary, doc_id bigint, n_shingles bigint, digest binary, prefix array<bigint>"
    summaries = batches.map_sub_batches(docs, "text", summarise_batch, schema)
    return summaries.withColumn("row", F.monotonically_increasing_id())


def _filter_by_prefix(
    summaries: DataFrame, distinct_sets: DataFrame, similarity: Similarity
) -> DataFrame:
    """Keep the sets whose prefix overlaps other prefixes enough for a link to be possible.

    The k lowest common hashes of two linked sets appear in both prefixes, provided each prefix is
    k longer than its set's maximum number of unmatched shingles. A hash is unique to a set if its
    row count does not exceed the set's number of copies.
    """
    unshared_counts = (
        summaries.select("row", F.explode("prefix").alias("shingle"))
        .groupBy("shingle")
        .agg(F.min("row").alias("set_id"), F.count("*").alias("copies"))
        .groupBy("set_id", "copies")
        .agg(F.count("*").alias("unshared"))
    )
    size = F.col("n_shingles")
    min_overlap = similarity.least_overlap()
    prefix_length = F.least(
        size, size - min_overlap + F.floor(size / _PREFIX_EXTENSION) + 1
    )
    return (
        distinct_sets.join(summaries.selectExpr("row AS set_id", "key"), "set_id")
        .join(unshared_counts, ["set_id", "copies"], "left")
        .filter(
            prefix_length - F.zeroifnull("unshared")
            > F.floor(min_overlap / _PREFIX_EXTENSION)
        )
        .select("key", "set_id", "copies")
    )


def _with_shingles(
    candidate_keys: DataFrame, docs: DataFrame, similarity: Similarity
) -> DataFrame:
    """Recompute the candidates' full shingle sets, which is cheaper than storing every set."""

    def shingle_batch(batch: pa.RecordBatch) -> dict:
        sets = shingle_sets(batch["text"], similarity.shingle_words)
        return {"set_id": batch["set_id"], "copies": batch["copies"], "shingles": sets}

    candidate_docs = docs.join(build_lookup(candidate_keys).rows, "key").select(
        "set_id", "copies", "text"
    )
    schema = "set_id bigint, copies bigint, shingles array<bigint>"
    sets = batches.map_sub_batches(
        candidate_docs, "text", shingle_batch, schema
    ).dropDuplicates(["set_id"])
    return sets.withColumn("n_shingles", F.size("shingles").cast("bigint"))


def _assign_groups(
    candidates: DataFrame, similarity: Similarity, stage: Stage
) -> DataFrame:
    """Return one row per set and group, listing the set's lower-numbered groups in ``earlier``.

    Shingles are ordered by the number of sets containing them, then by the minimum id of those
    sets. In both sets of a linked pair, the entire overlap sorts at or after the rarest shared
    shingle.
    """
    postings = candidates.select("set_id", F.explode("shingles").alias("shingle"))
    shared_shingles = stage(
        postings.groupBy("shingle")
        .agg(F.count("*").alias("sets"), F.min("set_id").alias("group"))
        .filter("sets > 1")
    )
    frequency_window = Window.partitionBy("set_id").orderBy(
        F.desc("sets"), F.desc("group")
    )
    members = stage(
        postings.join(shared_shingles, "shingle")
        .groupBy("set_id", "sets", "group")
        .count()
        .withColumn("at_or_after", F.sum("count").over(frequency_window))
        .join(candidates.select("set_id", "n_shingles"), "set_id")
        .filter(F.col("at_or_after") >= similarity.least_overlap())
        .select("group", "set_id", "n_shingles")
        .distinct()
    )
    return (
        _filter_by_size(members, similarity, stage)
        .groupBy("set_id", "n_shingles")
        .agg(F.sort_array(F.collect_set("group")).alias("groups"))
        .select("*", F.posexplode("groups").alias("place", "group"))
        .selectExpr(
            "group", "set_id", "n_shingles", "slice(groups, 1, place) AS earlier"
        )
    )


def _filter_by_size(
    members: DataFrame, similarity: Similarity, stage: Stage
) -> DataFrame:
    """Keep the members whose group contains another set close enough in size to be linked.

    This avoids shuffling a long document to the group of every short text that it quotes.
    """
    # Linked sets fall in the same or adjacent size buckets.
    size_bucket = F.floor(F.log(100.001 / similarity.percent, F.col("n_shingles")))
    candidate_buckets = stage(
        members.withColumn(
            "size_class", F.explode(F.sequence(size_bucket - 1, size_bucket + 1))
        )
        .groupBy("group", "size_class")
        .count()
        .filter("count > 1")
    )
    bucketed_members = members.withColumn("size_class", size_bucket)
    return bucketed_members.join(
        candidate_buckets, ["group", "size_class"], "left_semi"
    )


def _compute_links(
    members: DataFrame,
    candidates: DataFrame,
    similarity: Similarity,
    stage: Stage,
    count_links: bool,
) -> DataFrame:
    """Return edges from ``set_id`` to a connected ``root``, with partial counts in ``links``."""

    def compare_block_pairs(assignments: DataFrame) -> DataFrame:
        return stage(
            candidates.drop("n_shingles")
            .join(build_lookup(assignments).rows, "set_id")
            .withColumn("partner", F.explode("partners"))
            .selectExpr(
                *(
                    "group",
                    "least(block, partner) AS low",
                    "greatest(block, partner) AS high",
                ),
                *("block", "set_id", "n_shingles", "copies", "earlier", "shingles"),
            )
            .groupBy("group", "low", "high")
            .applyInArrow(
                lambda block_pair: _compare_blocks(block_pair, similarity.percent),
                _LINK_SCHEMA,
            )
        )

    block_assignments = _assign_blocks(
        members.withColumn("is_settled", F.lit(False)), similarity, stage
    )
    if count_links:
        return compare_block_pairs(block_assignments)

    large_group_members = block_assignments.filter("blocks > 1")
    leaders = (
        large_group_members.select("group", "blocks")
        .distinct()
        .selectExpr(
            "*", "group AS set_id", f"{_LEADER_BLOCK} AS block", "array() AS earlier"
        )
        .withColumn("partners", F.expr("sequence(0, blocks - 1)"))
    )
    paired_with_leader = large_group_members.withColumn(
        "partners", F.lit([_LEADER_BLOCK])
    )
    leader_links = compare_block_pairs(
        paired_with_leader.unionByName(leaders, allowMissingColumns=True)
    )
    connected_members = leader_links.select(
        "group", "set_id", F.lit(True).alias("is_settled")
    ).distinct()
    flagged_members = members.join(
        connected_members, ["group", "set_id"], "left"
    ).fillna({"is_settled": False})
    return leader_links.unionByName(
        compare_block_pairs(_assign_blocks(flagged_members, similarity, stage))
    )


def _assign_blocks(
    members: DataFrame, similarity: Similarity, stage: Stage
) -> DataFrame:
    """Add each member's ``block``, its group's number of ``blocks`` and the ``partners`` to compare.

    Members flagged ``is_settled`` are already known to be connected. They are assigned to the last
    blocks, which are compared only with blocks of unflagged members.
    """

    def count_blocks(condition: Column) -> Column:
        n_sets = F.count_if(condition)
        n_shingles = F.sum(F.when(condition, F.col("n_shingles")))
        required_blocks = F.greatest(
            n_sets / similarity.block_sets, n_shingles / similarity.block_shingles
        )
        return F.least(F.ceil(required_blocks), n_sets).cast("int")

    is_connected = F.col("is_settled")
    group_stats = members.groupBy("group").agg(
        count_blocks(~is_connected).alias("open"),
        (count_blocks(~is_connected) + count_blocks(is_connected)).alias("blocks"),
        F.count("*").alias("sets"),
    )
    hash_expr = "xxhash64(set_id)"
    return members.join(
        stage(group_stats.filter("sets > 1 AND open > 0")), "group"
    ).selectExpr(
        *("group", "set_id", "n_shingles", "earlier", "blocks"),
        f"int(if(is_settled, open + pmod({hash_expr}, blocks - open), pmod({hash_expr}, open))) AS block",
        "sequence(0, if(is_settled, open, blocks) - 1) AS partners",
    )


def _compare_blocks(members: pa.Table, percent: int) -> pa.Table:
    """Compare two blocks, or one block with itself, using signature trees and sum links per set."""
    sort_keys = [("block", "ascending"), ("n_shingles", "ascending")]
    (batch,) = members.sort_by(sort_keys).combine_chunks().to_batches()
    is_self_join = batch["low"][0] == batch["high"][0]
    split = 0 if is_self_join else pc.equal(batch["block"], batch["low"]).true_count

    def split_column(name: str) -> tuple[pa.Array, pa.Array | None]:
        return (
            (batch[name], None)
            if is_self_join
            else (batch[name][:split], batch[name][split:])
        )

    left_idx = right_idx = np.empty(0, np.int64)
    if is_self_join or 0 < split < len(batch):
        left_idx, right_idx = signature_tree.similar_pairs(
            *split_column("shingles"), percent
        )
    # A pair can occur in several groups, so count its link only in the first.
    left_bitmaps, right_bitmaps = signature_tree.shared_bitmaps(
        *split_column("earlier")
    )
    is_first_group = (
        signature_tree.common_bits(left_bitmaps, left_idx, right_bitmaps, right_idx)
        == 0
    )
    src = np.concatenate([left_idx, right_idx + split])
    dst = np.concatenate([right_idx + split, left_idx])
    link_counts = np.zeros(len(batch), np.int64)
    np.add.at(
        link_counts, src, batch["copies"].to_numpy()[dst] * np.tile(is_first_group, 2)
    )

    set_ids = batch["set_id"].to_numpy()
    roots = set_ids[_find_component_roots(src, dst, len(batch))]
    result = pa.table(
        {
            "group": batch["group"],
            "set_id": set_ids,
            "root": roots,
            "links": link_counts,
        }
    )
    return result.filter(np.bincount(src, minlength=len(batch)) > 0)


def _find_component_roots(src: np.ndarray, dst: np.ndarray, size: int) -> np.ndarray:
    """Map each of ``size`` nodes to the minimum node in its component. Edges must be symmetric."""
    roots = np.arange(size)
    while (roots[src] != roots[dst]).any():
        np.minimum.at(roots, src, roots[dst])
        roots = roots[roots]
    return roots
