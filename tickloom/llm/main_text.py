"""Extract the main text of web pages by classifying their text blocks with a decision tree.

Main text blocks are long, have few links and tend to be adjacent; boilerplate is short or
link-heavy (Kohlschütter, Fankhauser and Nejdl, 2010). The features are the word count and link
density of each block and its two neighbours, plus flags derived from the markup. The trained tree
is applied as a column expression to each page's array of blocks, so no shuffle is required.
"""

from __future__ import annotations

import math
from typing import NamedTuple

import pyarrow as pa
from pyspark.ml.classification import DecisionTreeClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickloom.llm.batches import map_sub_batches
from tickloom.llm.columns import null_to_empty
from tickloom.llm.page_blocks import Block, text_blocks
from tickloom.llm.staging import staging

MAX_DEPTH = 12
MIN_LEAF_BLOCKS = 5
# Minimum fraction of labelled blocks per leaf; smaller leaves would overfit.
MIN_LEAF_SHARE = 0.001

_MIN_BINS = 32
_FLAG_FIELDS = ", ".join(f"{name}: boolean" for name in Block._fields[3:])
_BLOCKS_SCHEMA = f"blocks array<struct<text: string, words: int, link_density: double, {_FLAG_FIELDS}>>"
# Maps each feature name to (offset from the current block, field to read).
_FEATURES = {name: (0, name) for name in Block._fields[1:]} | {
    f"{side}_{name}": (offset, name)
    for side, offset in (("previous", -1), ("next", 1))
    for name in ("words", "link_density")
}


class Split(NamedTuple):
    """An internal decision tree node. Leaves are bools, where ``True`` means main text."""

    feature: str
    threshold: float
    at_most: Split | bool
    above: Split | bool


def train_block_tree(
    labelled_pages: DataFrame,
    max_depth: int = MAX_DEPTH,
    min_leaf_blocks: int = MIN_LEAF_BLOCKS,
) -> Split | bool:
    """Train a block classifier on ``html`` and ``main_text``, skipping null ``main_text`` rows.

    A block is labelled as main text if its words appear consecutively in ``main_text``. Blocks are
    weighted by word count, so misclassifying a paragraph costs more than a few short lines.
    """
    pages = _with_blocks(
        labelled_pages.filter("main_text IS NOT NULL"), "main_text string"
    )
    padded_text = F.concat(
        F.lit(" "), F.regexp_replace("main_text", r"(?U)\s+", " "), F.lit(" ")
    )

    def build_example(block: Column, index: Column) -> Column:
        is_main = F.contains(
            padded_text, F.concat(F.lit(" "), block["text"], F.lit(" "))
        )
        features = F.array(*(_feature(name, index) for name in _FEATURES))
        label = is_main.cast("double").alias("label")
        weight = block["words"].alias("weight")
        return F.struct(label, weight, features.alias("values"))

    with staging(labelled_pages.sparkSession) as stage:
        examples = stage(pages.select(F.inline(F.transform("blocks", build_example))))
        n_blocks, n_labels = examples.agg(
            F.count("*"), F.count_distinct("label")
        ).first()
        if n_labels < 2:
            raise ValueError(
                "the labelled pages must have both main text and boilerplate"
            )
        classifier = DecisionTreeClassifier(
            maxDepth=max_depth,
            minInstancesPerNode=max(min_leaf_blocks, round(MIN_LEAF_SHARE * n_blocks)),
            # With fewer bins, split thresholds would come from a partition-dependent sample.
            maxBins=max(math.isqrt(n_blocks) + 1, _MIN_BINS),
            weightCol="weight",
        )
        model = classifier.fit(
            examples.withColumn("features", array_to_vector(F.col("values")))
        )
    return _convert_mllib_tree(model._java_obj.rootNode())


def extract_main_text(pages: DataFrame, tree: Split | bool) -> DataFrame:
    """Return each row's ``page_id``, ``url``, extracted ``text`` and its length, ``n_chars``.

    The full ``html`` is parsed, and the blocks that ``tree`` classifies as main text are joined in
    document order, separated by blank lines.

    Null, empty or textless pages produce an empty string, and malformed HTML is parsed on a
    best-effort basis. Null and duplicate ids and URLs are preserved. Other columns are ignored,
    and empty input returns no rows.
    """
    main_blocks = F.filter("blocks", lambda _, index: _predict_block(tree, index))
    return (
        _with_blocks(pages, "page_id bigint", "url string")
        .select(
            "page_id", "url", F.array_join(main_blocks["text"], "\n\n").alias("text")
        )
        .withColumn("n_chars", F.length("text").cast("bigint"))
    )


def _with_blocks(pages: DataFrame, *passthrough_fields: str) -> DataFrame:
    """Parse ``html`` into ``blocks``, keeping ``passthrough_fields`` (given as ``"name type"``)."""
    column_types = dict(field.split() for field in passthrough_fields)

    def parse_batch(batch: pa.RecordBatch) -> dict:
        blocks = [text_blocks(html) for html in batch["html"].to_pylist()]
        return {name: batch[name] for name in column_types} | {"blocks": blocks}

    passthrough_cols = (F.col(name).cast(dtype) for name, dtype in column_types.items())
    projected = pages.select(*passthrough_cols, null_to_empty("html").alias("html"))
    return map_sub_batches(
        projected, "html", parse_batch, ", ".join([*passthrough_fields, _BLOCKS_SCHEMA])
    )


def _feature(name: str, index: Column) -> Column:
    """Return a feature of the block at ``index``, defaulting to 0 for a missing neighbour."""
    offset, field = _FEATURES[name]
    return F.coalesce(F.get("blocks", index + offset)[field].cast("double"), F.lit(0.0))


def _predict_block(tree: Split | bool, index: Column) -> Column:
    if isinstance(tree, bool):
        return F.lit(tree)
    goes_left = _feature(tree.feature, index) <= tree.threshold
    return F.when(goes_left, _predict_block(tree.at_most, index)).otherwise(
        _predict_block(tree.above, index)
    )


def _convert_mllib_tree(node) -> Split | bool:
    """Convert a JVM MLlib tree to ``Split`` nodes, since the Python API doesn't expose nodes."""
    if node.numDescendants() == 0:
        return node.prediction() == 1
    feature = list(_FEATURES)[node.split().featureIndex()]
    threshold = node.split().threshold()
    return Split(
        feature,
        threshold,
        _convert_mllib_tree(node.leftChild()),
        _convert_mllib_tree(node.rightChild()),
    )
