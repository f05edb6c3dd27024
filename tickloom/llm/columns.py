"""Text and document column expressions shared by the operators."""

from __future__ import annotations

import string
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def null_to_empty(text: Column | str) -> Column:
    """Replace nulls with empty strings, casting first as an all-null column may have any type."""
    return F.coalesce(
        (F.col(text) if isinstance(text, str) else text).cast("string"), F.lit("")
    )


def ascii_lower(text: Column | str) -> Column:
    """Lowercase A-Z, leaving all other characters unchanged."""
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def words(text: Column | str, pattern: str = WORD_PATTERN) -> Column:
    """Tokenize ``text`` into words, by default on ASCII whitespace. Null gives an empty array."""
    return F.regexp_extract_all(null_to_empty(text), F.lit(pattern), 0)


def fingerprint(text: Column | str) -> Column:
    """Return a 128-bit digest, wide enough that collisions are negligible in trillions of texts."""
    return F.unhex(F.substring(F.sha2(text, 256), 1, 32))


def document_key(id_col: str = "doc_id", text_col: str = "text") -> Column:
    """Build a document's join key. It includes the text because ids may be null or duplicated."""
    return fingerprint(
        F.concat(null_to_empty(id_col), F.lit(":"), null_to_empty(text_col))
    )


def select_texts(docs: DataFrame) -> DataFrame:
    """Select ``doc_id`` and ``text``, replacing null text with an empty string."""
    return docs.select(
        F.col("doc_id").cast("bigint"), null_to_empty("text").alias("text")
    )


def nest_docs(docs: DataFrame) -> DataFrame:
    """Nest all columns in a ``doc`` struct to avoid name collisions with intermediate columns."""
    return docs.select(F.struct("*").alias("doc"))


def nest_docs_with_key(docs: DataFrame) -> DataFrame:
    """Apply ``nest_docs`` and add each document's join ``key``."""
    return nest_docs(docs).withColumn("key", document_key("doc.doc_id", "doc.text"))


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once even if it is used per array element."""
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def with_columns_once(df: DataFrame, **columns: Column) -> DataFrame:
    """Add expensive columns, evaluating each exactly once per row.

    The optimizer inlines a regular column's expression into the filters and loops that use it,
    but does not inline the output of a generator.
    """
    fields = (value.alias(name) for name, value in columns.items())
    return df.select("*", F.inline(F.array(F.struct(*fields))))
