"""Small test corpora. All text is synthetic."""

from __future__ import annotations

import random
import re
import string

from pyspark.sql import DataFrame, SparkSession

from tickloom.sources.schemas import create_small_dataframe

DOCUMENT_SCHEMA = {
    "doc_id": "bigint",
    "text": "string",
    "lang": "string",
    "source": "string",
}
# Names that collide with the operators' intermediate and output columns.
CONFLICTING_COLUMNS = (
    "doc key row words size draw count spans score kept weight origin start".split()
)

_SYLLABLES = "ba de ki lo mu na pe ri so tu va ze ön él".split()
_TO_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def random_text(seed: int, n_words: int) -> str:
    """Generate random text with almost no repeated phrases, deterministic for a given seed."""
    rng = random.Random(seed)
    words = (
        "".join(rng.choices(_SYLLABLES, k=rng.randint(2, 3))) for _ in range(n_words)
    )
    return " ".join(words)


def replace_words(text: str, *positions: int) -> str:
    """Return ``text`` with the words at ``positions`` replaced."""
    words = text.split(" ")
    return " ".join(
        f"edit{i}" if i in positions else word for i, word in enumerate(words)
    )


def split_words(text: str | None, lower: bool = False) -> list[str]:
    """Split ``text`` on ASCII whitespace."""
    return re.findall(r"[^\x20\x09-\x0D]+", ascii_lower(text) if lower else text or "")


def ascii_lower(text: str | None) -> str:
    return (text or "").translate(_TO_LOWER)


LONG_TEXT = random_text(1, 12_000)
MIXED_UNICODE_TEXT = (
    "Ünï\N{NO-BREAK SPACE}CODE É é 漢字 \N{GRINNING FACE} İ ΟΔΟΣ <|endoftext|> \x00 a|b"
)
EDGE_CASE_ROWS = [
    (1, random_text(2, 60), "en", "web"),
    (1, random_text(2, 60), "en", "web"),
    (1, random_text(3, 45), "en", "web"),
    (2, None, "en", "web"),
    (3, "", None, None),
    (4, " \t\r\n\x0b\x0c ", "de", None),
    (5, MIXED_UNICODE_TEXT, "de", ""),
    (6, "one", None, "web"),
    (7, "ONE", "en", "Web"),
    (8, "again " * 300, "en", "books"),
    (9, "line one\nline two\n\n \nline one\r\nline one\n \n", "en", "books"),
    (10, LONG_TEXT, "fr", "books"),
    (11, "x" * 5000, "fr", "books"),
    (-12, random_text(2, 60), "fr", "é"),
    (2**62, random_text(4, 30), "fr", "é"),
    (None, random_text(5, 50), "en", "web"),
    (None, random_text(6, 50), None, None),
    (None, None, None, None),
]


def documents(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    """Create a DataFrame with extra columns in up to 3 partitions. Language and source are optional."""
    padded_rows = [
        (*row, "en", "web")[:4] + ("extra",) * len(CONFLICTING_COLUMNS) for row in rows
    ]
    return create_small_dataframe(
        spark,
        DOCUMENT_SCHEMA | dict.fromkeys(CONFLICTING_COLUMNS, "string"),
        padded_rows,
    ).coalesce(3)


def numbered(texts: list[str]) -> list[tuple]:
    """Return ``(id, text)`` rows with ids starting at 100."""
    return list(enumerate(texts, start=100))


def collect_by_id(df: DataFrame, column_name: str) -> dict:
    """Collect one column into a dictionary keyed by the id in the first column."""
    table = df.toArrow()
    return dict(zip(table.column(0).to_pylist(), table[column_name].to_pylist()))
