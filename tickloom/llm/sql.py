"""What two of the corpus queries return, in DuckDB SQL, for tables whose ids are unique.

The statements favour the most direct wording over speed; the tests hold the queries against them.
"""

from __future__ import annotations

import string

_LOWERED = f"translate(coalesce(text, ''), '{string.ascii_uppercase}', '{string.ascii_lowercase}')"
_ALPHANUMERIC_WORDS = (
    rf"regexp_extract_all({_LOWERED}, '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+')"
)
_SPACED_WORDS = rf"regexp_extract_all({_LOWERED}, '[^\x20\x09-\x0D]+')"


def _ngrams_sql(size: str) -> str:
    """Each run of ``size`` of the ``words`` as ``gram``, with its ``place``."""
    places = f"range(1, len(words) - {size} + 2)"
    grams = f"list_transform({places}, lambda i: array_to_string(words[i:i + {size} - 1], ' '))"
    return f"unnest({places}) AS place, unnest({grams}) AS gram"


BENCHMARK_OVERLAP = f"""
    WITH docs AS (SELECT doc_id, {_ALPHANUMERIC_WORDS} AS words FROM documents),
    items AS (
        SELECT item_id, {_ALPHANUMERIC_WORDS} AS words, least(len(words), 10) AS size
        FROM benchmark WHERE size > 0),
    sizes AS (SELECT DISTINCT size FROM items),
    hits AS (
        SELECT doc_id, item_id::VARCHAR AS item, unnest(range(d.place, d.place + size)) AS word
        FROM (SELECT doc_id, size, {_ngrams_sql("size")} FROM docs, sizes) d
        JOIN (SELECT item_id, {_ngrams_sql("size")} FROM items) USING (gram))
    SELECT doc_id, n_words, count(DISTINCT word) AS n_hit, count(DISTINCT item) AS n_items,
        sha256(coalesce(string_agg(DISTINCT item, ',' ORDER BY item), '')) AS items_sha256,
        n_hit > 0 AS contaminated
    FROM (SELECT doc_id, len(words) AS n_words FROM docs) LEFT JOIN hits USING (doc_id)
    GROUP BY 1, 2"""

NEAR_DUPLICATES = f"""
    WITH RECURSIVE docs AS (SELECT doc_id, {_SPACED_WORDS} AS words FROM documents),
    shingles AS (
        SELECT DISTINCT doc_id, gram
        FROM (SELECT doc_id, {_ngrams_sql("least(len(words), 5)")} FROM docs WHERE len(words) > 0)),
    sizes AS (
        SELECT doc_id, count(gram) AS size
        FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY 1),
    links AS (
        SELECT ours, theirs
        FROM (
            SELECT a.doc_id AS ours, b.doc_id AS theirs, count(*) AS shared
            FROM shingles a JOIN shingles b ON a.gram = b.gram AND a.doc_id <> b.doc_id
            GROUP BY 1, 2)
        JOIN sizes a ON a.doc_id = ours JOIN sizes b ON b.doc_id = theirs
        WHERE 100 * shared >= 75 * (a.size + b.size - shared)),
    reach(doc_id, other) AS (
        SELECT doc_id, doc_id FROM documents
        UNION SELECT doc_id, theirs FROM reach JOIN links ON ours = other)
    SELECT doc_id, size AS n_shingles,
        (SELECT min(other) FROM reach WHERE reach.doc_id = sizes.doc_id) AS component_id,
        (SELECT count(*) FROM links WHERE ours = doc_id) AS n_links
    FROM sizes"""
