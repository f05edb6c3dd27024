"""Text corpus preprocessing for language model training.

Operators take and return DataFrames. A *documents* table has an integer ``doc_id`` column and a
``text`` column; some operators also read ``lang`` and ``source``. Unless documented otherwise:

- Null text is treated as an empty string. A null id, language or source is a regular value.
- Reports have one row per input row, including duplicate rows and duplicate ids.
- Extra columns, whatever their names, are omitted from reports and pass through filters unchanged.
- Empty input produces an empty result with the usual schema.
- Texts are never truncated, regardless of length.

Nothing else in the library depends on this package.
"""
