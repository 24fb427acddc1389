"""Operators that prepare a text corpus for training a language model.

Each takes a DataFrame of documents with ``doc_id`` and ``text`` columns and follows these rules:

- Null text is treated as an empty string. Text is never truncated, regardless of length.
- ``doc_id`` may be null or duplicated. Rows with the same ID and text get the same result.
- Other columns are never read. If an operator passes them through, an output column replaces any
  input column with the same name.
- Empty input produces an empty DataFrame with the usual output schema.
"""
