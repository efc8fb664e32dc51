"""Prepare a text corpus for training a language model: filter, deduplicate, mix, pack and shard.

Operators take a DataFrame with an integer `doc_id` and a `text` column, and follow these rules:

- Null text is treated as empty, and text is never truncated.
- A row is identified by its `doc_id` and text. Rows that match on both get the same result.
- Rows with a null `doc_id` are processed, but never retained in preference to a row with an ID.
- Other columns may have any name. Where they are passed through, an output column of the same
  name overwrites them.
- Empty input produces empty output.
"""
