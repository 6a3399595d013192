"""Operators that prepare a text corpus for training language models.

Documents are DataFrames with an integer `doc_id` and a `text` column; web pages have `page_id`,
`url` and `html`, and embeddings have `vec_id` and `embedding`. All operators follow these
conventions, with operator-specific behaviour described in their own docstrings:

- Null text is treated as an empty string, and input text is never truncated.
- Per-document results have one row per input row, including null ids and duplicate rows.
- Extra input columns are ignored regardless of name, and filters pass them through unchanged.
- Empty input produces an empty result.

No other part of the library imports this package.
"""
