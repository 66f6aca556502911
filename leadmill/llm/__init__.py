"""Operators that prepare text and vectors for training language models.

Documents are rows with `doc_id` and `text` columns. Per-document operators add columns to the
input, while cross-document operators return DataFrames keyed by `doc_id`. Nothing else in the
library depends on this package.
"""
