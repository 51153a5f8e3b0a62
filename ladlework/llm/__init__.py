"""Corpus preprocessing for LLM training: archives, filtering, deduplication and tokenization.

Operators take and return DataFrames. Unless documented otherwise, they read the `text` column,
preserve all input rows and columns, and overwrite any input column with the same name as an output
column. Nothing else in the library depends on this package.
"""
