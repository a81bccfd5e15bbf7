"""Text preprocessing for LLM training: filtering, deduplication, pseudonymisation, tokenisation and packing.

Operators take and return DataFrames. ``queries`` applies them to a directory of corpus tables. Nothing else in the
library depends on this package.
"""
