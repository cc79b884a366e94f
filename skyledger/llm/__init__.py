"""Text preprocessing for LLM training: extraction, filtering, deduplication, tokenization, packing and sharding.

Operators take and return DataFrames. A documents DataFrame has an integer `doc_id` column and a `text` column. See
README.md in this package for the list of operators and how each one partitions its work.
"""
