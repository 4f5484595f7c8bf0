"""Corpus preprocessing for language models: filtering, deduplication, mixing and tokenization.

Each operator either adds columns to its input, overwriting any with the same name, or returns one
new row per id. ``queries`` applies each operator to its table in a data directory. Nothing else in
the library imports this package.
"""
