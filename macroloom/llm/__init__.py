"""Prepare text corpora and embeddings for training: search, scoring, deduplication, packing.

Each module implements one operator that takes and returns DataFrames. ``jobs`` applies them to the
tables in a data directory. Nothing else in the library depends on this package.
"""
