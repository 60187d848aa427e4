"""Corpus preparation for language model training: scanning, deduplication, mixing and sharding.

Operators take and return DataFrames. Nothing else in the library depends on this package.
"""
