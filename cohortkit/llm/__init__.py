"""Corpus preparation for language-model training: deduplication, filtering, mixing, sharding and archives.

Nothing else in the library imports this package.
"""
