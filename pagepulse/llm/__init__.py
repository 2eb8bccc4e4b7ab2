"""Preparing text corpora for language-model training: counting and encoding tokens,
deduplication, quality scoring, web archives, sharding and sequence packing."""
