"""Preparation of text corpora for language models: filtering, deduplication, scoring and packing."""
