"""Corpus preparation: deduplication, quality, mixing, privacy and tokens."""
