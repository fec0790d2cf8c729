"""Preparing text for language-model training: scoring, filtering, deduplication, search, mixing and packing."""
