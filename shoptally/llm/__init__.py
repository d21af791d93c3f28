"""Preparation of text corpora for language-model training: scoring, filtering, deduplication, packing."""
