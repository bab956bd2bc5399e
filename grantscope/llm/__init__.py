"""Preparing text corpora for language-model training: scoring, deduplication, scans and packing."""
