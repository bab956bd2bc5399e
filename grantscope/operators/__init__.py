"""Reusable DataFrame operators: ordered dedup, ranking, growth, trend fits, sketches."""
