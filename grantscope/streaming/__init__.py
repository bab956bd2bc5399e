"""Incremental jobs that keep results current as new extract lines arrive."""
