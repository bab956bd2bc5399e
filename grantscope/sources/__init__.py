"""Readers and writers: raw extracts, zipped tab-separated archives, CSV and JSON reports."""
