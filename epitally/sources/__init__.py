"""Readers and writers for the raw feeds and for result files."""
