"""Readers, writers and declared schemas of the raw feeds and published tables."""
