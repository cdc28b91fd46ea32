"""Structured Streaming jobs over the flights feed."""
