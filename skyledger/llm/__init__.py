"""Operators that turn raw text and web pages into training data for language models.

Each module holds one operator with its documented parameters, and one function
of ``(spark, root)`` that applies it to a whole table under ``root``.
"""
