"""Operators that turn raw text into training data for language models.

Nothing else in the library depends on this package. Documents are rows with ``doc_id`` and ``text``
columns. Each operator documents how it handles nulls, duplicates and empty input.
"""
