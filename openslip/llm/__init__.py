"""Operators that prepare a corpus of documents for training language models.

Each takes a DataFrame with ``doc_id`` and ``text`` and ignores all other columns, regardless of name.
Null text is treated as an empty string. Nothing else in the library depends on this package.
"""
