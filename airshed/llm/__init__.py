"""Operators that turn a text corpus into training data for language models.

Unless documented otherwise, each operator reads ``doc_id`` and ``text``, ignores all other columns
regardless of name, treats null text as an empty string, and returns an empty result for empty
input. The rest of the library does not depend on this package.
"""
