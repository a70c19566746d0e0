"""Operators that turn a text corpus into training data for language models.

The rest of the library does not depend on this package. Unless documented otherwise, each operator
reads `doc_id` and `text`, ignores all other columns, and treats null text as an empty string.
"""
