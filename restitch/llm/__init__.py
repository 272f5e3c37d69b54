"""Operators that prepare a text corpus for training language models.

Documents are DataFrames with an integer ``doc_id`` and a string ``text``. Unless an operator documents otherwise,
null text is treated as empty, text is never truncated, and each input row produces one output row, including
duplicates and rows with a null ID. Other columns are never read, but are overwritten if they share a name with an
output column.

The rest of the library does not depend on this package.
"""
