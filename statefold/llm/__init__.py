"""Operators that prepare a text corpus for training language models.

They share these conventions:

- Documents have the columns ``doc_id`` and ``text``. Null text is treated as empty, and text is never truncated.
- Every input row produces a result, including duplicate rows and rows with a null id. Empty input gives empty output.
- Operators that add columns preserve all others; a result column overwrites an input column of the same name.

Nothing outside this package imports it.
"""
