"""Operators that prepare text corpora for training language models.

Each module holds one operator over a DataFrame with columns ``doc_id`` and
``text`` (or urls, or conversations); other columns are ignored unless a
function says that it returns them.
"""
