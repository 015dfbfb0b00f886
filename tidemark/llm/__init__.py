"""Operators that prepare a text corpus for training language models.

A corpus is a DataFrame with an integer ``doc_id`` column and a ``text`` column. Operators add their
results as columns and leave filtering to the caller. Offsets are zero-based, end-exclusive and
measured in code points. A word is a run of characters other than ASCII whitespace.
"""
