"""Operators that prepare text corpora for language-model training.

Each module works on plain DataFrames (usually ``doc_id`` and ``text``), picks
the columns it needs first, and so ignores any others, whatever their names.
"""
