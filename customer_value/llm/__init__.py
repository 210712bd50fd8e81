"""Operators that prepare text corpora for training language models.

Each module holds one operator over a table of texts; ``queries`` applies
them to the stored tables.  Nothing outside this package imports it.
"""
