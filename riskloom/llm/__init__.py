"""Operators that prepare text corpora for training language models.

Each module holds one operator with its general interface and, at its end, the
query that applies it to a folder of tables.  Nothing else in the package
depends on this one.
"""
