"""Operators that prepare text corpora for training language models.

Each module holds one operator on DataFrames and the job that applies it to a
stored table.  Nothing else in the library depends on this package.
"""
