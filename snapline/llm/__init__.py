"""Operators that prepare text and vectors for training language models.

Nothing else in the library imports this package.  Operators take and return
DataFrames; :mod:`snapline.llm.jobs` applies them to stored tables.
"""
