"""Operators that prepare text corpora for training language models.

Each module holds one operator: a function from DataFrames to DataFrames. ``corpus`` applies them to
a folder of ``documents``, ``benchmark``, ``labels``, ``embeddings`` and ``conversations`` tables.
"""
