"""Operators that prepare text for training language models.

Each module holds one operator on Spark tables and the query that applies it to
the ``documents`` or ``embeddings`` table of a dataset folder.
"""
