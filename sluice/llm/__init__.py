"""Operators that prepare web text for language-model training.

Each module holds one operator on DataFrames with its own general interface;
``queries`` applies them to the tables ``documents``, ``pages``,
``benchmark``, ``labels`` and ``embeddings``.
"""
