"""Operators that prepare large text corpora for language-model training.

Each module holds one operator with a general interface and the query that
applies it to the stored tables (``documents``, ``pages``, ``benchmark``,
``labels``, ``conversations``). Nothing else in the library imports this package.
"""
