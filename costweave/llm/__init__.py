"""Operators for preparing text corpora for language-model training.

Each module holds one operator with its own interface; ``queries`` holds the thin jobs ``(spark, folder)`` that
apply the operators to the tables ``documents``, ``benchmark``, ``labels`` and ``pages``.
"""
