"""Operators that turn a web crawl into training data for language models.

Unless documented otherwise, an operator takes documents with an integer ``doc_id`` and a ``text``
column, and returns one row per input row. Other columns may have any name: they are never read, and
any that shares a name with an output column is overwritten.
"""
