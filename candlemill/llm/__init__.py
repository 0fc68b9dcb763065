"""Operators that turn crawled pages and raw documents into training data for language models.

Nothing else in candlemill imports this package. ``queries`` applies each operator to a directory of tables.
"""
