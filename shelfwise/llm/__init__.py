"""Preparing text for training language models.

Each module holds one operator over a table of documents.  Operators that
describe a single text are column expressions (they keep every other column of
the table, whatever its name); the rest take DataFrames and return their own
columns next to the document id.  ``jobs`` applies them to stored tables.

Missing texts count as empty everywhere, unless an operator says otherwise.
"""
