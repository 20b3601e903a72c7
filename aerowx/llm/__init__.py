"""Operators that prepare text for training language models.

Each module holds one operator over DataFrames of documents, pages or
conversations; ``jobs`` applies them to the tables of a folder.  Nothing
outside this package imports it.
"""
