"""Operators that prepare text for training language models.

Each module holds one operator: a function from DataFrames to a DataFrame, and a
``*_query`` style function that applies it to the ``documents`` table of a folder.
"""
