"""Operators that prepare text for language-model training.

Each module holds one operator over DataFrames; ``jobs`` applies them to the
tables of a folder.  Nothing outside this package imports it.
"""
