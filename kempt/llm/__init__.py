"""Operators for preparing language-model training data.

Each module holds one operator as a function of DataFrames; ``queries`` applies them to the
tables of a folder.  Nothing else in the library imports this package.
"""
