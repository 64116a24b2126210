"""Operators that prepare text corpora for training language models.

Each module holds one operator as functions from DataFrames to DataFrames and
a function of (spark, folder) that applies it to the exported tables. Nothing
else in the library imports this package.
"""
