"""Operators that prepare text corpora for language-model training.

Each module holds one operator: a function of DataFrames with its own
parameters, and a thin job over a folder of Parquet tables.  Nothing else in
the library imports this package.
"""
