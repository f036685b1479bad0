"""Operators that prepare text corpora for language-model training.

Every operator takes DataFrames and column names and returns a DataFrame; ``queries`` applies
them to the tables of a folder. Nothing else in the library imports this subpackage.
"""
