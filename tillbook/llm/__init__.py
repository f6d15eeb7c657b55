"""Operators that prepare text corpora for language-model training.

Every operator takes DataFrames and returns a DataFrame; `queries` applies them
to the corpus tables of a data folder.
"""
