"""Operators for preparing text corpora for language-model training.

Each module holds one operator: a function over DataFrames with its own
parameters, and a small job that applies it to the tables of a folder.
"""
