"""Operators that prepare text corpora for language-model training.

Each module holds one operator as functions over DataFrames; ``queries``
applies them to the catalog's tables.
"""
