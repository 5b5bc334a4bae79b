"""Preparing text corpora for language-model training on Spark.

Operators take and return DataFrames; ``jobs`` runs each of them over a folder
of landed tables.  Nothing else in the library depends on this package.
"""
