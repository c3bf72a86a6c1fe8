"""Operators for preparing text corpora and embeddings for model training.

Each module holds one operator over DataFrames; ``jobs`` runs them over a
folder of Parquet tables.  Workers import this package, so ship it with
``--py-files`` or install it on the executors.
"""
