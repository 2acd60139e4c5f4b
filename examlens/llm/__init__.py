"""Preparing text corpora for language-model training.

Each module holds one operator over a table of documents (or embeddings): a
function from DataFrames to a DataFrame with its own parameters, and a job
taking (spark, data_dir) that applies it to a whole stored table.
"""
