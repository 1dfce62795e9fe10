"""Preparing text corpora for training language models: filters, deduplication, mixing and encoding.

Each module holds one operator with a general interface over DataFrames.  :mod:`jobs`
applies them to the tables of a data set folder.
"""
