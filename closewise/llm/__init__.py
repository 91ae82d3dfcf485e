"""Preparation of text corpora for training language models.

Each module holds one operator that takes and returns DataFrames; `jobs` has the
functions that apply them to a folder of tables.
"""
