"""Operators that prepare large text collections for language-model training.

Each module holds one operator that takes and returns DataFrames;
``queries`` applies them to a folder of Parquet tables.
"""
