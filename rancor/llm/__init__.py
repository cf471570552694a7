"""Operators that prepare web text for training language models.

Each module holds one operator on DataFrames; :mod:`rancor.llm.jobs` applies
them to a folder of Parquet tables.
"""
