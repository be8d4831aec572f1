"""Operators for preparing language-model training data, and their queries.

Each module holds one operator over DataFrames and a ``run_<name>(spark, tables_dir)``
job that applies it to a whole table.
"""
