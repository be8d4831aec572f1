"""The lake's jobs, one module per area.

Each module offers DataFrame-level functions (take DataFrames, return a
DataFrame) and ``run_<name>(spark, tables_dir)`` jobs that read the tables,
apply them and, where the job publishes something, write to the lake.
"""
