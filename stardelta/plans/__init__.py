"""Predefined queries. Each takes a SparkSession and a directory of Parquet tables and returns a DataFrame.

Queries that write artifacts, such as a model, also accept a ``keep_dir``, which defaults to a scratch
directory. The directory must be new unless the query documents its rerun behavior.

Where a result can be specified exactly, a ``*_SQL`` constant next to the query provides a naive
DuckDB reference implementation over the same tables. The tests compare the query against it.
"""
