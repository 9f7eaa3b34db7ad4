"""Predefined queries over a directory of Parquet tables.

Each query takes ``(spark, data_dir)`` and returns a DataFrame; any files it writes go to a new directory in the
shared workspace. Each ``*_sql`` module holds the DuckDB reference SQL used to test the corresponding module.
"""
