"""Batch jobs, grouped by use case.

Each job is a function over DataFrames or paths, parameterized by its periods and limits. A
companion ``(spark, data_dir)`` entry point runs it with default settings on the tables in a data
directory. Where the result can be expressed in SQL, the tests compare it with a DuckDB reference
query of the same name.
"""
