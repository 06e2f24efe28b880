"""End-to-end runs of each job over a directory of Parquet tables.

A plan is a function that takes ``(spark, tables_dir)`` and returns a DataFrame. Plans that write
use a new scratch lake and return the data read back from it. The ``*_SQL`` constant next to a plan
is the equivalent DuckDB query, and the tests compare the two results.
"""
