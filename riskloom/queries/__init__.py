"""Predefined queries over a directory of extracts. Each query is a function of `(spark, data_dir)`.

Queries that can be expressed in plain SQL have a DuckDB reference implementation in the matching `*_sql` module,
and the tests compare the two results.
"""
