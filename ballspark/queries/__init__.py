"""Predefined queries over a directory of the standard tables.

Every query takes ``(spark, sf_dir)`` and returns a DataFrame. Queries that can be expressed in SQL have
a matching ``*_SQL`` constant in DuckDB's dialect, and the tests compare the two results.
"""
