"""Predefined queries: functions that take a SparkSession and a directory of Parquet tables and return a DataFrame.

Queries that persist data write to a new warehouse in the session's shared directory and return the
data read back from it. The input directory is never modified.

Each module ``x`` has a companion ``x_sql`` module with equivalent queries in plain DuckDB SQL. The tests
compare their results.
"""
