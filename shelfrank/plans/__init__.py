"""Batch jobs. Each takes a SparkSession and the input table folder, and returns a DataFrame.

The companion ``*_sql`` modules hold DuckDB reference queries that the tests compare with the job results.
"""
