"""Predefined jobs over a folder of the retailer's Parquet tables.

Every public function takes ``(spark, data_dir)`` and returns a DataFrame. Each module has a companion ``_sql`` module
with equivalent DuckDB queries, which the tests use to verify the results.
"""
