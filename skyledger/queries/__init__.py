"""Predefined queries. Each takes a SparkSession and a directory of input tables, and returns a DataFrame.

Queries that load tables use their own temporary warehouse and return the stored result.
Each `_sql` module is an independent DuckDB SQL reference implementation that must match its PySpark module exactly.
"""
