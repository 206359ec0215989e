"""Predefined queries. Each takes a SparkSession and the directory containing the transaction tables.

Where a query can be expressed in SQL, a constant next to it holds the equivalent DuckDB SQL.
"""
