"""Predefined queries on the shop's tables. Each takes a SparkSession and the directory containing the tables.

Queries that write tables use a scratch directory; use ``plans`` and ``streaming`` to choose the output location.
The ``*_sql`` modules contain equivalent DuckDB SQL to validate the results independently.
"""
