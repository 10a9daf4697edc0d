"""Table operators: cleansing, joins, statistics, reports and data-quality checks.

``crease.operators.sql`` states, in DuckDB-compatible SQL over the raw input tables, what
each deterministic query returns; tests compare the Spark operators with it.
"""
