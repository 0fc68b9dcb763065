"""Predefined queries. Each takes a Spark session and a landing directory, and returns a DataFrame.

Queries that modify tables use a new store under ``spark.checkpoint.dir``, so the landing directory is never written
to and every call starts from the same data. To persist the changes, run :mod:`candlemill.jobs` against your own
store.

Most modules have a companion ``*_sql`` module that produces the same results in plain DuckDB SQL. It serves as a
reference implementation: the tests compare the two.
"""

# Default date for queries that cover a single daily run.
RUN_DATE = "20250819"
