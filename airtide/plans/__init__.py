"""Named queries over a directory of input tables.

Every query is a function of ``(spark, data_dir)`` that returns a DataFrame. Queries that write
also take a ``store_dir``, defaulting to a new scratch directory. Each module has a matching
``*_sql.py`` with equivalent DuckDB SQL, which the tests use as an independent reference.
"""
