"""Predefined queries that run each job and report on a directory of `<table>.parquet` sources.

Each query takes `(spark, data_dir)` and returns a DataFrame. Queries that need a lake create a
scratch one in the cluster's shared directory, so existing lake files are never modified. Queries
that build Gold do repoint the SQL table to their scratch lake; use a separate `database` if the
metastore is shared.

The `_SQL` constant next to a query is an independent reference implementation in DuckDB SQL, using
views named after the source tables. The tests compare each query's output against it.
"""
