"""Predefined queries over a data directory that contains the tables in `tables.TABLE_SCHEMAS`.

Every query is a function `(spark, data_dir) -> DataFrame`. Queries that run a job use a fresh workspace and return
the job's output; the data directory is never modified. A query's matching `_SQL` constant is the equivalent plain
DuckDB SQL, which serves both as documentation and as the reference that the tests compare against.
"""
