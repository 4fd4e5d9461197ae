"""Predefined queries that run the library's jobs and operators on a directory of the standard tables.

Every query takes ``(spark, data_dir)`` and returns a DataFrame. Any output is written to a new directory under
``spark.checkpoint.dir``. Streaming queries replay a table through the real job, with directories in place of
external services, and return the job's output. Each module has a matching ``*_sql`` module with equivalent
DuckDB SQL, which the tests use as a reference.
"""
