"""Predefined queries: functions that take ``(spark, data_dir)`` and read ``<data_dir>/<table>.parquet``.

Each query binds a plan, job or model to its input tables and default parameters. Queries that write use a
new scratch directory on shared storage. A ``..._SQL`` constant after a query defines the equivalent
DuckDB SQL, and the tests compare the two results.
"""
