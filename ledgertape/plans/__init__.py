"""Named queries: functions that take ``(spark, data_dir)`` and run an operator or job on the tables in that directory.

Queries that write use a scratch copy of the tables, so they act as a dry run and leave ``data_dir`` unchanged.
The ``sql/`` directory holds an equivalent DuckDB SQL definition for each query with an exact result.
"""
