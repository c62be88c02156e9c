"""Predefined jobs and queries, grouped by topic.

A *query* takes a session and a table directory (see :mod:`sirenlake.sources.tables`) and returns a
DataFrame. Queries that write data also take ``output_dir``; if it is omitted, the output goes to
scratch space and is kept for the lifetime of the application.

Queries that can be expressed in SQL have a ``.sql`` file of the same name alongside them. These
files are reference implementations in DuckDB's dialect, which the tests compare results against.
"""
