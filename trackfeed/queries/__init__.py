"""Entry points that take ``(spark, data_dir)`` and run each job against a snapshot of the tables.

``data_dir`` contains one ``<table>.parquet`` per table and is read-only. Jobs that write use a copy
in a :class:`~trackfeed.queries.sandbox.Sandbox`. The ``*_SQL`` constants are equivalent DuckDB
queries, and the tests compare their results with Spark's.
"""
