"""Batch jobs, one module per subject area.

Jobs that take ``(spark, data_dir)`` read the warehouse tables in that directory. Modules ending in
``_sql`` define equivalent DuckDB reference queries; the tests compare the results of the two.
"""
