"""Named queries over a data directory that stores each table as ``<name>.parquet``.

Every query is a function of ``(spark, data_dir)`` that returns a DataFrame. Queries that write files
run the same job as the CLI, in a scratch directory that exists for the lifetime of the application.

Where a query can be expressed in SQL, an adjacent ``<NAME>_SQL`` constant holds the DuckDB equivalent.
It is written independently of the Spark code, and the tests compare the two results.
"""
