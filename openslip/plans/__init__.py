"""Ready-to-run jobs. Each takes ``(spark, data_dir)``, reads that directory's tables and returns a DataFrame.

Jobs that write tables use a new namespace in the shared directory. Where a job can be expressed in SQL,
an adjacent ``*_SQL`` constant holds the equivalent DuckDB query, and the tests compare the two results.
"""
