"""Built-in jobs. Each takes ``(spark, data_dir)`` and returns a DataFrame.

Jobs that write output take an optional ``output_dir``, which defaults to a new directory in the
cluster's shared storage. Each ``*_sql`` module holds DuckDB reference queries for the matching
job module, which the tests compare against the job results.
"""
