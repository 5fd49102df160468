"""Named queries: each is a function that takes ``(spark, data_dir)`` and returns a DataFrame.

A query passes the tables in a data directory to a job, analysis or model. Queries that write output
use a new directory under ``spark.checkpoint.dir``, then read the output back and return it.

If a query can be expressed in SQL, an adjacent constant holds the equivalent DuckDB SQL, using
views named after the tables. The tests validate the query against this independent reference.
"""
