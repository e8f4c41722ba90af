"""Named queries for every job in the library. Each takes a Spark session and a data directory.

Queries that write output put it under the session's ``spark.checkpoint.dir``, then read it back and return it.
Where the result can be expressed in SQL, the query is followed by a ``<NAME>_SQL`` constant: a DuckDB reference
query written independently of the Spark code. The tests compare the two results.
"""
