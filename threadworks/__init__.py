"""threadworks: forum analytics on Spark.

Turns exported discussion-forum posts and comment threads into date-partitioned
extracts, loads them insert-if-absent into author, post and comment tables, and
computes daily and date-range engagement metrics, as batch or incremental jobs.

Every operator is a DataFrame -> DataFrame function; input and output happen at
the edges (``threadworks.sources``), and whole jobs live in ``threadworks.plans``.
"""

__all__ = ["session"]
