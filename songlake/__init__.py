"""songlake: a PySpark star-schema loader and listening analytics for a music-streaming service.

Raw JSON activity logs and a song catalog go in; a songplays fact table with song, artist,
user and time dimensions comes out as partitioned Parquet. Every step is a plain
``DataFrame -> DataFrame`` function over built-in Spark expressions, so Catalyst can prune,
push down and plan the whole job.
"""

__all__ = ["schemas"]
