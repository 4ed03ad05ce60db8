"""Readers of the raw inputs when they are stored as Parquet tables under one folder.

Each reader only names the table; Catalyst prunes columns and pushes filters such as
``page = 'NextSong'`` into the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from songlake.schemas import LOG_SCHEMA, SONG_SCHEMA


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """The Parquet table ``name`` under ``data_dir``."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def read_listen_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """The activity log (``listen_events``) with the fixed 18-field log schema."""
    return spark.read.schema(LOG_SCHEMA).parquet(f"{data_dir.rstrip('/')}/listen_events.parquet")


def read_song_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """The song catalog (``song_catalog``) with the fixed 10-field catalog schema."""
    return spark.read.schema(SONG_SCHEMA).parquet(f"{data_dir.rstrip('/')}/song_catalog.parquet")


def read_landing_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines of files that landed in the input folders: ``path, line_no, body``."""
    return read_table(spark, data_dir, "landing_files")


def read_inputs(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """The activity log and the song catalog under ``data_dir``, with the session in UTC."""
    from songlake.session import use_utc

    use_utc(spark)
    return read_listen_events(spark, data_dir), read_song_catalog(spark, data_dir)
