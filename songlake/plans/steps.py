"""The load job's individual steps as queries over the whole input tables.

Each function here runs one step of the job on its own, the way it runs inside the
builders of :mod:`songlake.plans.star`: projecting, renaming, deriving and dropping
columns, the play filter, the two joins, distinct, row counts, the per-user newest-first
numbering, and the scalar conversions of the time and match-key columns. They let a person
inspect what a single step produces without running the whole job.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from songlake.functions import calendar_parts, double_text, epoch_ms_to_timestamp, match_key
from songlake.operators import hour_bucket, with_position
from songlake.plans import star
from songlake.schemas import ARTISTS_COLUMNS, FACT_TUPLE, SONGS_COLUMNS, USER_IDENTITY, USERS_COLUMNS
from songlake.session import scratch_path
from songlake.sinks.parquet import write_parquet
from songlake.sources.tables import read_inputs

RENAMES = {"userId": "user_id", "sessionId": "session_id", "userAgent": "user_agent"}


def project_columns(song_raw: DataFrame) -> DataFrame:
    """The songs columns of every catalog record, in order, repeats kept."""
    return song_raw.select(*SONGS_COLUMNS)


def project_rename(plays: DataFrame) -> DataFrame:
    """Plays with the log's camel-case fields under the fact's names."""
    return plays.select(
        *[F.col(old).alias(new) for old, new in RENAMES.items()], "level", "location", "ts"
    )


def derive_columns(plays: DataFrame) -> DataFrame:
    """Plays with the derived start time and match key added in one projection."""
    return plays.select(
        "userId", "sessionId", "song", "artist", "length", "ts",
        epoch_ms_to_timestamp("ts").alias("start_time"),
        match_key("song", "artist", double_text("length")).alias("match_key"),
    )


def newest_first_numbers(plays: DataFrame) -> DataFrame:
    """Each play numbered within its user identity, newest first (NULL time last; ties
    broken by 'paid' first), as ``row_number``.

    Positions are taken per (identity, hour) and offset by the sizes of later hours, so the
    busiest identity is never numbered in a single task."""
    hour = hour_bucket("ts")
    bucket = F.coalesce(-hour, F.lit(1 << 60))
    level_order = F.when(F.col("level") == "paid", 0).when(F.col("level") == "free", 1).otherwise(2)
    order = [F.col("ts").desc_nulls_last(), level_order, F.col("level").asc_nulls_last(),
             F.col("itemInSession").desc_nulls_last(), F.col("sessionId").asc_nulls_last()]
    numbered = with_position(plays.select(*USERS_COLUMNS, "ts", "itemInSession", "sessionId"), USER_IDENTITY,
                             order, bucket, name="row_number")
    return numbered.select(*USERS_COLUMNS, "ts", F.col("row_number").cast("int").alias("row_number"))


def newest_plays(plays: DataFrame) -> DataFrame:
    """The users columns and time of each identity's newest play, the row that
    :func:`newest_first_numbers` numbers 1, found without numbering the others."""
    return star.latest_levels(plays).select(*USERS_COLUMNS, "ts")


def lookup_pairs(songs: DataFrame, artists: DataFrame) -> DataFrame:
    """Songs joined to every artist row of their artist (inner join on artist_id)."""
    return songs.join(artists, "artist_id", "inner").select(
        "artist_id", "song_id", "title", "year", "duration", "artist_name", "artist_location"
    )


def matched_play_pairs(staged: DataFrame, lookup: DataFrame) -> DataFrame:
    """Each staged play with every lookup row sharing its match key (left join, before the
    fact's distinct); plays without a partner keep NULL ids."""
    catalog = lookup.where(F.col("match_key").isNotNull()).select(
        star.spread_key("match_key").alias("_jk"), "song_id", "artist_id"
    )
    plays = staged.withColumn("_jk", star.spread_key("match_key", ["start_time", "user_id", "session_id", "song", "artist"]))
    return plays.join(catalog, "_jk", "left").select(
        *[c for c in FACT_TUPLE if c not in ("song_id", "artist_id")], "song_id", "artist_id", "match_key"
    )


def time_conversions(plays: DataFrame) -> DataFrame:
    """The log time of every play as seconds (a double), as a timestamp, and its calendar
    parts, next to the decimal text of the play's length."""
    t = epoch_ms_to_timestamp("ts")
    parts = calendar_parts(t)
    return plays.select(
        "ts",
        (F.col("ts") / F.lit(1000)).alias("seconds"),
        t.alias("start_time"),
        *[c.alias(n) for n, c in parts.items()],
        "length",
        double_text("length").alias("length_text"),
    )


# --- jobs --------------------------------------------------------------------------------


def project_columns_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The songs columns of every catalog record."""
    return project_columns(read_inputs(spark, data_dir)[1])


def project_rename_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plays under the fact's column names."""
    return project_rename(star.song_plays(read_inputs(spark, data_dir)[0]))


def derive_column_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plays with start time and match key derived."""
    return derive_columns(star.song_plays(read_inputs(spark, data_dir)[0]))


def filter_song_plays_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log rows that are song plays."""
    return star.song_plays(read_inputs(spark, data_dir)[0])


def window_row_number_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plays numbered newest first within each user identity."""
    return newest_first_numbers(star.song_plays(read_inputs(spark, data_dir)[0]))


def filter_rank_one_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The newest play of each user identity."""
    return newest_plays(star.song_plays(read_inputs(spark, data_dir)[0]))


def drop_column_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The users table columns of the newest plays, the helper time dropped."""
    return filter_rank_one_job(spark, data_dir).select(*USERS_COLUMNS)


def join_inner_songs_artists_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Songs joined to the artist rows of their artist."""
    catalog = read_inputs(spark, data_dir)[1]
    return lookup_pairs(star.songs_dimension(catalog), star.artists_dimension(catalog))


def join_left_match_key_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plays left-joined to the catalog lookup on the match key."""
    log, catalog = read_inputs(spark, data_dir)
    return matched_play_pairs(star.staged_plays(log), star.build_lookup(catalog))


def distinct_rows_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct fact tuples of the matched plays."""
    return join_left_match_key_job(spark, data_dir).select(*FACT_TUPLE).distinct()


def count_rows_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows of each raw input before any filter."""
    log, catalog = read_inputs(spark, data_dir)
    counts = log.agg(F.count(F.lit(1)).alias("n")).select(F.lit("log_raw").alias("table_name"), F.col("n").alias("row_count"))
    cat = catalog.agg(F.count(F.lit(1)).alias("n")).select(F.lit("song_raw").alias("table_name"), F.col("n").alias("row_count"))
    return cat.unionByName(counts)


def time_conversions_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Time conversions and length text of every play."""
    return time_conversions(star.song_plays(read_inputs(spark, data_dir)[0]))


def dims_unique_by_key_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The keys of the one-row-per-id users, songs and artists tables, labelled by table."""
    log, catalog = read_inputs(spark, data_dir)
    users = star.users_unique_by_id(log).select(F.lit("users").alias("table_name"), F.col("userId").alias("key"))
    songs = star.songs_unique_by_id(star.songs_dimension(catalog)).select(F.lit("songs").alias("table_name"),
                                                                          F.col("song_id").alias("key"))
    artists = star.artists_unique_by_id(star.artists_dimension(catalog)).select(
        F.lit("artists").alias("table_name"), F.col("artist_id").alias("key"))
    return users.unionByName(songs).unionByName(artists)


def sink_parquet_overwrite_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the artists table twice to one folder (the second write replaces the first)
    and read it back."""
    catalog = read_inputs(spark, data_dir)[1]
    path = scratch_path(spark, "artists-overwrite")
    artists = star.artists_dimension(catalog)
    write_parquet(artists.limit(1), path)
    write_parquet(artists, path)
    return spark.read.parquet(path).select(*ARTISTS_COLUMNS)
