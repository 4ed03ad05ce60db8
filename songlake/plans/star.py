"""Builders of the star schema: songs, artists, users, staged plays, song lookup, songplays
fact and time, plus the documented variants (unique keys, surrogate key, renamed columns).

All builders are lazy ``DataFrame -> DataFrame`` functions. The defaults keep the job's
exact semantics, including its sharp edges: dimensions are distinct over whole rows, plays
match the catalog on a text key with no separator, and time has one row per fact row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from songlake.functions import (
    calendar_parts,
    double_text,
    epoch_ms_to_timestamp,
    is_blank,
    is_play,
    level_rank,
    match_key,
)
from songlake.operators import asc_nulls_last, desc_nulls_last, first_per_key, row_fingerprint
from songlake.sources.tables import read_inputs
from songlake.schemas import (
    ARTISTS_COLUMNS,
    DOCUMENTED_NAMES,
    FACT_TUPLE,
    SONGS_COLUMNS,
    USER_IDENTITY,
    USERS_COLUMNS,
)

STAGED_COLUMNS = [
    "start_time",
    "user_id",
    "level",
    "session_id",
    "location",
    "user_agent",
    "song",
    "artist",
    "length",
    "ts",
    "match_key",
]
LOOKUP_COLUMNS = ["song_id", "title", "artist_id", "artist_name", "duration", "match_key"]


# --- catalog dimensions -------------------------------------------------------------------


def songs_dimension(song_raw: DataFrame) -> DataFrame:
    """Every distinct (song_id, title, artist_id, year, duration) record of the catalog.

    Values are kept as they are: year 0, blanks and NULLs stay, and a song whose records
    disagree gives one row per version."""
    return song_raw.select(*SONGS_COLUMNS).distinct()


def artists_dimension(song_raw: DataFrame) -> DataFrame:
    """Every distinct artist tuple of the catalog; two spellings of one artist are two rows."""
    return song_raw.select(*ARTISTS_COLUMNS).distinct()


def song_lookup(songs: DataFrame, artists: DataFrame) -> DataFrame:
    """Each songs row paired with each artists row of its (non-NULL) artist, with the key plays
    are matched on: title, artist name and decimal text of duration, no separator.

    Not deduplicated: a song repeats once per spelling of its artist."""
    pairs = songs.join(artists, "artist_id", "inner")
    return pairs.select(
        "song_id",
        "title",
        "artist_id",
        "artist_name",
        "duration",
        match_key("title", "artist_name", double_text("duration")).alias("match_key"),
    )


# --- log side -----------------------------------------------------------------------------


def song_plays(log_raw: DataFrame) -> DataFrame:
    """Rows of the log that are song plays (page exactly 'NextSong')."""
    return log_raw.where(is_play())


def staged_plays(log_raw: DataFrame) -> DataFrame:
    """Each play, repeats kept, with its start time, renamed fields and its match key."""
    return song_plays(log_raw).select(
        epoch_ms_to_timestamp("ts").alias("start_time"),
        F.col("userId").alias("user_id"),
        "level",
        F.col("sessionId").alias("session_id"),
        "location",
        F.col("userAgent").alias("user_agent"),
        "song",
        "artist",
        "length",
        "ts",
        match_key("song", "artist", double_text("length")).alias("match_key"),
    )


def latest_levels(plays: DataFrame) -> DataFrame:
    """Each user identity with the ``ts`` and ``level`` of its latest play; NULL ts ranks last
    and 'paid' wins a tie.

    A hash aggregate first takes the latest play on each level, which leaves a row or two per
    identity to choose from, so the busiest account costs that many rows per task."""
    by_level = plays.groupBy(*USER_IDENTITY, "level").agg(F.max("ts").alias("ts"))
    order = [*desc_nulls_last("ts"), level_rank("level"), F.col("level")]
    return first_per_key(by_level, USER_IDENTITY, order, ["ts", "level"])


def users_dimension(log_raw: DataFrame) -> DataFrame:
    """One row per (userId, firstName, lastName, gender) seen in plays, with the level of the
    identity's latest play."""
    return latest_levels(song_plays(log_raw)).select(*USERS_COLUMNS)


# --- fact and time ------------------------------------------------------------------------


def spread_key(c: str, salt_cols: list[str] | None = None):
    """Join key on the catalog side (``salt_cols`` None) or the play side.

    A play with a NULL key matches nothing. Rather than send all of them to one shuffle
    partition, each gets its own key that no catalog row can hold (prefix 'n' against 'k'),
    spread by a hash of the row."""
    keyed = F.concat(F.lit("k"), F.col(c))
    if salt_cols is None:
        return keyed
    return F.coalesce(keyed, F.concat(F.lit("n"), F.xxhash64(*salt_cols).cast("string")))


def songplays_fact(staged: DataFrame, lookup: DataFrame, by_time: bool = False, known: DataFrame | None = None) -> DataFrame:
    """Each distinct play with the catalog song and artist it names.

    Plays are left-joined to the lookup on the match key; a play with no partner keeps NULL
    ids, and a key shared by two song ids gives two rows. The eight fact columns are then
    made distinct (replays collapse), and month and year of the start time are added.

    With ``by_time`` the shuffle that brings equal rows together deals them by ranges of time, so that
    the fact can be written by year and month without another one. Rows that ``known``, an earlier part
    of the fact, already holds are left out; they are found in the same shuffle.
    """
    # Only (match_key, song_id, artist_id) of the lookup reach the fact, so duplicates of that
    # triple (an artist's spellings that give one key) are dropped before the join.
    catalog = lookup.where(F.col("match_key").isNotNull()).select(
        spread_key("match_key").alias("_jk"), "song_id", "artist_id"
    ).distinct()
    plays = staged.select(
        *[c for c in FACT_TUPLE if c not in ("song_id", "artist_id")],
        spread_key("match_key", ["start_time", "user_id", "session_id", "song", "artist"]).alias("_jk"),
    )
    joined = plays.join(catalog, "_jk", "left").select(*FACT_TUPLE)
    if known is not None:
        joined = joined.withColumn("_known", F.lit(False)).union(known.select(*FACT_TUPLE, F.lit(True)))
    if by_time:
        joined = joined.repartitionByRange("start_time", *[c for c in FACT_TUPLE if c != "start_time"])
    if known is None:
        rows = joined.distinct()
    else:  # grouping, unlike a join, takes NULL for equal to NULL
        rows = joined.groupBy(*FACT_TUPLE).agg(F.max("_known").alias("_known")).where(~F.col("_known")).drop("_known")
    return rows.withColumns({"month": F.month("start_time"), "year": F.year("start_time")})


def songplays_column_match(staged: DataFrame, lookup: DataFrame) -> DataFrame:
    """The fact matched field by field (title, artist name, length all equal, none NULL),
    without the false matches of the joined text key."""
    catalog = lookup.select(
        F.col("title").alias("song"), F.col("artist_name").alias("artist"),
        F.col("duration").alias("length"), "song_id", "artist_id",
    ).distinct()
    # A play without one of the fields matches nothing; a hash in place of its song spreads such plays.
    known = F.col("song").isNotNull() & F.col("artist").isNotNull() & F.col("length").isNotNull()
    plays = staged.withColumns({
        "song": F.when(known, F.col("song")).otherwise(F.xxhash64("start_time", "user_id", "session_id").cast("string")),
        "artist": F.when(known, F.col("artist")),
    })
    joined = plays.join(catalog, ["song", "artist", "length"], "left").select(*FACT_TUPLE).distinct()
    return joined.withColumns({"month": F.month("start_time"), "year": F.year("start_time")})


def time_dimension(songplays: DataFrame) -> DataFrame:
    """Calendar parts of every fact row's start time; one row per fact row."""
    parts = calendar_parts("start_time")
    return songplays.select(F.col("start_time").alias("time_stamp"), *[c.alias(n) for n, c in parts.items()])


def time_unique(songplays: DataFrame) -> DataFrame:
    """One row per distinct non-NULL start time, so the table joins to the fact 1:1."""
    instants = songplays.select("start_time").where(F.col("start_time").isNotNull()).distinct()
    return time_dimension(instants)


def songplays_with_id(songplays: DataFrame) -> DataFrame:
    """The fact with ``songplay_id``: a hash of the row's eight fact values, stable across
    reruns, file splits and cluster sizes."""
    return songplays.select(row_fingerprint(songplays, FACT_TUPLE).alias("songplay_id"), *songplays.columns)


# --- one row per id ---------------------------------------------------------------------


def users_unique_by_id(log_raw: DataFrame) -> DataFrame:
    """One row per userId among plays: names, gender and level from its latest play
    (NULL ts last; ties: 'paid' first, then greater itemInSession, then smaller lastName,
    firstName, gender with NULL last)."""
    order = [
        *desc_nulls_last("ts"),
        level_rank("level"),
        F.col("level"),
        *desc_nulls_last("itemInSession"),
        *asc_nulls_last("lastName"),
        *asc_nulls_last("firstName"),
        *asc_nulls_last("gender"),
    ]
    return first_per_key(song_plays(log_raw), ["userId"], order, ["firstName", "lastName", "gender", "level"])


def songs_unique_by_id(songs: DataFrame) -> DataFrame:
    """One row per non-NULL song_id: the record with the most filled fields among title,
    artist_id, year, duration (NULL, blank text and year 0 are unfilled); ties go to the
    smaller title, artist_id, year, duration, NULL last."""
    unfilled = (
        is_blank("title").cast("int")
        + is_blank("artist_id").cast("int")
        + (F.col("year").isNull() | (F.col("year") == 0)).cast("int")
        + F.col("duration").isNull().cast("int")
    )
    order = [unfilled, *asc_nulls_last("title"), *asc_nulls_last("artist_id"),
             *asc_nulls_last("year"), *asc_nulls_last("duration")]
    best = first_per_key(songs.where(F.col("song_id").isNotNull()), ["song_id"], order, SONGS_COLUMNS[1:])
    return best.select(*SONGS_COLUMNS)


def artists_unique_by_id(artists: DataFrame) -> DataFrame:
    """One row per non-NULL artist_id: the spelling with the most filled fields (NULL and
    blank text unfilled); ties go to the smaller name, location, latitude, longitude."""
    unfilled = (
        is_blank("artist_name").cast("int")
        + is_blank("artist_location").cast("int")
        + F.col("artist_latitude").isNull().cast("int")
        + F.col("artist_longitude").isNull().cast("int")
    )
    order = [unfilled, *asc_nulls_last("artist_name"), *asc_nulls_last("artist_location"),
             *asc_nulls_last("artist_latitude"), *asc_nulls_last("artist_longitude")]
    best = first_per_key(artists.where(F.col("artist_id").isNotNull()), ["artist_id"], order, ARTISTS_COLUMNS[1:])
    return best.select(*ARTISTS_COLUMNS)


def documented_names(table: str, df: DataFrame) -> DataFrame:
    """A star table under its documented column names; values unchanged."""
    return df.withColumnsRenamed(DOCUMENTED_NAMES.get(table, {}))


# --- catalog reports on the lookup ---------------------------------------------------------


def shared_match_keys(lookup: DataFrame) -> DataFrame:
    """Match keys held by two or more distinct song ids, with the sorted id list."""
    ids = lookup.where(F.col("match_key").isNotNull()).groupBy("match_key").agg(
        F.array_sort(F.collect_set("song_id")).alias("song_id_list")
    )
    return ids.select(
        "match_key", F.size("song_id_list").cast("long").alias("song_ids"), "song_id_list"
    ).where(F.col("song_ids") >= 2)


# --- jobs over the input tables ----------------------------------------------------------
# Each job takes a session and the folder holding the input tables and returns a lazy
# DataFrame; nothing is computed until the caller acts on it.


def build_lookup(song_raw: DataFrame) -> DataFrame:
    """The song lookup straight from raw catalog records (songs and artists first)."""
    return song_lookup(songs_dimension(song_raw), artists_dimension(song_raw))


def build_fact(log_raw: DataFrame, song_raw: DataFrame) -> DataFrame:
    """The songplays fact straight from the raw log and catalog."""
    return songplays_fact(staged_plays(log_raw), build_lookup(song_raw))


def songs_dimension_job(spark, data_dir: str) -> DataFrame:
    """Songs dimension of the catalog table."""
    return songs_dimension(read_inputs(spark, data_dir)[1])


def artists_dimension_job(spark, data_dir: str) -> DataFrame:
    """Artists dimension of the catalog table."""
    return artists_dimension(read_inputs(spark, data_dir)[1])


def users_dimension_job(spark, data_dir: str) -> DataFrame:
    """Users dimension of the activity log."""
    return users_dimension(read_inputs(spark, data_dir)[0])


def staged_plays_job(spark, data_dir: str) -> DataFrame:
    """Plays staged for matching."""
    return staged_plays(read_inputs(spark, data_dir)[0])


def song_lookup_job(spark, data_dir: str) -> DataFrame:
    """Catalog lookup for matching."""
    return build_lookup(read_inputs(spark, data_dir)[1])


def songplays_fact_job(spark, data_dir: str) -> DataFrame:
    """Songplays fact table."""
    log_raw, song_raw = read_inputs(spark, data_dir)
    return build_fact(log_raw, song_raw)


def time_dimension_job(spark, data_dir: str) -> DataFrame:
    """Time dimension, one row per fact row."""
    return time_dimension(songplays_fact_job(spark, data_dir))


def time_unique_job(spark, data_dir: str) -> DataFrame:
    """Time dimension with one row per distinct play instant."""
    return time_unique(songplays_fact_job(spark, data_dir))


def songplays_with_id_job(spark, data_dir: str) -> DataFrame:
    """Songplays fact with its stable surrogate key."""
    return songplays_with_id(songplays_fact_job(spark, data_dir))


def songplays_column_match_job(spark, data_dir: str) -> DataFrame:
    """Songplays fact matched field by field."""
    log_raw, song_raw = read_inputs(spark, data_dir)
    return songplays_column_match(staged_plays(log_raw), build_lookup(song_raw))


def users_unique_by_id_job(spark, data_dir: str) -> DataFrame:
    """Users keyed by user id alone."""
    return users_unique_by_id(read_inputs(spark, data_dir)[0])


def songs_unique_by_id_job(spark, data_dir: str) -> DataFrame:
    """Songs keyed by song id alone."""
    return songs_unique_by_id(songs_dimension(read_inputs(spark, data_dir)[1]))


def artists_unique_by_id_job(spark, data_dir: str) -> DataFrame:
    """Artists keyed by artist id alone."""
    return artists_unique_by_id(artists_dimension(read_inputs(spark, data_dir)[1]))


def shared_match_keys_job(spark, data_dir: str) -> DataFrame:
    """Match keys that point at several song ids."""
    return shared_match_keys(build_lookup(read_inputs(spark, data_dir)[1]))


def documented_users_job(spark, data_dir: str) -> DataFrame:
    """The users table under its documented column names."""
    return documented_names("users", users_dimension_job(spark, data_dir))


def documented_artists_job(spark, data_dir: str) -> DataFrame:
    """The artists table under its documented column names."""
    return documented_names("artists", artists_dimension_job(spark, data_dir))


def documented_time_job(spark, data_dir: str) -> DataFrame:
    """The time table under its documented column names."""
    return documented_names("time", time_dimension_job(spark, data_dir))


def preview_rows(log_raw: DataFrame, n: int = 1) -> DataFrame:
    """``n`` rows of the raw log for a person to look at; reads no more than it needs."""
    return log_raw.limit(n)


def preview_rows_job(spark, data_dir: str) -> DataFrame:
    """One row of the raw activity log."""
    return preview_rows(read_inputs(spark, data_dir)[0], 1)
