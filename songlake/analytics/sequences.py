"""Questions about the order of a user's actions: level history and transitions, what
played next, skipped plays and listening streaks.

Rows are put in order within each (user or session, hour), and only a summary of each hour
is gathered by user or session (see :mod:`songlake.operators.sequence`). No step holds all
rows of one user in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from songlake.functions import epoch_ms_to_timestamp, is_known_user, is_play
from songlake.operators import first_per_key, hour_bucket, with_neighbour
from songlake.schemas import LOG_COLUMNS
from songlake.sources.tables import read_inputs

_SESSION = ["userId", "sessionId"]


def _join_runs(rows: DataFrame, keys: list[str]) -> DataFrame:
    """Join rows (ts, level, plays) that follow each other on one level within a group."""
    ordered = Window.partitionBy(*keys).orderBy("ts", "level")
    changes = F.lag("level").over(ordered).eqNullSafe(F.col("level"))
    numbered = rows.withColumn("_starts", (~changes).cast("int")).withColumn("_run", F.sum("_starts").over(ordered.rowsBetween(Window.unboundedPreceding, 0)))
    return numbered.groupBy(*keys, "_run", "level").agg(F.min("ts").alias("ts"), F.sum("plays").alias("plays")).drop("_run")


def _level_runs(log: DataFrame) -> DataFrame:
    """Maximal runs of each user's plays on one level, ordered by ts ('free' before 'paid' at
    equal ts): userId, level, ts of the first play, plays. Runs are formed within each hour
    and then joined up across hours."""
    plays = log.where(is_play() & F.col("ts").isNotNull() & (F.col("userId") != ""))
    hourly = plays.select("userId", hour_bucket("ts").alias("hour"), "ts", "level", F.lit(1).cast("long").alias("plays"))
    return _join_runs(_join_runs(hourly, ["userId", "hour"]).drop("hour"), ["userId"])


def users_level_history(log: DataFrame) -> DataFrame:
    """Each user's subscription level as validity intervals: one row per maximal run of
    consecutive plays on one level, valid until the next run starts."""
    next_ts = F.lead("ts").over(Window.partitionBy("userId").orderBy("ts", "level"))
    runs = _level_runs(log).withColumn("next_ts", next_ts)
    return runs.select(
        "userId",
        "level",
        epoch_ms_to_timestamp("ts").alias("valid_from"),
        epoch_ms_to_timestamp("next_ts").alias("valid_to"),
        "plays",
        F.col("next_ts").isNull().alias("is_current"),
    )


def level_transitions(log: DataFrame) -> DataFrame:
    """Upgrades and downgrades per UTC month: a run following another run of the same user,
    counted in the month the later run starts."""
    prev_level = F.lag("level").over(Window.partitionBy("userId").orderBy("ts", "level"))
    changes = _level_runs(log).withColumn("prev_level", prev_level).where(F.col("prev_level").isNotNull())
    t = epoch_ms_to_timestamp("ts")
    return changes.groupBy(
        F.year(t).alias("year"), F.month(t).alias("month"),
        F.col("prev_level").alias("from_level"), F.col("level").alias("to_level"),
    ).agg(F.count(F.lit(1)).alias("transitions"))


def next_song_transitions(log: DataFrame) -> DataFrame:
    """Counts of (song, artist) followed by (next_song, next_artist) within an app session,
    replayed rows counted once."""
    plays = log.where(is_play() & F.col("ts").isNotNull() & F.col("song").isNotNull()).select(*LOG_COLUMNS).distinct()
    order = [
        F.col("ts"), F.col("itemInSession").asc_nulls_last(), F.col("song").asc_nulls_last(),
        F.col("artist").asc_nulls_last(), F.col("level").asc_nulls_last(), F.col("length").asc_nulls_last(),
    ]
    plays = plays.select(*_SESSION, "ts", "itemInSession", "song", "artist", "level", "length")
    paired = with_neighbour(plays, _SESSION, order, hour_bucket("ts"), ["song", "artist"]).where(F.col("next_song").isNotNull())
    return paired.groupBy("song", "artist", "next_song", "next_artist").agg(
        F.count(F.lit(1)).alias("transitions")
    )


def skipped_plays(log: DataFrame) -> DataFrame:
    """Per user: plays with a next action in the same session (judged), and those cut short
    by it (the next action comes before the play's length has passed)."""
    rows = log.where(F.col("ts").isNotNull()).select(*LOG_COLUMNS).distinct()
    order = [
        F.col("ts"), F.col("itemInSession").asc_nulls_last(), F.col("page").asc_nulls_last(),
        F.col("level").asc_nulls_last(), F.col("song").asc_nulls_last(), F.col("length").asc_nulls_last(),
    ]
    rows = rows.select(*_SESSION, "ts", "itemInSession", "page", "level", "song", "length")
    paired = with_neighbour(rows, _SESSION, order, hour_bucket("ts"), ["ts"])
    judged = paired.where(is_play() & F.col("length").isNotNull() & F.col("next_ts").isNotNull())
    agg = judged.groupBy("userId").agg(
        F.count(F.lit(1)).alias("judged"),
        F.count_if(F.col("next_ts") < F.col("ts") + F.col("length") * 1000).cast("long").alias("skipped"),
    )
    return agg.withColumn("skip_rate", F.col("skipped") / F.col("judged"))


def listening_streaks(log: DataFrame) -> DataFrame:
    """Each user's longest run of consecutive UTC days with a play, and its first day.

    Works on distinct (user, day) pairs, at most one row per calendar day per user."""
    days = (
        log.where(is_play() & F.col("ts").isNotNull() & is_known_user())
        .select("userId", F.to_date(epoch_ms_to_timestamp("ts")).alias("day"))
        .distinct()
    )
    by_day = Window.partitionBy("userId").orderBy("day")
    grouped = days.withColumn("_grp", F.date_sub("day", F.row_number().over(by_day)))
    streaks = grouped.groupBy("userId", "_grp").agg(
        F.count(F.lit(1)).cast("int").alias("longest_streak"), F.min("day").alias("streak_start")
    )
    best = first_per_key(streaks, ["userId"], [-F.col("longest_streak"), F.col("streak_start")],
                         ["longest_streak", "streak_start"])
    return best


# --- jobs --------------------------------------------------------------------------------


def _log(spark, data_dir):
    return read_inputs(spark, data_dir)[0]


def users_level_history_job(spark, data_dir: str) -> DataFrame:
    """Level validity intervals per user."""
    return users_level_history(_log(spark, data_dir))


def level_transitions_job(spark, data_dir: str) -> DataFrame:
    """Upgrades and downgrades per month."""
    return level_transitions(_log(spark, data_dir))


def next_song_transitions_job(spark, data_dir: str) -> DataFrame:
    """Counts of consecutive plays within sessions."""
    return next_song_transitions(_log(spark, data_dir))


def skipped_plays_job(spark, data_dir: str) -> DataFrame:
    """Skip counts and rates per user."""
    return skipped_plays(_log(spark, data_dir))


def listening_streaks_job(spark, data_dir: str) -> DataFrame:
    """Longest daily listening streak per user."""
    return listening_streaks(_log(spark, data_dir))
