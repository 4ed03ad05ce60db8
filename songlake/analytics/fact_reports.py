"""Reports over the songplays fact and the catalog match: top songs and artists, when and
at what level people listen, eras, catalog coverage and songs played together."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from songlake.functions import calendar_parts
from songlake.operators import top_k
from songlake.plans import star
from songlake.sources.tables import read_inputs


def _top_by(fact: DataFrame, key: str, k: int) -> DataFrame:
    counts = fact.where(F.col(key).isNotNull()).groupBy(key).agg(
        F.count(F.lit(1)).alias("plays"), F.count_distinct("user_id").alias("listeners")
    )
    return top_k(counts, [F.col("plays").desc(), F.col(key).asc()], k).select("rank", key, "plays", "listeners")


def top_songs(fact: DataFrame, k: int = 10) -> DataFrame:
    """The k catalog songs with the most fact rows, with their distinct listeners."""
    return _top_by(fact, "song_id", k)


def top_artists(fact: DataFrame, k: int = 10) -> DataFrame:
    """The k catalog artists with the most fact rows, with their distinct listeners."""
    return _top_by(fact, "artist_id", k)


def plays_by_hour_weekday(fact: DataFrame) -> DataFrame:
    """Fact rows and listeners per (weekday, hour) in UTC.

    Equal to joining the fact with the one-row-per-instant time dimension on the start time:
    the calendar parts are a function of the start time, so they are taken from it directly
    and the job saves a shuffle join of two fact-sized tables."""
    parts = calendar_parts("start_time")
    timed = fact.where(F.col("start_time").isNotNull())
    return timed.groupBy(parts["weekday"].alias("weekday"), parts["hour"].alias("hour")).agg(
        F.count(F.lit(1)).alias("plays"), F.count_distinct("user_id").alias("listeners")
    )


def plays_by_hour_weekday_joined(fact: DataFrame, time_unique: DataFrame) -> DataFrame:
    """The same report as a star-schema query over stored fact and time tables."""
    joined = fact.join(time_unique, fact["start_time"] == time_unique["time_stamp"])
    return joined.groupBy("weekday", "hour").agg(
        F.count(F.lit(1)).alias("plays"), F.count_distinct("user_id").alias("listeners")
    )


def plays_by_level(fact: DataFrame) -> DataFrame:
    """Fact rows, listeners and catalog-matched rows per subscription level."""
    return fact.groupBy("level").agg(
        F.count(F.lit(1)).alias("plays"),
        F.count_distinct("user_id").alias("listeners"),
        F.count("song_id").alias("matched_plays"),
    )


def approx_listeners_per_song(fact: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Exact plays and approximate distinct listeners per song (HyperLogLog++, relative
    standard deviation ``rsd``), kept between 1 and the play count. Sketches merge across
    tasks, so the estimate does not depend on input order or split."""
    agg = fact.where(F.col("song_id").isNotNull()).groupBy("song_id").agg(
        F.count(F.lit(1)).alias("plays"), F.approx_count_distinct("user_id", rsd).alias("est")
    )
    est = F.least(F.col("plays"), F.greatest(F.lit(1).cast("long"), F.col("est")))
    return agg.select("song_id", "plays", est.alias("listeners_est"))


def release_decade_plays(fact: DataFrame, songs_by_id: DataFrame) -> DataFrame:
    """Fact rows, listeners and songs per release decade of the matched song ('unknown'
    for year 0 or NULL)."""
    release = songs_by_id.select("song_id", F.col("year").alias("release_year"))
    matched = fact.where(F.col("song_id").isNotNull()).select("song_id", "user_id").join(release, "song_id")
    year = F.col("release_year")
    decade = F.when(year.isNull() | (year == 0), F.lit("unknown")).otherwise(
        (F.floor(year / 10) * 10).cast("string")
    )
    return matched.groupBy(decade.alias("decade")).agg(
        F.count(F.lit(1)).alias("plays"),
        F.count_distinct("user_id").alias("listeners"),
        F.count_distinct("song_id").alias("songs"),
    )


# --- catalog coverage --------------------------------------------------------------------


def _with_match_flag(staged: DataFrame, lookup: DataFrame) -> DataFrame:
    """Staged plays with ``matched``: whether some lookup row holds the play's key. Keys are
    made distinct first, so each play is counted once; NULL keys get a salted key that
    matches nothing instead of piling into one shuffle partition."""
    keys = lookup.where(F.col("match_key").isNotNull()).select(
        F.concat(F.lit("k"), F.col("match_key")).alias("_jk")
    ).distinct().withColumn("matched", F.lit(True))
    salted = F.coalesce(
        F.concat(F.lit("k"), F.col("match_key")),
        F.concat(F.lit("n"), F.xxhash64("start_time", "user_id", "session_id", "song", "artist").cast("string")),
    )
    joined = staged.withColumn("_jk", salted).join(keys, "_jk", "left").drop("_jk")
    return joined.withColumn("matched", F.coalesce(F.col("matched"), F.lit(False)))


def match_rate_by_day(staged: DataFrame, lookup: DataFrame) -> DataFrame:
    """Per UTC date: staged plays, plays whose key some catalog row holds, and their share."""
    flagged = _with_match_flag(staged.where(F.col("start_time").isNotNull()), lookup)
    agg = flagged.groupBy(F.to_date("start_time").alias("day")).agg(
        F.count(F.lit(1)).alias("plays"), F.count_if("matched").cast("long").alias("matched")
    )
    return agg.withColumn("match_rate", F.col("matched") / F.col("plays"))


def unmatched_song_report(staged: DataFrame, lookup: DataFrame) -> DataFrame:
    """(song, artist) pairs of plays the catalog cannot name, with plays and listeners."""
    unmatched = _with_match_flag(staged, lookup).where(~F.col("matched"))
    return unmatched.groupBy("song", "artist").agg(
        F.count(F.lit(1)).alias("plays"), F.count_distinct("user_id").alias("listeners")
    )


# --- songs played together ---------------------------------------------------------------


def _pair_counts(song_sessions: DataFrame, songs: DataFrame) -> DataFrame:
    """Sessions holding both songs, for pairs of the given songs only."""
    sess = song_sessions.join(songs, "song_id", "left_semi")
    a = sess.select("user_id", "session_id", F.col("song_id").alias("song_a"))
    b = sess.select("user_id", "session_id", F.col("song_id").alias("song_b"))
    pairs = a.join(b, ["user_id", "session_id"]).where(F.col("song_a") < F.col("song_b"))
    return pairs.groupBy("song_a", "song_b").agg(F.count(F.lit(1)).alias("sessions"))


def songs_played_together(fact: DataFrame, k: int = 100) -> DataFrame:
    """The k song pairs held by the most sessions, ranked by sessions, then song ids.

    Pairs are never formed over all songs of a session. A pair's count is at most the session
    count of its rarer song, so only songs in at least ``t`` sessions can reach a top count
    of ``t``: pairs are counted among those songs alone, and when the k-th count found is at
    least ``t`` the answer is exact. Otherwise ``t`` is lowered and the step repeats (at
    ``t`` = 1 every song takes part). Only thresholds and counts reach the Spark driver.
    """
    song_sessions = fact.where(F.col("song_id").isNotNull()).select("user_id", "session_id", "song_id").distinct()
    per_song = song_sessions.groupBy("song_id").agg(F.count(F.lit(1)).alias("n")).persist()
    probe = max(2 * k, 64)
    ranked = [r.n for r in per_song.orderBy(F.col("n").desc(), "song_id").limit(probe).collect()]
    threshold = ranked[-1] if len(ranked) == probe else 1
    order = [F.col("sessions").desc(), F.col("song_a").asc(), F.col("song_b").asc()]
    while True:
        frequent = per_song.where(F.col("n") >= threshold).select("song_id")
        counts = _pair_counts(song_sessions, frequent).persist()
        best = [r.sessions for r in counts.orderBy(*order).limit(k).collect()]
        if threshold <= 1 or (len(best) == k and best[-1] >= threshold):
            result = top_k(counts, order, k).select("rank", "song_a", "song_b", "sessions").persist()
            result.count()
            counts.unpersist()
            per_song.unpersist()
            return result
        counts.unpersist()
        # With k pairs found, their k-th count is a threshold the next step is sure to meet.
        threshold = best[-1] if len(best) == k else max(1, threshold // 2)


# --- jobs --------------------------------------------------------------------------------


def _fact(spark, data_dir):
    log, catalog = read_inputs(spark, data_dir)
    return star.build_fact(log, catalog)


def top_songs_job(spark, data_dir: str) -> DataFrame:
    """The ten most played catalog songs."""
    return top_songs(_fact(spark, data_dir))


def top_artists_job(spark, data_dir: str) -> DataFrame:
    """The ten most played catalog artists."""
    return top_artists(_fact(spark, data_dir))


def plays_by_hour_weekday_job(spark, data_dir: str) -> DataFrame:
    """Plays per weekday and hour."""
    return plays_by_hour_weekday(_fact(spark, data_dir))


def plays_by_level_job(spark, data_dir: str) -> DataFrame:
    """Plays, listeners and matched plays per level."""
    return plays_by_level(_fact(spark, data_dir))


def approx_listeners_per_song_job(spark, data_dir: str) -> DataFrame:
    """Approximate distinct listeners per song."""
    return approx_listeners_per_song(_fact(spark, data_dir))


def release_decade_plays_job(spark, data_dir: str) -> DataFrame:
    """Plays per release decade."""
    log, catalog = read_inputs(spark, data_dir)
    songs_by_id = star.songs_unique_by_id(star.songs_dimension(catalog))
    return release_decade_plays(star.build_fact(log, catalog), songs_by_id)


def match_rate_by_day_job(spark, data_dir: str) -> DataFrame:
    """Daily share of plays that find a catalog song."""
    log, catalog = read_inputs(spark, data_dir)
    return match_rate_by_day(star.staged_plays(log), star.build_lookup(catalog))


def unmatched_song_report_job(spark, data_dir: str) -> DataFrame:
    """Songs the catalog cannot name, by volume."""
    log, catalog = read_inputs(spark, data_dir)
    return unmatched_song_report(star.staged_plays(log), star.build_lookup(catalog))


def songs_played_together_job(spark, data_dir: str) -> DataFrame:
    """The hundred song pairs most often played in one session."""
    return songs_played_together(_fact(spark, data_dir))


def plays_by_hour_weekday_joined_job(spark, data_dir: str) -> DataFrame:
    """Plays per weekday and hour as a join of the fact with the unique time dimension."""
    fact = _fact(spark, data_dir)
    return plays_by_hour_weekday_joined(fact, star.time_unique(fact))


def catalog_match_repair(staged: DataFrame, lookup: DataFrame, tolerance: float = 0.01) -> DataFrame:
    """Plays that the exact match key misses but that name a catalog song once case, outer
    blanks and lengths less than ``tolerance`` seconds apart are allowed for.

    ``cause`` says what kept them apart: 'text', 'length' or 'both'. Plays are counted per
    distinct (song, artist, length) first, so a popular song is one row in both joins."""
    named = staged.where(F.col("match_key").isNotNull())
    counted = named.groupBy("song", "artist", "length", "match_key").agg(F.count(F.lit(1)).alias("plays"))
    missed = counted.join(lookup.select("match_key"), "match_key", "left_anti")

    def cleaned(text: str) -> Column:
        return F.lower(F.trim(text))

    near = (
        (cleaned("song") == cleaned("title"))
        & (cleaned("artist") == cleaned("artist_name"))
        & (F.abs(F.col("duration") - F.col("length")) < tolerance)
    )
    pairs = missed.drop("match_key").join(lookup.drop("match_key"), near)
    same_text = (F.col("title") == F.col("song")) & (F.col("artist_name") == F.col("artist"))
    cause = F.when(F.bool_or(F.col("duration") == F.col("length")), "text").when(F.bool_or(same_text), "length")
    return pairs.groupBy("song", "artist", "length", "plays").agg(
        cause.otherwise("both").alias("cause"), F.array_sort(F.collect_set("song_id")).alias("song_ids")
    ).select("song", "artist", "length", "cause", "song_ids", "plays")


def catalog_match_repair_job(spark, data_dir: str) -> DataFrame:
    """Plays that a forgiving comparison would match to the catalog."""
    log, catalog = read_inputs(spark, data_dir)
    return catalog_match_repair(star.staged_plays(log), star.build_lookup(catalog))
