"""Charts and reviews of what people listen to, week by week and year by year."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from songlake.functions import epoch_ms_to_timestamp, is_known_user, is_play
from songlake.plans import star
from songlake.schemas import LOG_COLUMNS
from songlake.sources.tables import read_inputs


def weekly_song_chart(fact: DataFrame, songs_by_id: DataFrame, k: int = 100) -> DataFrame:
    """The ``k`` most played catalog songs of each week (from Monday, UTC) with their history.

    Only charts are compared with each other, so the work on a song's past does not grow with its
    plays. ``previous_rank`` is NULL unless the song was on the chart of the calendar week before."""
    week = F.to_date(F.date_trunc("week", "start_time")).alias("week_start")
    plays = fact.where("song_id IS NOT NULL AND start_time IS NOT NULL").groupBy(week, "song_id", "user_id").agg(F.count("*").alias("plays"))
    plays = plays.groupBy("week_start", "song_id").agg(F.sum("plays").alias("plays"), F.count("user_id").alias("listeners"))
    place = F.row_number().over(Window.partitionBy("week_start").orderBy(F.desc("plays"), "song_id"))
    chart = plays.withColumn("rank", place).where(F.col("rank") <= k)

    history = Window.partitionBy("song_id").orderBy("week_start")
    before = F.lag(F.struct("week_start", "rank")).over(history)
    chart = chart.withColumns({
        "previous_rank": F.when(F.date_add(before["week_start"], 7) == F.col("week_start"), before["rank"]),
        "peak_rank": F.min("rank").over(history),
        "weeks_on_chart": F.row_number().over(history),
    })
    titled = chart.join(songs_by_id.select("song_id", "title"), "song_id", "left")
    return titled.select("week_start", "rank", "song_id", "title", "plays", "listeners", "previous_rank", "peak_rank", "weeks_on_chart")


def listener_year_review(log: DataFrame, artists: int = 5) -> DataFrame:
    """Per listener and UTC year: plays, seconds, top song, favourite artists and busiest day.
    Replayed deliveries count once.

    Plays are counted once by song and day. From these counts come those by song, by artist and by
    day, of which each task keeps a listener's first few before they meet."""
    plays = log.where(is_play() & is_known_user("userId") & F.col("ts").isNotNull()).select(*LOG_COLUMNS).distinct()
    at = epoch_ms_to_timestamp("ts")
    counted = plays.groupBy("userId", F.year(at).alias("year"), F.to_date(at).alias("day"), "song", "artist").agg(F.count("*").alias("plays"), F.sum("length").alias("seconds"))

    def view(of: str, song: bool = False, artist: bool = False, day: bool = False) -> F.Column:
        kept = {"song": song, "artist": artist, "day": day}
        return F.struct(F.lit(of).alias("of"), *(F.when(F.lit(keep), F.col(c)).alias(c) for c, keep in kept.items()))

    views = F.explode(F.array(view("all"), view("song", song=True, artist=True), view("artist", artist=True), view("day", day=True))).alias("view")
    named = (F.col("of") != "song") | F.col("song").isNotNull()
    named &= (F.col("of") != "artist") | F.col("artist").isNotNull()
    key = ["userId", "year", "of"]
    sums = counted.select("userId", "year", "plays", "seconds", views).select("userId", "year", "plays", "seconds", "view.*").where(named)
    sums = sums.groupBy(*key, "song", "artist", "day").agg(F.sum("plays").alias("plays"), F.sum("seconds").alias("seconds"))
    first = Window.partitionBy(*key).orderBy(F.desc("plays"), F.asc_nulls_last("song"), F.asc_nulls_last("artist"), "day")
    best = sums.withColumn("place", F.row_number().over(first)).where(F.col("place") <= artists)

    def top(of: str, column: str) -> F.Column:
        return F.max(F.when((F.col("of") == of) & (F.col("place") == 1), F.col(column)))

    favourites = F.sort_array(F.collect_list(F.when(F.col("of") == "artist", F.struct("place", "artist"))))
    return best.groupBy("userId", "year").agg(
        top("all", "plays").alias("plays"),
        F.coalesce(top("all", "seconds"), F.lit(0.0)).alias("seconds"),
        top("song", "song").alias("top_song"),
        top("song", "artist").alias("top_song_artist"),
        F.transform(favourites, lambda f: f["artist"]).alias("top_artists"),
        top("day", "day").alias("busiest_day"),
    )


def weekly_song_chart_job(spark, data_dir: str) -> DataFrame:
    """The hundred most played songs of each week."""
    log, catalog = read_inputs(spark, data_dir)
    return weekly_song_chart(star.build_fact(log, catalog), star.songs_unique_by_id(star.songs_dimension(catalog)))


def listener_year_review_job(spark, data_dir: str) -> DataFrame:
    """Every listener's year."""
    return listener_year_review(read_inputs(spark, data_dir)[0])
