"""How large the audience is, how it changes from week to week, and whom its subscriptions pay."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from songlake.functions import epoch_ms_to_timestamp, is_known_user, is_play
from songlake.operators import hour_bucket, merge_gaps, prefix_sums
from songlake.plans import star
from songlake.schemas import LOG_COLUMNS
from songlake.sources.tables import read_inputs

HOUR_MS = 3_600_000


def peak_listeners(log: DataFrame) -> DataFrame:
    """The greatest number of users listening at one instant of each hour, and the first such instant:
    (hour_start, peak_listeners, peak_at).

    A play lasts its whole seconds of length from ``ts`` on. Overlapping plays of a user are merged
    first. Each run of plays then adds one listener at its start and takes one away at its end, and the
    running sum of all changes is the number of listeners. A run also marks the full hours inside it
    with a change of zero, so that an hour without starts or ends has its row as well."""
    plays = log.where(is_play() & is_known_user() & F.col("ts").isNotNull() & (F.col("length") >= 1))
    plays = plays.select("userId", F.col("ts").alias("start"), (F.col("ts") + F.floor("length") * 1000).alias("end"))
    runs = merge_gaps(plays, ["userId"], "start", "end", 1, [])

    def change(at: Column, by: int) -> Column:
        return F.struct(at.alias("at"), F.lit(by).cast("long").alias("by"))

    first, last = hour_bucket("start") + 1, hour_bucket(F.col("end") - 1)
    hours = F.when(first <= last, F.transform(F.sequence(first, last), lambda hour: change(hour * HOUR_MS, 0)))
    ends = F.array(change(F.col("start"), 1), change(F.col("end"), -1))
    changes = runs.select(F.explode(F.concat(ends, F.coalesce(hours, F.array()))).alias("change"))
    changes = changes.groupBy(F.col("change.at").alias("at")).agg(F.sum("change.by").alias("by"))
    counted = prefix_sums(changes, [], [F.col("at")], hour_bucket("at"), {"listeners": F.col("by")}).where("listeners > 0")
    peaks = counted.groupBy(hour_bucket("at").alias("hour")).agg(F.max(F.struct("listeners", (-F.col("at")).alias("before"))).alias("peak"))
    return peaks.select(
        epoch_ms_to_timestamp(F.col("hour") * HOUR_MS).alias("hour_start"),
        F.col("peak.listeners").alias("peak_listeners"),
        epoch_ms_to_timestamp(-F.col("peak.before")).alias("peak_at"),
    )


def user_weekly_snapshot(log: DataFrame) -> DataFrame:
    """One row per listener and week (from Monday, UTC), from the first play to the last week of the log.

    Plays are first counted by week. A window over a listener then holds no more rows than the log has
    weeks, and each week with plays is repeated for the quiet weeks that follow it."""
    plays = log.where(is_play() & is_known_user() & F.col("ts").isNotNull()).select(*LOG_COLUMNS).distinct()
    week = F.to_date(F.date_trunc("week", epoch_ms_to_timestamp("ts"))).alias("week_start")
    latest = F.max(F.struct("ts", F.col("level") == "paid", "level"))["level"]
    weeks = plays.groupBy("userId", week).agg(F.count("*").alias("plays"), latest.alias("level"))

    of_user = Window.partitionBy("userId").orderBy("week_start")
    before = F.lag("week_start").over(of_user)
    arrival = F.when(before.isNull(), "new").when(F.date_add(before, 7) == F.col("week_start"), "kept").otherwise("returned")
    quiet_until = F.date_sub(F.lead("week_start").over(of_user), 7)
    weeks = weeks.withColumns({"total_plays": F.sum("plays").over(of_user), "arrival": arrival, "until": quiet_until})
    until = F.coalesce("until", weeks.agg(F.max("week_start")).scalar())
    every = weeks.select("*", F.posexplode(F.sequence("week_start", until, F.expr("INTERVAL 7 DAYS"))).alias("weeks_idle", "week"))
    every = every.withColumn("plays", F.when(F.col("weeks_idle") == 0, F.col("plays")).otherwise(0))
    four_weeks = Window.partitionBy("userId").orderBy("week").rowsBetween(-3, 0)
    return every.select(
        "userId", F.col("week").alias("week_start"), "plays", F.sum("plays").over(four_weeks).alias("plays_4_weeks"), "total_plays", "level",
        "weeks_idle", F.when(F.col("weeks_idle") == 0, F.col("arrival")).otherwise("idle").alias("status"),
    )


def artist_payout_shares(fact: DataFrame) -> DataFrame:
    """Each artist's share of a month's subscription income by two rules: ``pooled_share`` divides all
    paid plays, ``listener_share`` divides every listener's own plays and gives all listeners one weight.

    A play that matches several songs of an artist counts once for that artist."""
    paid = fact.where((F.col("level") == "paid") & F.col("artist_id").isNotNull() & F.col("start_time").isNotNull() & is_known_user("user_id"))
    plays = paid.select("year", "month", "start_time", "user_id", "session_id", "artist_id").distinct()
    own = plays.groupBy("year", "month", "user_id", "artist_id").agg(F.count("*").alias("plays"))
    part = F.col("plays") / F.sum("plays").over(Window.partitionBy("year", "month", "user_id"))
    artists = own.withColumn("part", part).groupBy("year", "month", "artist_id").agg(
        F.sum("plays").alias("plays"), F.count("*").alias("listeners"), F.sum("part").alias("parts")
    )
    months = own.groupBy("year", "month").agg(F.sum("plays").alias("all_plays"), F.count_distinct("user_id").alias("all_listeners"))
    shared = artists.join(F.broadcast(months), ["year", "month"])  # one row a month
    return shared.select(
        "year", "month", "artist_id", "plays", "listeners",
        (F.col("plays") / F.col("all_plays")).alias("pooled_share"), (F.col("parts") / F.col("all_listeners")).alias("listener_share"),
    )


def peak_listeners_job(spark, data_dir: str) -> DataFrame:
    """The peak of every hour of the activity log."""
    return peak_listeners(read_inputs(spark, data_dir)[0])


def user_weekly_snapshot_job(spark, data_dir: str) -> DataFrame:
    """Every listener's weeks."""
    return user_weekly_snapshot(read_inputs(spark, data_dir)[0])


def artist_payout_shares_job(spark, data_dir: str) -> DataFrame:
    """Shares of every month's subscription income."""
    return artist_payout_shares(star.build_fact(*read_inputs(spark, data_dir)))
