"""Reports over the raw activity log: active users, usage by page, platform and state,
service health, sessions, churn, funnels, cohorts, data quality and approximate summaries.

Each report is one or two hash aggregates with map-side partial aggregation, so the
busiest account (about a tenth of all rows) is combined inside every task before the
shuffle and never lands whole in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from songlake.functions import epoch_ms_to_timestamp, is_known_user, is_play, level_rank, platform, state_codes
from songlake.operators import first_per_key, occurrence_counts, top_k
from songlake.schemas import LOG_COLUMNS
from songlake.sources.tables import read_inputs

CANCEL_PAGE = "Cancellation Confirmation"
# Epoch-millisecond bounds of plausible event times: 2000-01-01 and 2100-01-01 UTC.
TS_MIN_MS = 946_684_800_000
TS_MAX_MS = 4_102_444_800_000


def _day(ts: str = "ts") -> Column:
    return F.to_date(epoch_ms_to_timestamp(ts))


def _timed(log: DataFrame) -> DataFrame:
    return log.where(F.col("ts").isNotNull())


def _known_id(c: str = "userId") -> Column:
    return F.when(is_known_user(c), F.col(c))


# --- activity over time ------------------------------------------------------------------


def daily_active_users(log: DataFrame) -> DataFrame:
    """Per UTC date: distinct logged-in users with any action, plays, and visitor actions."""
    return _timed(log).groupBy(_day().alias("day")).agg(
        F.count_distinct(_known_id()).alias("active_users"),
        F.count_if(is_play()).cast("long").alias("plays"),
        F.count_if(F.col("userId") == "").cast("long").alias("visitors_actions"),
    )


def monthly_active_users(log: DataFrame) -> DataFrame:
    """Per UTC month: listeners, listeners with a paid play, and plays."""
    plays = _timed(log).where(is_play() & is_known_user())
    t = epoch_ms_to_timestamp("ts")
    return plays.groupBy(F.year(t).alias("year"), F.month(t).alias("month")).agg(
        F.count_distinct("userId").alias("listeners"),
        F.count_distinct(F.when(F.col("level") == "paid", F.col("userId"))).alias("paid_listeners"),
        F.count(F.lit(1)).alias("plays"),
    )


def paid_share_by_month(log: DataFrame) -> DataFrame:
    """Per UTC month: plays, plays on the paid level and their share."""
    t = epoch_ms_to_timestamp("ts")
    agg = _timed(log).where(is_play()).groupBy(F.year(t).alias("year"), F.month(t).alias("month")).agg(
        F.count(F.lit(1)).alias("plays"),
        F.count_if(F.col("level") == "paid").cast("long").alias("paid_plays"),
    )
    return agg.withColumn("paid_share", F.col("paid_plays") / F.col("plays"))


def page_counts_by_day(log: DataFrame) -> DataFrame:
    """Per UTC date and page (NULL its own group): actions and distinct logged-in users."""
    return _timed(log).groupBy(_day().alias("day"), "page").agg(
        F.count(F.lit(1)).alias("actions"), F.count_distinct(_known_id()).alias("users")
    )


def status_by_hour(log: DataFrame) -> DataFrame:
    """Per UTC clock hour and response status: requests and their share of the hour."""
    hour = F.date_trunc("hour", epoch_ms_to_timestamp("ts")).alias("hour_start")
    agg = _timed(log).groupBy(hour, "status").agg(F.count(F.lit(1)).alias("requests"))
    per_hour = Window.partitionBy("hour_start")
    return agg.withColumn("share", F.col("requests") / F.sum("requests").over(per_hour))


# --- where and on what ------------------------------------------------------------------


def plays_by_state(log: DataFrame) -> DataFrame:
    """Plays and listeners per state code of the location; a play in a metro area spanning
    several states counts once for each."""
    plays = log.where(is_play() & F.col("location").isNotNull())
    states = plays.select(F.explode(state_codes("location")).alias("state"), "userId")
    return states.groupBy("state").agg(
        F.count(F.lit(1)).alias("plays"),
        F.count_distinct(F.when(F.col("userId") != "", F.col("userId"))).alias("listeners"),
    )


def plays_by_platform(log: DataFrame) -> DataFrame:
    """Plays and listeners per device platform read from the browser string."""
    return log.where(is_play()).groupBy(platform("userAgent").alias("platform")).agg(
        F.count(F.lit(1)).alias("plays"),
        F.count_distinct(F.when(F.col("userId") != "", F.col("userId"))).alias("listeners"),
    )


# --- sessions and users ------------------------------------------------------------------


def app_sessions(log: DataFrame) -> DataFrame:
    """One row per (userId, sessionId): first and last action, actions, plays and seconds
    listened."""
    return _timed(log).groupBy("userId", "sessionId").agg(
        epoch_ms_to_timestamp(F.min("ts")).alias("session_start"),
        epoch_ms_to_timestamp(F.max("ts")).alias("session_end"),
        F.count(F.lit(1)).alias("actions"),
        F.count_if(is_play()).cast("long").alias("plays"),
        F.coalesce(F.sum(F.when(is_play(), F.col("length"))), F.lit(0.0)).alias("listened_seconds"),
    )


def user_activity_span(log: DataFrame) -> DataFrame:
    """Per logged-in user: first and last seen, active days, actions, plays and sessions."""
    rows = _timed(log).where(is_known_user())
    return rows.groupBy("userId").agg(
        epoch_ms_to_timestamp(F.min("ts")).alias("first_seen"),
        epoch_ms_to_timestamp(F.max("ts")).alias("last_seen"),
        F.count_distinct(_day()).alias("active_days"),
        F.count(F.lit(1)).alias("actions"),
        F.count_if(is_play()).cast("long").alias("plays"),
        F.count_distinct("sessionId").alias("sessions"),
    )


def session_length_stats(log: DataFrame) -> DataFrame:
    """Per level of a session's earliest play ('paid' on ties): sessions, mean and longest
    plays per session."""
    plays = _timed(log).where(is_play())
    sessions = plays.groupBy("userId", "sessionId").agg(
        F.count(F.lit(1)).alias("plays"),
        F.min(F.struct(F.col("ts"), level_rank("level").alias("r"), F.col("level"))).alias("first"),
    )
    return sessions.groupBy(F.col("first.level").alias("level")).agg(
        F.count(F.lit(1)).alias("sessions"),
        F.avg("plays").alias("avg_plays"),
        F.max("plays").alias("max_plays"),
    )


def listening_time_per_user(log: DataFrame) -> DataFrame:
    """Monthly plays and seconds listened per user, replayed deliveries counted once."""
    plays = _timed(log).where(is_play() & is_known_user()).select(*LOG_COLUMNS).distinct()
    t = epoch_ms_to_timestamp("ts")
    return plays.groupBy("userId", F.year(t).alias("year"), F.month(t).alias("month")).agg(
        F.count(F.lit(1)).alias("plays"), F.coalesce(F.sum("length"), F.lit(0.0)).alias("seconds")
    )


def churned_users(log: DataFrame) -> DataFrame:
    """Users who confirmed a cancellation: when (earliest confirmation), at which level
    ('paid' if rows at that instant disagree) and how many plays came before.

    Plays before the churn instant are counted from per-day play counts for the days before
    it, plus the plays of the churn day itself, so the busiest account never meets the churn
    table as one hot join key."""
    known = _timed(log).where(is_known_user())
    cancels = known.where(F.col("page") == CANCEL_PAGE)
    churn = first_per_key(cancels, ["userId"], [F.col("ts"), level_rank("level"), F.col("level")], ["ts", "level"])
    churn = churn.select("userId", F.col("ts").alias("churn_ts"), F.col("level").alias("level_at_churn"),
                         _day("ts").alias("churn_day"))
    plays = known.where(is_play()).select("userId", "ts", _day().alias("day"))
    daily = plays.groupBy("userId", "day").agg(F.count(F.lit(1)).alias("n"))
    earlier_days = (
        daily.join(churn.select("userId", "churn_day"), "userId")
        .where(F.col("day") < F.col("churn_day"))
        .groupBy("userId").agg(F.sum("n").alias("n_days"))
    )
    same_day = (
        plays.join(churn.select("userId", F.col("churn_day").alias("day"), "churn_ts"), ["userId", "day"])
        .where(F.col("ts") < F.col("churn_ts"))
        .groupBy("userId").agg(F.count(F.lit(1)).alias("n_same"))
    )
    out = churn.join(earlier_days, "userId", "left").join(same_day, "userId", "left")
    return out.select(
        "userId",
        epoch_ms_to_timestamp("churn_ts").alias("churn_time"),
        "level_at_churn",
        (F.coalesce("n_days", F.lit(0)) + F.coalesce("n_same", F.lit(0))).cast("long").alias("plays_before"),
    )


FUNNELS = [("upgrade", "Upgrade", "Submit Upgrade"), ("downgrade", "Downgrade", "Submit Downgrade")]


def page_funnel_upgrade(log: DataFrame) -> DataFrame:
    """Plan-change funnels: users opening the upgrade (downgrade) page, and those who submit
    it at or after their first visit of the page."""
    rows = _timed(log).where(is_known_user())
    aggs = []
    for name, step1, step2 in FUNNELS:
        aggs.append(F.min(F.when(F.col("page") == step1, F.col("ts"))).alias(f"{name}_1"))
        aggs.append(F.max(F.when(F.col("page") == step2, F.col("ts"))).alias(f"{name}_2"))
    per_user = rows.groupBy("userId").agg(*aggs)
    totals = []
    for name, _, _ in FUNNELS:
        totals.append(F.count(f"{name}_1").alias(f"{name}_s1"))
        totals.append(F.count_if(F.col(f"{name}_2") >= F.col(f"{name}_1")).cast("long").alias(f"{name}_s2"))
    counts = per_user.agg(*totals)
    steps = F.array(
        *[
            F.struct(F.lit(name).alias("funnel"), F.lit(step).cast("int").alias("step"), F.lit(page).alias("page"),
                     F.col(f"{name}_s{step}").alias("users"))
            for name, p1, p2 in FUNNELS
            for step, page in ((1, p1), (2, p2))
        ]
    )
    return counts.select(F.explode(steps).alias("s")).select("s.*")


def registration_cohort_retention(log: DataFrame) -> DataFrame:
    """Retention by sign-up month: active users of each cohort in each later month."""
    rows = _timed(log).where(is_known_user())
    users = rows.groupBy("userId").agg(F.min("registration").alias("registration")).where(
        F.col("registration").isNotNull()
    )
    users = users.select(
        "userId",
        F.trunc(F.to_date(epoch_ms_to_timestamp(F.col("registration").cast("long"))), "month").alias("cohort_month"),
    )
    active = rows.select("userId", F.trunc(_day(), "month").alias("active_month")).distinct()
    joined = active.join(users, "userId").select(
        "userId", "cohort_month",
        F.months_between("active_month", "cohort_month").cast("int").alias("months_since"),
    ).where(F.col("months_since") >= 0)
    per_cell = joined.groupBy("cohort_month", "months_since").agg(F.count_distinct("userId").alias("active_users"))
    cohorts = users.groupBy("cohort_month").agg(F.count(F.lit(1)).alias("cohort_users"))
    return per_cell.join(cohorts, "cohort_month").select(
        "cohort_month", "months_since", "active_users", "cohort_users",
        (F.col("active_users") / F.col("cohort_users")).alias("retention"),
    )


# --- data quality ------------------------------------------------------------------------


def replayed_event_report(log: DataFrame) -> DataFrame:
    """Rows delivered more than once, identical in all eighteen fields, with their copies."""
    return occurrence_counts(log.select(*LOG_COLUMNS)).where(F.col("copies") >= 2)


def validation_rules() -> dict[str, Column]:
    """Named rules that flag rows of the log before loading."""
    play = is_play()
    ts = F.col("ts")
    return {
        "null_ts": ts.isNull(),
        "play_without_song": play & (F.col("song").isNull() | F.col("artist").isNull() | F.col("length").isNull()),
        "play_without_user": play & ~F.coalesce(is_known_user(), F.lit(False)),
        "nonpositive_length": play & (F.col("length") <= 0),
        "ts_out_of_range": (ts < TS_MIN_MS) | (ts > TS_MAX_MS),
    }


def log_row_validation(log: DataFrame) -> DataFrame:
    """Rows failing each rule (a row can fail several), one row per rule."""
    rules = validation_rules()
    counts = log.agg(*[F.count_if(F.coalesce(c, F.lit(False))).cast("long").alias(n) for n, c in rules.items()])
    stacked = F.array(*[F.struct(F.lit(n).alias("rule"), F.col(n).alias("failing_rows")) for n in rules])
    return counts.select(F.explode(stacked).alias("r")).select("r.*")


def failing_plays(log: DataFrame) -> DataFrame:
    """Plays that fail any rule, with the names of the rules they fail (``failed_rules``)."""
    rules = validation_rules()
    names = F.filter(
        F.array(*[F.when(F.coalesce(c, F.lit(False)), F.lit(n)) for n, c in rules.items()]),
        lambda x: x.isNotNull(),
    )
    return log.where(is_play()).select(*LOG_COLUMNS, names.alias("failed_rules")).where(F.size("failed_rules") > 0)


# --- approximate summaries and samples ---------------------------------------------------


def approx_length_quantiles(log: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Per level: exact plays with a length, and approximate 0.5, 0.9, 0.99 quantiles of
    length (each a real value, rank error at most n/accuracy)."""
    plays = log.where(is_play() & F.col("length").isNotNull())
    agg = plays.groupBy("level").agg(
        F.count(F.lit(1)).alias("plays"),
        F.percentile_approx("length", [0.5, 0.9, 0.99], accuracy).alias("q"),
    )
    return agg.select("level", "plays", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"),
                      F.col("q")[2].alias("p99"))


def approx_top_songs(log: DataFrame, k: int = 10, tracked: int = 10_000, groups: int = 64) -> DataFrame:
    """The ``k`` most reported (song, artist) pairs in the log, with estimates of their play counts.

    Each task counts into a frequent-items sketch of at most ``tracked`` pairs, so memory does not grow
    with the number of distinct songs. Sketches are merged within ``groups`` of tasks first, then all
    together. An estimate is never below the true count, and above it by at most 3.5 / ``tracked`` of
    all plays; it is exact while the pairs fit in the sketch. Pairs below that error may be left out."""
    pair = F.to_json(F.struct("song", "artist"))
    plays = log.where(is_play() & F.col("song").isNotNull())
    plays = plays.select(pair.alias("pair"), (F.spark_partition_id() % groups).alias("tasks"))
    sketches = plays.groupBy("tasks").agg(F.expr(f"approx_top_k_accumulate(pair, {tracked})").alias("sketch"))
    # Grouping by a constant gives an empty log no row, as an empty set of sketches cannot be merged.
    found = sketches.groupBy(F.lit(1)).agg(F.expr(f"approx_top_k_estimate(approx_top_k_combine(sketch, {tracked}), {tracked})").alias("top"))
    found = found.select(F.inline("top")).select(F.from_json("item", "song string, artist string").alias("pair"), F.col("count").alias("plays_est"))
    order = [F.col("plays_est").desc(), F.col("song").asc(), F.col("artist").asc_nulls_last()]
    return top_k(found.select("pair.*", "plays_est"), order, k).select("rank", "song", "artist", "plays_est")


def session_funnel_by_level(log: DataFrame) -> DataFrame:
    """How many app sessions reach the Upgrade page, and how many of these submit it later in
    the session, by the level of the session's first row (ties: least itemInSession, then
    'paid'). Each session is reduced to one row before it is shuffled."""
    rows = log.where(F.col("ts").isNotNull() & (F.col("userId") != ""))
    # The greatest complement is the least number, with NULL last.
    entry = F.max(F.struct(F.bitwise_not("ts").alias("t"), F.bitwise_not("itemInSession").alias("i"), "level"))
    sessions = rows.groupBy("userId", "sessionId").agg(
        entry["level"].alias("level"),
        F.min(F.when(F.col("page") == "Upgrade", F.col("ts"))).alias("upgrade"),
        F.max(F.when(F.col("page") == "Submit Upgrade", F.col("ts"))).alias("submit"),
    )
    steps = sessions.groupBy("level").agg(
        F.count(F.lit(1)).alias("sessions"),
        F.count("upgrade").alias("upgrade_sessions"),
        F.count_if(F.col("submit") >= F.col("upgrade")).alias("submit_sessions"),
    )
    return steps.withColumns({
        "upgrade_rate": F.col("upgrade_sessions") / F.col("sessions"),
        "submit_rate": F.try_divide("submit_sessions", "upgrade_sessions"),
    })


SAMPLE_FRACTIONS = {"free": 0.01, "paid": 0.05}


def plays_sample_by_level(log: DataFrame, fractions: dict[str, float] | None = None, seed: int = 42) -> DataFrame:
    """A stratified Bernoulli sample of plays: each play row is kept on its own with its
    level's fraction; rows of other levels are never kept. ``log`` is a scan of files: a row's
    place in its file and the seed decide, so the sample does not depend on how files are split."""
    fractions = fractions or SAMPLE_FRACTIONS
    frac = F.lit(0.0)
    for level, f in fractions.items():
        frac = F.when(F.col("level") == level, F.lit(f)).otherwise(frac)
    drawn = F.pmod(F.xxhash64(F.lit(seed), "_metadata.file_name", "_metadata.row_index"), F.lit(1 << 30)) / (1 << 30)
    return log.where(is_play()).where(drawn < frac).select(*LOG_COLUMNS)


# --- jobs --------------------------------------------------------------------------------


def _log(spark, data_dir):
    return read_inputs(spark, data_dir)[0]


def daily_active_users_job(spark, data_dir: str) -> DataFrame:
    """Daily active users and plays."""
    return daily_active_users(_log(spark, data_dir))


def monthly_active_users_job(spark, data_dir: str) -> DataFrame:
    """Monthly listeners and paid listeners."""
    return monthly_active_users(_log(spark, data_dir))


def paid_share_by_month_job(spark, data_dir: str) -> DataFrame:
    """Share of plays on the paid level per month."""
    return paid_share_by_month(_log(spark, data_dir))


def page_counts_by_day_job(spark, data_dir: str) -> DataFrame:
    """Daily actions and users per page."""
    return page_counts_by_day(_log(spark, data_dir))


def status_by_hour_job(spark, data_dir: str) -> DataFrame:
    """Requests per status per hour."""
    return status_by_hour(_log(spark, data_dir))


def plays_by_state_job(spark, data_dir: str) -> DataFrame:
    """Plays and listeners per state code."""
    return plays_by_state(_log(spark, data_dir))


def plays_by_platform_job(spark, data_dir: str) -> DataFrame:
    """Plays and listeners per device platform."""
    return plays_by_platform(_log(spark, data_dir))


def app_sessions_job(spark, data_dir: str) -> DataFrame:
    """One summary row per app session."""
    return app_sessions(_log(spark, data_dir))


def user_activity_span_job(spark, data_dir: str) -> DataFrame:
    """Per-user activity profile."""
    return user_activity_span(_log(spark, data_dir))


def session_length_stats_job(spark, data_dir: str) -> DataFrame:
    """Session counts and lengths per level."""
    return session_length_stats(_log(spark, data_dir))


def listening_time_per_user_job(spark, data_dir: str) -> DataFrame:
    """Monthly listening per user."""
    return listening_time_per_user(_log(spark, data_dir))


def churned_users_job(spark, data_dir: str) -> DataFrame:
    """Users who cancelled."""
    return churned_users(_log(spark, data_dir))


def page_funnel_upgrade_job(spark, data_dir: str) -> DataFrame:
    """Upgrade and downgrade funnels."""
    return page_funnel_upgrade(_log(spark, data_dir))


def registration_cohort_retention_job(spark, data_dir: str) -> DataFrame:
    """Retention by sign-up month."""
    return registration_cohort_retention(_log(spark, data_dir))


def replayed_event_report_job(spark, data_dir: str) -> DataFrame:
    """Rows delivered more than once."""
    return replayed_event_report(_log(spark, data_dir))


def log_row_validation_job(spark, data_dir: str) -> DataFrame:
    """Rule checks on the log; failing plays are written to a side table in the shared
    scratch folder, and the per-rule counts are returned."""
    from songlake.session import scratch_path

    log = _log(spark, data_dir)
    failing_plays(log).write.mode("overwrite").parquet(scratch_path(spark, "failing-plays"))
    return log_row_validation(log)


def approx_length_quantiles_job(spark, data_dir: str) -> DataFrame:
    """Approximate length percentiles per level."""
    return approx_length_quantiles(_log(spark, data_dir))


def approx_top_songs_job(spark, data_dir: str) -> DataFrame:
    """The ten most reported songs of the raw log."""
    return approx_top_songs(_log(spark, data_dir))


def plays_sample_by_level_job(spark, data_dir: str) -> DataFrame:
    """Stratified sample of plays by level."""
    return plays_sample_by_level(_log(spark, data_dir))


def failing_plays_job(spark, data_dir: str) -> DataFrame:
    """Plays that break a validation rule, with the rules they break."""
    return failing_plays(_log(spark, data_dir))


def session_funnel_by_level_job(spark, data_dir: str) -> DataFrame:
    """Upgrade funnel within app sessions by level at entry."""
    return session_funnel_by_level(_log(spark, data_dir))
