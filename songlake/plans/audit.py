"""Checks of written star tables against each other and against the log they were loaded from."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from songlake.plans import star
from songlake.schemas import SONGPLAYS_COLUMNS
from songlake.session import use_utc
from songlake.sinks.parquet import read_back

#: Per dimension its key and the fact's column that refers to it.
KEYS = {"users": ("userId", "user_id"), "songs": ("song_id", "song_id"), "artists": ("artist_id", "artist_id"), "time": ("time_stamp", "start_time")}
PLAY = ["start_time", "user_id", "level", "session_id", "location", "user_agent"]


def _failures(name: str, rows: DataFrame, how_many: str = "count(*)") -> DataFrame:
    return rows.agg(F.coalesce(F.expr(how_many), F.lit(0)).alias("failures")).select(F.lit(name).alias("check_name"), "failures")


def audit_star_tables(spark: SparkSession, output_root: str, log: DataFrame) -> DataFrame:
    """One row per check, (check_name, failures), for the star tables under ``output_root``.

    ``<table>_key`` counts keys on more than one row (whole rows in songplays), ``songplays_<dimension>``
    the fact rows whose dimension row is missing, and ``missing_plays`` the distinct plays of ``log``
    that the fact lacks. A key is counted before it is looked up, so a frequent one is a single row."""
    use_utc(spark)
    fact = read_back(spark, output_root, "songplays")
    checks = [_failures("songplays_key", fact.groupBy(*SONGPLAYS_COLUMNS).count().where("count > 1"))]
    for table, (key, foreign) in KEYS.items():
        keys = read_back(spark, output_root, table).where(F.col(key).isNotNull()).groupBy(F.col(key).alias("key")).agg(F.count("*").alias("copies"))
        used = fact.where(F.col(foreign).isNotNull()).groupBy(F.col(foreign).alias("key")).agg(F.count("*").alias("plays"))
        checks.append(_failures(f"{table}_key", keys.where("copies > 1")))
        checks.append(_failures(f"songplays_{table.removesuffix('s')}", used.join(keys, "key", "left_anti"), "sum(plays)"))
    # Grouping, unlike a join, takes NULL for equal to NULL.
    logged = star.staged_plays(log).select(*PLAY, F.lit(False).alias("loaded"))
    plays = logged.union(fact.select(*PLAY, F.lit(True))).groupBy(*PLAY).agg(F.max("loaded").alias("loaded"))
    checks.append(_failures("missing_plays", plays.where("NOT loaded")))
    audit = checks[0]
    for check in checks[1:]:
        audit = audit.union(check)
    return audit
