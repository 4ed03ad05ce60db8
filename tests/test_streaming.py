"""Streams over log files that land in batches, stopped and restarted between batches:
the kept results equal the batch computations over the whole log, and a replayed batch or
a restart adds nothing twice."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from songlake.plans import pipeline, star
from songlake.sources.tables import read_inputs
from songlake.streaming import log_stream


def _same(a, b):
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


@pytest.fixture(scope="module")
def landed(spark, small_dir, tmp_path_factory):
    log, catalog = read_inputs(spark, small_dir)
    work = tmp_path_factory.mktemp("stream")
    catalog.write.json(str(work / "cat" / "song_data"))
    pipeline.load_song_catalog(spark, str(work / "cat"), str(work / "catalog_out"))
    batches = log.withColumn("_b", F.floor(F.rand(3) * 3))
    paths = {"fact": str(work / "fact"), "hourly": str(work / "hourly"), "sessions": str(work / "sessions")}
    for i in range(3):
        batches.where(F.col("_b") == i).drop("_b").write.json(str(work / "log_data" / f"arrival-{i}"))
        queries = [
            log_stream.start_songplays_ingest(spark, str(work / "log_data"), str(work / "catalog_out"),
                                              paths["fact"], str(work / "ck_fact")),
            log_stream.start_plays_per_hour(spark, str(work / "log_data"), paths["hourly"], str(work / "ck_hour")),
            log_stream.start_session_pieces(spark, str(work / "log_data"), paths["sessions"], str(work / "ck_sess")),
        ]
        for q in queries:
            q.awaitTermination()
    # A restart with nothing new must change nothing.
    log_stream.start_songplays_ingest(spark, str(work / "log_data"), str(work / "catalog_out"), paths["fact"],
                                      str(work / "ck_fact")).awaitTermination()
    return log, catalog, paths


def test_streamed_fact_equals_batch_fact(spark, landed):
    log, catalog, paths = landed
    _same(log_stream.streamed_songplays(spark, paths["fact"]), star.build_fact(log, catalog))


def test_song_counts(spark, landed):
    log, catalog, paths = landed
    fact = star.build_fact(log, catalog)
    expected = fact.where(F.col("song_id").isNotNull()).groupBy("song_id").agg(F.count(F.lit(1)).alias("plays"))
    _same(log_stream.song_play_counts(log_stream.streamed_songplays(spark, paths["fact"])), expected)


def test_plays_per_hour(spark, landed):
    log, _, paths = landed
    plays = log.where((F.col("page") == "NextSong") & F.col("ts").isNotNull())
    expected = plays.groupBy(F.date_trunc("hour", F.timestamp_millis("ts")).alias("window_start")).agg(
        F.count(F.lit(1)).alias("plays"),
        F.count_distinct(F.when(F.col("userId") != "", F.col("userId"))).alias("listeners"),
    )
    _same(log_stream.plays_per_hour(spark, paths["hourly"]), expected)


def test_sessions_equal_one_pass(spark, landed):
    log, _, paths = landed
    _same(log_stream.activity_sessions(spark, paths["sessions"]), log_stream.gap_sessions(log))


def test_rows_of_an_earlier_part_are_left_out_in_one_shuffle(spark, small_dir):
    log, catalog = read_inputs(spark, small_dir)
    log = log.unionByName(log.where("page = 'NextSong'").limit(1).withColumns({"ts": F.lit(None).cast("long"), "location": F.lit(None).cast("string")}))
    fact = star.build_fact(log, catalog)
    known = fact.where("session_id % 2 = 0 OR start_time IS NULL").repartition(3).checkpoint()
    rest = star.songplays_fact(star.staged_plays(log), star.build_lookup(catalog), by_time=True, known=known)
    _same(rest, fact.where("session_id % 2 != 0 AND start_time IS NOT NULL"))
    plan = rest._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange rangepartitioning(start_time") == 1
    assert "Exchange hashpartitioning(start_time" not in plan
