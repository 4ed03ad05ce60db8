"""The artist walk against an exact linear solve, and the approximate reports against the
exact figures they estimate."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from songlake.analytics import fact_reports, graph, log_reports
from songlake.plans import star
from songlake.sources.tables import read_inputs


@pytest.fixture(scope="module")
def inputs(spark, small_dir):
    log, catalog = read_inputs(spark, small_dir)
    return log, star.build_fact(log, catalog).persist()


def test_artist_rank_matches_exact_solution(inputs):
    _, fact = inputs
    edges = graph.transition_edges(fact).collect()
    nodes = sorted({r.artist_id for r in fact.where(F.col("artist_id").isNotNull() & F.col("start_time").isNotNull())
                    .select("artist_id").distinct().collect()})
    index = {a: i for i, a in enumerate(nodes)}
    n, d = len(nodes), graph.DAMPING
    weights = np.zeros((n, n))
    for e in edges:
        weights[index[e.src], index[e.dst]] += e.weight
    out = weights.sum(axis=1)
    # Rows without out-edges jump uniformly; others follow edges in proportion to weight.
    transition = np.where(out[:, None] > 0, weights / np.where(out[:, None] > 0, out[:, None], 1), 1.0 / n)
    exact = np.linalg.solve(np.eye(n) - d * transition.T, np.full(n, (1 - d) / n))
    got = {r.artist_id: (r.score, r.rank) for r in graph.artist_influence_rank(fact).collect()}
    assert set(got) == set(nodes)
    assert abs(sum(s for s, _ in got.values()) - 1.0) < 1e-9
    for a, i in index.items():
        assert abs(got[a][0] - exact[i]) < 1e-6
    ranked = sorted(got.items(), key=lambda kv: kv[1][1])
    assert [r for _, (_, r) in ranked] == list(range(1, n + 1))
    assert all(ranked[i][1][0] >= ranked[i + 1][1][0] for i in range(n - 1))


def test_listener_estimates_within_bounds(inputs):
    _, fact = inputs
    exact = {r.song_id: r.n for r in fact.where(F.col("song_id").isNotNull()).groupBy("song_id")
             .agg(F.count_distinct("user_id").alias("n")).collect()}
    rows = fact_reports.approx_listeners_per_song(fact).collect()
    assert len(rows) == len(exact)
    inside = sum(1 for r in rows if abs(r.listeners_est - exact[r.song_id]) <= math.ceil(0.05 * exact[r.song_id]))
    assert inside >= 0.99 * len(rows)
    assert all(1 <= r.listeners_est <= r.plays for r in rows)


def test_length_quantiles_rank_error(inputs):
    log, _ = inputs
    plays = log.where((F.col("page") == "NextSong") & F.col("length").isNotNull())
    lengths = {}
    for r in plays.select("level", "length").collect():
        lengths.setdefault(r.level, []).append(r.length)
    for r in log_reports.approx_length_quantiles(log).collect():
        values = sorted(lengths[r.level])
        n = len(values)
        assert r.plays == n
        for q, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            assert v in values
            lo, hi = values.index(v), n - values[::-1].index(v)
            assert lo - 0.01 * n <= q * n <= hi + 0.01 * n


def test_sample_fractions(spark, data_root):
    log, _ = read_inputs(spark, str(data_root / "sf0.1"))
    sample = log_reports.plays_sample_by_level(log)
    counts = {r.level: r.n for r in log.where(F.col("page") == "NextSong").groupBy("level")
              .agg(F.count(F.lit(1)).alias("n")).collect()}
    kept = {r.level: r.n for r in sample.groupBy("level").agg(F.count(F.lit(1)).alias("n")).collect()}
    for level, f in log_reports.SAMPLE_FRACTIONS.items():
        n = counts[level]
        assert abs(kept.get(level, 0) - f * n) <= 4 * math.sqrt(n * f * (1 - f))
    assert sample.exceptAll(log).count() == 0
    again = log_reports.plays_sample_by_level(log)
    assert sample.exceptAll(again).count() == 0


def test_top_song_estimates_stay_within_their_bounds(spark):
    """Plays made up for the test: 30 songs over 20,000 that are played once."""
    song = F.when(F.col("id") % 3 == 0, F.concat(F.lit('"é" '), F.floor(F.sqrt(F.col("id") % 900)))).otherwise(F.col("id").cast("string"))
    artist = F.when(F.col("id") % 2 == 0, F.lit("a, b"))
    log = spark.range(0, 30_000, 1, 7).select(song.alias("song"), artist.alias("artist"), F.lit("NextSong").alias("page"))
    exact = {(r.song, r.artist): r["count"] for r in log.groupBy("song", "artist").count().collect()}
    for tracked, error in ((5_000, 0.001 * 30_000), (30_000, 0)):
        top = log_reports.approx_top_songs(log, tracked=tracked, groups=3).collect()
        assert [r.rank for r in top] == list(range(1, 11))
        assert all(0 <= r.plays_est - exact[r.song, r.artist] <= error for r in top)
        least = sorted(exact.values(), reverse=True)[9]
        assert {pair for pair, n in exact.items() if n > least + error} <= {(r.song, r.artist) for r in top}
    assert log_reports.approx_top_songs(log.limit(0)).count() == 0
