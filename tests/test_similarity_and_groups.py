"""Artist similarity and canonical song ids on small made-up tables."""

from __future__ import annotations

from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from songlake.analytics import catalog_reports, similarity


def _expected(listens: set[tuple[str, str]], k: int) -> list[tuple]:
    of = defaultdict(set)
    for artist, user in listens:
        of[artist].add(user)
    rows = []
    for artist, own in of.items():
        near = [(-len(own & other) / len(own | other), -len(own & other), name) for name, other in of.items() if name != artist and own & other]
        rows += [(artist, rank, name, -common) for rank, (_, common, name) in enumerate(sorted(near)[:k], 1)]
    return sorted(rows)


@pytest.mark.parametrize("busiest", [1, 5, 16])
def test_similar_artists_equal_a_full_comparison(spark, monkeypatch, busiest):
    monkeypatch.setattr(similarity, "BUSIEST", busiest)
    rng = np.random.default_rng(3)
    listens = {(f"AR{a:03}", "all") for a in range(120)}  # one listener plays everything
    listens |= {(f"AR{a:03}", f"u{u}") for u in range(60) for a in rng.integers(0, 120, 1 + 40 // (u + 1))}
    listens |= {("ARx", "lonely")}
    fact = spark.createDataFrame([*listens, *list(listens)[:50], (None, "u1"), ("AR000", ""), ("AR001", None)], "artist_id string, user_id string")
    found = similarity.artist_similarity(fact, k=4).collect()
    assert sorted((r.artist_id, r.rank, r.similar_artist_id, r.common_listeners) for r in found) == _expected(listens, 4)


def test_pairs_of_artists_stay_in_their_task(spark, monkeypatch):
    """Small blocks give the same result, and each artist leaves a pair of blocks with k others at most."""
    monkeypatch.setattr(similarity, "BLOCK_SIZE", 50)
    listens = {(f"AR{a:03}", f"u{(a * 7 + step * step) % 40}") for a in range(90) for step in range(12)}
    fact = spark.createDataFrame([*listens], "artist_id string, user_id string")
    found = similarity.artist_similarity(fact, k=3).collect()
    assert sorted((r.artist_id, r.rank, r.similar_artist_id, r.common_listeners) for r in found) == _expected(listens, 3)
    artists = fact.groupBy("artist_id").agg(F.lit(0).cast("long").alias("busy"), F.count("*").alias("listeners"))
    blocks = -(-len(listens) // 50)
    assert similarity._by_blocks(fact, artists, 3).count() <= 90 * blocks * 3


def test_a_chain_of_a_hundred_ids_is_one_song(spark):
    rows = [(f"SO{i:03}", f"title {j}", "Ann", 1.0) for i in range(100) for j in (i, i + 1)]
    rows += [("SOa", " Élan", "Bo ", 2.0), ("SOb", "élan ", "BO", 2.0), ("SOc", "élan", "Bo", 2.5), ("SOd", None, "Bo", 2.0), ("SOe", None, "Bo", 2.0)]
    lookup = spark.createDataFrame(rows, "song_id string, title string, artist_name string, duration double")
    found = {tuple(row) for row in catalog_reports.canonical_song_ids(lookup, lookup).collect()}
    chain = {(f"SO{i:03}", "SO000", 100) for i in range(100)}
    assert found == chain | {("SOa", "SOa", 2), ("SOb", "SOa", 2)} | {(s, s, 1) for s in ("SOc", "SOd", "SOe")}
