"""The match repair and the upgrade funnel on small made-up rows with one case each."""

from __future__ import annotations

from songlake.analytics.fact_reports import catalog_match_repair
from songlake.analytics.log_reports import session_funnel_by_level


def test_repair_names_what_kept_a_play_from_its_song(spark):
    lookup = spark.createDataFrame(
        [("S1", "Blue Sky", "Ann", 100.0, "k1"), ("S2", "blue sky ", "ANN", 100.005, "k2"), ("S3", "Rain", "Bo", 50.0, "k3")],
        "song_id string, title string, artist_name string, duration double, match_key string",
    )
    plays = [
        ("BLUE SKY", "ann", 100.0, "a"), ("BLUE SKY", "ann", 100.0, "a"),  # text, on two songs
        ("Rain", "Bo", 50.004, "b"),  # length
        ("rain", "Bo", 50.004, "c"),  # both
        ("Rain", "Bo", 50.02, "d"),  # too far
        ("Rain", "Bo", 50.0, "k3"),  # matched as it is
        (None, "Bo", 50.0, None),
    ]
    staged = spark.createDataFrame(plays, "song string, artist string, length double, match_key string")
    got = {(r.song, r.length): (r.cause, r.song_ids, r.plays) for r in catalog_match_repair(staged, lookup).collect()}
    assert got == {
        ("BLUE SKY", 100.0): ("text", ["S1", "S2"], 2),
        ("Rain", 50.004): ("length", ["S3"], 1),
        ("rain", 50.004): ("both", ["S3"], 1),
    }


def test_funnel_counts_a_submit_only_after_the_upgrade_page(spark):
    rows = [
        ("u", 1, 10, 0, "free", "Home"), ("u", 1, 20, 1, "free", "Upgrade"), ("u", 1, 30, 2, "paid", "Submit Upgrade"),
        ("u", 2, 10, 0, "free", "Submit Upgrade"), ("u", 2, 20, 1, "free", "Upgrade"),
        ("v", 1, 10, 5, "free", "Home"), ("v", 1, 10, None, "paid", "Home"),
        ("w", 1, 10, 0, "free", "Home"), ("w", 1, 10, 0, "paid", "Home"),
        ("", 1, 10, 0, "free", "Upgrade"), ("x", 1, None, 0, "free", "Upgrade"),
    ]
    log = spark.createDataFrame(rows, "userId string, sessionId long, ts long, itemInSession long, level string, page string")
    got = sorted(tuple(r) for r in session_funnel_by_level(log).collect())
    assert got == [("free", 3, 2, 1, 2 / 3, 0.5), ("paid", 1, 0, 0, 0.0, None)]
