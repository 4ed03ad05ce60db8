"""Peaks, weekly snapshots and payout shares on plays made up for the test."""

from __future__ import annotations

from datetime import datetime

import pytest

from songlake.analytics.audience import HOUR_MS, artist_payout_shares, peak_listeners


def test_peaks_of_touching_overlapping_and_long_plays(spark):
    plays = [
        ("a", 0, 10.9), ("b", 10_000, 5.0),  # b starts as a ends
        ("a", 12_000, 4.0), ("a", 13_000, 1.0), ("a", 13_000, 1.0),  # overlaps of one user count once
        ("c", 2 * HOUR_MS + 1, 7200.0), ("d", 3 * HOUR_MS - 5_000, 5.0),  # d ends as an hour begins
        ("e", 9 * HOUR_MS, 0.9), ("", 0, 50.0), (None, 0, 50.0), ("f", None, 50.0), ("f", 0, None),
    ]
    log = spark.createDataFrame([(*play, "NextSong") for play in plays], "userId string, ts long, length double, page string")
    found = sorted((r.hour_start.hour, r.peak_listeners, r.peak_at) for r in peak_listeners(log).collect())
    at = [datetime(1970, 1, 1, 0, 0, 12), datetime(1970, 1, 1, 2, 59, 55), datetime(1970, 1, 1, 3), datetime(1970, 1, 1, 4)]
    assert found == [(0, 2, at[0]), (2, 2, at[1]), (3, 1, at[2]), (4, 1, at[3])]


def test_shares_by_plays_and_by_listener(spark):
    rows = [("u", "x")] * 3 + [("u", "y"), ("v", "y")]
    fact = spark.createDataFrame(
        [(2018, 11, datetime(2018, 11, 5, 1, n), user, 1, artist, "paid") for n, (user, artist) in enumerate(rows)] * 2,
        "year int, month int, start_time timestamp, user_id string, session_id long, artist_id string, level string",
    )
    found = {r.artist_id: tuple(r)[3:] for r in artist_payout_shares(fact).collect()}
    assert found == {"x": pytest.approx((3, 1, 0.6, 0.375)), "y": pytest.approx((2, 2, 0.4, 0.625))}
