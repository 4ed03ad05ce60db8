"""Weekly charts with gaps and re-entries, on plays made up for the test."""

from __future__ import annotations

from datetime import date, datetime, timedelta

from songlake.analytics.listening import weekly_song_chart


def test_places_over_gaps_and_returns(spark):
    monday = datetime(2018, 12, 31)
    weeks = {0: "aaab", 1: "bba", 3: "aac", 4: "cb"}  # nobody listened in week 2
    rows = [(song, f"u{n % 2}", monday + timedelta(weeks=week, hours=n)) for week, songs in weeks.items() for n, song in enumerate(songs)]
    fact = spark.createDataFrame([*rows, (None, "u", monday), ("a", "u", None)], "song_id string, user_id string, start_time timestamp")
    songs = spark.createDataFrame([("a", "A"), ("b", "B")], "song_id string, title string")
    found = {(row.week_start, row.rank): tuple(row)[2:] for row in weekly_song_chart(fact, songs, k=2).collect()}
    day = {week: date(2018, 12, 31) + timedelta(weeks=week) for week in weeks}
    assert found == {
        (day[0], 1): ("a", "A", 3, 2, None, 1, 1), (day[0], 2): ("b", "B", 1, 1, None, 2, 1),
        (day[1], 1): ("b", "B", 2, 2, 2, 1, 2), (day[1], 2): ("a", "A", 1, 1, 1, 1, 2),
        (day[3], 1): ("a", "A", 2, 2, None, 1, 3), (day[3], 2): ("c", None, 1, 1, None, 2, 1),
        (day[4], 1): ("b", "B", 1, 1, None, 1, 3), (day[4], 2): ("c", None, 1, 1, 2, 2, 2),
    }
