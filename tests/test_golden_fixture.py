"""The star tables on a hand-written catalog and log that exercise every sharp edge of the
job: duplicates, an artist with two locations, a false text-key match, a key shared by two
songs, NULL keys, a renamed user, a NULL time, and a year boundary in ISO weeks."""

from __future__ import annotations

import datetime as dt

import pytest

from songlake.plans import star
from songlake.schemas import LOG_SCHEMA, SONG_SCHEMA

# Made-up catalog rows for the test: (song_id, title, artist_id, artist_name, location, duration, year).
CATALOG = [
    ("SO1", "Intro", "AR1", "Alpha", "Oslo", 200.0, 2001),
    ("SO1", "Intro", "AR1", "Alpha", "Oslo", 200.0, 2001),
    ("SO2", "Outro", "AR1", "Alpha", "", 180.5, 0),
    ("SO3", "ab", "AR2", "c", "Rome", 100.25, 1999),
    ("SO4", "Twin", "AR3", "Gamma", "Lima", 90.0, 2001),
    ("SO5", "Twin", "AR3", "Gamma", "Lima", 90.0, 2005),
    ("SO6", "Orphan", None, "Nobody", None, 60.0, None),
]
# Made-up log rows: (page, userId, first, last, gender, level, sessionId, song, artist, length, ts).
EVENTS = [
    ("NextSong", "1", "Ann", "Lee", "F", "free", 10, "Intro", "Alpha", 200.0, 1542241826796),
    ("NextSong", "1", "Ann", "Lee", "F", "free", 10, "Intro", "Alpha", 200.0, 1542241826796),
    ("NextSong", "1", "Ann", "Lee", "F", "paid", 11, "a", "bc", 100.25, 1542499200000),
    ("Home", "1", "Ann", "Lee", "F", "free", 12, None, None, None, 1546300800001),
    ("NextSong", "2", "Bob", "Ray", "M", "free", 20, "Twin", "Gamma", 90.0, 1546214400000),
    ("NextSong", "2", "Bob", "Roy", "M", "paid", 21, "Intro", "Alpha", None, 1546300800000),
    ("NextSong", "3", "Cy", "Fox", "F", "free", 30, "Orphan", "Nobody", 60.0, 1542241826796),
    ("Home", "", None, None, None, "free", 40, None, None, None, 1542241900000),
    ("NextSong", "3", "Cy", "Fox", "F", "paid", 31, "intro", "Alpha", 200.0, None),
]


def _catalog(spark):
    rows = [
        {"song_id": s, "title": t, "artist_id": a, "artist_name": n, "artist_location": loc, "duration": d,
         "year": y, "num_songs": 1, "artist_latitude": None, "artist_longitude": None}
        for s, t, a, n, loc, d, y in CATALOG
    ]
    return spark.createDataFrame(rows, SONG_SCHEMA)


def _log(spark):
    rows = [
        {"page": p, "userId": u, "firstName": f, "lastName": ln, "gender": g, "level": lv, "sessionId": sid,
         "song": s, "artist": a, "length": length, "ts": ts, "auth": "Logged In", "itemInSession": 0,
         "location": "Town, ST", "method": "PUT", "registration": None, "status": 200, "userAgent": "agent"}
        for p, u, f, ln, g, lv, sid, s, a, length, ts in EVENTS
    ]
    return spark.createDataFrame(rows, LOG_SCHEMA)


@pytest.fixture(scope="module")
def tables(spark):
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    catalog, log = _catalog(spark), _log(spark)
    songs, artists = star.songs_dimension(catalog), star.artists_dimension(catalog)
    lookup = star.song_lookup(songs, artists)
    staged = star.staged_plays(log)
    fact = star.songplays_fact(staged, lookup)
    return {
        "songs": songs, "artists": artists, "lookup": lookup, "plays": staged, "users": star.users_dimension(log),
        "fact": fact, "time": star.time_dimension(fact), "time_unique": star.time_unique(fact),
        "columns": star.songplays_column_match(staged, lookup),
    }


def test_row_counts(tables):
    counts = {name: df.count() for name, df in tables.items()}
    assert counts == {"songs": 6, "artists": 5, "lookup": 7, "plays": 7, "users": 4, "fact": 7, "time": 7,
                      "time_unique": 4, "columns": 7}


def test_users_keep_level_of_latest_play(tables):
    got = sorted(tuple(r) for r in tables["users"].collect())
    assert got == [("1", "Ann", "Lee", "F", "paid"), ("2", "Bob", "Ray", "M", "free"),
                   ("2", "Bob", "Roy", "M", "paid"), ("3", "Cy", "Fox", "F", "free")]



def test_fact_rows(tables):
    from pyspark.sql import functions as F

    rows = tables["fact"].select(F.unix_millis("start_time").alias("ms"), "user_id", "song_id", "artist_id",
                                 "month", "year").collect()
    got = sorted((tuple(r) for r in rows), key=lambda r: (r[0] is None, r[0] or 0, r[1], r[2] or ""))
    assert got == [
        (1542241826796, "1", "SO1", "AR1", 11, 2018),
        (1542241826796, "3", None, None, 11, 2018),
        (1542499200000, "1", "SO3", "AR2", 11, 2018),
        (1546214400000, "2", "SO4", "AR3", 12, 2018),
        (1546214400000, "2", "SO5", "AR3", 12, 2018),
        (1546300800000, "2", None, None, 1, 2019),
        (None, "3", None, None, None, None),
    ]


def test_time_parts(tables):
    from pyspark.sql import functions as F

    rows = tables["time"].select(F.unix_millis("time_stamp").alias("ms"), "hour", "day", "weekofyear", "month",
                                 "year", "weekday").collect()
    got = sorted((tuple(r) for r in rows), key=lambda r: (r[0] is None, r[0] or 0))
    assert got == [
        (1542241826796, 0, 319, 46, 11, 2018, 5),
        (1542241826796, 0, 319, 46, 11, 2018, 5),
        (1542499200000, 0, 322, 46, 11, 2018, 1),
        (1546214400000, 0, 365, 1, 12, 2018, 2),
        (1546214400000, 0, 365, 1, 12, 2018, 2),
        (1546300800000, 0, 1, 1, 1, 2019, 3),
        (None, None, None, None, None, None, None),
    ]


def test_column_match_drops_false_text_match(tables):
    from pyspark.sql import functions as F

    e3 = tables["columns"].where(F.unix_millis("start_time") == 1542499200000).collect()
    assert [(r.song_id, r.artist_id) for r in e3] == [(None, None)]


def test_level_tie_prefers_paid(spark):
    rows = [
        {"page": "NextSong", "userId": "9", "firstName": "T", "lastName": "Ie", "gender": "F", "level": lv,
         "ts": 1542241826796, "itemInSession": i}
        for i, lv in enumerate(["free", "paid"])
    ]
    log = spark.createDataFrame(rows, LOG_SCHEMA)
    assert [r.level for r in star.users_dimension(log).collect()] == ["paid"]
    assert [r.level for r in star.users_unique_by_id(log).collect()] == ["paid"]


def test_surrogate_key_is_unique_and_stable(spark, tables):
    ids = star.songplays_with_id(tables["fact"]).select("songplay_id").collect()
    again = star.songplays_with_id(tables["fact"].repartition(3)).select("songplay_id").collect()
    assert len({r[0] for r in ids}) == len(ids) == 7
    assert sorted(r[0] for r in ids) == sorted(r[0] for r in again)
