"""The newest-first numbering of plays: per user identity a permutation 1..n in descending
time, checked against a sorted walk; and the time conversions of a known instant."""

from __future__ import annotations

from collections import defaultdict

from pyspark.sql import functions as F

from songlake.plans import steps


def test_numbering_is_newest_first_per_identity(spark, odd_dir):
    rows = steps.window_row_number_job(spark, odd_dir).collect()
    groups = defaultdict(list)
    for r in rows:
        groups[(r.userId, r.firstName, r.lastName, r.gender)].append((r.row_number, r.ts))
    for members in groups.values():
        members.sort()
        assert [n for n, _ in members] == list(range(1, len(members) + 1))
        times = [t for _, t in members]
        known = [t for t in times if t is not None]
        assert known == sorted(known, reverse=True)
        assert times[: len(known)] == known


def test_time_conversions_of_a_known_instant(spark):
    df = spark.createDataFrame([(1546214400000, 90.0)], "ts long, length double")
    r = steps.time_conversions(df).select(
        "seconds", F.unix_millis("start_time").alias("ms"), "hour", "day", "weekofyear", "month", "year",
        "weekday", "length_text",
    ).first()
    assert tuple(r) == (1546214400.0, 1546214400000, 0, 365, 1, 12, 2018, 2, "90.0")
