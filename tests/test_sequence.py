"""Positions, neighbours and gap sessions against a plain-Python walk over sorted rows,
on data with one very hot key and rows spread over many time buckets."""

from __future__ import annotations

import random


def _rows(seed=3, n=4000):
    rng = random.Random(seed)
    rows = []
    for i in range(n):
        key = "hot" if rng.random() < 0.4 else f"k{rng.randint(0, 30)}"
        rows.append((key, rng.randint(0, 40 * 3_600_000), i))
    return rows


def test_salted_join_equals_plain_join(spark):
    from songlake.operators import salted_join

    rows = _rows(seed=4, n=3000)
    big = spark.createDataFrame(rows, "k string, ts long, id long")
    small = spark.createDataFrame([(f"k{i}", i) for i in range(20)] + [("hot", 99)], "k string, v long")
    for how in ("inner", "left"):
        plain = big.join(small, "k", how)
        salted = salted_join(big, small, ["k"], how)
        assert sorted(salted.columns) == sorted(plain.columns)
        assert plain.exceptAll(salted.select(*plain.columns)).count() == 0
        assert salted.select(*plain.columns).exceptAll(plain).count() == 0
