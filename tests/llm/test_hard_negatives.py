"""Hard negatives against a full comparison, on made-up vectors."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from songlake.llm import hard_negatives

SCHEMA = "vec_id long, embedding array<double>, label int, score string"


def made_up_rows() -> list[tuple]:
    rng = np.random.default_rng(9)
    centre = rng.standard_normal(13)
    vectors = centre + rng.standard_normal((400, 13)) * rng.choice([0.2, 1.5], (400, 1))
    vectors[100:160] = vectors[3]  # one vector, many times
    return [(i, v.tolist(), int(label), "x") for i, (v, label) in enumerate(zip(vectors, rng.integers(0, 4, 400)))]


def expected(rows: list[tuple], anchors: set[int]) -> list[tuple]:
    ids, labels = (np.array([row[i] for row in rows]) for i in (0, 2))
    vectors = np.array([[math.floor(256 * x) for x in row[1]] for row in rows])
    out = []
    for at in np.flatnonzero(np.isin(ids, list(anchors))):
        score = vectors @ vectors[at]
        order = np.lexsort([ids, -score])
        for positive in [i for i in order if labels[i] == labels[at] and i != at][:5]:
            fits = [i for i in order if labels[i] != labels[at] and 30 * score[positive] <= 100 * score[i] <= 90 * score[positive]]
            out += [(ids[at], ids[positive], rank, ids[i], score[positive], score[i]) for rank, i in enumerate(fits[:10], 1)]
    return sorted(out)


@pytest.mark.parametrize("anchors_at_once", [100, 7])
def test_negatives_equal_a_full_comparison(spark, anchors_at_once):
    rows = made_up_rows()
    odd = [(None, [1.0] * 13, 1, ""), (1000, None, 1, ""), (1001, [1.0] * 13, None, ""), (1002, [math.nan] * 13, 1, ""), (1003, [None] * 13, 1, ""), (1010, [], 1, ""), (1020, [2.0, 1.0], 1, "")]
    found = hard_negatives.mine_hard_negatives(spark.createDataFrame(rows + odd, SCHEMA), F.col("vec_id") % 10 == 0, anchors_at_once)
    assert sorted(map(tuple, found.collect())) == expected(rows, set(range(0, 400, 10)))


def test_lookups_equal_products():
    rng = np.random.default_rng(10)
    for low, high in ((0, 1), (-1, 1), (-300, 5), (-(1 << 24), 1 << 24)):
        anchors, rows = rng.integers(low, high, (5, 21)), rng.integers(low, high, (50, 21))
        assert (hard_negatives.scores(hard_negatives.subset_sums(anchors), hard_negatives.bit_planes(rows)) == rows @ anchors.T).all()


def test_no_vectors_no_rows(spark):
    none = spark.createDataFrame([], SCHEMA)
    assert hard_negatives.mine_hard_negatives(none, F.lit(True)).count() == 0
