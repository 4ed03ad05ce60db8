"""Model outputs: churn scores with the held-out split, unplayed recommendations, segments."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from songlake.ml import churn
from songlake.plans import star
from songlake.sources.tables import read_inputs


@pytest.fixture(scope="module")
def data(spark, data_root):
    log, catalog = read_inputs(spark, str(data_root / "sf0.01"))
    return log, star.build_fact(log, catalog).persist()


def _auc(rows):
    pos = [r.churn_score for r in rows if r.label == 1]
    neg = [r.churn_score for r in rows if r.label == 0]
    wins = sum((p > n) + 0.5 * (p == n) for p in pos for n in neg)
    return wins / (len(pos) * len(neg))


def test_churn_scores(data):
    log, _ = data
    rows = churn.churn_classifier(log).collect()
    users = {r.userId for r in log.where((F.col("userId") != "") & F.col("ts").isNotNull()).select("userId").collect()}
    assert {r.userId for r in rows} == users
    assert all(0.0 <= r.churn_score <= 1.0 for r in rows)
    held = [r for r in rows if r.held_out]
    assert 0.05 * len(rows) <= len(held) <= 0.4 * len(rows)
    assert _auc(rows) >= 0.75


def test_churn_scores_do_not_read_the_log_again(data):
    log, _ = data
    plan = churn.churn_classifier(log)._jdf.queryExecution().toString()
    assert "listen_events" not in plan and "Join" not in plan


def test_cancellations_without_a_time_count(spark):
    rows = [("1", 1000, "NextSong"), ("1", None, "Cancellation Confirmation"), ("2", None, "Cancellation Confirmation"),
            ("3", None, "Home"), ("4", 1000, "Home"), ("4", None, "Home")]
    log = spark.createDataFrame([(*row, 1, "free", 2.0, "M") for row in rows],
                                "userId string, ts long, page string, sessionId long, level string, length double, gender string")
    found = {r.userId: (r.label, round(r.log_actions, 3)) for r in churn.churn_features(log).collect()}
    assert found == {"1": (1, 0.693), "2": (1, 0.0), "3": (0, 0.0), "4": (0, 0.693)}
