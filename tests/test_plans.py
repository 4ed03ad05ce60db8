"""Plan shapes that matter at scale: pushed-down filters and pruned scans, no Python in the
hot path, no cartesian products, and partial aggregation before shuffles."""

from __future__ import annotations

import pytest

from songlake.analytics import log_reports, sequences
from songlake.plans import star
from songlake.sources.tables import read_inputs
from songlake.streaming import log_stream


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_staged_plays_scan_is_pruned_and_filtered(spark, small_dir):
    plan = _plan(star.staged_plays_job(spark, small_dir))
    assert "PushedFilters: [IsNotNull(page), EqualTo(page,NextSong)]" in plan
    assert "registration" not in plan.split("ReadSchema:")[1].split("\n")[0]


def test_core_tables_stay_in_the_jvm(spark, small_dir):
    for df in (star.songplays_fact_job(spark, small_dir), star.users_dimension_job(spark, small_dir),
               sequences.users_level_history_job(spark, small_dir), log_reports.churned_users_job(spark, small_dir)):
        plan = _plan(df)
        assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
        assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan


def test_latest_level_hashes_the_plays(spark, small_dir):
    """Only the rows left by a first aggregate may be sorted."""
    lines = _plan(star.users_dimension_job(spark, small_dir)).splitlines()
    aggregates = [line for line in lines if "Aggregate" in line]
    assert "HashAggregate" in aggregates[-1] and "HashAggregate" in aggregates[-2]
    assert not any("Window" in line for line in lines)


@pytest.mark.parametrize("job", [
    log_stream.gap_sessions_job, sequences.users_level_history_job, sequences.level_transitions_job,
    sequences.next_song_transitions_job, sequences.skipped_plays_job,
])
def test_ordered_sequences_scan_the_log_once(spark, small_dir, job):
    df = job(spark, small_dir)
    df.collect()
    final = _plan(df).split("== Initial Plan ==")[0]
    assert final.count("FileScan") == 1


def test_fact_for_monthly_folders_takes_one_shuffle_after_the_join(spark, small_dir):
    log, song = read_inputs(spark, small_dir)
    plan = _plan(star.songplays_fact(star.staged_plays(log), star.build_lookup(song), by_time=True))
    after_join = plan[: plan.index("Join")]
    assert after_join.count("Exchange") == 1 and "rangepartitioning(start_time" in after_join
