"""Compaction keeps every row, also after a run that broke off."""

from __future__ import annotations

import shutil
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from songlake.plans import compaction, star
from songlake.sinks.parquet import read_back, table_path
from songlake.sources.tables import read_inputs


def _rows(spark, root):
    return sorted(map(str, read_back(spark, root, "songplays").collect()))


@pytest.fixture()
def crowded(spark, small_dir, tmp_root):
    """A songplays table left by five loads."""
    fact = star.build_fact(*read_inputs(spark, small_dir)).persist()
    for load in range(5):
        part = fact.where(F.pmod(F.xxhash64(*fact.columns), F.lit(5)) == load)
        part.write.mode("append").option("compression", "gzip").partitionBy("year", "month").parquet(table_path(tmp_root, "songplays"))
    fact.unpersist()
    return tmp_root


def _files(root):
    return {file for file in Path(table_path(root, "songplays")).rglob("*.parquet")}


def test_one_file_a_month_and_nothing_to_do_again(spark, crowded):
    rows = _rows(spark, crowded)
    report = compaction.compact_songplays(spark, crowded).collect()
    assert all(r.files_after == 1 for r in report) and max(r.files_before for r in report) >= 5
    assert sum(r.row_count for r in report) == len(rows) and _rows(spark, crowded) == rows
    files = _files(crowded)
    assert {(r.files_before, r.files_after) for r in compaction.compact_songplays(spark, crowded).collect()} == {(1, 1)}
    assert _files(crowded) == files


def test_larger_months_get_several_files(spark, crowded, monkeypatch):
    rows = _rows(spark, crowded)
    monkeypatch.setattr(compaction, "FILE_BYTES", 4_000)
    monkeypatch.setattr(compaction, "NEW_FILE_BYTES", 16_000)
    report = compaction.compact_songplays(spark, crowded).collect()
    assert max(r.files_after for r in report) > 1
    assert all(r.files_after <= 1 + r.bytes_after // 4_000 for r in report)
    assert _rows(spark, crowded) == rows


def test_a_month_lost_by_a_broken_run_comes_back(spark, crowded, monkeypatch):
    rows = _rows(spark, crowded)
    write = compaction.write_months

    def break_off(rows, sizes, path, keep_others):
        if keep_others:
            shutil.rmtree(next(Path(path).glob("year=2018/month=*")))  # removed, but not yet replaced
            raise InterruptedError
        write(rows, sizes, path, keep_others)

    monkeypatch.setattr(compaction, "write_months", break_off)
    with pytest.raises(InterruptedError):
        compaction.compact_songplays(spark, crowded)
    assert len(_rows(spark, crowded)) < len(rows)
    monkeypatch.setattr(compaction, "write_months", write)
    assert all(r.files_after == 1 for r in compaction.compact_songplays(spark, crowded).collect())
    assert _rows(spark, crowded) == rows
