"""The load job end to end over JSON written from the small test tables: row counts, reruns,
file splits, refusal of empty input, codecs, folder layout, overwrite and incremental merge."""

from __future__ import annotations

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from songlake.plans import pipeline, star
from songlake.schemas import LOG_SCHEMA
from songlake.sinks.parquet import read_back
from songlake.sources.tables import read_inputs

CUTOFF = 1546300800000  # 2019-01-01 UTC in epoch ms


def _write_input(spark, log, catalog, root, files=3):
    catalog.repartition(files).write.mode("overwrite").json(f"{root}/song_data")
    log.repartition(files).write.mode("overwrite").json(f"{root}/log_data")
    return root


@pytest.fixture(scope="module")
def small(spark, small_dir):
    return read_inputs(spark, small_dir)


@pytest.fixture(scope="module")
def refreshed(spark, small, tmp_path_factory):
    log, catalog = small
    root = _write_input(spark, log, catalog, str(tmp_path_factory.mktemp("in")))
    out = str(tmp_path_factory.mktemp("out"))
    counts = {r.table_name: r.row_count for r in pipeline.refresh_star_schema(spark, root, out).collect()}
    return root, out, counts


def test_counts_match_builders(small, refreshed):
    log, catalog = small
    _, _, counts = refreshed
    fact = star.build_fact(log, catalog)
    assert counts == {
        "song_raw": catalog.count(), "log_raw": log.count(),
        "songs": star.songs_dimension(catalog).count(), "artists": star.artists_dimension(catalog).count(),
        "users": star.users_dimension(log).count(), "songplays": fact.count(), "time": fact.count(),
    }


def test_written_rows_equal_builders(spark, small, refreshed):
    log, catalog = small
    _, out, _ = refreshed
    fact = star.build_fact(log, catalog)
    expected = {"songs": star.songs_dimension(catalog), "artists": star.artists_dimension(catalog),
                "users": star.users_dimension(log), "songplays": fact, "time": star.time_dimension(fact)}
    for table, df in expected.items():
        written = read_back(spark, out, table)
        assert written.exceptAll(df).count() == 0 and df.exceptAll(written).count() == 0, table


def test_rerun_with_other_split_gives_same_rows(spark, small, refreshed, tmp_path):
    log, catalog = small
    _, out, counts = refreshed
    root = _write_input(spark, log, catalog, str(tmp_path / "in"), files=7)
    out2 = str(tmp_path / "out")
    again = {r.table_name: r.row_count for r in pipeline.refresh_star_schema(spark, root, out2).collect()}
    assert again == counts
    for table in ("songs", "users", "songplays"):
        a, b = read_back(spark, out, table), read_back(spark, out2, table)
        assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_empty_and_missing_input_are_refused(spark, small, tmp_path):
    log, catalog = small
    root = str(tmp_path / "in")
    catalog.limit(0).write.json(f"{root}/song_data")
    log.write.json(f"{root}/log_data")
    with pytest.raises(pipeline.EmptyInputError):
        pipeline.refresh_star_schema(spark, root, str(tmp_path / "out"))
    with pytest.raises(AnalysisException):
        pipeline.refresh_star_schema(spark, str(tmp_path / "nowhere"), str(tmp_path / "out"))


def test_empty_log_leaves_all_tables(spark, small, refreshed, tmp_path):
    log, catalog = small
    root, out = str(tmp_path / "in"), str(tmp_path / "out")
    pipeline.refresh_star_schema(spark, _write_input(spark, log, catalog, str(tmp_path / "full")), out)
    before = {t: read_back(spark, out, t).count() for t in ("songs", "artists", "users", "songplays", "time")}
    catalog.limit(5).write.json(f"{root}/song_data")
    log.limit(0).write.json(f"{root}/log_data")
    with pytest.raises(pipeline.EmptyInputError):
        pipeline.refresh_star_schema(spark, root, out)
    assert {t: read_back(spark, out, t).count() for t in before} == before


def test_incremental_merge_equals_full_rebuild_and_is_idempotent(spark, small, tmp_path):
    log, catalog = small
    out = str(tmp_path / "out")
    first = log.where(F.col("ts") < CUTOFF)
    second = log.where((F.col("ts") >= CUTOFF) | F.col("ts").isNull())
    pipeline.refresh_star_schema(spark, _write_input(spark, first, catalog, str(tmp_path / "a")), out)
    batch = str(tmp_path / "b")
    second.repartition(2).write.json(f"{batch}/log_data")
    pipeline.merge_log_batch(spark, batch, out)
    fact = star.build_fact(log, catalog)
    expected = {"users": star.users_dimension(log), "songplays": fact, "time": star.time_dimension(fact)}

    def check():
        for table, df in expected.items():
            got = read_back(spark, out, table)
            assert got.exceptAll(df).count() == 0 and df.exceptAll(got).count() == 0, table

    check()
    pipeline.merge_log_batch(spark, batch, out)
    check()


def test_staged_log_rows_with_equal_texts_lie_together(spark):
    rows = [{"userAgent": f"browser {i % 3}", "location": f"town {i % 2}", "userId": str(i), "page": "NextSong"} for i in range(24)]
    staged = pipeline.log_staging(spark.createDataFrame(rows, LOG_SCHEMA).coalesce(1)).collect()
    assert len(staged) == 24
    texts = [(r.userAgent, r.location) for r in staged]
    assert sum(a != b for a, b in zip(texts, texts[1:])) == 5
