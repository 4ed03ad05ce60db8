"""Late catalog records and erased users leave the tables as a full rebuild would."""

from __future__ import annotations

import gzip
import json
from pathlib import Path

import pytest

from songlake.plans import pipeline, star
from songlake.sinks.parquet import read_back
from songlake.sources.json_scan import GZIP_INPUT, scan_log_json
from songlake.sources.tables import read_inputs

TABLES = ("songs", "artists", "users", "songplays", "time")


def _write(log, catalog, root: str) -> str:
    if catalog is not None:
        catalog.repartition(2).write.json(f"{root}/song_data")
    if log is not None:
        log.repartition(5, "sessionId").write.json(f"{root}/log_data")
    return root


def _expected(log, catalog) -> dict:
    fact = star.build_fact(log, catalog)
    return {"songs": star.songs_dimension(catalog), "artists": star.artists_dimension(catalog), "users": star.users_dimension(log), "songplays": fact, "time": star.time_dimension(fact)}


def _assert_tables(spark, out: str, expected: dict) -> None:
    for name, rows in expected.items():
        written = read_back(spark, out, name)
        assert written.exceptAll(rows).isEmpty() and rows.exceptAll(written).isEmpty(), name


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def inputs(request, spark, data_root):
    return read_inputs(spark, str(data_root / request.param))


@pytest.fixture(scope="module")
def small(spark, small_dir):
    return read_inputs(spark, small_dir)


def _files_naming(root: Path, users: set[str]) -> list[Path]:
    return [path for path in root.rglob("*.json") for line in path.read_text().splitlines() if line.strip() and json.loads(line).get("userId") in users]


def test_users_of_a_replaced_log_stay_gone(spark, small, tmp_path):
    log, catalog = small
    out = str(tmp_path / "out")
    pipeline.refresh_star_schema(spark, _write(log, catalog, str(tmp_path / "a")), out)
    pipeline.refresh_star_schema(spark, _write(log.where("page != 'NextSong'"), catalog, str(tmp_path / "b")), out)
    batch = log.where("userId = '1'")
    pipeline.merge_log_batch(spark, _write(batch, None, str(tmp_path / "c")), out)
    _assert_tables(spark, out, {"users": star.users_dimension(batch)})


def test_half_written_state_is_not_read(spark, small, tmp_path):
    log, catalog = small
    out = str(tmp_path / "out")
    pipeline.refresh_star_schema(spark, _write(log.where("userId != '1'"), catalog, str(tmp_path / "a")), out)
    state = pipeline.users_state_copies(spark, out)[0]
    half = next(Path(out, pipeline.USERS_STATE_DIR, slot) for slot in pipeline.USERS_STATE_SLOTS if not Path(out, pipeline.USERS_STATE_DIR, slot).exists())
    state.limit(1).write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false").parquet(str(half))
    pipeline.merge_log_batch(spark, _write(log.where("userId = '1'"), None, str(tmp_path / "b")), out)
    _assert_tables(spark, out, {"users": star.users_dimension(log.where("userId IS NOT NULL"))})
