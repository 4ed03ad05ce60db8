"""Recursive JSON scans: which files are read, how bad lines parse, line numbers and the
quarantine of lines that cannot be loaded."""

from __future__ import annotations

import os

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import types as T

from songlake.sources import json_scan
from songlake.streaming import log_stream

# Made-up files for the test; bad lines are corrupted on purpose.
FILES = {
    "song_data/a/b/x.json": '{"song_id":26,"year":"bad"}\nnot json\n\n{"SONG_ID":"up","year":2,"z":1}\n'
                            '{"song_id":"ok","year":3}   \n',
    "song_data/a/year=2001/w.json": '{"song_id":"w","year":1}\n',
    "song_data/a/z.json.bak": '{"song_id":"bak"}\n',
    "song_data/a/_u.json": '{"song_id":"u"}\n',
    "song_data/.ck/y.json": '{"song_id":"y"}\n',
    "song_data/_tmp/t.json": '{"song_id":"t"}\n',
    "song_data/a/A.JSON": '{"song_id":"A"}\n',
    "song_data/_SUCCESS": "\n",
    "log_data/2018/11/e.json": '{"userId":"1","ts":1542241826796,"page":"NextSong"}\n'
                               '{"userId":"2","ts":"yesterday"}\n{"userId":"3","ts":1\n\n'
                               '{"UserId":"4","ts":5,"extra":{"x":[1]}}\n',
    "log_data/_day=1/h.json": '{"userId":"hidden"}\n',
    "log_data/notes.txt": "delivered late\n",
}


@pytest.fixture(scope="module")
def root(tmp_path_factory):
    base = tmp_path_factory.mktemp("landing")
    for rel, text in FILES.items():
        path = base / rel
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_text(text)
    return str(base)


def test_inventory_reads_only_visible_json_files(spark, root):
    got = {r.path: r.records for r in json_scan.json_file_inventory(spark, root).collect()}
    assert got == {"song_data/a/b/x.json": 4, "song_data/a/year=2001/w.json": 1, "log_data/2018/11/e.json": 4}


def test_song_scan_keeps_bad_lines_as_rows(spark, root):
    rows = json_scan.scan_song_json(spark, root)
    assert "year" in rows.columns and len(rows.columns) == 10
    got = sorted(((r.song_id, r.year) for r in rows.collect()), key=str)
    # A number in a text field keeps its text; text in a number field is NULL; a line that
    # is not JSON is an all-NULL row; keys are case-sensitive; partition-like folders add no column.
    assert got == sorted([("26", None), (None, None), (None, 2), ("ok", 3), ("w", 1)], key=str)


def test_log_scan_types(spark, root):
    rows = {(r.userId, r.ts) for r in json_scan.scan_log_json(spark, root).collect()}
    assert rows == {("1", 1542241826796), ("2", None), (None, None), (None, 5)}


def test_missing_folder_raises(spark, tmp_path):
    with pytest.raises(AnalysisException):
        json_scan.scan_song_json(spark, str(tmp_path / "nowhere")).count()


def test_corrupt_records_are_classified_with_line_numbers(spark, root):
    got = sorted((r.path, r.line_no, r.reason) for r in json_scan.corrupt_records(spark, root).collect())
    assert got == [
        ("log_data/2018/11/e.json", 2, "bad_type"),
        ("log_data/2018/11/e.json", 3, "not_json"),
        ("song_data/a/b/x.json", 1, "bad_type"),
        ("song_data/a/b/x.json", 2, "not_json"),
    ]


def test_quarantine_writes_bad_lines_and_loads_the_rest(spark, root, tmp_path):
    songs, logs = json_scan.quarantine_corrupt_records(spark, root, str(tmp_path / "q"))
    assert spark.read.parquet(str(tmp_path / "q")).count() == 4
    assert sorted(str(r.song_id) for r in songs.collect()) == ["None", "ok", "w"]
    assert logs.count() == 2


def test_file_sample_takes_first_files_by_path(spark, tmp_path):
    for i in range(7):
        folder = tmp_path / "song_data" / f"{(6 - i) % 7}"
        folder.mkdir(parents=True)
        (folder / f"f{i}.json").write_text('{"song_id": "s%d"}\n{"song_id": "t%d"}\n' % (i, i))
    rows = json_scan.scan_file_sample(spark, str(tmp_path), n=3)
    # Folders 0, 1, 2 hold files f6, f5, f4.
    assert sorted(r.song_id for r in rows.collect()) == ["s4", "s5", "s6", "t4", "t5", "t6"]
    assert os.path.isdir(tmp_path / "song_data")


def test_schema_copies_are_not_shared(spark, root):
    json_scan.corrupt_records(spark, root).count()
    from songlake.schemas import LOG_SCHEMA, SONG_SCHEMA

    assert len(SONG_SCHEMA.fields) == 10 and len(LOG_SCHEMA.fields) == 18
    assert isinstance(SONG_SCHEMA["year"].dataType, T.LongType)


def test_only_lines_of_one_object_are_records(spark, tmp_path):
    """Made-up lines: two objects, text after an object, lists, and a name that must be skipped."""
    lines = ['{"song_id":"A"}', '{"song_id":"B"}{"song_id":"C"}', '{"song_id":"D"} junk', '[{"song_id":"E"},{"song_id":"F"}]', "[]", "", ' {"song_id":"G","year":"x"} ']
    for folder in ("a b", "_x=1"):
        (tmp_path / "song_data" / folder).mkdir(parents=True)
        (tmp_path / "song_data" / folder / "one.json").write_text("\n".join(lines))
    (tmp_path / "log_data").mkdir()
    rows = json_scan.scan_song_json(spark, str(tmp_path)).collect()
    assert sorted(r.song_id or "" for r in rows) == ["", "", "", "", "A", "G"]
    assert [r.path for r in json_scan.json_file_inventory(spark, str(tmp_path)).collect()] == ["song_data/a b/one.json"]


def _lines(tmp_path, name: str, lines: list[str]) -> str:
    for dataset in ("song_data", "log_data"):
        (tmp_path / dataset).mkdir(exist_ok=True)
    (tmp_path / name).write_text("\n".join(lines) + "\n")
    return str(tmp_path)


def test_text_fields_take_texts_and_numbers_as_written(spark, tmp_path):
    values = {'"a"': "a", "1.50": "1.50", "1e3": "1e3", "-7": "-7", "12345678901234567890123456789012345678901234567890": "12345678901234567890123456789012345678901234567890",
              "true": None, '{"a":1}': None, "[1]": None, "null": None, '"true"': "true", '"\\"title\\": 5"': '"title": 5'}
    root = _lines(tmp_path, "song_data/x.json", [f'{{"year":{n},"title": {value},"artist_name":"n"}}' for n, value in enumerate(values)])
    got = {row.year: row.title for row in json_scan.scan_song_json(spark, root).collect()}
    assert got == dict(enumerate(values.values()))
    bad = sorted((row.line_no, row.reason) for row in json_scan.corrupt_records(spark, root).collect())
    assert bad == [(n + 1, "bad_type") for n, value in enumerate(values) if value in ("true", '{"a":1}', "[1]")]


def test_line_numbers_go_on_over_the_splits_of_a_file(spark, tmp_path):
    root = _lines(tmp_path, "log_data/x.json", ["not json" if n % 7 == 3 else "" if n % 7 == 5 else f'{{"ts":{n}}}' for n in range(1, 500)])
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "300")
    try:
        assert json_scan.scan_lines(spark, root).rdd.getNumPartitions() > 5
        found = json_scan.corrupt_records(spark, root).collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    assert sorted(row.line_no for row in found) == [n for n in range(1, 500) if n % 7 == 3]


def test_streams_read_what_scans_read(spark, root, tmp_path):
    stream = log_stream.log_stream(spark, f"{root}/log_data")
    stream.writeStream.format("parquet").option("checkpointLocation", str(tmp_path / "c")).trigger(availableNow=True).start(str(tmp_path / "out")).awaitTermination()
    streamed, scanned = spark.read.parquet(str(tmp_path / "out")), json_scan.scan_log_json(spark, root)
    assert sorted(map(str, streamed.collect())) == sorted(map(str, scanned.collect()))
