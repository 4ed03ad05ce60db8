"""Compare a Spark result with a DuckDB reference statement as multisets of rows."""

from __future__ import annotations

import math
from collections import Counter

import duckdb
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

TABLES = ("listen_events", "song_catalog", "landing_files")


def _norm(v):
    if isinstance(v, float):
        return "nan" if math.isnan(v) else v
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "tolist"):
        return _norm(v.tolist())
    return v


def spark_rows(df: DataFrame) -> Counter:
    cols = []
    for f in df.schema.fields:
        if isinstance(f.dataType, (T.TimestampType, T.TimestampNTZType)):
            cols.append(F.unix_micros(F.col(f.name).cast("timestamp")).alias(f.name))
        else:
            cols.append(F.col(f.name))
    return Counter(tuple(_norm(v) for v in r) for r in df.select(*cols).collect())


def duckdb_rows(sql: str, data_dir: str) -> tuple[list[str], Counter]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    rel = con.sql(sql)
    names, types = rel.columns, [str(t) for t in rel.types]
    exprs = [
        f'epoch_us("{n}") AS "{n}"' if t.startswith("TIMESTAMP") else f'"{n}"' for n, t in zip(names, types)
    ]
    rows = con.sql(f"SELECT {', '.join(exprs)} FROM ({sql})").fetchall()
    return names, Counter(tuple(_norm(v) for v in r) for r in rows)


def _split(rows: Counter) -> dict:
    """Group rows by their non-float values; floats of each group are kept sorted."""
    groups: dict = {}
    for row, n in rows.items():
        key = tuple(None if isinstance(v, float) else v for v in row)
        floats = tuple(v for v in row if isinstance(v, float))
        groups.setdefault(key, []).extend([floats] * n)
    return {k: sorted(v) for k, v in groups.items()}


def _close(a: tuple, b: tuple) -> bool:
    return all(math.isclose(x, y, rel_tol=1e-9, abs_tol=1e-9) for x, y in zip(a, b))


def assert_same(df: DataFrame, sql: str, data_dir: str) -> None:
    """Same column names and the same multiset of rows; doubles agree to 1e-9 (relative)."""
    names, expected = duckdb_rows(sql, data_dir)
    assert df.columns == names, (df.columns, names)
    got = spark_rows(df)
    exp_groups, got_groups = _split(expected), _split(got)
    missing = [k for k in exp_groups if k not in got_groups][:5]
    extra = [k for k in got_groups if k not in exp_groups][:5]
    assert not missing and not extra, f"missing {missing} extra {extra}"
    for key, exp_floats in exp_groups.items():
        got_floats = got_groups[key]
        assert len(exp_floats) == len(got_floats), (key, len(exp_floats), len(got_floats))
        for a, b in zip(exp_floats, got_floats):
            assert _close(a, b), (key, a, b)
