"""The load job: catalog stage, log stage, full refresh and incremental log merge.

Each stage parses its JSON exactly once. The parsed rows are staged as Parquet in the shared
scratch folder (``spark.checkpoint.dir``), which cuts lineage and lets every table of the
stage read only the columns it needs; input row counts come from the staged files' footers,
so counting costs no extra pass over the JSON. A stage checks its input before touching any
output table, so an empty or missing input never replaces good tables with empty ones.
"""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from songlake.plans import star
from songlake.schemas import FACT_TUPLE, SONGPLAYS_COLUMNS, SONGS_SCHEMA, USER_IDENTITY
from songlake.session import scratch_path, use_utc
from songlake.sinks.parquet import read_back, table_path, write_parquet
from songlake.sources.json_scan import scan_file_sample, scan_log_json, scan_song_json

COUNTS_SCHEMA = "table_name string, row_count bigint"
USERS_STATE_DIR = "_state/users_latest"
USERS_STATE_SLOTS = ("a", "b")


class EmptyInputError(ValueError):
    """An input folder holds no records; the stage refuses to overwrite its tables."""


def stage_rows(df: DataFrame, name: str, spark: SparkSession) -> tuple[DataFrame, int, str]:
    """Write ``df`` once to a fresh scratch folder; return the staged rows read back, their
    number (from the Parquet footers) and the folder."""
    path = scratch_path(spark, name)
    df.write.mode("overwrite").option("compression", "zstd").parquet(path)
    staged = spark.read.schema(df.schema).parquet(path)
    return staged, staged.count(), path


def drop_scratch(spark: SparkSession, path: str) -> None:
    """Remove a scratch folder that this run created, on whatever storage it lies."""
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    folder.getFileSystem(spark._jsc.hadoopConfiguration()).delete(folder, True)


def refuse_empty(records: DataFrame, what: str) -> None:
    if records.isEmpty():
        raise EmptyInputError(f"the {what} input holds no records")


def _users_state_slots(spark: SparkSession, output_root: str) -> dict[str, int]:
    """The two folders that may hold each identity's latest play, and when their last write was
    completed (-1: never). The one written last comes first."""
    written = {}
    for slot in USERS_STATE_SLOTS:
        path = f"{output_root.rstrip('/')}/{USERS_STATE_DIR}/{slot}"
        mark = spark._jvm.org.apache.hadoop.fs.Path(f"{path}/_SUCCESS")
        files = mark.getFileSystem(spark._jsc.hadoopConfiguration())
        written[path] = files.getFileStatus(mark).getModificationTime() if files.exists(mark) else -1
    return dict(sorted(written.items(), key=lambda item: -item[1]))


def write_users_state(state: DataFrame, output_root: str) -> DataFrame:
    """Write each identity's latest play and return it, read back. It replaces the older of two
    copies, so a write that fails loses nothing, and a merge reads one copy only."""
    path = [*_users_state_slots(state.sparkSession, output_root)][-1]
    write_parquet(state, path)
    return state.sparkSession.read.schema(state.schema).parquet(path)


def users_state_copies(spark: SparkSession, output_root: str) -> list[DataFrame]:
    """The complete copies, the latest first. Which one that is does not depend on their rows, as a
    log without plays leaves none."""
    return [spark.read.parquet(path) for path, written in _users_state_slots(spark, output_root).items() if written >= 0]


def _count(spark: SparkSession, output_root: str, table: str) -> int:
    return read_back(spark, output_root, table).count()


def _counts_frame(spark: SparkSession, counts: list[tuple[str, int]]) -> DataFrame:
    return spark.createDataFrame(counts, COUNTS_SCHEMA)


# --- catalog stage -----------------------------------------------------------------------


def build_catalog_tables(
    spark: SparkSession,
    song_raw: DataFrame,
    output_root: str,
    allow_empty: bool = False,
    songs_partition: tuple[str, ...] = ("year",),
    one_file_per_folder: bool = True,
) -> tuple[list[tuple[str, int]], DataFrame, DataFrame]:
    """Build songs and artists from parsed catalog records and write them.

    Songs go one file per partition folder by default; with ``one_file_per_folder`` False a
    large folder (the unknown year holds a large share of the catalog) is split over
    several tasks and files instead of one. Returns the row counts and the two written
    tables, read back, for the log stage."""
    staged, raw_rows, scratch = stage_rows(song_raw, "catalog-stage", spark)
    try:
        if raw_rows == 0 and not allow_empty:
            raise EmptyInputError("the catalog input holds no records")
        write_parquet(
            star.songs_dimension(staged),
            table_path(output_root, "songs"),
            partition_by=songs_partition,
            one_file_per_folder=one_file_per_folder,
        )
        write_parquet(star.artists_dimension(staged), table_path(output_root, "artists"))
    finally:
        drop_scratch(spark, scratch)
    songs = read_back(spark, output_root, "songs")
    artists = read_back(spark, output_root, "artists")
    counts = [("song_raw", raw_rows), ("songs", songs.count()), ("artists", artists.count())]
    return counts, songs, artists


def load_song_catalog(
    spark: SparkSession, input_root: str, output_root: str, allow_empty: bool = False
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Catalog stage: read ``song_data/`` JSON, write songs (by year) and artists.

    Returns (row counts, songs, artists); the two tables are handed to the log stage."""
    use_utc(spark)
    counts, songs, artists = build_catalog_tables(spark, scan_song_json(spark, input_root), output_root, allow_empty)
    return _counts_frame(spark, counts), songs, artists


def trial_catalog_load(spark: SparkSession, input_root: str, output_root: str, n: int = 50) -> DataFrame:
    """Development run of the catalog stage on the first ``n`` catalog files: songs are
    written by year and then artist, artists as usual. Returns the songs read back."""
    use_utc(spark)
    sample = scan_file_sample(spark, input_root, n)
    build_catalog_tables(spark, sample, output_root, songs_partition=("year", "artist_id"))
    path = table_path(output_root, "songs")
    return spark.read.schema(SONGS_SCHEMA).parquet(path).select(*SONGS_SCHEMA.fieldNames())


# --- log stage ---------------------------------------------------------------------------

_USERS_STATE_COLS = [*USER_IDENTITY, "ts", "level"]


def _users_state(plays: DataFrame) -> DataFrame:
    """Per identity, the sort key and level of its latest play: the users table plus the
    ``ts`` needed to merge later batches."""
    return star.latest_levels(plays).select(*_USERS_STATE_COLS)


def log_staging(log_raw: DataFrame) -> DataFrame:
    """Every log row with the columns users and songplays need; the builders apply the play
    filter, which the staged Parquet answers from its column statistics. Rows of one browser and place
    lie together, as their long texts then take little room in the staged files and in the shuffle that
    matches plays with the catalog."""
    return log_raw.select(
        "page", "userId", "firstName", "lastName", "gender", "level", "ts", "sessionId", "location",
        "userAgent", "song", "artist", "length",
    ).sortWithinPartitions("userAgent", "location", "userId")


def build_log_tables(
    spark: SparkSession,
    log_raw: DataFrame,
    output_root: str,
    songs: DataFrame,
    artists: DataFrame,
    allow_empty: bool = False,
) -> list[tuple[str, int]]:
    """Build users, songplays and time from parsed log records and write them."""
    staged, raw_rows, scratch = stage_rows(log_staging(log_raw), "log-stage", spark)
    plays = star.song_plays(staged)
    try:
        if raw_rows == 0 and not allow_empty:
            raise EmptyInputError("the activity log input holds no records")
        state = write_users_state(_users_state(plays), output_root)
        write_parquet(state.select(*USER_IDENTITY, "level"), table_path(output_root, "users"))
        fact = star.songplays_fact(star.staged_plays(plays), star.song_lookup(songs, artists), by_time=True)
        write_parquet(fact.select(*SONGPLAYS_COLUMNS), table_path(output_root, "songplays"), ("year", "month"), arrange=False)
        written = read_back(spark, output_root, "songplays")
        write_parquet(star.time_dimension(written), table_path(output_root, "time"), ("year", "month"), arrange=False)
    finally:
        drop_scratch(spark, scratch)
    return [
        ("log_raw", raw_rows),
        ("users", _count(spark, output_root, "users")),
        ("songplays", _count(spark, output_root, "songplays")),
        ("time", _count(spark, output_root, "time")),
    ]


def load_activity_log(
    spark: SparkSession,
    input_root: str,
    output_root: str,
    songs: DataFrame,
    artists: DataFrame,
    allow_empty: bool = False,
) -> DataFrame:
    """Log stage: read ``log_data/`` JSON, write users, songplays and time (by year, month)."""
    use_utc(spark)
    counts = build_log_tables(spark, scan_log_json(spark, input_root), output_root, songs, artists, allow_empty)
    return _counts_frame(spark, counts)


def refresh_star_schema(
    spark: SparkSession, input_root: str, output_root: str, songs_one_file_per_year: bool = True
) -> DataFrame:
    """Full refresh: catalog stage, then log stage; returns the row count of every input and
    output table. Input and output roots are URIs (local folder, ``file://``, ``s3a://``...);
    the scheme alone chooses the storage and credentials come from the deployment. Both inputs
    are looked at before the first write, so a refused run leaves all tables as they were."""
    use_utc(spark)
    catalog, log = scan_song_json(spark, input_root), scan_log_json(spark, input_root)
    refuse_empty(catalog, "catalog")
    refuse_empty(log, "activity log")
    cat_counts, songs, artists = build_catalog_tables(spark, catalog, output_root, one_file_per_folder=songs_one_file_per_year)
    log_counts = build_log_tables(spark, log, output_root, songs, artists)
    return _counts_frame(spark, cat_counts + log_counts)


# --- incremental merge -------------------------------------------------------------------


def null_safe_join(left: DataFrame, right: DataFrame, cols: list[str], how: str) -> DataFrame:
    """A 'left_semi' or 'left_anti' join on ``cols`` in which NULL equals NULL."""
    other = right.select(*[F.col(c).alias(f"_r_{c}") for c in cols])
    same = reduce(and_, (F.col(c).eqNullSafe(F.col(f"_r_{c}")) for c in cols))
    return left.join(other, same, how)


def in_months(months: list[tuple]) -> F.Column:
    cond = F.lit(False)
    for y, m in months:
        y_ok = F.col("year").isNull() if y is None else F.col("year") == y
        m_ok = F.col("month").isNull() if m is None else F.col("month") == m
        cond = cond | (y_ok & m_ok)
    return cond


def merge_log_batch(spark: SparkSession, batch_root: str, output_root: str) -> DataFrame:
    """Merge one new batch of log JSON (under ``<batch_root>/log_data``) into star tables that
    an earlier load wrote under ``output_root``, so the result equals a full rebuild.

    Users are upserted on their four identity fields (the latest play overall wins, 'paid'
    on ties). Fact rows not already present are appended, with their time rows, touching only
    the months they fall in; a repeated batch therefore changes nothing. Time rows of these
    months are written anew from the fact, so a merge that stopped anywhere is put right by
    running it again. Returns the users table after the merge.
    """
    use_utc(spark)
    root = output_root.rstrip("/")
    songs = read_back(spark, root, "songs")
    artists = read_back(spark, root, "artists")
    staged, _, scratch = stage_rows(log_staging(scan_log_json(spark, batch_root)), "merge-batch", spark)
    plays = star.song_plays(staged)
    staged_paths = [scratch]
    try:
        # Users: previous state and the batch's latest per identity, best of both.
        merged = _users_state(users_state_copies(spark, root)[0].unionByName(_users_state(plays)))
        new_state = write_users_state(merged, root)
        write_parquet(new_state.select(*USER_IDENTITY, "level"), table_path(root, "users"))

        # Fact and time: append only rows the fact does not hold yet, in the months touched.
        batch_fact = star.songplays_fact(star.staged_plays(plays), star.song_lookup(songs, artists))
        batch_fact, _, fact_scratch = stage_rows(batch_fact.select(*SONGPLAYS_COLUMNS), "merge-fact", spark)
        staged_paths.append(fact_scratch)
        months = [(r.year, r.month) for r in batch_fact.select("year", "month").distinct().collect()]
        if months:
            existing = read_back(spark, root, "songplays").where(in_months(months))
            fresh, n_fresh, fresh_scratch = stage_rows(null_safe_join(batch_fact, existing, FACT_TUPLE, "left_anti"), "merge-new", spark)
            staged_paths.append(fresh_scratch)
            if n_fresh:
                write_parquet(fresh, table_path(root, "songplays"), ("year", "month"), mode="append")
            months_of_fact = read_back(spark, root, "songplays").where(in_months(months))
            write_parquet(star.time_dimension(months_of_fact), table_path(root, "time"), ("year", "month"), only_these_folders=True)
    finally:
        for p in staged_paths:
            drop_scratch(spark, p)
    return read_back(spark, root, "users")
