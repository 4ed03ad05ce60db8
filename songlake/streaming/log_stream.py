"""Structured Streaming over the activity log as files land in ``log_data/``.

Every stream reads new JSON files with the fixed log schema and keeps its progress in a
checkpoint, so a stopped stream resumes where it left off. Sinks are written with
``foreachBatch`` and made idempotent, because a micro-batch may run again after a failure:

* the songplays fact appends only tuples it does not hold yet (they are grouped with those of
  the months the batch touches), so a replayed batch, or copies of a play arriving in different
  files, never add a row twice;
* per-hour counts and session pieces are written as one partition per batch id with dynamic
  partition overwrite, so a replay replaces its own partition.

No stream keeps unbounded state in Spark's state store and none drops late rows: results
are finished at read time by a small aggregation over the batch pieces, and a late row
lands in its own hour or session whenever it arrives.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from songlake.functions import epoch_ms_to_timestamp, is_known_user, is_play
from songlake.operators import merge_gaps
from songlake.plans import star
from songlake.plans.pipeline import in_months
from songlake.schemas import LOG_SCHEMA, SONGPLAYS_COLUMNS, SONGPLAYS_SCHEMA
from songlake.session import use_utc
from songlake.sinks.parquet import read_back, write_parquet
from songlake.sources.json_scan import records, stream_lines

SESSION_GAP_MS = 30 * 60 * 1000


def log_stream(spark: SparkSession, log_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """New activity records under ``log_dir`` (any depth, ``*.json``) as a stream."""
    return records(stream_lines(spark, log_dir, max_files_per_trigger), LOG_SCHEMA)


def _start(stream: DataFrame, handler, checkpoint: str, available_now: bool) -> StreamingQuery:
    writer = stream.writeStream.foreachBatch(handler).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


# --- songplays fact ----------------------------------------------------------------------


def start_songplays_ingest(
    spark: SparkSession,
    log_dir: str,
    catalog_root: str,
    fact_path: str,
    checkpoint: str,
    available_now: bool = True,
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Keep the songplays fact at ``fact_path`` current as log files land.

    ``catalog_root`` holds the songs and artists tables of the catalog stage, used as a fixed
    lookup. The fact is partitioned by year and month like the batch load writes it."""
    use_utc(spark)
    lookup = star.song_lookup(read_back(spark, catalog_root, "songs"), read_back(spark, catalog_root, "artists"))

    def handle(batch: DataFrame, batch_id: int) -> None:
        plays = star.staged_plays(batch).drop("ts", "length").persist()
        months = [tuple(r) for r in plays.select(F.year("start_time"), F.month("start_time")).distinct().collect()]
        if months:
            existing = spark.read.schema(SONGPLAYS_SCHEMA).parquet(fact_path).where(in_months(months))
            fresh = star.songplays_fact(plays, lookup, by_time=True, known=existing)
            write_parquet(fresh.select(*SONGPLAYS_COLUMNS), fact_path, ("year", "month"), mode="append", arrange=False)
        plays.unpersist()

    _ensure_table(spark, fact_path)
    return _start(log_stream(spark, log_dir, max_files_per_trigger), handle, checkpoint, available_now)


def _ensure_table(spark: SparkSession, fact_path: str) -> None:
    """Make sure the fact folder exists, so the first batch can read it: appending no rows
    creates it when missing and leaves an existing table untouched."""
    empty = spark.createDataFrame([], SONGPLAYS_SCHEMA)
    write_parquet(empty, fact_path, ("year", "month"), mode="append")


def streamed_songplays(spark: SparkSession, fact_path: str) -> DataFrame:
    """The songplays fact kept by :func:`start_songplays_ingest`."""
    return spark.read.schema(SONGPLAYS_SCHEMA).parquet(fact_path).select(*SONGPLAYS_COLUMNS)


def song_play_counts(fact: DataFrame) -> DataFrame:
    """Running play count per catalog song over the streamed fact."""
    return fact.where(F.col("song_id").isNotNull()).groupBy("song_id").agg(F.count(F.lit(1)).alias("plays"))


# --- plays per hour ----------------------------------------------------------------------


def _write_batch_part(df: DataFrame, path: str, batch_id: int) -> None:
    (
        df.withColumn("batch_id", F.lit(batch_id).cast("long"))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("batch_id")
        .parquet(path)
    )


def start_plays_per_hour(
    spark: SparkSession, log_dir: str, parts_path: str, checkpoint: str, available_now: bool = True
) -> StreamingQuery:
    """Per micro-batch, plays per (UTC clock hour, user) written as that batch's partition."""
    use_utc(spark)

    def handle(batch: DataFrame, batch_id: int) -> None:
        plays = batch.where(is_play() & F.col("ts").isNotNull())
        part = plays.groupBy(
            F.date_trunc("hour", epoch_ms_to_timestamp("ts")).alias("window_start"), "userId"
        ).agg(F.count(F.lit(1)).alias("plays"))
        _write_batch_part(part, parts_path, batch_id)

    return _start(log_stream(spark, log_dir), handle, checkpoint, available_now)


def plays_per_hour(spark: SparkSession, parts_path: str) -> DataFrame:
    """Plays and distinct listeners per UTC clock hour, from the batch pieces."""
    parts = spark.read.schema("window_start timestamp, userId string, plays long, batch_id long").parquet(parts_path)
    return parts.groupBy("window_start").agg(
        F.sum("plays").alias("plays"),
        F.count_distinct(F.when(F.col("userId") != "", F.col("userId"))).alias("listeners"),
    )


# --- sessions by inactivity gap ----------------------------------------------------------


def start_session_pieces(
    spark: SparkSession, log_dir: str, parts_path: str, checkpoint: str, available_now: bool = True
) -> StreamingQuery:
    """Per micro-batch, the gap-based sessions of that batch's rows (pieces of the final
    sessions), written as that batch's partition."""
    use_utc(spark)

    def handle(batch: DataFrame, batch_id: int) -> None:
        rows = batch.where(F.col("ts").isNotNull() & is_known_user()).select(
            "userId",
            F.col("ts").alias("start_ms"),
            F.col("ts").alias("end_ms"),
            F.lit(1).cast("long").alias("actions"),
            is_play().cast("long").alias("plays"),
        )
        pieces = merge_gaps(rows, ["userId"], "start_ms", "end_ms", SESSION_GAP_MS, ["actions", "plays"])
        _write_batch_part(pieces, parts_path, batch_id)

    return _start(log_stream(spark, log_dir), handle, checkpoint, available_now)


def activity_sessions(spark: SparkSession, parts_path: str) -> DataFrame:
    """Sessions of all rows streamed so far: pieces from different batches merge whenever
    they lie less than the gap apart, so late rows join (or join up) their sessions."""
    schema = "userId string, start_ms long, end_ms long, actions long, plays long, batch_id long"
    pieces = spark.read.schema(schema).parquet(parts_path).drop("batch_id")
    sessions = merge_gaps(pieces, ["userId"], "start_ms", "end_ms", SESSION_GAP_MS, ["actions", "plays"])
    return sessions.select(
        "userId",
        epoch_ms_to_timestamp("start_ms").alias("session_start"),
        epoch_ms_to_timestamp("end_ms").alias("session_end"),
        "actions",
        "plays",
    )


def gap_sessions(log: DataFrame) -> DataFrame:
    """The same sessions computed in one batch over a whole log (for checks and backfills)."""
    rows = log.where(F.col("ts").isNotNull() & is_known_user()).select(
        "userId", F.col("ts").alias("start_ms"), F.col("ts").alias("end_ms"),
        F.lit(1).cast("long").alias("actions"), is_play().cast("long").alias("plays"),
    )
    sessions = merge_gaps(rows, ["userId"], "start_ms", "end_ms", SESSION_GAP_MS, ["actions", "plays"])
    return sessions.select(
        "userId",
        epoch_ms_to_timestamp("start_ms").alias("session_start"),
        epoch_ms_to_timestamp("end_ms").alias("session_end"),
        "actions",
        "plays",
    )


def gap_sessions_job(spark, data_dir: str) -> DataFrame:
    """Inactivity-gap sessions over the whole activity log, computed in one batch."""
    from songlake.sources.tables import read_inputs

    return gap_sessions(read_inputs(spark, data_dir)[0])
