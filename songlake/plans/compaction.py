"""Few large files in place of the many small ones that frequent loads leave in the songplays table.

The rows of crowded month folders are first copied beside the table, then the copy replaces these
folders, and at last the copy is emptied. Spark replaces a folder by removing the old one and renaming
the new one. A run that breaks off between the two leaves a month without a folder; the next run takes
that month from the copy. So after a broken run, compact again before anything else writes the table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from songlake.operators import join_null_safe
from songlake.schemas import SONGPLAYS_SCHEMA
from songlake.session import checkpoint_root, use_utc
from songlake.sinks.parquet import GZIP, table_path

MONTH = ["year", "month"]
#: A month may have one file, and one more for each of these bytes.
FILE_BYTES = 128 << 20
#: New files are cut to this size, so that there are few enough even if they compress much better.
NEW_FILE_BYTES = 4 * FILE_BYTES
LARGEST_FILE = 1 << 30


def copy_path(output_root: str) -> str:
    """Where the months in work are copied to."""
    return f"{output_root.rstrip('/')}/_songplays_in_work"


def _read(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(SONGPLAYS_SCHEMA).parquet(path)


def month_files(spark: SparkSession, path: str) -> DataFrame:
    """Rows, data files, their total size and the largest one's, for each month folder."""
    files = _read(spark, path).groupBy(*MONTH, F.col("_metadata.file_path").alias("file")).agg(F.count("*").alias("rows"), F.max("_metadata.file_size").alias("bytes"))
    return files.groupBy(*MONTH).agg(F.sum("rows").alias("row_count"), F.count("*").alias("files"), F.sum("bytes").alias("bytes"), F.max("bytes").alias("largest"))


def write_months(rows: DataFrame, sizes: DataFrame, path: str, keep_others: bool) -> None:
    """Write ``rows`` with one task per file; ``sizes`` has the present size of each of their months."""
    files = F.floor(F.col("bytes") / NEW_FILE_BYTES) + 1
    # The window and the broadcast hold one row a month.
    plan = sizes.select(*MONTH, files.alias("_files"), F.sum(files).over(Window.orderBy(*MONTH)).alias("_end"))
    tasks = plan.agg(F.max("_end")).first()[0] or 1
    task = F.col("_end") - 1 - F.pmod(F.xxhash64(*SONGPLAYS_SCHEMA.names), F.col("_files"))
    placed = join_null_safe(rows, F.broadcast(plan), MONTH, "inner").repartitionById(tasks, task.cast("int"))
    writer = placed.select(*SONGPLAYS_SCHEMA.names).write.mode("overwrite").option("compression", GZIP)
    writer.option("partitionOverwriteMode", "dynamic" if keep_others else "static").partitionBy(*MONTH).parquet(path)


def restore_lost_months(spark: SparkSession, output_root: str) -> None:
    """Bring back months that a broken run removed from the table but did not replace."""
    folder = spark._jvm.org.apache.hadoop.fs.Path(copy_path(output_root))
    if folder.getFileSystem(spark._jsc.hadoopConfiguration()).exists(folder):
        present = _read(spark, table_path(output_root, "songplays")).select(*MONTH).distinct()
        lost = join_null_safe(_read(spark, copy_path(output_root)), present, MONTH, "left_anti")
        write_months(lost, month_files(spark, copy_path(output_root)), table_path(output_root, "songplays"), keep_others=True)


def compact_songplays(spark: SparkSession, output_root: str) -> DataFrame:
    """Merge the small files of the songplays table under ``output_root`` and return, for each month,
    its rows, its files before and after, and their size. Months with few enough files stay untouched."""
    use_utc(spark)
    checkpoint_root(spark)
    path, copy = table_path(output_root, "songplays"), copy_path(output_root)
    restore_lost_months(spark, output_root)
    before = month_files(spark, path).checkpoint()
    crowded = before.where((F.col("files") > F.floor(F.col("bytes") / FILE_BYTES) + 1) | (F.col("largest") > LARGEST_FILE))
    if not crowded.isEmpty():
        write_months(join_null_safe(_read(spark, path), F.broadcast(crowded.select(*MONTH)), MONTH, "left_semi"), crowded, copy, keep_others=False)
        write_months(_read(spark, copy), month_files(spark, copy), path, keep_others=True)
        spark.createDataFrame([], SONGPLAYS_SCHEMA).write.mode("overwrite").partitionBy(*MONTH).parquet(copy)
    after = month_files(spark, path).select(*MONTH, "row_count", F.col("files").alias("files_after"), F.col("bytes").alias("bytes_after"))
    both = join_null_safe(after, before.select(*MONTH, F.col("files").alias("files_before")), MONTH, "inner")
    return both.select(*MONTH, "row_count", "files_before", "files_after", "bytes_after")
