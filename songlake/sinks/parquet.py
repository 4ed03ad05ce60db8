"""Parquet writers of the star tables and typed read-back.

Every write is a full, static overwrite: partitions absent from the new data are removed,
so a rerun over a smaller log leaves no stale month behind. Compression is set on each
write (gzip), not on the session, so other jobs in the session keep their own codec.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from songlake.schemas import READ_BACK_SCHEMAS, TABLE_DIRS

GZIP = "gzip"


def table_path(output_root: str, table: str) -> str:
    """Folder of a star table under an output root URI."""
    return f"{output_root.rstrip('/')}/{TABLE_DIRS[table]}"


def cluster_by_partition(df: DataFrame, cols: Sequence[str], one_file_per_folder: bool) -> DataFrame:
    """Arrange rows before a partitioned write.

    With ``one_file_per_folder`` every partition value goes to a single task
    (``repartition``), so each folder holds one file; that task holds the whole value, which
    is the price of the layout. The number of tasks is given explicitly (the session's
    shuffle partitions) so that adaptive execution does not merge small values into one task
    that would then write every folder in turn. Otherwise a ``rebalance`` keeps values
    together but lets adaptive execution split an oversized value over several tasks and
    files.
    """
    if not cols:
        return df
    if one_file_per_folder:
        tasks = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions", "200"))
        return df.repartition(tasks, *cols)
    return df.hint("rebalance", *cols)


def write_parquet(
    df: DataFrame,
    path: str,
    partition_by: Sequence[str] = (),
    one_file_per_folder: bool = False,
    mode: str = "overwrite",
    compression: str = GZIP,
    only_these_folders: bool = False,
    arrange: bool = True,
) -> None:
    """Write ``df`` as Parquet at ``path``, optionally partitioned into ``col=value`` folders.

    NULL partition values go to the ``__HIVE_DEFAULT_PARTITION__`` folder and are kept.
    With ``only_these_folders`` an overwrite leaves partition folders alone that ``df`` has no
    rows for. Rows that already lie together by partition value, as those read from such folders do,
    need no shuffle before the write: ``arrange`` False leaves it out.
    """
    arranged = cluster_by_partition(df, list(partition_by), one_file_per_folder) if arrange else df
    writer = (
        arranged.write.mode(mode)
        .option("compression", compression)
        .option("partitionOverwriteMode", "dynamic" if only_these_folders else "static")
    )
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def read_back(spark: SparkSession, output_root: str, table: str) -> DataFrame:
    """A written star table with its own schema and column order.

    Partition columns come back last and would be inferred as int; the explicit schema keeps
    the written types, and an empty partitioned table (no files) still reads with its schema.
    """
    schema = READ_BACK_SCHEMAS[table]
    df = spark.read.schema(schema).parquet(table_path(output_root, table))
    return df.select(*[F.col(f.name) for f in schema.fields])
