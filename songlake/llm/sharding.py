"""Shards of near-equal bytes whose equal texts stay together.

Documents with equal texts form a group that is never split. Groups are dealt to tasks by hash;
each task spreads its groups over the shards by Karmarkar-Karp differencing, which leaves a
partial partition of one sum per shard. The same differencing then combines the tasks' partial
partitions, oppositely ordered, so what one task has too much of meets what another lacks. Only
these sums (shards times tasks) reach Spark's driver.

Shards differ by more only when a single group is larger than a shard's share.

Defined results: a NULL text has size 1 and forms a group with the empty text; repeated rows
are counted and placed like any other; an empty table gives an empty table.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from songlake.llm.differencing import difference, single_items
from songlake.llm.numbering import number_rows
from songlake.session import checkpoint_root

SHARDS = 8


def shard_groups(groups: DataFrame, shards: int = SHARDS) -> DataFrame:
    """The shard of each group: (digest, shard) from (digest binary, bytes long)."""
    checkpoint_root(groups.sparkSession)

    def spread(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part = TaskContext.get().partitionId()
        for at, batch in enumerate(batches):
            if len(batch):
                assigned, sums = difference(single_items(batch.column(1).to_numpy(), shards))
                own = np.full(len(batch), part << 24 | at)
                held = pa.array([sums.tolist()] + [None] * (len(batch) - 1), pa.list_(pa.int64()))
                yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(own), pa.array(assigned[:, 0]), held], ["digest", "partial", "part", "sums"])

    spread_out = groups.mapInArrow(spread, "digest binary, partial long, part long, sums array<long>").checkpoint()
    partials = spread_out.where("sums IS NOT NULL").select("partial", "sums").orderBy("partial").collect()
    if not partials:
        return spread_out.select("digest", F.col("part").cast("int").alias("shard"))
    places, _ = difference(np.array([row.sums for row in partials]))
    places = groups.sparkSession.createDataFrame([(row.partial, place.tolist()) for row, place in zip(partials, places)], "partial long, places array<int>")
    return spread_out.join(F.broadcast(places), "partial").select("digest", F.col("places")[F.col("part").cast("int")].alias("shard"))


def shard_documents(docs: DataFrame, shards: int = SHARDS) -> DataFrame:
    """(doc_id, size, text_crc32, shard, slot): each document's shard and its place there."""
    text = F.coalesce(F.col("text"), F.lit("")).cast("binary")
    sized = docs.select(
        F.col("doc_id").cast("long"),
        (F.octet_length(text) + 1).cast("long").alias("size"),
        F.crc32(text).alias("text_crc32"),
        F.unhex(F.md5(text)).alias("digest"),
    )
    groups = sized.groupBy("digest").agg(F.sum("size").alias("bytes"))
    placed = sized.join(shard_groups(groups, shards), "digest").drop("digest")
    return number_rows(placed, "shard", "slot")


def sharding_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shard the documents table by bytes."""
    sharded = shard_documents(spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text"))
    return sharded.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))
