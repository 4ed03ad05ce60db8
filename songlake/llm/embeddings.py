"""Near-duplicate embeddings by sorted projection passes.

Each pass hashes every vector to the signs of random projections and sorts by their
concatenation, so similar vectors tend to stand close together. Vectors within a bounded window
are compared exactly, and the links found in any pass are joined up into components.

A window bounds the partners it can find, so the links are not counted from it: within each
component all vectors are compared with each other, in blocks that different tasks take. Linked
vectors share a component, so this finds every link between vectors that the passes have brought
together, however many partners one has. Equal vectors are compared once.

The chance that a pair at the threshold shares a window in one pass falls with the number of
vectors and with how alike they all are: it is about a third with 50,000 vectors of many kinds. So
no fixed number of passes suits every table. Rounds of fresh passes follow each other until one
finds no link between different components; a link can only be missed if that whole round and all
before it missed it.

Defined results: vectors that are NULL, zero, or hold a NULL or non-finite component link with
nothing, like vectors of different length; a row without ``vec_id`` links with nothing, has no
component and is kept; an empty table gives an empty table.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from songlake.operators.components import connected_components
from songlake.llm.runs import runs
from songlake.session import checkpoint_root

COSINE = 0.95
#: Passes of one round.
PASSES = 12
NEIGHBOURS = 100
BLOCK = 1000


def unit_vectors(column: pa.ChunkedArray) -> np.ndarray:
    values = column.combine_chunks().flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(column), -1)
    values = values / np.abs(values).max(1, keepdims=True)
    return values / np.linalg.norm(values, axis=1, keepdims=True)


def passes_of(vectors: DataFrame, passes: range) -> DataFrame:
    """Each vector once per pass, with its concatenated hashes as a long."""

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for table in runs(iter([batch]), "size"):
                units = unit_vectors(table["embedding"])
                for number in passes:
                    planes = np.random.default_rng(number).standard_normal((units.shape[1], 63))
                    keys = (units @ planes > 0) @ (1 << np.arange(62, -1, -1))
                    for part in table.append_column("pass", pa.array(np.full(len(table), number))).append_column("key", pa.array(keys)).to_batches():
                        yield part

    return vectors.mapInArrow(hashed, "size int, embedding array<double>, node long, pass long, key long")


def links_in_windows(sorted_vectors: DataFrame, cosine: float, neighbours: int) -> DataFrame:
    """Links (a, b) that connect the near vectors of each window."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for table in runs(iter([batch]), "size", "pass"):
                units, nodes = unit_vectors(table["embedding"]), table["node"].to_numpy()
                for at in range(0, len(units), neighbours):
                    near = units[at:at + 2 * neighbours] @ units[at:at + 2 * neighbours].T >= cosine
                    label = np.arange(len(near))
                    while True:  # each vector takes the smallest label in reach
                        least = np.where(near, label, len(near)).min(1, initial=len(near))
                        least = np.minimum(least, label)
                        if np.array_equal(least, label):
                            break
                        label = least
                    linked = label != np.arange(len(near))
                    own = nodes[at:at + 2 * neighbours]
                    yield pa.RecordBatch.from_arrays([pa.array(own[linked]), pa.array(own[label[linked]])], ["a", "b"])

    return sorted_vectors.mapInArrow(compare, "a long, b long").distinct()


def joined_up(vectors: DataFrame, cosine: float, passes: int, neighbours: int) -> DataFrame:
    """(node, component) of all linked vectors, after as many rounds of passes as find links
    between different components."""
    order = ["size", "pass", "key"]
    components = vectors.sparkSession.createDataFrame([], "node long, component long")
    for first in count(0, passes):
        placed = passes_of(vectors, range(first, first + passes)).repartitionByRange(*order).sortWithinPartitions(*order)
        links = links_in_windows(placed, cosine, neighbours)
        for end in ("a", "b"):
            known = components.select(F.col("node").alias(end), "component")
            links = links.join(known, end, "left").withColumn(end, F.coalesce("component", end)).drop("component")
        links = links.where("a != b").distinct().checkpoint()
        if links.isEmpty():
            return components
        merged = connected_components(links)
        renamed = components.join(merged.select(F.col("node").alias("component"), F.col("component").alias("into")), "component", "left")
        added = merged.join(components, "node", "left_anti")
        components = renamed.select("node", F.coalesce("into", "component").alias("component")).union(added).checkpoint()


def count_links(members: DataFrame, cosine: float) -> DataFrame:
    """(node, others): how many rows each vector of a component links with, from members
    (component, size, embedding, node, copies)."""
    sizes = members.groupBy("component").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("slices"))
    own = F.pmod(F.xxhash64("node"), "slices").cast("int")
    meets = F.explode(F.sequence(F.lit(0), F.col("slices") - 1)).alias("other")
    sliced = members.join(sizes, "component").withColumn("own", own).select("*", meets)
    paired = sliced.withColumns({"low": F.least("own", "other"), "high": F.greatest("own", "other")}).drop("other", "slices")
    keys = ["component", "low", "high"]

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in runs(batches, *keys):
            units, copies, nodes, own = unit_vectors(table["embedding"]), *(table[c].to_numpy() for c in ("copies", "node", "own"))
            first = own == table["low"][0].as_py()
            second = ~first if table["low"][0] != table["high"][0] else first
            near = units[first] @ units[second].T >= cosine
            if table["low"][0] == table["high"][0]:
                np.fill_diagonal(near, False)
                yield pa.RecordBatch.from_arrays([pa.array(nodes), pa.array(near @ copies)], ["node", "others"])
            else:
                yield pa.RecordBatch.from_arrays([pa.array(nodes[first]), pa.array(near @ copies[second])], ["node", "others"])
                yield pa.RecordBatch.from_arrays([pa.array(nodes[second]), pa.array(near.T @ copies[first])], ["node", "others"])

    found = paired.repartition(*keys).sortWithinPartitions(*keys).mapInArrow(compare, "node long, others long")
    return found.groupBy("node").agg(F.sum("others").alias("others"))


def near_embeddings(rows: DataFrame, cosine: float = COSINE, passes: int = PASSES, neighbours: int = NEIGHBOURS) -> DataFrame:
    """(vec_id, n_links, component_id, kept) of each row of (vec_id, embedding)."""
    checkpoint_root(rows.sparkSession)
    rows = rows.select(F.col("vec_id").cast("long"), F.col("embedding").cast("array<double>"))
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = F.col("vec_id").isNotNull() & finite & F.exists("embedding", lambda x: x != 0)
    vectors = rows.where(usable).groupBy("embedding").agg(F.min("vec_id").alias("node"), F.count("*").alias("copies"))
    vectors = vectors.withColumn("size", F.size("embedding")).checkpoint()
    components = joined_up(vectors.select("size", "embedding", "node"), cosine, passes, neighbours)
    members = vectors.join(components.withColumnRenamed("node", "of"), F.col("node") == F.col("of")).drop("of").checkpoint()
    found = vectors.join(members.select("node", "component"), "node", "left").join(count_links(members, cosine), "node", "left")
    found = found.select("embedding", (F.coalesce("others", F.lit(0)) + F.col("copies") - 1).alias("n_links"), F.coalesce("component", "node").alias("component_id"))
    joined = rows.withColumn("embedding", F.when(usable, F.col("embedding"))).join(found, "embedding", "left")
    component = F.coalesce("component_id", "vec_id")
    return joined.select("vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"), component.alias("component_id"), F.coalesce(F.col("vec_id") == component, F.lit(True)).alias("kept"))


def near_embeddings_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group the near duplicates of the embeddings table."""
    return near_embeddings(spark.read.parquet(f"{data_dir}/embeddings.parquet").select("vec_id", "embedding"))
