"""Hard negatives for contrastive training: rows of another label that score nearly as high as a
positive, but not so high that they may be positives themselves.

Components are made integers (``SCALE`` times the value, rounded down), and a score is the exact
inner product. Scores come from lookups in place of multiplications (the method of the Four
Russians): for each group of eight dimensions, a table holds the sums of all 256 subsets of the
anchors' components. A candidate's components are cut into bit planes; the eight bits of a plane
in a group form one byte, which picks a row of the table. Shifting and adding the rows of all
planes gives the scores with a block of anchors at once.

Anchors are a stated set of queries that meets every row. They are sent to the tasks in chunks of
at most ``ANCHORS_AT_ONCE``, and all rows stream past each chunk twice: to find each anchor's
positives, and then the negatives within the bounds that these set. A task hands on only its own
best rows per anchor, so rows are never shuffled, whatever their number or labels.

Defined results: rows whose label, id or vector is NULL, or that hold a NULL or non-finite
component, take no part, and neither do those whose length differs from an anchor's; ties go to
the smaller ``vec_id``; of repeated rows each counts, but for an anchor's own id; an empty table
gives an empty table. Scores must fit a long.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from songlake.session import checkpoint_root

SCALE = 256
POSITIVES = 5
NEGATIVES = 10
#: A negative scores between these hundredths of the positive's score.
LOWEST, HIGHEST = 30, 90
ANCHORS_AT_ONCE = 20_000
#: Anchors and candidates that are scored at once; their scores fit a processor's cache.
ANCHOR_BLOCK, ROW_BLOCK = 64, 1024
_LEAST = np.iinfo(np.int64).min
_FOUND = "anchor_id long, part int, vec_id long, score long"


def subset_sums(anchors: np.ndarray) -> np.ndarray:
    """(group, byte, anchor): the sum of those of a group's eight components whose bit is set."""
    count, width = anchors.shape
    grouped = np.zeros((-(-width // 8) * 8, count), np.int64)
    grouped[:width] = anchors.T
    grouped = grouped.reshape(-1, 8, count)
    tables = np.zeros((len(grouped), 1, count), np.int64)
    for bit in range(8):
        tables = np.concatenate([tables, tables + grouped[:, bit, None]], axis=1)
    return tables


def bit_planes(rows: np.ndarray) -> np.ndarray:
    """(plane, group, row): the bytes of each bit plane of two's complement integers, sign first."""
    planes = int(max(rows.max(initial=0), -1 - rows.min(initial=0))).bit_length() + 1
    bits = rows >> np.arange(planes - 1, -1, -1)[:, None, None] & 1
    return np.ascontiguousarray(np.packbits(bits.astype(bool), axis=2, bitorder="little").transpose(0, 2, 1))


def scores(tables: np.ndarray, planes: np.ndarray) -> np.ndarray:
    """(row, anchor): exact inner products, by shifting and adding table rows."""
    total = np.zeros((planes.shape[2], tables.shape[2]), np.int64)
    for number, plane in enumerate(planes):
        total <<= 1
        for table, picked in zip(tables, plane):
            if number:
                total += table[picked]
            else:  # the sign plane counts negatively
                total -= table[picked]
    return total


@dataclass
class Search:
    """Each anchor's first ``count`` rows of the same or of other labels, per range of scores."""

    ids: np.ndarray
    labels: np.ndarray
    vectors: np.ndarray
    same: bool
    count: int
    lows: np.ndarray  # (part, anchor)
    highs: np.ndarray

    def best(self, batches: Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]) -> Iterator[pa.RecordBatch]:
        """The best of all (ids, labels, vectors) together."""
        blocks = [slice(at, at + ANCHOR_BLOCK) for at in range(0, len(self.ids), ANCHOR_BLOCK)]
        parts, anchors = self.lows.shape
        held = [np.zeros((3, 0), np.int64) for _ in blocks]  # slot (part and anchor), row id, score
        floors = self.lows.copy()
        for ids, labels, vectors in batches:
            planes = bit_planes(vectors)
            for number, block in enumerate(blocks):
                found = scores(subset_sums(self.vectors[block]), planes)
                fits = (labels[:, None] == self.labels[block]) == self.same
                fits &= ids[:, None] != self.ids[block]
                new = [held[number]]
                for part in range(parts):
                    row, anchor = np.nonzero(fits & (found >= floors[part, block]) & (found <= self.highs[part, block]))
                    new.append(np.stack([part * anchors + block.start + anchor, ids[row], found[row, anchor]]))
                if sum(n.shape[1] for n in new[1:]):
                    slot, row, score = np.concatenate(new, axis=1)
                    order = np.lexsort([row, -score, slot])
                    slot, row, score = slot[order], row[order], score[order]
                    rank = np.arange(len(slot)) - np.searchsorted(slot, slot)
                    held[number] = np.stack([slot, row, score])[:, rank < self.count]
                    full = rank == self.count - 1
                    floors.reshape(-1)[slot[full]] = score[full]
        for slot, row, score in held:
            yield pa.RecordBatch.from_arrays([pa.array(self.ids[slot % anchors]), pa.array((slot // anchors).astype(np.int32)), pa.array(row), pa.array(score)], ["anchor_id", "part", "vec_id", "score"])


def search(rows: DataFrame, wanted: Search) -> DataFrame:
    """(anchor_id, part, vec_id, score, rank): what ``wanted`` finds among all ``rows``."""
    shared, width = rows.sparkSession.sparkContext.broadcast(wanted), wanted.vectors.shape[1]

    def of_task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def blocks() -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
            for batch in batches:
                for at in range(0, len(batch), ROW_BLOCK):
                    yield as_arrays(pa.Table.from_batches([batch.slice(at, ROW_BLOCK)]), width)

        yield from shared.value.best(blocks())

    order = Window.partitionBy("anchor_id", "part").orderBy(F.desc("score"), "vec_id")
    found = rows.where(F.size("vector") == width).mapInArrow(of_task, _FOUND)
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= wanted.count)


def as_arrays(table: pa.Table, width: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    vectors = table["vector"].combine_chunks().flatten().to_numpy(zero_copy_only=False)
    return table["vec_id"].to_numpy(), table["label"].to_numpy(), vectors.reshape(len(table), width)


def integer_rows(embeddings: DataFrame, scale: int = SCALE) -> DataFrame:
    """(vec_id, label, vector) of the rows that take part, with whole numbers as components."""
    rows = embeddings.select(F.col("vec_id").cast("long"), F.col("label").cast("long"), F.col("embedding").cast("array<double>").alias("vector"))
    finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    taking_part = rows.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & finite & (F.size("vector") > 0))
    return taking_part.withColumn("vector", F.transform("vector", lambda x: F.floor(x * scale)))


def of_chunk(rows: DataFrame, anchors: pa.Table) -> DataFrame:
    """The hard negatives of one chunk of anchors of equal length."""
    ids, labels, vectors = as_arrays(anchors, len(anchors["vector"][0]))
    everything = np.full((1, len(ids)), _LEAST)
    positives = search(rows, Search(ids, labels, vectors, True, POSITIVES, everything, ~everything)).checkpoint()

    place = {anchor: at for at, anchor in enumerate(ids.tolist())}
    lows, highs = np.full((POSITIVES, len(ids)), 1), np.full((POSITIVES, len(ids)), 0)
    for anchor, rank, score in positives.select("anchor_id", "rank", "score").toLocalIterator():
        lows[rank - 1, place[anchor]], highs[rank - 1, place[anchor]] = -(-LOWEST * score // 100), HIGHEST * score // 100
    negatives = search(rows, Search(ids, labels, vectors, False, NEGATIVES, lows, highs))
    negatives = negatives.select("anchor_id", (F.col("part") + 1).alias("of"), "rank", F.col("vec_id").alias("negative_id"), F.col("score").alias("negative_score"))
    positives = positives.select("anchor_id", F.col("rank").alias("of"), F.col("vec_id").alias("positive_id"), F.col("score").alias("positive_score"))
    return positives.join(negatives, ["anchor_id", "of"]).select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")


def mine_hard_negatives(embeddings: DataFrame, is_anchor: Column, anchors_at_once: int = ANCHORS_AT_ONCE) -> DataFrame:
    """(anchor_id, positive_id, rank, negative_id, positive_score, negative_score) from rows of
    (vec_id, embedding, label): for each of an anchor's positives, its first negatives.

    An anchor's positives are the ``POSITIVES`` other rows of its label that score highest with it.
    The negatives of a positive are the ``NEGATIVES`` highest rows of other labels that score
    between ``LOWEST`` and ``HIGHEST`` hundredths of what it scores."""
    spark = embeddings.sparkSession
    checkpoint_root(spark)
    rows = integer_rows(embeddings)
    anchors = rows.where(is_anchor).dropDuplicates(["vec_id"]).withColumn("size", F.size("vector")).checkpoint()
    found = []
    for size, count in sorted(anchors.groupBy("size").count().collect()):
        chunks = -(-count * 5 // (anchors_at_once * 4)) if count > anchors_at_once else 1  # a fifth more, as chunks differ by chance
        for chunk in range(chunks):
            own = anchors.where((F.col("size") == size) & (F.pmod(F.xxhash64("vec_id"), F.lit(chunks)) == chunk)).drop("size").toArrow()
            if len(own):
                found.append(of_chunk(rows, own).checkpoint() if chunks > 1 else of_chunk(rows, own))
    if not found:
        return spark.createDataFrame([], "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long")
    return reduce(DataFrame.union, found)
