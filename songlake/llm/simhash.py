"""Near-duplicate documents by SimHash and per-segment bit counts.

A document's fingerprint has a bit set where more than half of the hashes of its word shingles
have it. Two fingerprints are near when at most ``max_bits`` bits differ.

Near pairs are found through an embedding: the fingerprint's 64 bits are cut into 32 segments and
each is replaced by its number of set bits. The Manhattan distance of two such vectors is never
more than the number of differing bits. The vectors' coordinates are grouped into bands, three
more than ``max_bits``; vectors within ``max_bits`` then agree in three bands at least, so each
vector is entered in a grid cell for every choice of three bands. Within a cell, the Manhattan
distance rules out most pairs and the exact bit distance decides.

Only distinct fingerprints are compared, and of a cell only enough links are kept to connect what
is near, so large groups of copies cost no more than their members. Links are then joined up into
components over all cells.

Words are runs of bytes other than ASCII white space, with A-Z in lower case. Defined results: a
text without words (also a NULL one) has fingerprint zero and is linked like any other; repeated
rows are copies; a NULL ``doc_id`` never names a component unless all its members have none.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain, combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from songlake.operators.components import connected_components
from songlake.session import checkpoint_root

SHINGLE_WORDS = 4
MAX_BITS = 4
SEED = 42
SEGMENTS = 32
#: Cells of fewer fingerprints are compared pair by pair, all such cells at once.
SMALL_CELL = 16

_BITS = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1).astype(np.int64)
_EVEN = np.uint64(0x5555555555555555)


def fingerprint(text: str | None, shingle_words: int = SHINGLE_WORDS) -> int:
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(word) + 1 for word in words]) - 1
    starts = [0, *(ends[:-1] + 1).tolist()]
    ends = ends.tolist()[min(shingle_words, len(words)) - 1:]
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(joined[a:b], SEED) for a, b in zip(starts, ends)], ">u8")
    columns = hashes.view(np.uint8).reshape(-1, 8).astype(np.int64) + np.arange(0, 2048, 256)
    ones = np.bincount(columns.ravel(), minlength=2048).reshape(8, 256) @ _BITS
    return int.from_bytes(np.packbits(ones.ravel() * 2 > len(hashes)).tobytes(), "big")


def fingerprints(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """All columns of ``docs`` but the text, which is last, and ``code``: its fingerprint as a signed long."""
    kept = docs.columns[:-1]

    def of_batch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            codes = np.array([fingerprint(text.as_py(), shingle_words) for text in batch.column(len(kept))], np.uint64)
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], pa.array(codes.view(np.int64))], [*kept, "code"])

    return docs.mapInArrow(of_batch, docs.select(*kept).schema.add("code", "long"))


def segment_counts(codes: np.ndarray) -> np.ndarray:
    """The set bits of each two-bit segment, in that segment's two bits."""
    return codes - (codes >> np.uint64(1) & _EVEN)


def manhattan(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Distance of vectors of segment counts (0, 1 or 2): one where one of them is odd, and two
    where 0 meets 2."""
    odd = (a ^ b) & _EVEN
    high = (a ^ b) >> np.uint64(1) & _EVEN & ~odd
    return np.bitwise_count(odd).astype(np.int64) + 2 * np.bitwise_count(high)


def near(a: np.ndarray, b: np.ndarray, max_bits: int) -> np.ndarray:
    close = manhattan(segment_counts(a), segment_counts(b)) <= max_bits
    close[close] = np.bitwise_count((a ^ b)[close]) <= max_bits
    return close


def cells(codes: np.ndarray, max_bits: int) -> np.ndarray:
    """A row per choice of three bands: the cell that each fingerprint lies in."""
    counts = segment_counts(codes)
    edges = np.linspace(0, SEGMENTS, max_bits + 4).astype(int)
    bands = [counts & np.uint64((1 << 2 * b) - (1 << 2 * a)) for a, b in zip(edges, edges[1:])]
    chosen = combinations(range(len(bands)), 3)
    return np.stack([((bands[i] | bands[j] | bands[k]) ^ np.uint64(n * 0x9E3779B97F4A7C15 % (1 << 64))) * np.uint64(0xD6E8FEB86659FD93) for n, (i, j, k) in enumerate(chosen)])


def link_cells(cell: np.ndarray, codes: np.ndarray, max_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Links that connect what is near within each cell (rows sorted by cell)."""
    starts = np.flatnonzero(np.diff(cell, prepend=~cell[:1]) != 0)
    sizes = np.diff([*starts, len(cell)])
    left, right = [], []
    small = np.flatnonzero(np.repeat(sizes < SMALL_CELL, sizes))
    last = np.repeat(starts + sizes, sizes)
    for lag in range(1, SMALL_CELL):
        small = small[small + lag < last[small]]
        found = small[near(codes[small], codes[small + lag], max_bits)]
        left.append(codes[found])
        right.append(codes[found + lag])
    for start, size in zip(starts[sizes >= SMALL_CELL], sizes[sizes >= SMALL_CELL]):
        unseen = codes[start:start + size]
        reached: list[int] = []
        while len(unseen) or reached:  # a fingerprint is compared with those not reached yet
            if reached:
                pivot = np.uint64(reached.pop())
            else:
                pivot, unseen = unseen[0], unseen[1:]
            found = near(np.broadcast_to(pivot, unseen.shape), unseen, max_bits)
            if found.any():
                right.append(unseen[found])
                left.append(np.full(len(right[-1]), pivot))
                reached.extend(right[-1].tolist())
                unseen = unseen[~found]
            if not len(unseen):
                break
    return np.concatenate(left), np.concatenate(right)


def near_links(codes: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """Links (a, b) that connect the near ones among distinct fingerprints (code)."""

    def enter(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            own = batch.column(0).to_numpy().view(np.uint64)
            for row in cells(own, max_bits):
                yield pa.RecordBatch.from_arrays([pa.array(row.view(np.int64)), batch.column(0)], ["cell", "code"])

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cell = code = np.zeros(0, np.uint64)
        for batch in chain(batches, [None]):
            if batch is not None:
                cell = np.concatenate([cell, batch.column(0).to_numpy().view(np.uint64)])
                code = np.concatenate([code, batch.column(1).to_numpy().view(np.uint64)])
            whole = np.searchsorted(cell.view(np.int64), cell.view(np.int64)[-1]) if batch is not None and len(cell) else len(cell)
            if whole:  # the last cell may go on in the next batch
                a, b = link_cells(cell[:whole], code[:whole], max_bits)
                yield pa.RecordBatch.from_arrays([pa.array(a.view(np.int64)), pa.array(b.view(np.int64))], ["a", "b"])
                cell, code = cell[whole:], code[whole:]

    entered = codes.mapInArrow(enter, "cell long, code long")
    return entered.repartition("cell").sortWithinPartitions("cell").mapInArrow(link, "a long, b long").distinct()


def with_components(coded: DataFrame, max_bits: int) -> DataFrame:
    """All columns of (doc_id, code) rows with ``component``, a fingerprint of each one's group, and
    ``component_id``, the smallest id in the group."""
    distinct = coded.groupBy("code").agg(F.min("doc_id").alias("first")).checkpoint()
    grouped = distinct.join(connected_components(near_links(distinct.select("code"), max_bits)), F.col("code") == F.col("node"), "left")
    grouped = grouped.select("code", "first", F.coalesce("component", "code").alias("component")).checkpoint()
    named = grouped.groupBy("component").agg(F.min("first").alias("component_id"))
    return coded.join(grouped.join(named, "component").select("code", "component", "component_id"), "code")


def near_duplicates(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """(doc_id, fingerprint, component_id) of each document."""
    checkpoint_root(docs.sparkSession)
    coded = fingerprints(docs.select(F.col("doc_id").cast("long"), "text"), shingle_words).checkpoint()
    return with_components(coded, max_bits).select("doc_id", F.lower(F.lpad(F.hex("code"), 16, "0")).alias("fingerprint"), "component_id")


def one_of_each_group(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """One document of each group, with all its columns: the one that names it, or any if none has
    an id. Of different texts with that id one stays, and rows that repeat its id and text go."""
    checkpoint_root(docs.sparkSession)
    coded = fingerprints(docs.select(F.col("doc_id").cast("long"), F.xxhash64("text").alias("text_hash"), "text"), shingle_words).checkpoint()
    naming = with_components(coded, max_bits).where(F.col("doc_id").eqNullSafe(F.col("component_id")))
    chosen = naming.groupBy("component").agg(F.min("doc_id").alias("kept_id"), F.min("text_hash").alias("kept_hash"))
    same = F.col("own.doc_id").eqNullSafe(F.col("chosen.kept_id")) & (F.xxhash64("own.text") == F.col("chosen.kept_hash"))
    return docs.alias("own").join(chosen.alias("chosen"), same, "left_semi").dropDuplicates(["doc_id", "text"])


def near_duplicates_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group the near duplicates of the documents table."""
    return near_duplicates(spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text"))
