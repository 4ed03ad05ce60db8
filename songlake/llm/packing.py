"""Packing of tokenized documents into training sequences of a fixed length.

A document's ids (with an end id) are cut into full sequences from its start; what is left is
cut into smaller pieces. Pieces are dealt to tasks by hash, and each task spreads some hundred
sequences' worth of them at a time over windows of near-equal length by Karmarkar-Karp
differencing. When a window would exceed the capacity, the pieces are spread again over one
window more. Padding is then under one per cent, but for the last windows of each task.

Defined results: a NULL or empty text is the end id alone; repeated rows are packed like any
other; an empty table gives an empty table. Only ``doc_id`` and ``text`` are read.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from songlake.llm.bpe import tokenizer_file, worker_encoder
from songlake.llm.differencing import difference, single_items

SEQUENCE_TOKENS = 2048
PIECE_TOKENS = 512
WINDOWS_AT_ONCE = 256
END_ID = 1

PIECE = "doc_id long, start long, length long, ids_crc32 long, doc_tokens long"


def cut_documents(docs: DataFrame, spec: str, capacity: int = SEQUENCE_TOKENS, piece: int = PIECE_TOKENS) -> DataFrame:
    """Each document's pieces: where they start, how many ids they hold and these ids' checksum."""
    shared = docs.sparkSession.sparkContext.broadcast(spec)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = worker_encoder(shared.value)
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                ids = np.append(encoder.encode(text.as_py()), np.uint32(END_ID)).astype("<u4", copy=False)
                whole = len(ids) // capacity * capacity
                starts = [*range(0, whole, capacity), *range(whole, len(ids), piece)]
                for start, end in zip(starts, [*starts[1:], len(ids)]):
                    rows.append((doc_id, start, end - start, zlib.crc32(ids[start:end].tobytes()), len(ids)))
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*rows)], names)

    names = [field.split()[0] for field in PIECE.split(", ")]
    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(cut, PIECE)


def fill_windows(lengths: np.ndarray, capacity: int) -> np.ndarray:
    """The window of each piece: as few windows as near-equal sums within the capacity allow."""
    windows = max(1, -(-int(lengths.sum()) // capacity))
    while True:
        assigned, sums = difference(single_items(lengths, windows))
        if sums.max() <= capacity:
            return assigned[:, 0]
        windows += 1


def pack_pieces(pieces: DataFrame, capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """``pieces`` with the sequence that each lies in and its offset there."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first = TaskContext.get().partitionId() << 36

        def packed(table: pa.Table) -> Iterator[pa.RecordBatch]:
            nonlocal first
            if not len(table):
                return
            lengths = table["length"].to_numpy()
            windows = np.empty(len(lengths), np.int64)
            small = lengths < capacity
            windows[small] = fill_windows(lengths[small], capacity) if small.any() else 0
            used = windows[small].max() + 1 if small.any() else 0
            windows[~small] = used + np.arange((~small).sum())
            order = np.argsort(windows, kind="stable")
            ends = np.cumsum(lengths[order])
            begins = ends - lengths[order]
            new = np.diff(windows[order], prepend=-1) != 0
            offsets = begins - np.maximum.accumulate(np.where(new, begins, 0))
            table = table.take(order).append_column("sequence_id", pa.array(first + windows[order])).append_column("offset", pa.array(offsets))
            first += int(windows.max()) + 1
            yield from table.to_batches()

        waiting: list[pa.RecordBatch] = []
        tokens = 0
        for batch in batches:
            while len(batch):
                lengths = batch["length"].to_numpy()
                ends = tokens + np.cumsum(np.where(lengths < capacity, lengths, 0))
                take = int(np.searchsorted(ends, WINDOWS_AT_ONCE * capacity, "right"))
                waiting.append(batch.slice(0, take))
                if take < len(batch):
                    yield from packed(pa.Table.from_batches(waiting))
                    waiting, tokens = [], 0
                else:
                    tokens = int(ends[-1])
                batch = batch.slice(take)
        if waiting:
            yield from packed(pa.Table.from_batches(waiting))

    keys = ["doc_id", "start", "ids_crc32"]
    return pieces.repartition(*keys).sortWithinPartitions(*keys).mapInArrow(pack, PIECE + ", sequence_id long, offset long")


def pack_documents(docs: DataFrame, spec: str) -> DataFrame:
    """Cut and pack the texts of ``docs``."""
    return pack_pieces(cut_documents(docs, spec))


def packing_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack the documents table into training sequences."""
    return pack_documents(spark.read.parquet(f"{data_dir}/documents.parquet"), tokenizer_file())
