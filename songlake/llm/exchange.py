"""Questions that blocks of documents ask about all documents.

Counting word sequences over a corpus, and telling each document what came of it, would take a
row per word and direction. Here a block of some thousand documents asks once about each of its
distinct keys: the keys, 64-bit hashes, are cut into ranges (shelves), and a row carries all keys
of one block for one shelf as an array. A shelf merges the arrays of all blocks and sends each an
array of answers in the order of its keys. A key that stands everywhere is thus asked about once
per block, so it weighs on no task more than others.

A shelf takes the keys of ``SHELF_BLOCKS`` blocks' worth of text, so that its memory is bounded. The
more blocks there are, the fewer keys a row carries, down to one; a block never writes more rows than
it has keys.
"""

from __future__ import annotations

import zlib
from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BLOCK_BYTES = 4 << 20
SHELF_BLOCKS = 4
QUESTION = "shelf int, block int, level int, keys binary, facts binary"
ANSWER = "shelf int, block int, level int, answers binary"


def in_blocks(docs: DataFrame, *columns: str) -> tuple[DataFrame, int]:
    """The columns of ``docs`` with a ``block`` of about ``BLOCK_BYTES`` of text, each block in
    one partition; and the number of shelves."""
    total = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = total // BLOCK_BYTES + 1
    block = F.pmod(F.xxhash64("doc_id", "text"), F.lit(blocks)).cast("int").alias("block")
    return docs.select(block, *columns).repartition(min(blocks, 10_000), "block"), -(-blocks // SHELF_BLOCKS)


def shelve(docs_of_block: pa.Table, level: int, keys: np.ndarray, facts: np.ndarray, shelves: int) -> pa.Table:
    """Rows of ``QUESTION`` for a block's sorted, distinct ``keys`` and an array of facts on each."""
    block = docs_of_block["block"][0].as_py()
    shelf_of = (keys >> np.uint64(32)) * np.uint64(shelves) >> np.uint64(32)
    starts = np.flatnonzero(np.diff(shelf_of, prepend=shelves))
    rows = [(shelf, block, level, pack_keys(keys[a:b]), zlib.compress(facts[a:b].tobytes(), 1)) for shelf, a, b in zip(shelf_of[starts].tolist(), starts, [*starts[1:], len(keys)])]
    kinds = {"shelf": pa.int32(), "block": pa.int32(), "level": pa.int32(), "keys": pa.binary(), "facts": pa.binary()}
    return pa.table([pa.array([row[i] for row in rows], kind) for i, kind in enumerate(kinds.values())], [*kinds])


def pack_keys(keys: np.ndarray) -> bytes:
    """Sorted keys with all first bytes together, all second bytes and so on: the leading bytes
    hardly change from key to key, so the shuffle's compression takes them out."""
    return keys.view(np.uint8).reshape(-1, 8).T.tobytes()


def unpack_keys(packed: bytes) -> np.ndarray:
    return np.ascontiguousarray(np.frombuffer(packed, np.uint8).reshape(8, -1).T).view(np.uint64).ravel()


def answer(questions: DataFrame, merge: Callable[[np.ndarray, bytes, np.ndarray], np.ndarray]) -> DataFrame:
    """Rows of ``ANSWER``: ``merge`` gets all keys that a shelf has at one level, their facts and
    the block that each comes from, and returns an array with an answer for each."""

    def of_shelf(table: pa.Table) -> pa.Table:
        table = table.combine_chunks().sort_by("block")
        parts = [unpack_keys(packed) for packed in table["keys"].to_pylist()]
        lengths, keys = np.array([*map(len, parts)]), np.concatenate(parts)
        answers = merge(keys, b"".join(map(zlib.decompress, table["facts"].to_pylist())), np.repeat(table["block"].to_numpy(), lengths))
        ends = np.cumsum(lengths)
        parts = [zlib.compress(answers[a:b].tobytes(), 1) for a, b in zip(ends - lengths, ends)]
        return table.select(["shelf", "block", "level"]).append_column("answers", pa.array(parts, pa.binary()))

    return questions.groupBy("shelf", "level").applyInArrow(of_shelf, ANSWER)


def answers_of(table: pa.Table, level: int, kind: type) -> np.ndarray:
    """A block's answers at one level, in the order of the keys it asked about."""
    table = table.filter(pa.compute.equal(table["level"], level)).sort_by("shelf")
    return np.frombuffer(b"".join(map(zlib.decompress, table["answers"].to_pylist())), kind)
