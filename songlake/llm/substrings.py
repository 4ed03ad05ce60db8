"""Removal of word sequences that stand earlier in the corpus, by level-wise doubling.

A window of 20 words can only be repeated if the windows of 10 words in it are. So the first
level looks at windows of 10 words, and only where one is repeated, the second level looks at the
windows of 20 words around it. The first level need not look at all windows: each run of 11
window starts is represented by the window with the smallest hash, and since equal sequences have
equal hashes, every repeated window of 20 words contains a representative that is repeated too.

A word goes if it lies in a window whose sequence starts earlier (in a smaller ``doc_id``, or
before it in the same document). Windows are judged on the texts as they came in.

Defined results: a NULL or empty text has no words and loses none; of repeated rows with one
``doc_id``, one counts as the earlier; a NULL ``doc_id`` sorts first; an empty table gives an
empty table.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from songlake.llm.exchange import QUESTION, answer, answers_of, in_blocks, shelve
from songlake.llm.textblocks import blocks, find_words, span_hashes, word_hashes

HALF = 10
WINDOW = 2 * HALF


class BlockWords:
    """The words of a block's documents, in the order of ``doc_id``."""

    def __init__(self, table: pa.Table):
        self.table = table.combine_chunks().sort_by([("doc_id", "ascending")])
        self.ids = self.table["doc_id"].fill_null(-(1 << 63)).to_numpy()
        first, codes = [np.zeros(1, np.int64)], []
        self.texts = []
        for part in blocks(self.table["text"].combine_chunks()):
            words = find_words(part)
            codes.append(word_hashes(part.data, words))
            self.texts.append((part, words))
            first.append(words.first[1:] + first[-1][-1])
        self.first = np.concatenate(first)
        self.codes = np.concatenate(codes) if codes else np.zeros(0, np.uint64)
        self.doc = np.repeat(np.arange(len(self.ids)), np.diff(self.first))
        self.left = self.first[self.doc + 1] - np.arange(len(self.codes))

    def hashes(self, starts: np.ndarray, words: int) -> np.ndarray:
        return span_hashes(self.codes, starts, starts + words)

    def representatives(self) -> tuple[np.ndarray, np.ndarray]:
        """Starts and hashes of the representative windows of ``HALF`` words."""
        starts = np.flatnonzero(self.left >= HALF)
        hashes = np.full(len(self.codes) + HALF, np.iinfo(np.uint64).max)
        hashes[starts] = self.hashes(starts, HALF)
        runs = np.flatnonzero(self.left >= WINDOW)
        chosen = np.zeros(len(self.codes), bool)
        best, at = hashes[runs], runs.copy()
        for ahead in range(1, HALF + 1):
            smaller = hashes[runs + ahead] < best
            best[smaller] = hashes[runs[smaller] + ahead]
            at[smaller] = runs[smaller] + ahead
        chosen[at] = True
        starts = np.flatnonzero(chosen)
        return starts, hashes[starts]

    def candidates(self, repeated: np.ndarray) -> np.ndarray:
        """Starts of the windows of ``WINDOW`` words around repeated representatives."""
        starts, hashes = self.representatives()
        keys = np.unique(hashes)
        starts = starts[repeated[np.searchsorted(keys, hashes)]]
        near = np.zeros(len(self.codes) + 1, np.int32)
        np.add.at(near, np.maximum(starts - HALF, 0), 1)
        np.add.at(near, starts + 1, -1)
        return np.flatnonzero((np.cumsum(near)[:-1] > 0) & (self.left >= WINDOW))

    def covered(self, starts: np.ndarray) -> np.ndarray:
        """Which words lie in the windows that start here."""
        edges = np.zeros(len(self.codes) + 1, np.int32)
        edges[starts] += 1
        edges[starts + WINDOW] -= 1
        return np.cumsum(edges)[:-1] > 0

    def kept_texts(self, removed: np.ndarray) -> Iterator[tuple[int, int, bytes]]:
        """Per document: words, removed words, and what is left joined by spaces."""
        at = 0
        for part, words in self.texts:
            data = part.data.tobytes()
            for a, b in zip(words.first, words.first[1:]):
                gone = removed[at + a:at + b]
                spans = np.flatnonzero(~gone) + a
                yield b - a, int(gone.sum()), b" ".join([data[s:e] for s, e in zip(words.starts[spans].tolist(), words.ends[spans].tolist())])
            at += words.first[-1]


def remove_repeats(docs: DataFrame, columns: list[str], schema: str | StructType, result: Callable[[pa.Table, list], pa.Table]) -> DataFrame:
    """``result`` of each block's documents and what ``BlockWords.kept_texts`` says of them."""
    texts, shelves = in_blocks(docs, *columns)

    def first_level(docs_of: pa.Table) -> pa.Table:
        keys, counts = np.unique(BlockWords(docs_of).representatives()[1], return_counts=True)
        return shelve(docs_of, 1, keys, counts > 1, shelves)

    def second_level(docs_of: pa.Table, answered: pa.Table) -> pa.Table:
        words = BlockWords(docs_of)
        starts = words.candidates(answers_of(answered, 1, bool))
        keys, first = np.unique(words.hashes(starts, WINDOW), return_index=True)
        doc = words.doc[starts[first]]
        places = np.column_stack([words.ids[doc], starts[first] - words.first[doc]]).astype(np.int64)
        return shelve(docs_of, 2, keys, places, shelves)

    def repeated(keys: np.ndarray, facts: bytes, _: np.ndarray) -> np.ndarray:
        _, inverse, counts = np.unique(keys, return_inverse=True, return_counts=True)
        return (np.bincount(inverse, np.frombuffer(facts, bool), len(counts)) + counts > 1)[inverse]

    def earliest(keys: np.ndarray, facts: bytes, source: np.ndarray) -> np.ndarray:
        places = np.frombuffer(facts, np.int64).reshape(-1, 2)
        order = np.lexsort([source, places[:, 1], places[:, 0], keys])
        first = np.empty(len(keys), bool)
        first[order] = np.diff(keys[order], prepend=~keys[order[:1]]) != 0
        return first

    def last_level(docs_of: pa.Table, answered: pa.Table) -> pa.Table:
        words = BlockWords(docs_of)
        starts = words.candidates(answers_of(answered, 1, bool))
        keys, first, inverse = np.unique(words.hashes(starts, WINDOW), return_index=True, return_inverse=True)
        is_first = answers_of(answered, 2, bool)[inverse] & (first[inverse] == np.arange(len(starts)))
        return result(words.table, list(words.kept_texts(words.covered(starts[~is_first]))))

    by_block = texts.groupBy("block")
    level_1 = answer(by_block.applyInArrow(first_level, QUESTION), repeated)
    level_2 = answer(by_block.cogroup(level_1.groupBy("block")).applyInArrow(second_level, QUESTION), earliest)
    return by_block.cogroup(level_1.union(level_2).groupBy("block")).applyInArrow(last_level, schema)


def without_repeats(docs: DataFrame) -> DataFrame:
    """``docs`` with repeated passages taken out of ``text``. Texts that lose nothing stay as
    they are; in the others one space stands between words."""

    def texts(table: pa.Table, kept: list) -> pa.Table:
        cut = [left.decode() if removed else text for (_, removed, left), text in zip(kept, table["text"].to_pylist())]
        return pa.table([table["row"], pa.array(cut, pa.string())], ["row", "kept"])

    whole = docs.select(F.col("doc_id").cast("long"), "text", F.struct(*(c for c in docs.columns if c != "text")).alias("row"))
    schema = StructType([StructField("row", whole.schema["row"].dataType), StructField("kept", StringType())])
    cut = remove_repeats(whole, ["doc_id", "text", "row"], schema, texts)
    return cut.select(*(F.col("kept").alias(c) if c == "text" else F.col("row")[c].alias(c) for c in docs.columns))


def repeat_digests(docs: DataFrame) -> DataFrame:
    """(doc_id, n_words, n_removed, kept_sha256) of each document."""

    def digests(table: pa.Table, kept: list) -> pa.Table:
        columns = [[k[0] for k in kept], [k[1] for k in kept], [hashlib.sha256(k[2]).hexdigest() for k in kept]]
        return pa.table([table["doc_id"], *(pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.int64(), pa.string())))], ["doc_id", "n_words", "n_removed", "kept_sha256"])

    return remove_repeats(docs.withColumn("doc_id", F.col("doc_id").cast("long")), ["doc_id", "text"], "doc_id long, n_words long, n_removed long, kept_sha256 string", digests)


def repeats_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove what is repeated from the documents table."""
    return repeat_digests(spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text"))
