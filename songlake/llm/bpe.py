"""BPE encoding and decoding with a lexicon compiled from the corpus.

The most frequent words of all texts are encoded once and compiled into a minimal acyclic
transducer: words that share endings share states, and the numbers on a word's arcs add up to
its place in a table of token ids. The compiled file goes to every executor through Spark's
file distribution and is memory-mapped there, so the workers of one machine share its pages.
A word here is a run of bytes without ASCII white space. The vocabulary never joins across white
space, so a text's ids are those of its words in order. Words outside the lexicon are merged by
the tokenizer itself, one by one, so the ids do not depend on what the lexicon holds.

Defined results: a NULL or empty text has no tokens; repeated rows are encoded like any other;
an empty table gives an empty table. Only ``doc_id`` and ``text`` are read, so further columns
of any name do no harm.
"""

from __future__ import annotations

import hashlib
import mmap
import os
import re
import tempfile
from array import array
from collections import Counter
from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark import SparkFiles
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

LEXICON_WORDS = 200_000
MEMO_WORDS = 1_000_000
#: Words that a task counts before it hands on their counts.
COUNTED_WORDS = 600_000
#: Words of printable ASCII and of Latin letters that have a lower case of one letter.
LATIN_WORD = re.compile("[!-~À-ÖØ-öø-įĲ-ſ]+")
#: The vocabulary's split pattern, for such words in lower case.
LATIN_PIECES = re.compile("'s|'t|'re|'ve|'m|'ll|'d|[a-zß-öø-ſ]+|[0-9]|[^a-z0-9ß-öø-ſ]+")
#: How the vocabulary writes bytes that are no printable character of their own: from 256 on.
BYTE_LETTERS = dict(zip([*range(33), *range(127, 161), 173], range(256, 512)))


def tokenizer_file(folder: str | None = None) -> str:
    """The text of the tokenizer file (a few MB whatever the corpus)."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as f:
        return f.read()


def load_tokenizer(spec: str) -> Tokenizer:
    """The tokenizer, which neither cuts nor pads."""
    tokenizer = Tokenizer.from_str(spec)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def compile_lexicon(entries: Iterable[tuple[bytes, tuple[int, ...]]], path: str) -> None:
    """Write the minimal acyclic transducer of ``entries`` (in any order, words distinct).

    Words are added in byte order; once no later word can pass through a state, it is replaced
    by an equal one that exists already. Each state keeps how many words end below it, and an
    arc's output is the number of words that sort before those that take it.
    """
    entries = sorted(entries)
    registry: dict[tuple, int] = {}
    states: list[tuple[bool, tuple[tuple[int, int], ...]]] = []

    def settle(final: bool, arcs: list[tuple[int, int]]) -> int:
        key = (final, tuple(arcs))
        at = registry.get(key)
        if at is None:
            at = registry[key] = len(states)
            states.append(key)
        return at

    path_finals, path_arcs, last = [False], [[]], b""

    def close(depth: int) -> None:
        while len(path_arcs) > depth + 1:
            state = settle(path_finals.pop(), path_arcs.pop())
            path_arcs[-1].append((last[len(path_arcs) - 1], state))

    for word, _ in entries:
        shared = len(os.path.commonprefix([last, word]))
        close(shared)
        for _ in word[shared:]:
            path_finals.append(False)
            path_arcs.append([])
        path_finals[-1] = True
        last = word
    close(0)
    root = settle(path_finals[0], path_arcs[0])

    below = np.zeros(len(states), np.int64)
    first = np.zeros(len(states) + 1, np.int32)
    labels, targets, outputs = [], [], []
    for at, (final, arcs) in enumerate(states):  # a state comes after all those it leads to
        count = int(final)
        for label, target in arcs:
            labels.append(label)
            targets.append(target)
            outputs.append(count)
            count += int(below[target])
        below[at], first[at + 1] = count, len(labels)
    id_ends = np.cumsum([0, *(len(ids) for _, ids in entries)])
    parts = [np.array([root]), first, [final for final, _ in states], targets, outputs, id_ends, list(chain.from_iterable(ids for _, ids in entries))]
    with open(path, "wb") as f:
        np.array([len(labels), *(len(p) for p in parts)], np.int32).tofile(f)
        for part in parts:
            np.asarray(part, np.int32).tofile(f)
        f.write(bytes(labels))


class Lexicon:
    """A compiled lexicon, memory-mapped."""

    def __init__(self, path: str):
        with open(path, "rb") as f:
            self.data = mmap.mmap(f.fileno(), 0, access=mmap.ACCESS_READ)
        numbers, at, parts = memoryview(self.data)[:len(self.data) // 4 * 4].cast("i"), 8, []
        for size in numbers[1:8]:
            parts.append(numbers[at:at + size])
            at += size
        (self.root,), self.first, self.final, self.targets, self.outputs, self.id_ends, ids = parts
        self.labels = at * 4
        self.ids = self.labels - 4 * len(ids)

    def get(self, word: bytes) -> bytes | None:
        state, rank, first, find, labels = self.root, 0, self.first, self.data.find, self.labels
        for at in range(len(word)):
            arc = find(word[at:at + 1], labels + first[state], labels + first[state + 1]) - labels
            if arc < 0:
                return None
            rank += self.outputs[arc]
            state = self.targets[arc]
        return self.data[self.ids + 4 * self.id_ends[rank]:self.ids + 4 * self.id_ends[rank + 1]] if self.final[state] else None


def as_bytes(ids: Iterable[int]) -> bytes:
    return array("I", ids).tobytes()


class Encoder(dict):
    """Word to token ids (32-bit little-endian): a memo of the words met lately, filled from the
    lexicon or by merging. It holds up to ``MEMO_WORDS`` words in two halves: when the newer half is
    full, it takes the place of the older one, and words still in use move on to the next."""

    def __init__(self, spec: str, lexicon: Lexicon | None = None):
        super().__init__()
        self.tokenizer, self.lexicon = load_tokenizer(spec), lexicon
        self.tokens = {i: t for t, i in self.tokenizer.get_vocab(with_added_tokens=True).items()}
        self.id_bytes = {i: as_bytes([i]) for i in self.tokens}
        self.tokenize = self.tokenizer.model.tokenize
        self.older: dict[bytes, bytes] = {}

    def merged(self, word: bytes) -> bytes:
        """The ids of a word outside the lexicon. Latin words need no normalizing but lower case, so
        their pieces are merged directly and shared with words that differ in case or punctuation;
        all else takes the tokenizer's full way."""
        text = word.decode()
        if b"<|" in word or not (text.isprintable() if text.isascii() else LATIN_WORD.fullmatch(text)):
            return as_bytes(self.tokenizer.encode(text, add_special_tokens=False).ids)
        if not (text.isalpha() and text.islower()):
            pieces = LATIN_PIECES.findall(text.lower())
            if pieces != [text]:
                return b"".join([self[piece.encode()] for piece in pieces])
        if not text.isascii():
            text = word.decode("latin-1").translate(BYTE_LETTERS)
        return b"".join([self.id_bytes[token.id] for token in self.tokenize(text)])

    def __missing__(self, word: bytes) -> bytes:
        ids = self.older.get(word)
        if ids is None:
            ids = self.lexicon.get(word) if self.lexicon else None
            if ids is None:
                ids = self.merged(word)
        if len(self) >= MEMO_WORDS // 2:
            self.older = dict(self)
            self.clear()
        self[word] = ids
        return ids

    def encode(self, text: str | None) -> np.ndarray:
        return np.frombuffer(b"".join(map(self.__getitem__, (text or "").encode().split())), "<u4")

    def decode(self, ids: Iterable[int]) -> str:
        """The vocabulary has no decoder, so tokens are joined by a space, word ends included."""
        return " ".join(map(self.tokens.__getitem__, ids))


@lru_cache(1)
def worker_encoder(spec: str, lexicon: str | None = None) -> Encoder:
    """The encoder of this Python worker, kept from task to task."""
    return Encoder(spec, Lexicon(SparkFiles.get(lexicon)) if lexicon else None)


def word_counts(texts: DataFrame) -> DataFrame:
    """How often each word stands in all texts: (word binary, n)."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter = Counter()
        for batch in batches:
            for text in batch.column(0):
                counts.update((text.as_py() or "").encode().split())
                if len(counts) >= COUNTED_WORDS:
                    yield pa.record_batch([pa.array(counts.keys(), pa.binary()), pa.array(counts.values(), pa.int64())], ["word", "n"])
                    counts.clear()
        yield pa.record_batch([pa.array(counts.keys(), pa.binary()), pa.array(counts.values(), pa.int64())], ["word", "n"])

    return texts.select("text").mapInArrow(count, "word binary, n long").groupBy("word").agg(F.sum("n").alias("n"))


def build_lexicon(docs: DataFrame, spec: str, max_words: int = LEXICON_WORDS) -> str:
    """Compile the ``max_words`` most frequent words and hand the file to all executors.
    Returns the file's name there. The bound limits the file's size, not what can be encoded."""
    spark = docs.sparkSession
    frequent = word_counts(docs).orderBy(F.desc("n"), "word").limit(max_words).select("word").toArrow()
    words = frequent.column(0).to_pylist()
    encoded = load_tokenizer(spec).encode_batch([w.decode() for w in words], add_special_tokens=False)
    folder = tempfile.mkdtemp(prefix="lexicon-", dir=SparkFiles.getRootDirectory())
    path = os.path.join(folder, os.path.basename(folder) + ".bin")
    compile_lexicon(((w, tuple(e.ids)) for w, e in zip(words, encoded)), path)
    spark.sparkContext.addFile(path)
    return os.path.basename(path)


def encode_documents(docs: DataFrame, spec: str, lexicon_words: int = LEXICON_WORDS) -> DataFrame:
    """(doc_id, ids array<int>, decoded string) of every text."""
    return _encoded(docs, spec, lexicon_words, "doc_id long, ids array<int>, decoded string", lambda ids, decoded: (ids, decoded))


def encoding_digests(docs: DataFrame, spec: str, lexicon_words: int = LEXICON_WORDS) -> DataFrame:
    """Per document its token count and digests of its ids (decimal, joined by one space) and
    of the text they decode to, to compare encodings without moving them."""

    def digest(ids: list[int], decoded: str) -> tuple[int, str, str]:
        return len(ids), hashlib.sha256(" ".join(map(str, ids)).encode()).hexdigest(), hashlib.sha256(decoded.encode()).hexdigest()

    return _encoded(docs, spec, lexicon_words, "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string", digest)


def _encoded(docs: DataFrame, spec: str, lexicon_words: int, schema: str, result) -> DataFrame:
    name = build_lexicon(docs, spec, lexicon_words)
    shared = docs.sparkSession.sparkContext.broadcast(spec)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = worker_encoder(shared.value, name)
        for batch in batches:
            for at in range(0, len(batch), 200):
                part = batch.slice(at, 200)
                rows = []
                for text in part.column(1):
                    ids = encoder.encode(text.as_py()).tolist()
                    rows.append(result(ids, encoder.decode(ids)))
                yield pa.RecordBatch.from_arrays([part.column(0), *map(pa.array, zip(*rows), kinds)], names)

    names = [field.split()[0] for field in schema.split(", ")]
    kinds = [{"long": pa.int64(), "string": pa.string(), "array<int>": pa.list_(pa.int32())}[field.split()[1]] for field in schema.split(", ")[1:]]
    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(encode, schema)


def encoding_digests_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode the documents table."""
    return encoding_digests(spark.read.parquet(f"{data_dir}/documents.parquet"), tokenizer_file())
