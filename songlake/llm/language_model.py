"""Scores of texts by a backoff automaton learned from the corpus.

The automaton has a state for each word just read. Its arcs are the pairs of words seen in
training; a state's failure arc leads to the root state, which has an arc for every known word
and one for any unknown word. Weights are log10 probabilities with Dirichlet smoothing: a pair
counts as ``c(pair) + m * p(word)`` of ``c(state) + m`` cases, so that ``m / (c(state) + m)`` is
the failure arc's share. A text is scored in one walk from left to right, which carries the state
and adds up the weights of the arcs it takes.

No task holds the whole automaton: each block of documents asks for the counts of its own words and
pairs (see ``exchange``) and builds the part of the automaton that its texts can reach.

Words are runs of bytes other than ASCII white space, with A-Z in lower case; an end closes each
text and counts as a word. Defined results: a NULL or empty text is the end alone; repeated rows
count again; without training texts every word is unknown, with probability 1.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from songlake.llm.exchange import QUESTION, answer, answers_of, in_blocks, shelve
from songlake.llm.language import in_fold
from songlake.llm.textblocks import blocks, find_words, lower_ascii, mix, word_hashes

SMOOTHING = 300.0
_END = np.uint64(0x0123456789ABCDEF)
_PAIR = np.uint64(0x9E3779B97F4A7C15)
SCORES = "doc_id long, held_out boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double"


def word_codes(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Hashes of the words of some texts at a time, ends included, and how many each text has."""
    for part in blocks(texts):
        part.data = lower_ascii(part.data)
        words = find_words(part)
        yield np.insert(word_hashes(part.data, words), words.first[1:], _END), np.diff(words.first) + 1


def vocabulary_size(docs: DataFrame) -> tuple[int, int]:
    """How many words the texts have, ends included, and how many distinct ones."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if len(batch):
                words, counts = np.unique(np.concatenate([codes for codes, _ in word_codes(batch.column(0))]), return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(words.view(np.int64)), pa.array(counts)], ["word", "n"])

    counts = docs.select("text").mapInArrow(count, "word long, n long").groupBy("word").agg(F.sum("n").alias("n"))
    tokens, types = counts.agg(F.sum("n"), F.count("*")).first()
    return tokens or 0, types


class Path:
    """The words of a block's texts, each with the state in which it is read."""

    def __init__(self, table: pa.Table):
        codes, self.lengths = map(np.concatenate, zip(*word_codes(table["text"].combine_chunks())))
        states = np.concatenate([[_END], codes[:-1]])
        self.words, self.word = np.unique(codes, return_inverse=True)
        self.pairs, self.pair = np.unique(mix(states * _PAIR + codes), return_inverse=True)
        self.state = np.concatenate([[np.searchsorted(self.words, _END)], self.word[:-1]])

    def per_text(self, values: np.ndarray) -> np.ndarray:
        return np.add.reduceat(values, np.cumsum(self.lengths) - self.lengths)


class Automaton:
    """States, arcs and failure arcs over the words of a block, which are numbered from 0.

    State ``w`` stands for word ``w`` just read. ``arcs`` holds the weight of each arc under its state
    and word, ``failure`` that of each state's arc to the root, and ``root`` those of the root's own arcs.
    A word never seen in training leads to a state without arcs, left at no cost."""

    def __init__(self, path: Path, words: np.ndarray, pairs: np.ndarray, root: np.ndarray, smoothing: float):
        """``words`` and ``pairs`` are the training counts of the path's distinct words and pairs."""
        self.root, self.failure = np.log10(root).tolist(), np.log10(smoothing / (words + smoothing)).tolist()
        states, targets = np.empty_like(pairs), np.empty_like(pairs)
        states[path.pair], targets[path.pair] = path.state, path.word
        states, targets, pairs = (of_pair[pairs > 0] for of_pair in (states, targets, pairs))
        weights = np.log10((pairs + smoothing * root[targets]) / (words[states] + smoothing))
        self.arcs = dict(zip((states * len(words) + targets).tolist(), weights.tolist()))

    def walk(self, texts: np.ndarray, lengths: np.ndarray, start: int) -> list[float]:
        """The log10 probability of each text; ``texts`` holds their words one after another."""
        arcs, failure, root = self.arcs, self.failure, self.root
        words, scores = iter(memoryview(texts)), []
        for length in lengths.tolist():
            state, score = start, 0.0
            for word in islice(words, length):
                weight = arcs.get(state * len(root) + word)
                score += failure[state] + root[word] if weight is None else weight
                state = word
            scores.append(score)
        return scores


def score_documents(docs: DataFrame, held_out: Column, smoothing: float = SMOOTHING) -> DataFrame:
    """Rows of ``SCORES``: learn from the documents that are not ``held_out`` and score all.
    ``base_score`` is that of single words with half a count added to each."""
    docs = docs.select(F.col("doc_id").cast("long"), "text", held_out.alias("held_out"))
    tokens, types = vocabulary_size(docs.where(~F.col("held_out")))
    texts, shelves = in_blocks(docs, "doc_id", "text", "held_out")
    by_block = texts.groupBy("block")

    def ask(table: pa.Table) -> pa.Table:
        path = Path(table)
        learned = np.repeat(~table["held_out"].to_numpy(), path.lengths)
        return pa.concat_tables([
            shelve(table, level, keys, np.bincount(at[learned], minlength=len(keys)), shelves)
            for level, keys, at in ((1, path.words, path.word), (2, path.pairs, path.pair))
        ])

    def total(keys: np.ndarray, facts: bytes, _: np.ndarray) -> np.ndarray:
        _, at = np.unique(keys, return_inverse=True)
        return np.bincount(at, np.frombuffer(facts, np.int64)).astype(np.int64)[at]

    def score(table: pa.Table, answers: pa.Table) -> pa.Table:
        path = Path(table)
        words = answers_of(answers, 1, np.int64)
        root = np.where(words > 0, words, max(types, 1)) / (tokens + max(types, 1))
        base = np.log10((words + 0.5) / (tokens + 0.5 * (types + 1)))[path.word]
        known = (words > 0).astype(np.int64)[path.word]
        automaton = Automaton(path, words, answers_of(answers, 2, np.int64), root, smoothing)
        walked = automaton.walk(path.word, path.lengths, start=path.state[0])
        columns = [path.lengths, path.per_text(known), np.full(len(table), tokens), path.per_text(base), walked]
        return pa.table([table["doc_id"], table["held_out"], *map(pa.array, columns)], names)

    names = [field.split()[0] for field in SCORES.split(", ")]
    answered = answer(by_block.applyInArrow(ask, QUESTION), total)
    return by_block.cogroup(answered.groupBy("block")).applyInArrow(score, SCORES)


def scores_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the documents table; a fifth of it is held out of the learning."""
    return score_documents(spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text"), in_fold(1))
