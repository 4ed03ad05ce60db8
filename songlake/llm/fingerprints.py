"""Document fingerprints from improbable byte windows.

Every window of 32 bytes is rated by its entropy: windows of an entropy that is common in prose
rank low, rare ones high. A window is selected when it has the best rank, and the first such, in
a long enough run of windows. Selected windows are hashed into Bloom filters of 2,048 bits, a new
filter being chained on when one holds 160 features. Two fingerprints are alike as far as their
filters share more bits than filters of that fill would share by chance.

Defined results: a NULL text counts as empty and has no features; in short texts every window of
eight bytes is a feature; equal texts have equal fingerprints and likeness 1; an empty table gives an empty one.
"""

from __future__ import annotations

import hashlib
from base64 import b64encode
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from songlake.llm.textblocks import byte_codes, span_hashes

WINDOW = 32
RUN = 32
#: Texts of fewer bytes keep all their windows of ``SHORT_WINDOW`` bytes.
SHORT = 160
SHORT_WINDOW = 8
FILTER_BITS = 2048
FILTER_FEATURES = 160
CHUNK = 1 << 20
#: Entropies (0 to 1000) of 32-byte windows cluster here in prose; the rank is the distance.
COMMON_ENTROPY = 620

_C_LOG_C = np.array([0.0] + [c * np.log2(c) for c in range(1, WINDOW + 1)])


def window_entropies(data: np.ndarray) -> np.ndarray:
    """Entropy of each 32-byte window, 0 to 1000. A window follows from the one before by the
    byte that enters and the byte that leaves, so it takes only how often these two occur."""
    before = np.zeros(len(data), np.uint8)  # the same byte among the 31 before it
    after = np.zeros(len(data), np.uint8)  # and among the 31 after it
    for lag in range(1, WINDOW):
        same = (data[lag:] == data[:-lag]).view(np.uint8)
        before[lag:] += same
        after[:-lag] += same
    entering = _C_LOG_C[before + 1] - _C_LOG_C[before]
    leaving = _C_LOG_C[after + 1] - _C_LOG_C[after]
    held = np.cumsum(entering)
    held[WINDOW:] -= np.cumsum(leaving)[:-WINDOW]
    return np.rint((np.log2(WINDOW) - held[WINDOW - 1:] / WINDOW) * (1000 / np.log2(WINDOW))).astype(np.int32)


def _sliding(op: np.ufunc, values: np.ndarray) -> np.ndarray:
    """``op`` over each ``RUN`` consecutive values, by doubling the width covered."""
    width = 1
    while width < RUN:
        values = op(values[:-width], values[width:])
        width *= 2
    return values


def select_features(data: np.ndarray) -> np.ndarray:
    """Hashes of the windows that are the most improbable in some run of ``RUN`` windows."""
    ranks = np.abs(window_entropies(data) - COMMON_ENTROPY).astype(np.uint64)
    starts = np.arange(len(ranks))
    hashes = span_hashes(byte_codes(data), starts, starts + WINDOW)
    order = ranks << np.uint64(48) | hashes >> np.uint64(16)  # content breaks ties, not position
    if len(order) < RUN:
        return hashes[[order.argmax()]]  # the end of a very long text
    highest = np.pad(_sliding(np.maximum, order), RUN - 1, constant_values=np.iinfo(np.uint64).max)
    return hashes[order >= _sliding(np.minimum, highest)]


def fingerprint(text: str) -> np.ndarray:
    """The chained filters: a row of ``FILTER_BITS`` bits, packed, for each 160 features."""
    data = np.frombuffer(text.encode(), np.uint8)
    if not len(data):
        features = np.zeros(0, np.uint64)
    elif len(data) < SHORT:
        starts = np.arange(max(1, len(data) - SHORT_WINDOW + 1))
        features = span_hashes(byte_codes(data), starts, np.minimum(starts + SHORT_WINDOW, len(data)))
    else:
        chunks = (data[at:at + CHUNK + WINDOW - 1] for at in range(0, len(data) - WINDOW + 1, CHUNK))
        features = np.concatenate([select_features(chunk) for chunk in chunks])
    _, first = np.unique(features, return_index=True)
    features = features[np.sort(first)]
    bits = np.zeros((-(-len(features) // FILTER_FEATURES), FILTER_BITS), np.uint8)
    for k in range(5):
        bits[np.arange(len(features)) // FILTER_FEATURES, features >> np.uint64(11 * k) & np.uint64(FILTER_BITS - 1)] = 1
    return np.packbits(bits, axis=1)


def likeness(a: np.ndarray, b: np.ndarray) -> float:
    """0 to 1: the mean, over the filters of the shorter fingerprint, of the best match in the
    other: shared bits above those expected by chance, as a share of the most there could be."""
    if a.shape == b.shape and np.array_equal(a, b):
        return 1.0
    if not len(a) or not len(b):
        return 0.0
    if (len(a), a.tobytes()) > (len(b), b.tobytes()):
        a, b = b, a
    bits_a, bits_b = (np.unpackbits(x, axis=1).astype(np.float32) for x in (a, b))
    shared = bits_a @ bits_b.T
    ones_a, ones_b = bits_a.sum(1)[:, None], bits_b.sum(1)[None, :]
    chance = ones_a * ones_b / FILTER_BITS
    most = np.minimum(ones_a, ones_b)
    score = np.clip((shared - chance) / np.maximum(most - chance, 1), 0, 1).max(1)
    return float(np.average(score, weights=bits_a.sum(1)))


def in_descending_order(docs: DataFrame) -> DataFrame:
    """Documents (slice, copy, doc_id, text) so placed that each is followed by the next one.

    Slices of the id range begin at ids that exist. The first document of a slice is also put
    at the end of the slice before (that of the whole table behind the last one), as a copy.
    """
    docs = docs.select(F.coalesce(F.col("doc_id").cast("long"), F.lit(-(1 << 63))).alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"))
    slices = 4 * int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    found = docs.agg(F.percentile_approx("doc_id", [i / slices for i in range(1, slices)], 100 * slices), F.max("doc_id")).first()
    heads = np.array(sorted({*(found[0] or []), found[1] or 0}), np.int64)

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column(0).to_numpy()
            slice_of = np.searchsorted(heads, ids)
            yield pa.RecordBatch.from_arrays([pa.array(slice_of), pa.array(np.zeros(len(ids), bool)), *batch.columns], names)
            first = np.flatnonzero(heads[slice_of] == ids)
            if len(first):
                yield pa.RecordBatch.from_arrays([pa.array((slice_of[first] + 1) % len(heads)), pa.array(np.ones(len(first), bool)), *batch.take(pa.array(first)).columns], names)

    names = ["slice", "copy", "doc_id", "text"]
    placed = docs.mapInArrow(place, "slice long, copy boolean, doc_id long, text string")
    return placed.repartition("slice").sortWithinPartitions("slice", "copy", F.desc("doc_id"), "text")


def edit_likeness(docs: DataFrame) -> DataFrame:
    """Fingerprints of each text and of an edited text whose last third comes from the next
    document (descending ids, the first one after the last), and how alike they are."""

    def text_of(bits: np.ndarray) -> str:
        return b64encode(bits.tobytes()).decode()

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last = None
        for batch in batches:
            for at in range(0, len(batch), 500):
                rows = []
                for slice_of, copy, doc_id, text in zip(*(c.to_pylist() for c in batch.slice(at, 500).columns)):
                    bits = fingerprint(text)
                    if last and last[0] == slice_of and not last[1]:
                        _, _, its_id, its_text, its_bits = last
                        third = len(its_text) // 3
                        edited = its_text[:len(its_text) - third] + text[:third]
                        edited_bits = fingerprint(edited)
                        rows.append((
                            its_id, len(its_text), hashlib.sha256(edited.encode()).hexdigest(), text_of(its_bits), text_of(edited_bits),
                            likeness(its_bits, edited_bits), likeness(its_bits, bits),
                        ))
                    last = (slice_of, copy, doc_id, text, bits)
                if rows:
                    yield pa.RecordBatch.from_arrays([*map(pa.array, zip(*rows))], names)

    schema = "doc_id long, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, near_edited double, near_next double"
    names = [field.split()[0] for field in schema.split(", ")]
    return in_descending_order(docs).mapInArrow(compare, schema).withColumn("doc_id", F.expr("nullif(doc_id, -9223372036854775808)"))


def edit_likeness_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint the documents table and its edited texts."""
    return edit_likeness(spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text"))
