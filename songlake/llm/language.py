"""Language identification in two steps: first the language family, then the language in it.

Families differ widely and one linear support vector machine per pair of families tells them
apart. Languages of one family share much of their spelling, so each pair of them has a machine
of its own that is trained on these two alone. Texts are seen as hashed three-byte sequences of
the whole text in lower case.

The machines are fitted on about ``SAMPLE_ROWS`` labelled texts per language, drawn by a hash of
the document id; every text is then predicted in one pass without a shuffle.

Defined results: a text that is NULL or has no letter is ``und`` with score 0, and so is every
text when no row has a label. Repeated rows get equal results, an empty table an empty one.
Only the columns named in the code are read.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

SAMPLE_ROWS = 600
UNDETERMINED = "und"
#: Language codes by family; a code that is missing here is a family of its own.
FAMILIES = {
    "germanic": ["da", "de", "en", "is", "nb", "nl", "no", "sv"],
    "romance": ["ca", "es", "fr", "gl", "it", "pt", "ro"],
    "slavic": ["bg", "cs", "hr", "pl", "ru", "sk", "sl", "sr", "uk"],
    "uralic": ["et", "fi", "hu"],
}
_FAMILY_OF = {lang: family for family, langs in FAMILIES.items() for lang in langs}
_BITS = 12


def features(text: str) -> np.ndarray:
    """Square roots of the shares of hashed three-byte sequences: a vector of length 1."""
    data = np.frombuffer(f"  {text.lower()} ".encode(), np.uint8).astype(np.uint32)
    codes = (data[:-2] << 16 | data[1:-1] << 8 | data[2:]) * np.uint32(0x9E3779B1) >> np.uint32(32 - _BITS)
    counts = np.bincount(codes, minlength=1 << _BITS)
    return np.sqrt(counts / len(codes)).astype(np.float32)


def fit_svm(x: np.ndarray, positive: np.ndarray, cost: float = 10.0, steps: int = 300) -> np.ndarray:
    """Weights of a linear support vector machine with squared hinge loss, by accelerated
    gradient descent. Classes weigh the same whatever their sizes; the last weight is the bias."""
    x = np.column_stack([x, np.ones(len(x), np.float32)])
    y = np.where(positive, 1.0, -1.0)
    share = np.where(positive, 0.5 / positive.sum(), 0.5 / (~positive).sum()) * cost * 100
    weights = ahead = np.zeros(x.shape[1])
    rate = 1 / (1 + 2 * share.sum() * 2)
    for step in range(steps):
        slack = np.maximum(0, 1 - y * (x @ ahead))
        moved = ahead - rate * (ahead - 2 * (share * slack * y) @ x)
        ahead = moved + step / (step + 3) * (moved - weights)
        weights = moved
    return weights.astype(np.float32)


@dataclass
class Duel:
    """One-versus-one machines among some classes."""

    names: list[str]
    machines: dict[tuple[int, int], np.ndarray] = field(default_factory=dict)

    @classmethod
    def fit(cls, x: np.ndarray, labels: np.ndarray) -> Duel:
        duel = cls(sorted(set(labels)))
        for a, b in combinations(range(len(duel.names)), 2):
            rows = np.isin(labels, [duel.names[a], duel.names[b]])
            duel.machines[a, b] = fit_svm(x[rows], labels[rows] == duel.names[a])
        return duel

    def predict(self, x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The class with the most summed confidence over its duels, and the mean of these."""
        votes = np.zeros((len(x), len(self.names)))
        for (a, b), weights in self.machines.items():
            sure = 1 / (1 + np.exp(-3 * np.clip(x @ weights[:-1] + weights[-1], -9, 9)))
            votes[:, a] += sure
            votes[:, b] += 1 - sure
        best = votes.argmax(1)
        return best, votes[np.arange(len(x)), best] / max(1, len(self.names) - 1) if self.machines else np.ones(len(x))


@dataclass
class LanguageModel:
    families: Duel
    languages: dict[str, Duel]

    @classmethod
    def fit(cls, x: np.ndarray, labels: np.ndarray) -> LanguageModel:
        families = np.array([_FAMILY_OF.get(lang, lang) for lang in labels])
        return cls(Duel.fit(x, families), {f: Duel.fit(x[families == f], labels[families == f]) for f in set(families)})

    def predict(self, texts: list[str | None]) -> tuple[list[str], list[float]]:
        langs, scores = [UNDETERMINED] * len(texts), [0.0] * len(texts)
        known = [i for i, text in enumerate(texts) if any(map(str.isalpha, text or ""))]
        if known and self.families.names:
            x = np.stack([features(texts[i]) for i in known])
            best, sure = self.families.predict(x)
            for family in set(best):
                rows = np.flatnonzero(best == family)
                duel = self.languages[self.families.names[family]]
                for row, lang, score in zip(rows, *duel.predict(x[rows])):
                    langs[known[row]], scores[known[row]] = duel.names[lang], float(score * sure[row])
        return langs, scores


#: Sees one language in all texts that have a letter, for corpora without labels to learn from.
ANY_LANGUAGE = LanguageModel(Duel(["any"]), {"any": Duel(["any"])})


def fit_languages(labelled: DataFrame, sample_rows: int = SAMPLE_ROWS) -> LanguageModel:
    """Fit on about ``sample_rows`` texts of each language of (doc_id, text, lang)."""
    labelled = labelled.where(F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}"))
    counts = dict(labelled.groupBy("lang").count().collect())
    if not counts:
        return LanguageModel(Duel([]), {})
    share = F.create_map(*(F.lit(v) for lang, n in counts.items() for v in (lang, sample_rows / n)))[F.col("lang")]
    drawn = labelled.where(F.pmod(F.xxhash64("doc_id", F.lit("sample")), F.lit(1 << 20)) < share * (1 << 20)).select("text", "lang")

    def vectors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [features(text.as_py()).tobytes() for text in batch.column(0)]
            yield pa.record_batch([pa.array(rows, pa.binary()), batch.column(1)], ["x", "lang"])

    rows = drawn.mapInArrow(vectors, "x binary, lang string").toArrow().sort_by([("lang", "ascending"), ("x", "ascending")])
    if not rows.num_rows:
        return LanguageModel(Duel([]), {})
    x = np.frombuffer(b"".join(rows["x"].to_pylist()), np.float32).reshape(rows.num_rows, -1)
    return LanguageModel.fit(x, np.array(rows["lang"].to_pylist()))


def identify(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """All columns of ``docs`` with ``lang_pred`` and ``score`` in place of any of these names."""
    shared = docs.sparkSession.sparkContext.broadcast(model)
    kept = [c for c in docs.columns if c not in ("lang_pred", "score")]
    at = kept.index("text")

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first in range(0, len(batch), 500):
                part = batch.slice(first, 500)
                langs, scores = shared.value.predict(part.column(at).to_pylist())
                yield pa.RecordBatch.from_arrays([*part.columns, pa.array(langs), pa.array(scores, pa.float64())], [*kept, "lang_pred", "score"])

    schema = docs.select(*kept).schema.add("lang_pred", "string").add("score", "double")
    return docs.select(*kept).mapInArrow(predict, schema)


def in_fold(fold: int) -> Column:
    """Whether the document id's checksum leaves this remainder when divided by five."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == fold, F.lit(False))


def languages_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the language of each document; a fifth of them is held out of the fitting."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text", "lang")
    model = fit_languages(docs.where(~in_fold(0)))
    return identify(docs.select("doc_id", "text"), model).select("doc_id", in_fold(0).alias("held_out"), "lang_pred", "score")
