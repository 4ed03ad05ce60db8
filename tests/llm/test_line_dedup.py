"""Common lines against a plain count, on made-up texts."""

from __future__ import annotations

import string
from collections import Counter

import numpy as np
import pytest

from songlake.llm import line_dedup

BLANKS = " \t\x0b\f\r"
LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def key(line: str) -> str:
    return line.strip(BLANKS).translate(LOWER)


@pytest.fixture(scope="module")
def texts() -> dict[int | None, str | None]:
    rng = np.random.default_rng(8)
    lines = ["Home | About", " home | ABOUT\t", "\xa0home | about", "École", "école", "ÉCOLE", "K", "k", "K", "", " ", "(c) 2020", "x\r"]
    made = ["\n".join(rng.choice(lines, n)) for n in rng.integers(1, 12, 60)]
    long = "\n".join(f"line {i}" if i % 130 else "(C) 2020" for i in range(20_000))
    return dict(enumerate([None, "", "\n", "\n\n x", long, *made, made[0]])) | {None: "k\nhome | about\nown"}


@pytest.fixture(scope="module")
def docs(spark, texts):
    return spark.createDataFrame([(i, text, 5, "bits") for i, text in texts.items()], "doc_id long, text string, line int, words string")


@pytest.mark.parametrize("min_documents", [1, 15, 40])
def test_common_lines_go_as_in_a_plain_count(docs, texts, min_documents):
    counts: Counter = Counter()
    for text in texts.values():
        counts.update({key(line) for line in (text or "").split("\n")})
    cut = line_dedup.without_common_lines(docs, min_documents)
    assert cut.columns == [*docs.columns, "n_lines", "n_dropped"]
    found = {row.doc_id: row for row in cut.collect()}
    assert found.keys() == texts.keys()
    for doc_id, text in texts.items():
        lines = (text or "").split("\n")
        kept = [line for line in lines if not key(line) or counts[key(line)] < min_documents]
        assert tuple(found[doc_id]) == (doc_id, None if text is None else "\n".join(kept), 5, "bits", len(lines), len(lines) - len(kept))


def test_first_occurrences_can_stay(spark):
    docs = spark.createDataFrame([(2, "a\nb"), (1, "c\na\nA"), (3, "a"), (4, "b")], "doc_id long, text string")
    cut = line_dedup.without_common_lines(docs, min_documents=2, keep_first=True)
    assert {row.doc_id: row.text for row in cut.collect()} == {1: "c\na", 2: "b", 3: "", 4: ""}


def test_repeated_documents_count_once(spark):
    docs = spark.createDataFrame([(1, "a\nb")] * 5 + [(1, "b"), (2, "c\nb")], "doc_id long, text string")
    cut = line_dedup.without_common_lines(docs, min_documents=3)
    assert sorted(row.text for row in cut.collect()) == ["", *["a"] * 5, "c"]


def test_bitmaps_hold_only_words_with_a_lost_line(docs):
    words = line_dedup.keep_bitmaps(docs, 10).where("doc_id = 4").first().words
    assert [word.word for word in words] == sorted({i // 64 for i in range(0, 20_000, 130)})
    assert all(~word.bits for word in words)


def test_no_documents_no_rows(docs):
    assert line_dedup.without_common_lines(docs.where("false")).count() == 0
