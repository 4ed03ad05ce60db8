"""Operators for training data against brute-force versions, on small made-up tables and on the
documents table. Odd rows: NULLs, empty and one-word texts, a long text, repeats, clashing names."""

from __future__ import annotations

import hashlib
import math
import os
import zlib
from collections import Counter
from datetime import datetime

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from songlake.llm import bpe, embeddings, exchange, fingerprints, language, language_model, packing, sharding, simhash, substrings, url_lists
from songlake.operators.components import connected_components

WORDS = "the of and river stone über garçon 12 l'eau it's <|endoftext|> İstanbul x-y ... Night".split()


def made_up_texts() -> list[str | None]:
    rng = np.random.default_rng(5)
    texts: list[str | None] = [" ".join(rng.choice(WORDS, n)) for n in rng.integers(1, 90, 60)]
    passage = " ".join(rng.choice(WORDS, 25))
    texts += [None, "", " \t\n", "one", "42 !!", texts[0], texts[0], f"{texts[1]}\n{passage}  end", f"start {passage} {passage}"]
    return [*texts, " ".join(rng.choice(WORDS, 30_000))]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i * 3, text, "en", "block", 7) for i, text in enumerate(made_up_texts())]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, block string, shelf int")


@pytest.fixture(scope="module")
def texts(docs) -> dict[int, str]:
    return {row.doc_id: row.text or "" for row in docs.collect()}


@pytest.fixture(scope="module")
def spec() -> str:
    return bpe.tokenizer_file()


def by_id(df) -> dict:
    return {row[0]: row for row in df.collect()}


def test_encoding_equals_the_tokenizer(docs, texts, spec):
    tokenizer = Tokenizer.from_str(spec)
    found = by_id(bpe.encode_documents(docs, spec, lexicon_words=8))
    assert found.keys() == texts.keys()
    for doc_id, text in texts.items():
        ids = tokenizer.encode(text, add_special_tokens=False).ids
        assert found[doc_id].ids == ids
        assert found[doc_id].decoded == tokenizer.decode(ids, skip_special_tokens=False)


def test_words_keep_their_ids_however_few_are_remembered(spec, monkeypatch):
    monkeypatch.setattr(bpe, "MEMO_WORDS", 20)
    rng = np.random.default_rng(7)
    letters = [*"abstldrvem'ABCÉéñßÿ×÷İıſΣς½²①1290.,!<|>-“”\u0301\xad\x01", "<|endoftext|>"]
    words = ["".join(rng.choice(letters, n)) for n in rng.integers(1, 9, 20_000)]
    encoder, tokenizer = bpe.Encoder(spec), Tokenizer.from_str(spec)
    for at in range(0, len(words), 50):
        text = " ".join(words[at:at + 50])
        assert encoder.encode(text).tolist() == tokenizer.encode(text, add_special_tokens=False).ids
    assert len(encoder) + len(encoder.older) <= 22


def test_lexicon_shares_endings_and_knows_only_its_words(tmp_path):
    entries = [(w.encode(), (n, n + 1)) for n, w in enumerate(["walking", "talking", "talk", "é", "king"])]
    bpe.compile_lexicon(entries, str(tmp_path / "lexicon"))
    lexicon = bpe.Lexicon(str(tmp_path / "lexicon"))
    assert all(lexicon.get(word) == bpe.as_bytes(ids) for word, ids in entries)
    assert [lexicon.get(w) for w in (b"", b"walk", b"talkings", b"x")] == [None] * 4
    assert len(lexicon.first) - 1 == 13  # a tree of the five words has 22 states


def test_packed_pieces_hold_every_id_once(docs, texts, spec):
    tokenizer = Tokenizer.from_str(spec)
    pieces = packing.pack_documents(docs, spec).toPandas()
    assert set(pieces.doc_id) == set(texts)
    for doc_id, own in pieces.sort_values("start").groupby("doc_id"):
        ids = np.array([*tokenizer.encode(texts[doc_id], add_special_tokens=False).ids, 1], "<u4")
        assert own.length.sum() == len(ids) == own.doc_tokens.iloc[0]
        for start, length, crc in zip(own.start, own.length, own.ids_crc32):
            assert zlib.crc32(ids[start:start + length].tobytes()) == crc
    own = pieces.sort_values(["sequence_id", "offset"])
    assert (own.groupby("sequence_id").length.cumsum() - own.length == own.offset).all()
    assert pieces.groupby("sequence_id").length.sum().max() <= packing.SEQUENCE_TOKENS


def test_sequences_have_little_padding(spark):
    rng = np.random.default_rng(12)
    rows = [(i, 0, int(n), 0, int(n)) for i, n in enumerate(rng.integers(1, packing.PIECE_TOKENS, 40_000))]
    packed = packing.pack_pieces(spark.createDataFrame(rows, packing.PIECE).coalesce(1)).toPandas()
    assert len(packed) == len(rows)
    assert packed.length.sum() > 0.98 * packing.SEQUENCE_TOKENS * packed.sequence_id.nunique()


def test_a_block_writes_no_row_without_keys():
    keys = np.unique(np.random.default_rng(13).integers(0, 1 << 64, 1000, dtype=np.uint64))
    block = pa.table({"block": [7]})
    for shelves in (1, 10, 1 << 30):
        rows = exchange.shelve(block, 1, keys, keys, shelves)
        assert len(rows) <= min(shelves, len(keys))
        assert np.concatenate([exchange.unpack_keys(k) for k in rows["keys"].to_pylist()]).tolist() == keys.tolist()
        assert rows["shelf"].to_pylist() == sorted({int(key) * shelves >> 64 for key in keys.tolist()})
    assert len(exchange.shelve(block, 1, keys[:0], keys[:0], 5)) == 0


def test_repeated_windows_go_as_in_a_plain_walk(docs, texts, monkeypatch):
    monkeypatch.setattr(exchange, "BLOCK_BYTES", 20_000)
    seen, found = set(), by_id(substrings.repeat_digests(docs))
    for doc_id, text in sorted(texts.items()):
        words = text.encode().split()
        gone = [False] * len(words)
        for start in range(len(words) - 19):
            window = tuple(words[start:start + 20])
            if window in seen:
                gone[start:start + 20] = [True] * 20
            seen.add(window)
        kept = b" ".join(word for word, g in zip(words, gone) if not g)
        assert tuple(found[doc_id]) == (doc_id, len(words), sum(gone), hashlib.sha256(kept).hexdigest())


def test_texts_without_repeats_keep_their_columns(docs, texts):
    cut = substrings.without_repeats(docs)
    assert cut.schema == docs.schema
    rows = by_id(cut)
    assert rows.keys() == texts.keys() and rows[0].text == texts[0] and rows[0].block == "block"


def test_scores_count_words_as_a_plain_walk(docs, texts):
    found = by_id(language_model.score_documents(docs, language.in_fold(1)))
    words = {i: [*text.encode().lower().split(), b"\n"] for i, text in texts.items()}
    held = {i for i in texts if zlib.crc32(str(i).encode()) % 5 == 1}
    counts, pairs = Counter(), Counter()
    for i in words.keys() - held:
        counts.update(words[i])
        pairs.update(zip([b"\n", *words[i]], words[i]))
    n, v, m = sum(counts.values()), len(counts), language_model.SMOOTHING
    for i, own in words.items():
        row = found[i]
        assert (row.held_out, row.n_tokens, row.n_known, row.train_tokens) == (i in held, len(own), sum(w in counts for w in own), n)
        assert row.base_score == pytest.approx(sum(math.log10((counts[w] + 0.5) / (n + 0.5 * (v + 1))) for w in own))
        steps = zip([b"\n", *own], own)
        assert row.score == pytest.approx(sum(math.log10((pairs[s, w] + m * (counts[w] or v) / (n + v)) / (counts[s] + m)) for s, w in steps))


def test_shards_keep_equal_texts_together(docs, texts):
    shards = sharding.shard_documents(docs, 4).toPandas()
    assert len(shards) == len(texts)
    assert (shards.assign(text=shards.doc_id.map(texts)).groupby("text").shard.nunique() == 1).all()
    assert all(sorted(own) == list(range(len(own))) for _, own in shards.groupby("shard").slot)


def test_differencing_balances_better_than_the_largest_item():
    sizes = np.random.default_rng(1).integers(1, 1000, 500)
    assigned, sums = sharding.difference(sharding.single_items(sizes, 8))
    assert sorted(np.bincount(assigned[:, 0], sizes)) == sorted(sums)
    assert sums.max() - sums.min() <= 10


def test_fingerprints_follow_edits(docs, texts):
    rows = by_id(fingerprints.edit_likeness(docs))
    order = sorted(texts, reverse=True)
    for doc_id, following in zip(order, [*order[1:], order[0]]):
        text, third = texts[doc_id], len(texts[doc_id]) // 3
        edited = text[:len(text) - third] + texts[following][:third]
        assert rows[doc_id].edited_sha256 == hashlib.sha256(edited.encode()).hexdigest()
    assert rows[0].fingerprint == next(rows[i].fingerprint for i in order if i and texts[i] == texts[0])


def test_window_entropies_equal_the_definition():
    data = np.frombuffer((made_up_texts()[-1] or "").encode()[:500], np.uint8)
    window = fingerprints.WINDOW
    for at, found in enumerate(fingerprints.window_entropies(data)):
        shares = np.array([*Counter(data[at:at + window].tolist()).values()]) / window
        assert found == pytest.approx(-(shares * np.log2(shares)).sum() * 1000 / np.log2(window), abs=1)


def test_near_fingerprints_are_connected(spark):
    rng = np.random.default_rng(3)
    codes = rng.integers(0, 1 << 63, 300).astype(np.uint64)
    for _ in range(4):  # chains of fingerprints that differ in up to four bits
        codes = np.concatenate([codes, codes[-300:] ^ (np.uint64(1) << rng.integers(0, 63, 300).astype(np.uint64)) ^ np.uint64(6)])
    codes = np.unique(codes)
    links = simhash.near_links(spark.createDataFrame([(int(c),) for c in codes], "code long"))
    label = {row.node: row.component for row in connected_components(links).collect()}
    for i, code in enumerate(codes):
        for other in codes[i + 1:][np.bitwise_count(code ^ codes[i + 1:]) <= 4]:
            assert label[int(code)] == label[int(other)]
    assert all(np.bitwise_count(np.uint64(row.a ^ row.b)) <= 4 for row in links.collect())


def test_one_document_stays_of_each_group_whatever_its_ids(spark):
    rng = np.random.default_rng(6)
    a, b, c = (" ".join(f"w{n}" for n in rng.integers(0, 10_000, 400)) for _ in range(3))
    rows = [(None, a), (None, b), (None, f"{b} "), (5, f"{b}\n"), (7, c), (7, f"{c} "), (7, a.upper()), (None, "x y z"), (None, "x  y z"), (None, "x y z")]
    clashing = spark.createDataFrame(rows, "doc_id long, text string").withColumns({"kept_id": F.lit(1), "kept_hash": F.lit(2), "component": F.lit(3)})
    kept = simhash.one_of_each_group(clashing).collect()
    assert sorted((row.doc_id or 0, " ".join(row.text.lower().split())) for row in kept) == sorted([(5, b), (7, c), (7, a), (0, "x y z")])


def test_components_of_a_long_chain(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(100)] + [(200, 205), (205, 201)], "a long, b long")
    assert {tuple(r) for r in connected_components(links).collect()} == {(i, 0) for i in range(101)} | {(i, 200) for i in (200, 201, 205)}


def test_embeddings_link_as_in_a_full_comparison(spark):
    rng = np.random.default_rng(2)
    base = rng.standard_normal((40, 16))
    vectors = np.concatenate([base, base + 0.1 * rng.standard_normal((40, 16)), np.repeat(base[:1], 30, 0)])
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    odd = [(900, None), (901, [0.0] * 16), (902, [float("nan")] * 16), (903, [None] * 16), (904, [1.0] * 3), (None, [1.0] * 16)]
    found = by_id(embeddings.near_embeddings(spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>")))
    units = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    assert [found[i].n_links for i in range(len(vectors))] == ((units @ units.T >= 0.95).sum(1) - 1).tolist()
    assert all(tuple(found[i]) == (i, 0, i, True) for i in range(900, 905))


def test_rounds_of_passes_go_on_until_all_pairs_are_linked(spark):
    rng = np.random.default_rng(4)
    base = rng.standard_normal((1500, 32)) + 1.5 * rng.standard_normal(32)  # all vectors are somewhat alike
    pairs = np.concatenate([base, base + 0.5 * rng.standard_normal(base.shape)])
    found = by_id(embeddings.near_embeddings(spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(pairs)], "vec_id long, embedding array<double>"), neighbours=10))
    units = pairs / np.linalg.norm(pairs, axis=1, keepdims=True)
    assert [found[i].n_links for i in range(len(pairs))] == ((units @ units.T >= 0.95).sum(1) - 1).tolist()


def test_languages_on_held_out_documents(spark, data_root):
    path = f"{data_root}/sf0.01"
    found = language.languages_job(spark, path).where("held_out").join(spark.read.parquet(f"{path}/documents.parquet"), "doc_id")
    assert found.agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("double"))).first()[0] > 0.98


def test_texts_without_letters_have_no_language(docs):
    found = by_id(language.identify(docs, language.fit_languages(docs)).select("doc_id", "lang_pred", "score"))
    texts = by_id(docs)
    assert all((row.lang_pred == "und") == (not any(c.isalpha() for c in texts[i].text or "")) for i, row in found.items())


def test_numerals_are_no_letters():
    x = np.stack([language.features(text) for text in ("the cat", "le chat")])
    model = language.LanguageModel.fit(x, np.array(["en", "fr"]))
    langs, scores = model.predict(["½ ²", "① Ⅷ _", "4 x", None, ""])
    assert [lang == "und" for lang in langs] == [score == 0 for score in scores] == [True, True, False, True, True]


def test_documents_stay_when_no_language_is_labelled(spark, docs, texts):
    import corpus_pipeline

    lettered = {i for i, text in texts.items() if any(c.isalpha() for c in text)}
    for label in (None, "und"):
        kept = corpus_pipeline.known_language(spark, docs.withColumn("lang", F.lit(label).cast("string")), "")
        assert by_id(kept).keys() == lettered


def test_lists_apply_as_of_the_fetch_time(spark):
    def day(n: int) -> datetime:
        return datetime(2024, 1 + n // 28, 1 + n % 28)

    log = [("bad.com", "spam", day(10), True), ("bad.com", "spam", day(100), False), ("ok.com/x/", "adult", day(5), True), ("bad.com", "spam", day(200), True), ("a.com", "spam", day(3), True), ("a.com", "spam", day(3), False), (None, "spam", day(1), True)]
    captures = [(1, "http://www.bad.com/", day(9)), (2, "http://www.bad.com/", day(10)), (3, "https://u@BAD.com:80?q", day(99)), (4, "http://bad.com", day(100)), (5, "http://bad.com", day(250)), (6, "http://notbad.com", day(50)), (7, "http://ok.com/x/y", day(60)), (8, "http://ok.com/xy", day(60)), (9, "http://a.com", day(60)), (10, None, day(60)), (11, "junk", day(60)), (12, "http://bad.com", None)]
    found = url_lists.filter_captures(spark.createDataFrame(captures, "page_id long, url string, fetched_at timestamp"), spark.createDataFrame(log, "pattern string, category string, changed_at timestamp, listed boolean"))
    assert {row.page_id for row in found.where("blocked").collect()} == {2, 3, 5, 7} and found.count() == len(captures)


def test_a_far_fetch_time_does_not_multiply_the_list(spark):
    log = spark.createDataFrame([(f"s{i}.com", "spam", datetime(2024, 1, 1), True) for i in range(50)] + [("com", "spam", datetime(2024, 1, 1), True)], "pattern string, category string, changed_at timestamp, listed boolean")
    captures = spark.createDataFrame([(1, "http://s1.com", datetime(9999, 1, 2)), (2, "http://s2.com", datetime(2024, 1, 1)), (3, "http://x.com", datetime(2024, 2, 1)), (4, "http://com", datetime(2024, 2, 1))], "page_id long, url string, fetched_at timestamp")
    found = url_lists.filter_captures(captures, log)
    assert {row.page_id for row in found.where("blocked").collect()} == {1, 2, 4}


def test_empty_tables_give_empty_tables(spark, docs, spec):
    none = docs.where("false")
    for result in (
        bpe.encoding_digests(none, spec), packing.pack_documents(none, spec), substrings.repeat_digests(none), sharding.shard_documents(none),
        fingerprints.edit_likeness(none), simhash.near_duplicates(none), language_model.score_documents(none, language.in_fold(1)),
        language.identify(none, language.fit_languages(none)), embeddings.near_embeddings(spark.createDataFrame([], "vec_id long, embedding array<float>")),
    ):
        assert result.count() == 0


def test_pipeline_keeps_what_is_clean(spark, docs, texts):
    import corpus_pipeline

    assert os.environ["TOKENIZER_DIR"]
    kept = docs
    for _, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, kept, "")
        assert kept.columns == docs.columns
    rows = by_id(kept)
    assert 3 * 60 not in rows and 0 in rows and 3 * 65 not in rows and rows[0].text == texts[0]
