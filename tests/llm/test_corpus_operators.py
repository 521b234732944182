"""Operators that relate documents to each other, against brute force and exact round trips."""

from __future__ import annotations

import collections
import math
import os
import random
import re
import zlib

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from corpus_rows import ODD_TEXTS, documents, odd_documents, prose
from ledgerflow.llm import entropy_coding, near_duplicates, source_mixing, token_files, tokenizing, url_reputation


def edited(text, seed, changes):
    """``text`` with a few words exchanged."""
    pick, found = random.Random(seed), text.split(" ")
    for _ in range(changes):
        found[pick.randrange(len(found))] = f"new{pick.randrange(10 ** 6)}"
    return " ".join(found)


def shingle_set(text):
    found = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]+", lambda m: m[0].lower(), text or ""))
    return {tuple(found[i:i + 5]) for i in range(len(found) - 4)} or ({tuple(found)} if found else set())


def components(texts):
    """The smallest number reachable from each text over links of at least 85 % similarity."""
    sets, smallest = [shingle_set(text) for text in texts], list(range(len(texts)))
    changed = True
    while changed:
        changed = False
        for i, a in enumerate(sets):
            for j in range(i):
                if smallest[i] != smallest[j] and a and 100 * len(a & sets[j]) >= 85 * len(a | sets[j]):
                    smallest[i] = smallest[j] = min(smallest[i], smallest[j])
                    changed = True
    return smallest


def near_copies():
    """A chain of edits, a crowd around one text of which many pairs are not linked, copies and singles."""
    chain, crowd = [prose(1, 150)], prose(2, 200)
    for i in range(8):
        chain.append(edited(chain[-1], i, 2))
    texts = chain + [edited(crowd, i, 1 + i % 5) for i in range(60)] + [prose(3)] * 30 + [prose(i) for i in range(10, 20)]
    random.Random(4).shuffle(texts)
    return texts + ["few words", "Few  words", "few words more"]


@pytest.mark.parametrize("block_rows", [near_duplicates.BLOCK_ROWS, 3])
def test_near_duplicates_equal_brute_force(spark, monkeypatch, block_rows):
    monkeypatch.setattr(near_duplicates, "BLOCK_ROWS", block_rows)
    texts = near_copies()
    expected = components(texts)
    rows = near_duplicates.group_near_duplicates(documents(spark, texts)).collect()
    assert len(rows) == len(texts)
    for row in rows:
        assert row["component_id"] == expected[row["doc_id"]]
        assert row["n_shingles"] == len(shingle_set(texts[row["doc_id"]]))
        assert row["kept"] == (row["component_id"] == row["doc_id"])


def test_blocks_link_what_centres_have_missed(spark, monkeypatch):
    # Without any link by centres, all links must come from the comparison in blocks.
    monkeypatch.setattr(near_duplicates, "_links_by_center", lambda members, sets, rule: sets.sparkSession.createDataFrame([], "a long, b long"))
    monkeypatch.setattr(near_duplicates, "BLOCK_ROWS", 7)
    texts = near_copies()
    expected = components(texts)
    bigger = {i for i, n in collections.Counter(expected).items() if n > 30}
    rows = near_duplicates.group_near_duplicates(documents(spark, texts)).collect()
    assert all(row["component_id"] == expected[row["doc_id"]] for row in rows if expected[row["doc_id"]] in bigger)


def test_pipeline_drops_copies_from_80_percent_on(spark):
    found = [f"w{i}" for i in range(104)]  # 100 runs of five words; each exchanged word changes five of them
    two, three = (" ".join("new" if i in places else word for i, word in enumerate(found)) for places in ({20, 50}, {20, 50, 80}))
    docs = documents(spark, [" ".join(found), two])
    assert 80 <= 100 * 90 / 110 < 85
    assert near_duplicates.keep_one_of_each(docs).count() == 2
    assert [row["doc_id"] for row in corpus_pipeline.keep_one_of_each(spark, docs, "").collect()] == [0]
    assert corpus_pipeline.keep_one_of_each(spark, documents(spark, [" ".join(found), three]), "").count() == 2


@pytest.mark.parametrize("similarity, bands, rows", [(85, 24, 5), (80, 30, 4)])
def test_pairs_are_missed_as_rarely_at_any_similarity(similarity, bands, rows):
    rule = near_duplicates.linking(similarity)
    assert (rule.bands, rule.rows) == (bands, rows)
    assert (1 - (similarity / 100) ** rows) ** bands < 1e-6


def test_near_duplicates_on_odd_tables(spark):
    docs = odd_documents(spark)
    kept = near_duplicates.keep_one_of_each(docs)
    assert kept.columns == docs.columns
    ids = collections.Counter(row["doc_id"] for row in kept.collect())
    assert ids == {**{i: 1 for i in range(len(ODD_TEXTS))}, 100: 1, None: 1}
    assert near_duplicates.keep_one_of_each(docs.limit(0)).count() == 0


@pytest.mark.parametrize("kind", ["long", "string"])
def test_rows_with_the_same_id_keep_their_different_texts(spark, kind):
    texts = [prose(1), prose(2), prose(2), prose(3), prose(4), None]
    docs = spark.createDataFrame(list(zip([1, 1, 2, 3, 3, 3], texts)), "doc_id long, text string")
    kept = near_duplicates.keep_one_of_each(docs.withColumn("doc_id", docs.doc_id.cast(kind)))
    assert collections.Counter(row.text for row in kept.collect()) == collections.Counter(set(texts))


def test_components_of_long_chains(spark):
    order = list(range(200))
    random.Random(5).shuffle(order)
    links = spark.createDataFrame(list(zip(order, order[1:])) + [(500, 501), (501, 500), (7, 7)], "a long, b long")
    found = {row["node"]: row["component"] for row in near_duplicates.connected_components(links).collect()}
    assert found == {**{i: 0 for i in range(200)}, 500: 500, 501: 500}


def test_mixing_reaches_target_shares(spark):
    docs = documents(spark, ["text"] * 9000, ["a"] * 6000 + ["b"] * 2800 + [None] * 200)
    weights = spark.createDataFrame([("a", 1.0), (None, 1.0), ("unknown", 5.0)], "source string, weight double")
    mixed = source_mixing.mix_sources(docs, weights, total=10_000)
    assert mixed.columns == docs.columns
    rows = mixed.collect()
    shares = collections.Counter(row["source"] for row in rows)
    assert set(shares) == {"a", None}
    assert shares["a"] == pytest.approx(5000, rel=0.06) and shares[None] == pytest.approx(5000, rel=0.06)
    assert rows == source_mixing.mix_sources(docs, weights, total=10_000).collect()


@pytest.mark.parametrize("rate", [0.3, 1.5, 40.0])
def test_copies_follow_the_poisson_distribution(spark, rate):
    docs = documents(spark, ["text"] * 4000, ["a"] * 4000)
    copies = collections.Counter(row["doc_id"] for row in source_mixing.mix_sources(docs, total=int(4000 * rate)).collect())
    counts = np.array([copies[i] for i in range(4000)])
    assert counts.mean() == pytest.approx(rate, rel=0.08) and counts.var() == pytest.approx(rate, rel=0.12)
    if rate < 2:
        assert (counts == 0).mean() == pytest.approx(math.exp(-rate), abs=0.03)


def test_mixing_on_odd_tables(spark):
    docs = odd_documents(spark)
    assert source_mixing.mix_sources(docs).columns == docs.columns
    assert source_mixing.mix_sources(docs.limit(0)).count() == 0
    none = spark.createDataFrame([("other", 1.0)], "source string, weight double")
    assert source_mixing.mix_sources(docs, none).count() == 0


def test_rules_judge_urls_before_reputation(spark):
    urls = ["http://shop.example.com/en/x?y#z", "https://WWW.example.com/en/", "https://a.net/es/1", "http://notnet/es/",
            "https://b.org", "no scheme", None, "x://y.com", "ftp://é.COM/ü?q://z.net/es/", "http://a.b.example.com/fr/"]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    outcomes = spark.createDataFrame([("b.org", True), ("other.org", None), (None, True)], "host string, good boolean")
    rows = [tuple(row)[1:5] for row in sorted(url_reputation.judge_urls(pages, outcomes).collect())]
    assert rows == [
        ("shop.example.com", "/en/x", "example.com/en/", "block"), ("www.example.com", "/en/", "www.example.com/en/", "allow"),
        ("a.net", "/es/1", "net/es/", "block"), ("notnet", "/es/", None, "allow"), ("b.org", "", None, "allow"),
        ("", "", None, "allow"), ("", "", None, "allow"), ("y.com", "", None, "allow"), ("é.com", "/ü", "com/", "allow"),
        ("a.b.example.com", "/fr/", "com/", "allow")]


def test_reputation_shrinks_hosts_towards_their_domain(spark):
    outcomes = [("good%d.site.org" % i, True) for i in range(40) for _ in range(20)]
    outcomes += [("bad%d.farm.net" % i, False) for i in range(40) for _ in range(20)]
    outcomes += [("new.farm.net", True), ("new.site.org", False), ("a.co.uk", True)]
    found = {row["host"]: row for row in url_reputation.host_reputation(
        spark.createDataFrame(outcomes, "host string, good boolean")).collect()}
    assert found["bad1.farm.net"]["bound"] < 0.5 < found["good1.site.org"]["share"]
    assert found["new.farm.net"]["share"] < found["new.site.org"]["share"]
    assert url_reputation.host_reputation(spark.createDataFrame([], "host string, good boolean")).count() == 0


@pytest.mark.parametrize("ids", [
    [], [5], [7] * 70_000, np.arange(60_000), np.random.default_rng(1).zipf(1.3, 100_001) % 50_257,
    np.random.default_rng(2).integers(0, 2 ** 32, 40_000)])
def test_entropy_coding_round_trip(ids):
    ids = np.array(ids, np.uint32)
    assert (entropy_coding.decode_ids(entropy_coding.encode_ids(ids)) == ids).all()


def test_damaged_blocks_are_noticed():
    coded = entropy_coding.encode_ids(np.arange(50_000) % 977)
    stream = bytearray(coded.stream)
    stream[len(stream) // 2] ^= 1
    with pytest.raises(ValueError, match="checksum"):
        entropy_coding.decode_ids(entropy_coding.Segment(**{**coded.__dict__, "stream": bytes(stream)}))


SPACES = ["  a  b ", "a\n b", "a\u00a0 b", "x \u00a0y", "it's  he'll 's", "\t\t x", " \n \n  ", "日本 \u3000語 テキ", "1 2  33 4a!! b??",
          "<|endoftext|> x", "a   <|endoftext|><|endoftext|> <|endoftext|>  b", "c <|endof", "text|> d", "e     ", "  f"]


def test_pieces_have_the_ids_of_whole_texts():
    path = token_files.default_tokenizer()
    encoder = tokenizing.TextEncoder(open(path, encoding="utf-8").read())
    texts = SPACES + ODD_TEXTS[:7] + [prose(i, 300) for i in range(40)] + SPACES
    library = Tokenizer.from_file(path)
    found = list(encoder.encode(pa.array(texts)))
    ids, counts = (np.concatenate([part[i] for part in found]) for i in (1, 0))
    ends = np.cumsum(counts)
    for text, a, b in zip(texts, ends - counts, ends):
        assert ids[a:b].tolist() == library.encode(text or "", add_special_tokens=False).ids


@pytest.mark.parametrize("most_pieces", [50, 100_000])
def test_mixed_pieces_have_the_ids_of_whole_texts(most_pieces):
    # Texts made up for the test from what a tokenizer may cut in a way of its own.
    parts = [" ", "  ", "\n", "\n\n", "\t", "\r\n", "'", "'s", "'ll", "don't", "word", " word", "W\u00f6rter", "\u00e9t\u00e9,",
             "e\u0301", "3\u00d74", "\u00f7", "12", "3.5", "x2", ".", ",", "(", "_", "<|endoftext|>", "<|", "endoftext",
             "\u6c49\u5b57", "\u041f\u0440\u0438", "\u00aa", "\u00b2", "\x00", "\x01", "\x1c", "\x7f", "\x85"]
    pick = random.Random(7)
    texts = ["".join(pick.choices(parts, k=pick.randrange(14))) for _ in range(5000)]
    path = token_files.default_tokenizer()
    found = list(tokenizing.TextEncoder(open(path, encoding="utf-8").read(), most_pieces).encode(pa.array(texts)))
    ids, counts = (np.concatenate([part[i] for part in found]) for i in (1, 0))
    ends = np.cumsum(counts)
    expected = Tokenizer.from_file(path).encode_batch(texts, add_special_tokens=False)
    assert [ids[a:b].tolist() for a, b in zip(ends - counts, ends)] == [text.ids for text in expected]


def test_a_word_is_encoded_once_whatever_follows_it(monkeypatch):
    encoder = tokenizing.TextEncoder(open(token_files.default_tokenizer(), encoding="utf-8").read())
    learned = []
    learn = encoder._learn
    monkeypatch.setattr(encoder, "_learn", lambda *args: learned.extend(args[-1] - args[-2]) or learn(*args))
    words = prose(3, 400).split()
    list(encoder.encode(pa.array(["".join(f" {word}{mark}" for word in words for mark in ("", ",", ".", "!", ";", ":"))])))
    assert len(learned) <= len(set(words)) + 5


@pytest.mark.parametrize("by_id", [True, False])
def test_token_files_round_trip(spark, tmp_path, monkeypatch, by_id):
    monkeypatch.setattr(token_files, "SEGMENT_TOKENS", 3000)
    texts = [prose(i, 100) for i in range(90)] + SPACES + ODD_TEXTS
    docs = documents(spark, texts).repartition(5)
    path = str(tmp_path / "tokens")
    token_files.write_token_files(docs, path, token_files.default_tokenizer(), by_id)
    library = Tokenizer.from_file(token_files.default_tokenizer())
    rows = sorted(token_files.read_token_files(spark, path).collect(), key=lambda row: row["start"])
    assert len(rows) == len(texts) and (not by_id or [row["doc_id"] for row in rows] == list(range(len(texts))))
    start = 0
    for row in rows:
        ids = np.array(library.encode(texts[row["doc_id"]] or "", add_special_tokens=False).ids + [0], "<u4")
        assert (row["start"], row["n_tokens"], row["ids_crc32"]) == (start, len(ids), zlib.crc32(ids.tobytes()))
        start += len(ids)


def test_token_files_of_no_documents(spark, tmp_path):
    path = str(tmp_path / "tokens")
    token_files.write_token_files(documents(spark, []), path, token_files.default_tokenizer())
    assert token_files.read_token_files(spark, path).count() == 0


def test_pipeline_keeps_the_columns_of_documents(spark):
    data_dir = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    docs = spark.read.parquet(os.path.join(data_dir, "documents.parquet"))
    columns, before = docs.columns, docs.count()
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, data_dir).cache()
        assert docs.columns == columns and 0 < docs.count()
        assert name == "source mixing" or docs.count() <= before
        before = docs.count()
    assert corpus_pipeline.tokenize(spark, docs, data_dir).count() == before
