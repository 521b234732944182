"""Token alignment against a plain walk over token bytes.  All texts are made up."""

from __future__ import annotations

import collections
import hashlib
import os

import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from corpus_rows import ODD_TEXTS, documents, odd_documents, prose
from ledgerflow.llm import token_alignment

FOLDER = os.environ["TOKENIZER_DIR"]


@pytest.fixture(scope="module")
def files():
    with open(os.path.join(FOLDER, "byte_bpe_50k.json"), encoding="utf-8") as file:
        first = file.read()
    with open(os.path.join(FOLDER, "piece_bpe_32k.model"), "rb") as file:
        return first, file.read()


def plain_tokens(files, text):
    """(id, start, end) of every token of both tokenizers, or nothing."""
    if not text:
        return [], []
    one, other = Tokenizer.from_str(files[0]), SentencePieceProcessor(model_proto=files[1])
    one.encode_special_tokens = True
    tokens = token_alignment.byte_level_tokens(files[0]), token_alignment.piece_tokens(other)
    found = []
    for ids, known in zip((one.encode(" " + text, add_special_tokens=False).ids, other.encode(text)), tokens):
        if b"".join(known[i] for i in ids) != (" " + text).encode():
            return [], []
        spans, at = [], 0
        for i in ids:
            spans.append((i, at, at + len(known[i])))
            at += len(known[i])
        found.append(spans)
    return found


def plain_comparison(files, texts):
    """The whole result, from all pairs of tokens near each other."""
    aligned = [plain_tokens(files, text) for text in texts]
    links, counts = [], collections.Counter()
    for a, b in aligned:
        mine, near = [], 0
        for i, start, end in a:
            while near < len(b) and b[near][2] <= start:
                near += 1
            at = near
            while at < len(b) and b[at][1] < end:
                mine.append((i, b[at][0]))
                at += 1
        links.append(mine)
        counts.update(set(mine))
    most = collections.Counter()
    for (i, _), n in counts.items():
        most[i] = max(most[i], n)
    for (a, b), mine in zip(aligned, links):
        shared = sorted({end for *_, end in a} & {end for *_, end in b})
        groups, start = [], 0
        for end in shared:
            groups.append("|".join(",".join(str(i) for i, s, e in side if start <= s and e <= end) for side in (a, b)))
            start = end
        text = ";".join(groups)
        yield (len(a), len(b), len(shared), len(mine), sum(counts[p] == most[p[0]] for p in mine),
               sum(counts[p] for p in mine), hashlib.sha256(text.encode()).hexdigest() if a else "")


def compared(docs, files):
    vocabularies = token_alignment.Vocabularies(*files)
    aligned = token_alignment.written_table(token_alignment.align_documents(docs, *files), "test-aligned")
    return token_alignment.compare_with_corpus(aligned, token_alignment.count_pairs(aligned, vocabularies), vocabularies)


TEXTS = [prose(i, 60) for i in range(20)] + [
    "<|endoftext|> and </s> are plain  text\n\n  here ", " two spaces first", "aaaaaaa aaa aa", "日本語 é ﬁ ① \U0001f600\x00",
    "a ▁ sign of the piece tokenizer", "def f(x):\n\treturn  x+1", "don't we'll 1234567 ...!!", "a ", " ", None, "", "word"] + [prose(3, 60)] * 3


@pytest.mark.parametrize("frequent", [token_alignment.FREQUENT_PAIRS, 50])
def test_equals_a_plain_walk(spark, monkeypatch, files, frequent):
    monkeypatch.setattr(token_alignment, "FREQUENT_PAIRS", frequent)
    monkeypatch.setattr(token_alignment, "WAITING_PAIRS", 100)
    rows = compared(documents(spark, TEXTS).repartition(3), files).orderBy("doc_id").collect()
    assert [tuple(row)[1:] for row in rows] == list(plain_comparison(files, TEXTS))


def test_odd_rows(spark, files):
    rows = compared(odd_documents(spark), files).collect()
    assert len(rows) == len(ODD_TEXTS) + 4
    of = {row.doc_id: row for row in rows}
    assert of[0].n_a == of[1].n_a == 0 and of[0].groups_sha256 == of[1].groups_sha256 == ""
    assert of[7].n_links >= of[7].n_groups >= 300_000
    assert of[8].n_groups > 0


def test_text_ids_and_empty_tables(spark, files):
    docs = spark.createDataFrame([("a", "some words"), (None, None)], "doc_id string, text string")
    assert {row.doc_id: row.n_a for row in compared(docs, files).collect()} == {"a": 2, None: 0}
    assert compared(docs.limit(0), files).count() == 0
