"""Packing against the tokenizer itself.  All texts are made up."""

from __future__ import annotations

import collections
import random
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from corpus_rows import ODD_TEXTS, documents, odd_documents, prose
from ledgerflow.llm import packing
from ledgerflow.llm.token_files import default_tokenizer
from ledgerflow.session import written_table


def plain_first_fit(lengths, capacity):
    rooms, bins = [], []
    for length in lengths:
        at = next((i for i, room in enumerate(rooms) if room >= length), len(rooms))
        if at == len(rooms):
            rooms.append(capacity)
        rooms[at] -= length
        bins.append(at)
    return bins


@pytest.mark.parametrize("n", [1, 2, 7, 300])
def test_first_fit(n):
    pick = random.Random(n)
    lengths = [pick.randrange(1, 101) for _ in range(n)]
    assert packing.first_fit(lengths, 100) == plain_first_fit(lengths, 100)


def test_sequences_hold_every_token_once(spark, monkeypatch):
    monkeypatch.setattr(packing, "GROUP_PIECES", 40)
    texts = [prose(i, 5 + 7 * i) for i in range(120)] + [None, "", "<|endoftext|> x"] + [prose(1, 90)] * 5
    sequences = packing.pack_documents(documents(spark, texts).repartition(3), default_tokenizer(), size=256)
    rows = sequences.collect()
    assert len({row.sequence_id for row in rows}) == len(rows)
    pieces = collections.defaultdict(dict)
    for row in rows:
        at = 0
        for doc, start, length, tokens in zip(row.doc_ids, row.starts, row.lengths, row.doc_tokens):
            pieces[doc][start] = row.ids[at:at + length], tokens
            at += length
        assert at == len(row.ids) <= 256
    library = Tokenizer.from_file(default_tokenizer())
    for doc, text in enumerate(texts):
        expected = library.encode(text or "", add_special_tokens=False).ids + [0]
        assert sum((pieces[doc][start][0] for start in sorted(pieces[doc])), []) == expected
        assert {tokens for _, tokens in pieces[doc].values()} == {len(expected)}
    used = sum(len(row.ids) for row in rows)
    assert used > 0.95 * 256 * len(rows)

    listed = packing.list_pieces(sequences).collect()
    assert len(listed) == sum(map(len, pieces.values()))
    ends = {}
    for row in sorted(listed, key=lambda row: (row.sequence_id, row.offset)):
        assert row.offset == ends.get(row.sequence_id, 0)
        ends[row.sequence_id] = row.offset + row.length
        assert row.ids_crc32 == zlib.crc32(np.array(pieces[row.doc_id][row.start][0], "<u4"))


@pytest.mark.parametrize("end, kind", [(0, "smallint"), (65_535, "smallint"), (65_536, "int")])
def test_short_pieces_travel_in_the_narrowest_ids(spark, monkeypatch, end, kind):
    written = []
    monkeypatch.setattr(packing, "written_table", lambda df, name: written.append(df.schema) or written_table(df, name))
    library = Tokenizer.from_file(default_tokenizer())
    texts = [library.decode(list(range(first, first + 50))) for first in (1_000, 32_750, 49_000)] + [None, ""]
    rows = packing.pack_documents(documents(spark, texts), default_tokenizer(), size=64, end=end).collect()
    assert written[0]["rest"].dataType.simpleString() == f"array<{kind}>"
    pieces = {}
    for row in rows:
        at = 0
        for doc, start, length in zip(row.doc_ids, row.starts, row.lengths):
            pieces[doc, start] = row.ids[at:at + length]
            at += length
    for doc, text in enumerate(texts):
        found = sum((pieces[key] for key in sorted(pieces) if key[0] == doc), [])
        assert found == library.encode(text or "", add_special_tokens=False).ids + [end]
    assert max(max(row.ids) for row in rows) > 32_767


def test_odd_rows(spark):
    rows = packing.list_pieces(packing.pack_documents(odd_documents(spark), default_tokenizer())).collect()
    assert sum(row.start == 0 for row in rows) == len(ODD_TEXTS) + 4
    assert {row.doc_tokens for row in rows if row.doc_id in (0, 1)} == {1}
    assert sum(row.length for row in rows if row.doc_id == 7) > 300_000


def test_text_ids_and_empty_tables(spark):
    docs = spark.createDataFrame([("a", "some words"), (None, None)], "doc_id string, text string")
    assert {row.doc_id: row.doc_tokens for row in packing.list_pieces(
        packing.pack_documents(docs, default_tokenizer())).collect()} == {"a": 3, None: 1}
    assert packing.pack_documents(docs.limit(0), default_tokenizer()).count() == 0
