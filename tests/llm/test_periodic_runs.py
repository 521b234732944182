"""Runs of repeated words against brute force.  All texts are made up."""

from __future__ import annotations

import hashlib
import random
import re

import numpy as np
import pytest

from corpus_rows import ODD_TEXTS, documents, odd_documents, prose
from ledgerflow.llm import periodic_runs


def plain_lyndon(symbols):
    """A place's longest Lyndon word ends where a smaller suffix starts."""
    return [next((j - i for j in range(i + 1, len(symbols)) if symbols[j:] < symbols[i:]), len(symbols) - i)
            for i in range(len(symbols))]


def plain_runs(words, least, repeats):
    found = {}
    for period in range(1, len(words) // repeats + 1):
        at = 0
        while at + period < len(words):
            end = at
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            length = end - at + period
            if length >= max(least, repeats * period):
                found.setdefault((at, length), period)
            at = end + 1
    return {(start, length, period) for (start, length), period in found.items()}


@pytest.mark.parametrize("seed", range(60))
def test_sequences(seed):
    pick = random.Random(seed)
    symbols = [pick.randrange(1 + seed % 4) for _ in range(pick.randrange(1, 90))]
    if seed % 3 == 0:
        symbols = symbols[:7] * 5 + symbols + symbols[:3] * 9
    for ordered in (symbols, [-s for s in symbols]):
        assert periodic_runs.lyndon_lengths(np.array(ordered)).tolist() == plain_lyndon(ordered)
    for least, repeats in ((1, 3), (6, 4), (24, 3)):
        assert periodic_runs.find_runs(np.array(symbols), least, repeats) == plain_runs(symbols, least, repeats)


def repeating_texts():
    texts = []
    for i in range(40):
        pick, words = random.Random(i), prose(i, 80).split()
        for _ in range(1 + i % 3):
            at, period = pick.randrange(len(words)), 1 + pick.randrange(12)
            piece = words[at:at + period]
            words[at:at] = (piece * (2 + pick.randrange(9)))[:-1 - i % 2]
        texts.append((" ", "\n", " \t ")[i % 3].join(words))
    return texts + ["Na na " * 20, "na " * 23, "na " * 24, "no blank at the end" + " x y" * 12, "x y " * 12]


def test_texts(spark, monkeypatch):
    monkeypatch.setattr(periodic_runs, "SLICE_BYTES", 500)
    texts = repeating_texts()
    found = periodic_runs.collapse_runs(documents(spark, texts).repartition(3))
    summary = {row.doc_id: row for row in periodic_runs.summarize_runs(found).collect()}
    with_runs = 0
    for row in found.collect():
        words = re.findall(r"[^\x20\x09-\x0D]+", texts[row.doc_id])
        runs = sorted(plain_runs(words, 24, 3), key=lambda run: (run[0], run[2]))
        assert [tuple(run) for run in row.runs] == runs
        dropped = {i for start, length, period in runs for i in range(start + period, start + length)}
        assert row.collapsed == " ".join(word for i, word in enumerate(words) if i not in dropped)
        with_runs += bool(runs)

        short = summary[row.doc_id]
        best = max(runs, key=lambda run: (run[1] / run[2], -run[0], -run[2]), default=(None,) * 3)
        assert (short.n_runs, short.start, short.length, short.period) == (len(runs), *best)
        assert short.exponent_milli == (1000 * best[1] // best[2] if runs else None)
        assert short.runs_sha256 == hashlib.sha256("".join("%d,%d,%d\n" % run for run in runs).encode()).hexdigest()
        assert short.collapsed_sha256 == hashlib.sha256(row.collapsed.encode()).hexdigest()
    assert with_runs > 15


def test_odd_rows(spark):
    rows = periodic_runs.collapse_runs(odd_documents(spark)).collect()
    assert len(rows) == len(ODD_TEXTS) + 4
    of = {row.doc_id: row for row in rows}
    assert of[0].runs == of[1].runs == of[2].runs == [] and of[0].collapsed == of[2].collapsed == ""
    assert [tuple(run) for run in of[7].runs] == [(0, 300_000, 1)] and of[7].collapsed == "long"
    assert of[8].collapsed == ODD_TEXTS[8]


def test_text_ids_and_empty_tables(spark):
    docs = spark.createDataFrame([("a", "some  words"), (None, None)], "doc_id string, text string")
    assert {row.doc_id: row.collapsed for row in periodic_runs.collapse_runs(docs).collect()} == {"a": "some words", None: ""}
    assert periodic_runs.summarize_runs(periodic_runs.collapse_runs(docs.limit(0))).count() == 0
