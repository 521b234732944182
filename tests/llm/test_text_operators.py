"""Operators that judge each text by itself, against plain counts over the same texts."""

from __future__ import annotations

import collections
import random
import re

import numpy as np
import pyarrow as pa
import pytest

from corpus_rows import ODD_TEXTS, documents, odd_documents, prose
from ledgerflow.llm import decontamination, fluency, license_scan, personal_data, quality_model, quality_rules, words

ALPHANUMERIC = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def lower(text):
    return re.sub("[A-Z]+", lambda found: found[0].lower(), text or "")


def by_id(rows):
    return {row["doc_id"]: row for row in rows.collect()}


@pytest.mark.parametrize("pattern, wanted", [(ALPHANUMERIC, words.ALPHANUMERIC), (re.compile(r"[^\x20\x09-\x0D]+"), words.NON_BLANK)])
def test_word_codes_tell_words_apart(pattern, wanted, monkeypatch):
    monkeypatch.setattr(words, "SLICE_BYTES", 1000)
    texts = ODD_TEXTS[:7] + [prose(1, 900), "B" + "b" * 5000 + " c", "bB" + "b" * 4999, "tail"]
    found = np.concatenate([part.codes for part in words.word_codes(pa.array(texts), wanted)])
    expected = [word for text in texts for word in pattern.findall(lower(text))]
    assert len(found) == len(expected)
    assert len(set(zip(found.tolist(), expected))) == len(set(expected)) == len(set(found.tolist()))


def plain_counts(text):
    found = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    windows = list(zip(found, found[1:], found[2:]))
    often = collections.Counter(windows)
    repeated = {i + k for i, window in enumerate(windows) if often[window] > 1 for k in range(3)}
    lines = [line for line in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    return (len(found), sum(map(len, found)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)),
            len(repeated))


def test_quality_measures_equal_plain_counts(spark):
    texts = ODD_TEXTS[:7] + [prose(i, 5 * i) for i in range(12)] + ["one line\n\none line\n# $\none line", "a b c d a b c b c d"]
    rows = quality_rules.measure(documents(spark, texts)).select("row.text", *quality_rules.MEASURES).collect()
    for row in rows:
        assert (row["n_words"], row["word_chars"], row["n_symbols"], row["n_dup_lines"], row["n_repeat_words"]) \
            == plain_counts(row["text"])


def test_quality_rules_keep_prose_and_drop_junk(spark):
    good = [prose(i, 150) for i in range(60)]
    junk = [re.sub(r"(\w)\b", r"\1%%%", prose(i, 150)) for i in range(6)] + [prose(i, 150).upper() for i in range(6)]
    docs = documents(spark, good + junk + ["too short", "same words here " * 40])
    kept = quality_rules.keep_good(docs)
    assert kept.columns == docs.columns
    assert {row["doc_id"] for row in kept.collect()} == set(range(60))


def test_quality_rules_weigh_votes_by_reliability(spark):
    """A rule that errs alone is outvoted; a fault that several rules see is not."""
    abbreviated = [" ".join(word if k % 4 else word[:2].upper() + word[2:] for k, word in enumerate(prose(i, 150).replace("é", "e").split()))
                   for i in range(12)]
    marked = [re.sub(r"(\w)\b", r"\1%", prose(i, 150)) for i in range(12)]
    docs = documents(spark, [prose(i, 150) for i in range(100, 300)] + abbreviated + marked)
    measured = quality_rules.measure(docs)
    votes = [quality_rules._vote(rule).alias(rule.name) for rule in quality_rules.RULES]
    for row in measured.where("row.doc_id >= 200").select("row.doc_id", *votes).collect():
        against = {rule.name for rule in quality_rules.RULES if row[rule.name] == quality_rules.BAD}
        assert against == {"capitals"} if row.doc_id < 212 else against >= {"symbols", "marked_words"}
    assert {row.doc_id for row in quality_rules.keep_good(docs).collect()} == set(range(212))


def test_repeated_words_of_a_long_text(spark):
    text = " ".join(f"w{i}" for i in range(200_000)) + " w7 w8 w9 end w11 w12"
    assert quality_rules.measure(documents(spark, [text])).first()["n_repeat_words"] == 6


def test_quality_rules_on_odd_and_empty_tables(spark):
    docs = odd_documents(spark)
    assert quality_rules.keep_good(docs).columns == docs.columns
    assert quality_rules.keep_good(docs).count() == 0
    assert quality_rules.keep_good(docs.limit(0)).count() == 0


@pytest.mark.parametrize("index_chars", [decontamination.INDEX_CHARS, 0])
def test_decontamination_finds_every_shared_window(spark, monkeypatch, index_chars):
    monkeypatch.setattr(decontamination, "INDEX_CHARS", index_chars)
    items = [prose(100, 40), prose(101, 10), "three short words", None, "", prose(100, 14), "z " * 30]
    texts = [prose(1), prose(2, 30) + " " + items[0][20:150] + " " + prose(3, 30), items[1].upper(), items[2] + " more",
             "z z z z z z z z z z", "z z z z z z z z z", *ODD_TEXTS[:7]]
    windows = collections.defaultdict(set)
    for number, item in enumerate(items):
        found = ALPHANUMERIC.findall(lower(item))
        size = min(len(found), 10)
        for i in range(len(found) - size + 1 if size else 0):
            windows[tuple(found[i:i + size])].add(str(number))
    benchmark = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    rows = by_id(decontamination.find_contamination(documents(spark, texts), benchmark).select("row.doc_id", "n_words", "hits", "items"))
    assert len(rows) == len(texts)
    for number, text in enumerate(texts):
        found, hit, owners = ALPHANUMERIC.findall(lower(text)), set(), set()
        for size in {len(window) for window in windows}:
            for i in range(len(found) - size + 1):
                if tuple(found[i:i + size]) in windows:
                    hit |= set(range(i, i + size))
                    owners |= windows[tuple(found[i:i + size])]
        row = rows[number]
        assert row["n_words"] == len(found)
        assert {i for span in row["hits"] for i in range(span["start"], span["end"])} == hit
        assert set(row["items"]) == owners


@pytest.mark.parametrize("index_chars", [decontamination.INDEX_CHARS, 300])
def test_decontamination_on_odd_tables(spark, monkeypatch, index_chars):
    monkeypatch.setattr(decontamination, "INDEX_CHARS", index_chars)
    items = spark.createDataFrame([(str(i), prose(i, 30)) for i in range(9)] + [(None, None)], "item_id string, text string")
    docs = documents(spark, [prose(i, 30) + " x " + prose(i + 1, 30) for i in range(12)])
    rows = by_id(decontamination.find_contamination(docs, items).select("row.doc_id", "items"))
    assert {i: sorted(row["items"]) for i, row in rows.items()} == {
        i: [str(k) for k in (i, i + 1) if k < 9] for i in range(12)}
    odd = odd_documents(spark)
    assert decontamination.remove_contaminated(odd, items).count() == odd.count()
    assert decontamination.remove_contaminated(odd, items).columns == odd.columns
    assert decontamination.remove_contaminated(docs, items.limit(0)).count() == 12
    assert decontamination.remove_contaminated(docs.limit(0), items).count() == 0


def test_license_scan_finds_phrases_and_close_notices(spark):
    gpl = "This work is licensed under the GNU General Public License, version 2"
    texts = [prose(1), "Released under the MIT License.", prose(2) + " Apache License, Version 2.0 " + prose(3),
             prose(4, 200) + " " + gpl, "gnu public license", "CC BY-NC 4.0, cc by nc", *ODD_TEXTS]
    rows = by_id(license_scan.find_licenses(documents(spark, texts)))
    assert [rows[i]["labels"] for i in range(6)] == ["", "mit", "apache-2", "gpl", "", "cc-by-nc"]
    assert [rows[i]["base_labels"] for i in (3, 5)] == ["", "cc-by-nc"]
    assert (rows[5]["n_base"], rows[5]["first_word"], rows[5]["last_word"]) == (2, 0, 5)
    assert 0.9 <= rows[3]["score"] < 1 and rows[1]["score"] == 1 and rows[0]["score"] == 0
    assert license_scan.find_licenses(documents(spark, texts).limit(0)).count() == 0


def test_license_scan_finds_standard_notices_and_full_texts(spark):
    gnu = "This program is free software: you can redistribute it and/or modify it under the terms of the GNU {} as published by " \
        "the Free Software Foundation, either version 3 of the License, or (at your option) any later version."
    creative = "This work is licensed under a Creative Commons {} 4.0 International License."
    expected = [(gnu.format("General Public License"), "gpl"), (gnu.format("Lesser General Public License"), "lgpl"),
                (creative.format("Attribution"), "cc-by"), (creative.format("Attribution-ShareAlike"), "cc-by-sa"),
                ("This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.", "mpl"),
                *license_scan.TEXTS.items()]
    texts = [prose(i, 70 * i) + " " + text + " " + prose(i + 50) for i, (text, _) in enumerate(expected)]
    rows = by_id(license_scan.find_licenses(documents(spark, texts)))
    assert [rows[i]["labels"] for i in range(len(texts))] == [label for _, label in expected]


def test_license_scan_reports_every_block_at_the_threshold(spark):
    """Against the containment of every template in every block.  The notices are worn and mixed for the test."""
    pick = random.Random(3)
    templates = dict(list(license_scan.NOTICES.items())[:12]) | {prose(7, 150).replace("\n", " "): "long"}
    texts = []
    for i, template in enumerate([*templates, *templates, *templates]):
        found = [word for word in template.split() if pick.random() > 0.04 * (i % 4)]
        pick.shuffle(found)
        texts.append(prose(i, pick.randrange(150)) + " " + " ".join(found) + " " + prose(i + 90, pick.randrange(150)))
    rows = by_id(license_scan.find_licenses(documents(spark, texts + ODD_TEXTS[:7]), templates=templates))
    some_without_name = False
    for number, text in enumerate(texts + ODD_TEXTS[:7]):
        found, expected = ALPHANUMERIC.findall(lower(text)), set()
        for template, label in templates.items():
            wanted, half = ALPHANUMERIC.findall(lower(template)), license_scan.HALF_BLOCK
            while half < license_scan.SPARE * len(wanted):
                half *= 2
            for start in range(0, len(found), half):
                share = len(set(wanted) & set(found[start:start + 2 * half])) / len(set(wanted))
                if share >= license_scan.CONTAINMENT:
                    expected.add((label, start, min(start + 2 * half, len(found)), share))
        assert {tuple(block)[:4] for block in rows[number]["blocks"]} == expected
        assert set(filter(None, rows[number]["labels"].split(","))) >= {b["label"] for b in rows[number]["blocks"] if b["named"]}
        some_without_name |= any(not block["named"] for block in rows[number]["blocks"])
    assert some_without_name


def test_license_scan_on_odd_tables(spark):
    odd = odd_documents(spark)
    found = license_scan.find_licenses(odd)
    assert found.count() == odd.count() and found.where("labels != '' or size(blocks) > 0").count() == 0


PLAIN = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


# The contact data below is made up for the test.
CONTACTS = [
    "é write to a.b%c@d-e.example.com_x@y.example or a@b@c.example.org", "1.2.3.4.5.6.7.8 and 999.1.1.1, 0001.02.3.4",
    "card 4111 1111 1111 1111, 4111111111111112", "call +1 (555) 010-9999 now, +12345678 +123", "+1((((", "1" * 5000 + "@",
]


def test_plain_patterns_find_what_their_definitions_say():
    for text in CONTACTS + [prose(1)]:
        expected = [(kind, found.start(), found.end()) for kind, pattern in PLAIN.items()
                    for found in re.finditer(pattern, text) if personal_data.is_valid(kind, found[0])]
        assert personal_data.plain_spans(text) == expected


def test_personal_data_adds_what_plain_patterns_run_together(spark):
    joined = "phone +1 (743) 555-3824 4111111111111111 end"
    rows = by_id(personal_data.find_personal_data(documents(spark, CONTACTS * 5 + [joined, prose(3)] + ODD_TEXTS)))
    found = rows[30]
    assert found["plain"] == []
    assert [(span["kind"], joined[span["start"]:span["end"]]) for span in found["spans"]] == [
        ("card", "4111111111111111"), ("phone", "+1 (743) 555-3824")]
    assert all(set(map(tuple, row["plain"])) <= set(map(tuple, row["spans"])) for row in rows.values())
    assert rows[31]["spans"] == [] and len(rows) == 32 + len(ODD_TEXTS)


def test_personal_data_proposes_keys_and_passwords(spark):
    """All keys and passwords are made up for the test."""
    pick = random.Random(2)
    signs = "abcdefghijkmnpqrstuvwxyzABCDEFGHJKLMNPQRSTUVWXYZ23456789"
    keys = ["".join(pick.choice(signs) for _ in range(30)) + "7a" for _ in range(30)]
    texts = [f"{prose(i, 20)} the api key is {key} {prose(i, 9)}" for i, key in enumerate(keys)]
    texts += [f"{prose(i, 20)} see version release-notes-of-may-20{i:02} {prose(i, 9)}" for i in range(30)]
    texts += [f"{prose(1, 9)} password: tr0ub4dor&3x {prose(2, 9)}"]
    rows = by_id(personal_data.find_personal_data(documents(spark, texts)))
    found = [[texts[i][s["start"]:s["end"]] for s in rows[i]["spans"] if s["kind"] == "secret"] for i in range(len(texts))]
    assert found[:30] == [[key] for key in keys]
    assert found[30:60] == [[]] * 30
    assert found[60] == ["tr0ub4dor&3x"]
    assert all(row["plain"] == [] for row in rows.values())


def test_span_classifier_learns_signs_that_no_labeler_knows():
    """Spans after "ring" are likelier than those after "part", whatever the votes said of the single span."""
    texts = [f"{word} 212 555 01{i:02}" for i in range(50) for word in ("ring", "part")]
    seen = np.array([personal_data.traits(text, 5, len(text)) for text in texts])
    weights = personal_data.train_classifier(seen, np.array([0.9, 0.2] * 50))
    unseen = [weights[personal_data.traits(f"{word} 646 555 7788", 5, 17)].sum() for word in ("ring", "part")]
    assert unseen[0] > 0 > unseen[1]


def test_personal_data_on_odd_tables(spark):
    odd = odd_documents(spark)
    found = personal_data.find_personal_data(odd)
    assert found.count() == odd.count() and found.where("size(spans) > 0").count() == 0
    assert personal_data.find_personal_data(odd.limit(0)).count() == 0


def test_quality_model_learns_from_labels(spark):
    texts = [prose(i, 80) if i % 2 else re.sub(r"(\w)\b", r"\1%%%", prose(i, 80)) for i in range(400)]
    labels = spark.createDataFrame([(i, i % 2) for i in range(400)] + [(None, 1), (3, None)], "doc_id long, quality int")
    docs = documents(spark, texts + ODD_TEXTS)
    rows = by_id(quality_model.score_quality(docs, labels))
    held_out = [rows[i] for i in range(400) if rows[i]["held_out"]]
    assert len(held_out) > 50
    assert sum(row["predicted"] == row["doc_id"] % 2 for row in held_out) > 0.95 * len(held_out)
    assert all(0 <= row["score"] <= 1 for row in rows.values())
    assert quality_model.score_quality(docs, labels.limit(0)).count() == len(rows)


def test_quality_gradients_are_slopes_of_the_loss():
    weights = {name: value.astype(np.float64) for name, value in quality_model.new_weights().items()}
    data = np.frombuffer((prose(1, 60) + prose(2, 30)).encode(), np.uint8)
    bounds, labels = np.array([0, 200, len(data)]), np.array([1.0, 0.0])

    def loss():
        scores = quality_model.Network(weights, data, bounds).scores
        return -np.log(np.where(labels > 0, scores, 1 - scores)).mean()

    found = quality_model.Network(weights, data, bounds).gradients(labels)
    for name in ("last", "judges", "filters", "bytes"):
        at = np.unravel_index(np.abs(found[name]).argmax(), found[name].shape)
        was, step = weights[name][at], 1e-3
        weights[name][at] = was + step
        up = loss()
        weights[name][at] = was - step
        assert (up - loss()) / (2 * step) == pytest.approx(found[name][at], rel=0.1)
        weights[name][at] = was


def test_fluency_prefers_text_in_order(spark, monkeypatch):
    monkeypatch.setattr(fluency, "BATCH", 64)  # more steps from few texts
    known = prose(5, 60).split()
    pairs = [f"{a} {b}" for a, b in zip(known, known[1:] + known[:1])]
    order = np.random.default_rng(1)
    texts = [" ".join(pairs[i] for i in order.integers(0, len(pairs), 200)) for _ in range(150)]
    mixed = [" ".join(order.permutation(text.split())) for text in texts[:20]]
    values = fluency.train(documents(spark, texts))
    rows = by_id(fluency.score_fluency(documents(spark, texts[:20] + mixed + ODD_TEXTS), values, fluency.count_words(documents(spark, texts))))
    assert np.mean([rows[i]["per_word"] for i in range(20)]) > np.mean([rows[i]["per_word"] for i in range(20, 40)]) + 0.1
    assert rows[40]["per_word"] is None and rows[40]["log_likelihood"] == 0
    assert np.isfinite(fluency.train(documents(spark, texts).limit(0))).all()


@pytest.mark.parametrize("frequent", [1, 4, 1 << 17])
def test_fluency_tells_words_of_one_class_apart(spark, monkeypatch, frequent):
    monkeypatch.setattr(fluency, "FREQUENT", frequent)  # from all words by the join to none
    names, classes = [f"word{i}" for i in range(2000)], collections.defaultdict(list)
    for part in words.word_codes(pa.array(names), words.NON_BLANK):
        for name, code in zip(names, part.codes):
            classes[int(code) % fluency.CLASSES].append(name)
    often, twice, once = next(found for found in classes.values() if len(found) > 2)[:3]
    texts = [f"{often} {often.upper()} {often} {twice}", f"{often} {twice}\n{often}", f"{once} {often} {often} {often}"]
    counts = fluency.count_words(documents(spark, texts))
    assert sorted(row["n"] for row in counts.collect()) == [1, 2, 8]
    docs = documents(spark, [often, twice, once, "", None, once])
    scored = fluency.score_fluency(docs.union(docs), fluency.new_weights(), counts).collect()
    assert len(scored) == 12
    sums = {row["doc_id"]: row["log_likelihood"] for row in scored}
    assert np.allclose([np.exp(sums[i] - sums[2]) for i in (0, 1, 5)], [8, 2, 1])
    assert sums[3] == sums[4] == 0
    none = documents(spark, texts).limit(0)
    assert fluency.score_fluency(none, fluency.new_weights(), fluency.count_words(none)).count() == 0
