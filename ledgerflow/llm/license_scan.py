"""Finding license notices by an exact set-similarity join with notice templates.

A notice is seldom repeated to the letter, so a block of text matches a
template when it contains nearly all of the template's distinct words.  The
words of the templates are ordered by how often the corpus uses them, rarest
first, which allows three exact filters:

* prefix: a matching block has at least one of the template's few rarest words;
* length: it has enough different template words at all;
* position: enough words follow the first common one in both orders.

Only what passes them is compared in full, and no match is missed: every block
at the threshold is reported.  A block labels its text unless the license shares
its wording with others and the block lacks its name.  Besides, exact phrases
that name a license are found wherever they stand.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import ArrayType, BooleanType, DoubleType, LongType, StringType, StructField, StructType

from ledgerflow.llm.words import ALPHANUMERIC, word_codes
from ledgerflow.sources.tables import read_table

#: Phrases that name a license, with its label.
PHRASES = {
    "under the mit license": "mit",
    "apache license version 2": "apache-2",
    "cc by nc": "cc-by-nc",
}
#: The usual notices of common licenses, with the label of the license.
NOTICES = {
    "licensed under the mit license": "mit",
    "licensed under the apache license version 2 0 the license you may not use this file except in compliance "
    "with the license you may obtain a copy of the license at": "apache-2",
    "licensed under the apache license version 2 0": "apache-2",
    "redistribution and use in source and binary forms with or without modification are permitted provided that "
    "the following conditions are met": "bsd",
    "use of this source code is governed by a bsd style license that can be found in the license file": "bsd",
    "permission is hereby granted free of charge to any person obtaining a copy of this software and associated "
    "documentation files": "mit",
    "is licensed under the gnu general public license version 3": "gpl",
    "you can redistribute it and or modify it under the terms of the gnu general public license "
    "as published by the free software foundation": "gpl",
    "is licensed under the gnu lesser general public license version 3": "lgpl",
    "you can redistribute it and or modify it under the terms of the gnu lesser general public license "
    "as published by the free software foundation": "lgpl",
    "is licensed under the gnu affero general public license version 3": "agpl",
    "you can redistribute it and or modify it under the terms of the gnu affero general public license "
    "as published by the free software foundation": "agpl",
    "this source code form is subject to the terms of the mozilla public license v 2 0": "mpl",
    "the contents of this file are subject to the mozilla public license version 1 1": "mpl",
    "permission is granted to copy distribute and or modify this document under the terms of the "
    "gnu free documentation license": "gfdl",
    **{f"licensed under creative commons {kind} license": label for label, kind in {
        "cc-by": "attribution", "cc-by-sa": "attribution sharealike", "cc-by-nd": "attribution noderivatives",
        "cc-by-nc": "attribution noncommercial", "cc-by-nc-sa": "attribution noncommercial sharealike",
        "cc-by-nc-nd": "attribution noncommercial noderivatives"}.items()},
    **{f"licensed under cc {kind} 4 0": f"cc-{kind.replace(' ', '-')}"
       for kind in ("by", "by sa", "by nd", "by nc", "by nc sa", "by nc nd")},
}
#: Full texts of licenses; a file's name begins with the label.
TEXTS = {path.read_text(encoding="utf-8"): path.name.split(".")[0]
         for path in sorted((Path(__file__).parent / "licenses").glob("*.txt"))}
TEMPLATES = NOTICES | TEXTS
#: Licenses whose notices differ in little but the name.  A block labels its text only if it has the name word for word.
_CC_ENDS = ("1", "2", "3", "4", "license", "international", "unported", "generic")
NAMES = {
    "mit": ["mit license", "permission is hereby granted", "software is provided as is"],  # "mit" is also German for "with"
    # Texts of the other GNU licenses mention these two as well, but not in these words.
    "gpl": ["under the gnu general public license", "terms of the gnu general public license",
            "gnu general public license version 2 june 1991", "gnu general public license version 3 29 june 2007"],
    "agpl": ["under the gnu affero general public license", "terms of the gnu affero general public license"],
    "lgpl": ["gnu lesser general public license", "gnu library general public license"],
    **{f"cc-{short.replace(' ', '-')}": [f"{name} {end}" for name in (f"cc {short}", long) for end in _CC_ENDS]
       for short, long in {
           "by": "creative commons attribution", "by sa": "attribution sharealike", "by nd": "attribution noderivatives",
           "by nc": "attribution noncommercial", "by nc sa": "attribution noncommercial sharealike",
           "by nc nd": "attribution noncommercial noderivatives"}.items()},
}
#: Share of a template's distinct words that a block must contain.
CONTAINMENT = 0.9
#: Blocks start at every half of their length, so that each notice of up to half
#: a block lies whole in one.  Half a block has at least this many words.
HALF_BLOCK = 32
#: A notice may be longer than its template by this factor.
SPARE = 1.25

_FOUND = StructType([
    *(StructField(name, LongType()) for name in ("doc_id", "n_words", "n_base", "first_word", "last_word")),
    StructField("base_labels", StringType()), StructField("labels", StringType()), StructField("score", DoubleType()),
    StructField("blocks", ArrayType(StructType([
        StructField("label", StringType()), StructField("start", LongType()), StructField("end", LongType()),
        StructField("containment", DoubleType()), StructField("named", BooleanType())]))),
])


def _codes(text: str) -> np.ndarray:
    return next(word_codes(pa.array([text]), ALPHANUMERIC)).codes


@dataclass(frozen=True)
class Template:
    """The distinct words of a notice as ranks, rarest first, and how many of them a match has."""

    label: str
    ranks: tuple[int, ...]
    needed: int

    @property
    def prefix(self) -> tuple[int, ...]:
        return self.ranks[:len(self.ranks) - self.needed + 1]


@dataclass(frozen=True)
class Scanner:
    """Phrases and names as word codes, templates by half their block's length, the rank of each template word,
    and for each length which ranks are in a prefix."""

    phrases: list[tuple[np.ndarray, str]]
    names: dict[str, list[np.ndarray]]
    templates: dict[int, list[Template]]
    words: np.ndarray
    ranks: np.ndarray
    rare: dict[int, np.ndarray]

    def rank(self, codes: np.ndarray) -> np.ndarray:
        """The rank of each word among all template words; -1 for other words."""
        at = np.minimum(np.searchsorted(self.words, codes), len(self.words) - 1)
        return np.where(self.words[at] == codes, self.ranks[at], -1)


def build_scanner(frequency: dict[int, int], phrases: dict[str, str], templates: dict[str, str],
                  containment: float) -> Scanner:
    """``frequency`` has the corpus count of template words by code; missing ones never occur."""
    codes = {text: _codes(text) for text in templates}
    sets = {text: np.unique(found) for text, found in codes.items()}
    words = np.unique(np.concatenate(list(sets.values())))
    order = sorted(range(len(words)), key=lambda i: (frequency.get(int(words[i]), 0), int(words[i])))
    ranks = np.empty(len(words), np.int64)
    ranks[order] = np.arange(len(words))
    built: dict[int, list[Template]] = {}
    for text, label in templates.items():
        half = HALF_BLOCK
        while half < SPARE * len(codes[text]):
            half *= 2
        built.setdefault(half, []).append(Template(
            label, tuple(sorted(ranks[np.searchsorted(words, sets[text])].tolist())),
            math.ceil(containment * len(sets[text]) - 1e-9)))
    rare = {half: np.zeros(len(words) + 1, bool) for half in built}  # the last stands for words of no template
    for half, group in built.items():
        rare[half][[rank for template in group for rank in template.prefix]] = True
    names = {label: [_codes(name) for name in found] for label, found in NAMES.items()}
    return Scanner([(_codes(text), label) for text, label in phrases.items()], names, built, words, ranks, rare)


def phrase_places(codes: np.ndarray, phrase: np.ndarray) -> np.ndarray:
    """Where the words of ``phrase`` stand one after the other."""
    starts = np.flatnonzero(codes[:max(len(codes) - len(phrase) + 1, 0)] == phrase[0])
    for i in range(1, len(phrase)):
        starts = starts[codes[starts + i] == phrase[i]]
    return starts


def block_matches(codes: np.ndarray, ranks: np.ndarray, scanner: Scanner) -> list[dict]:
    """Every block of a text that matches a template, given the codes and ranks of the text's words.

    ``start`` and ``end`` are counted in words, and ``named`` tells whether
    the block has the license's name where that is needed to tell it apart.
    """
    found = []
    for half, templates in scanner.templates.items():
        places = np.flatnonzero(scanner.rare[half][ranks]) // half
        fewest = min(template.needed for template in templates)
        for block in np.unique(np.concatenate((places, np.maximum(places - 1, 0)))):
            stretch = slice(block * half, (block + 2) * half)
            inside = np.unique(ranks[stretch])
            inside = inside[inside >= 0].tolist()
            if len(inside) < fewest:
                continue
            position = {rank: i for i, rank in enumerate(inside)}
            for template in templates:
                if len(inside) < template.needed:
                    continue
                first = next((i for i, rank in enumerate(template.prefix) if rank in position), None)
                if first is None:
                    continue
                if min(len(template.ranks) - first, len(inside) - position[template.ranks[first]]) < template.needed:
                    continue
                shared = sum(rank in position for rank in template.ranks)
                if shared >= template.needed:
                    names = scanner.names.get(template.label)
                    found.append({
                        "label": template.label, "start": stretch.start, "end": min(stretch.stop, len(codes)),
                        "containment": shared / len(template.ranks),
                        "named": names is None or any(len(phrase_places(codes[stretch], name)) for name in names)})
    return found


def _scan(scanner: Scanner):
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for words in word_codes(batch.column("text"), ALPHANUMERIC):
                ranks, starts = scanner.rank(words.codes), words.starts
                for i, codes in enumerate(words.by_row()):
                    places = [(phrase_places(codes, phrase), label) for phrase, label in scanner.phrases]
                    base = {label for found, label in places if len(found)}
                    found = np.concatenate([found for found, _ in places])
                    blocks = block_matches(codes, ranks[starts[i]:starts[i + 1]], scanner)
                    close = [block for block in blocks if block["named"]]
                    rows.append((len(codes), len(found), int(found.min()) if len(found) else None,
                                 int(found.max()) if len(found) else None, ",".join(sorted(base)),
                                 ",".join(sorted(base | {block["label"] for block in close})),
                                 1.0 if base else max((block["containment"] for block in close), default=0.0), blocks))
            schema = to_arrow_schema(_FOUND)
            columns = list(zip(*rows)) or [()] * (len(schema) - 1)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").cast(pa.int64()), *map(pa.array, columns, schema.types[1:])], schema.names)
    return scan


def word_frequency(docs: DataFrame, words: np.ndarray) -> dict[int, int]:
    """How often the texts of ``docs`` use each of a few ``words``, given by their codes."""
    words = np.unique(words)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(len(words), np.int64)
        for batch in batches:
            for found in word_codes(batch.column("text"), ALPHANUMERIC):
                at = np.minimum(np.searchsorted(words, found.codes), len(words) - 1)
                total += np.bincount(at[words[at] == found.codes], minlength=len(words))
        yield pa.RecordBatch.from_arrays([pa.array(words.view(np.int64)), pa.array(total)], ["word", "uses"])

    counts = docs.select("text").mapInArrow(count, "word long, uses long").groupBy("word").agg(F.sum("uses").alias("uses"))
    return {row["word"] % (1 << 64): row["uses"] for row in counts.collect()}


def find_licenses(docs: DataFrame, phrases: dict[str, str] = PHRASES, templates: dict[str, str] = TEMPLATES,
                  containment: float = CONTAINMENT) -> DataFrame:
    """Licenses named in each text of ``docs`` (doc_id, text), one row per row.

    ``n_base``, ``first_word`` and ``last_word`` tell how often and where the
    phrases stand, counted in words from 0, and ``base_labels`` of which
    licenses.  ``labels`` adds those whose notice is found in a block of the
    text, and ``score`` is the best containment, 1 for a phrase and 0 for no
    license.  ``blocks`` has every block that reaches ``containment`` with a
    template, also those that lack the license's name and so give no label.
    Null and empty texts have no words and no license.  Ids are whole numbers;
    repeated rows and ids are judged one by one, and other columns are ignored.
    """
    words = np.concatenate([_codes(text) for text in templates])
    scanner = build_scanner(word_frequency(docs, words), phrases, templates, containment)
    return docs.select("doc_id", "text").mapInArrow(_scan(scanner), _FOUND)


def scan_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The licenses named in every document."""
    return find_licenses(read_table(spark, data_dir, "documents"))
