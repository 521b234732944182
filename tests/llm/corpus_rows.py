"""Small corpora for the tests of the corpus operators.  All texts are made up."""

from __future__ import annotations

import random

from pyspark.sql import DataFrame, SparkSession

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
WORDS = [a + b for a in ("ba", "ke", "li", "mo", "nu", "ra", "se", "to", "vi", "é") for b in ("", "n", "st", "la", "ro", "mi")]


def prose(seed: int, words: int = 120) -> str:
    """Invented text with sentences and lines."""
    pick = random.Random(seed)
    return " ".join(pick.choice(WORDS) + pick.choice(["", "", "", "", ",", ".", ".\n"]) for _ in range(words))


def documents(spark: SparkSession, texts: list, sources: list | None = None) -> DataFrame:
    """One document for each text, with ids from 0."""
    return spark.createDataFrame(
        [(i, text, "en", sources[i] if sources else f"s{i % 3}", len(text or "")) for i, text in enumerate(texts)], SCHEMA)


#: Texts that operators must cope with: null, empty, blank, one word, repeated, odd white space, very long.
ODD_TEXTS = [None, "", "  \n\t ", "word", "a a a a a a a a a a a a", "x y  z\x0bé 日本 \U0001f600", "no\x00null",
             "long " * 300_000, "y" * 1_500_000]


def odd_documents(spark: SparkSession) -> DataFrame:
    """ODD_TEXTS, once with a null in every column and once with repeated rows and columns of other operators."""
    rows = [(i, text, None, None, None) for i, text in enumerate(ODD_TEXTS)]
    rows += [(100, "twice the same row", "en", "s", 18)] * 2 + [(None, "no id", None, "s", None)] * 2
    docs = spark.createDataFrame(rows, SCHEMA)
    for name in ("n_words", "kept", "row", "copy", "hits", "words", "order", "component_id", "start"):
        docs = docs.selectExpr("*", f"'mine' as {name}")
    return docs
