"""Delimited text at the edges: positional reads and flat-feed rendering.

Feeds are positional text without header or quoting.  Rendering turns a
row into one line: nulls as empty fields, strings unchanged, integers in
decimal, timestamps as ``yyyy-MM-dd HH:mm:ss`` and doubles as plain
decimals with at least one fractional digit, never in exponent form.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.functions.text import NUMBER

# Field separator of production extracts (U+0005) and of published feeds.
CONTROL_SEPARATOR = "\u0005"
FEED_MARKER = "{^}"
# What ends a line in written files.  Fields may hold line breaks, so a line
# break alone would not tell where a row ends.
LINE_END = "\u001e\n"


def field_text(df: DataFrame, name: str) -> Column:
    """A column rendered as feed text (null stays null)."""
    dtype = dict(df.dtypes)[name]
    c = F.col(name)
    if dtype in ("double", "float"):
        plain = F.regexp_replace(F.format_string("%.10f", c), r"0+\z", "")
        return F.when(c.isNotNull(), F.regexp_replace(plain, r"\.\z", ".0"))
    if dtype.startswith("timestamp"):
        return F.date_format(c, "yyyy-MM-dd HH:mm:ss")
    if dtype == "date":
        return F.date_format(c, "yyyy-MM-dd")
    return c.cast("string")


def render_lines(df: DataFrame, separator: str, terminator: str = "") -> DataFrame:
    """One ``line`` per row: fields joined by ``separator``, nulls empty."""
    parts = []
    for i, name in enumerate(df.columns):
        parts.append(F.coalesce(field_text(df, name), F.lit("")))
        if i < len(df.columns) - 1:
            parts.append(F.lit(separator))
    if terminator:
        parts.append(F.lit(terminator))
    return df.select(F.concat(*parts).alias("line"))


def render_feed(df: DataFrame) -> DataFrame:
    """Published flat feed: every field followed by the ``{^}`` marker."""
    parts = []
    for name in df.columns:
        parts.append(F.coalesce(field_text(df, name), F.lit("")))
        parts.append(F.lit(FEED_MARKER))
    return df.select(F.concat(*parts).alias("line"))


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """The rendered lines of written files, line breaks within fields included."""
    return spark.read.option("lineSep", LINE_END).text(path).withColumnRenamed("value", "line")


def read_delimited(spark: SparkSession, path: str, layout, separators=("|",),
                   line_end: str | None = None) -> DataFrame:
    """Typed positional scan of text files with no header or quoting.

    Any of ``separators`` splits fields; missing trailing fields and
    empty fields are null, extra fields are ignored, and values that do
    not convert to their layout type become null.  Lines end with a line
    break or with ``line_end`` (LINE_END for files written here).
    """
    pattern = "|".join(re.escape(s) for s in separators)
    parts = F.split(F.col("value"), pattern, -1)
    cols = []
    for i, (name, dtype) in enumerate(layout):
        raw = F.nullif(F.get(parts, i), F.lit(""))
        if dtype in ("bigint", "int"):
            raw = F.when(raw.rlike(NUMBER), raw.try_cast("decimal(38,4)")).try_cast(dtype)
        elif dtype != "string":
            raw = raw.try_cast(dtype)
        cols.append(raw.alias(name))
    reader = spark.read.option("lineSep", line_end) if line_end else spark.read
    return reader.text(path).select(*cols)
