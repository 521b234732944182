"""Run-unique row ids that are stable when a day is rerun."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerflow.operators.windows import number_rows


def content_hash(df: DataFrame):
    """SHA-256 of a row's full content (column names and values)."""
    return F.sha2(F.to_json(F.struct(*[F.col(c) for c in df.columns])), 256)


def with_row_id(df: DataFrame, id_col: str = "unique_id") -> DataFrame:
    """Add ``<content hash>-<n>``, numbering identical copies 1, 2, ...

    The id depends only on the row's content and on how many identical
    copies precede it, so a rerun over the same rows, partitioned in any
    way, yields the same multiset of (row, id) pairs.  Copies of one row
    are numbered with the skew-safe ``number_rows``, so a large block of
    repeated rows is spread over many tasks.
    """
    hashed = df.withColumn("_rid_h", content_hash(df))
    numbered = number_rows(hashed, ["_rid_h"], [], rn="_rid_n")
    return numbered.select(
        *df.columns, F.concat_ws("-", "_rid_h", F.col("_rid_n").cast("string")).alias(id_col))
