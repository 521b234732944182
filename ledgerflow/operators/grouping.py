"""Aggregations: rollups with a representative row and distinct lists."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerflow.operators.windows import _order_struct


def rollup_with_representative(df: DataFrame, keys: Sequence[str], sums: dict[str, Column],
                               order: Sequence[tuple], carry: Sequence[str],
                               count_col: str | None = None) -> DataFrame:
    """One row per key: measures summed, other columns from the first row.

    ``sums`` maps output names to the expressions summed (nulls skipped,
    null when all are null); ``carry`` columns come from the group's first
    row under ``order`` (ties broken by the carried values).  This is one
    aggregate with map-side partial sums and no self-join, so a hot key
    costs one partial row per input partition.  Null keys form ordinary
    groups.
    """
    rep = F.struct(*_order_struct(df, order), F.struct(*[F.col(c) for c in carry]).alias("_row"))
    aggs = [F.sum(expr).alias(name) for name, expr in sums.items()]
    aggs.append(F.max(rep).alias("_rep"))
    if count_col:
        aggs.append(F.count(F.lit(1)).alias(count_col))
    out = df.groupBy(*keys).agg(*aggs)
    cols = [F.col(k) for k in keys] + [F.col(f"_rep._row.{c}").alias(c) for c in carry]
    cols += [F.col(n) for n in sums] + ([F.col(count_col)] if count_col else [])
    return out.select(*cols)


def collect_distinct(df: DataFrame, keys: Sequence[str], value: Column, sep: str,
                     out_col: str, count_col: str | None = None) -> DataFrame:
    """Distinct values per key, sorted by code point and joined with ``sep``.

    Values are de-duplicated by a shuffle on (key, value) first, so the
    list of one key is assembled only from distinct values.
    """
    pairs = df.select(*keys, value.alias("_v")).where(F.col("_v").isNotNull()).distinct()
    aggs = [F.array_join(F.array_sort(F.collect_list("_v")), sep).alias(out_col)]
    if count_col:
        aggs.append(F.count(F.lit(1)).cast("int").alias(count_col))
    return pairs.groupBy(*keys).agg(*aggs)
