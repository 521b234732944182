"""Per-group selection and numbering that stay balanced under skew.

A single business key (a house account, the ``-1`` balance sentinel, a
block of repeated rows) may hold a large share of the rows.  A plain
window ``partitionBy(key)`` sends such a group to one task, so:

* picking one row per group (top-1, dedup, representative) is an
  aggregate over an orderable struct, which Spark combines map-side
  before the shuffle, so a hot group costs one row per input partition;
* numbering rows within groups sorts by range (sampling splits a hot
  group across partitions), numbers rows inside each partition and adds
  the counts of the group's earlier partitions.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from ledgerflow.session import written_table

ASC, DESC = "asc", "desc"
EPOCH_NTZ = "TIMESTAMP_NTZ'1970-01-01 00:00:00'"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def top_per_group(df: DataFrame, keys: Sequence[str], order: Sequence[tuple],
                  tie_break: Sequence[str] | None = None) -> DataFrame:
    """The first row of each group under ``order``, as one aggregate.

    ``order`` lists ``(column, "asc"|"desc")``.  Remaining ties are broken
    by the largest value of the ``tie_break`` columns (all other columns
    by default), so the choice is repeatable.
    """
    others = [c for c in df.columns if c not in keys]
    types = dict(df.dtypes)
    if any(direction == ASC and isinstance(c, str) and types[c] == "string" for c, direction in order):
        return _first_by_window(df, keys, order, tie_break or others)
    # The row itself comes last and breaks the remaining ties.
    ranked = df.select(*keys, F.struct(*_order_struct(df, order), *[F.col(c) for c in tie_break or ()],
                                       F.struct(*others).alias("_row")).alias("_r"))
    best = ranked.groupBy(*keys).agg(F.max("_r").alias("_r"))
    return best.select(*keys, "_r._row.*").select(*df.columns)


def _first_by_window(df: DataFrame, keys: Sequence[str], order: Sequence[tuple],
                     ties: Sequence[str], pieces: int = 64) -> DataFrame:
    """``top_per_group`` for text in ascending order, which no aggregate can turn round.

    Each group is cut into pieces by a hash of its rows; the first rows of
    the pieces then compete, so a hot group is never sorted by one task.
    """
    sort = [_col(c).asc_nulls_first() if direction == ASC else _col(c).desc_nulls_last() for c, direction in order]
    sort += [F.col(c).desc_nulls_last() for c in ties]
    first = df.withColumn("_piece", F.pmod(F.xxhash64(*df.columns), F.lit(pieces)))
    for groups in ([*keys, "_piece"], keys):
        place = F.row_number().over(Window.partitionBy(*groups).orderBy(*sort))
        first = first.withColumn("_place", place).where("_place = 1").drop("_place")
    return first.select(*df.columns)


def _order_struct(df: DataFrame, order: Sequence[tuple]) -> list[Column]:
    fields = []
    types = dict(df.dtypes)
    for i, (c, direction) in enumerate(order):
        col = _col(c)
        if direction == DESC:
            fields.append(col.alias(f"_k{i}"))
            continue
        fields.append(col.isNull().alias(f"_k{i}n"))
        dtype = types.get(c) if isinstance(c, str) else None
        if dtype == "date":
            key = -F.unix_date(col)
        elif dtype == "timestamp":
            key = -F.unix_micros(col)
        elif dtype == "timestamp_ntz":
            key = -F.timestamp_diff("MICROSECOND", F.expr(EPOCH_NTZ), col)
        else:
            key = -col
        fields.append(key.alias(f"_k{i}"))
    return fields


def dedup_by_key(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """One row per key, repeatably: the greatest row by its other columns."""
    others = [c for c in df.columns if c not in keys]
    if not others:
        return df.select(*keys).distinct()
    best = df.groupBy(*keys).agg(F.max(F.struct(*others)).alias("_r"))
    return best.select(*keys, "_r.*").select(*df.columns)


def number_rows(df: DataFrame, keys: Sequence[str], order: Sequence[Column | str],
                rn: str = "rn") -> DataFrame:
    """1-based position of each row within its group under ``order``.

    The frame is range-sorted by keys and order, so sampling splits a
    large group over several partitions.  Each row is tagged with its
    partition and its position there, and the tagged rows are written to
    the shared checkpoint folder so that every later branch sees the
    same tags, also after a lost executor.  A row's number is its position
    inside its partition's piece of the group plus the sizes of the
    group's pieces in earlier partitions (a window over at most one row
    per partition).  Groups are compared null-safely.  ``order`` should be
    total up to identical rows: tied rows get consecutive numbers in an
    arbitrary order.
    """
    pid, mono, tie = "_nr_pid", "_nr_mono", "_nr_tie"
    order_cols = [_col(c) for c in order]
    # The last sort key tells equal rows apart, so that a block of them can be
    # split as well.
    tagged = (df.withColumn(tie, F.monotonically_increasing_id())
              .orderBy(*[F.col(k).asc_nulls_first() for k in keys],
                       *[c.asc_nulls_first() for c in order_cols], tie)
              .drop(tie).withColumn(pid, F.spark_partition_id())
              .withColumn(mono, F.monotonically_increasing_id()))
    tagged = written_table(tagged, "numbered-rows")
    pieces = tagged.groupBy(*keys, pid).agg(F.min(mono).alias("_nr_first"),
                                            F.count(F.lit(1)).alias("_nr_n"))
    earlier = Window.partitionBy(*keys).orderBy(pid).rowsBetween(Window.unboundedPreceding, -1)
    pieces = pieces.withColumn("_nr_before", F.coalesce(F.sum("_nr_n").over(earlier), F.lit(0)))
    p = pieces.select(*[F.col(k).alias(f"_nr_k_{k}") for k in keys],
                      F.col(pid).alias("_nr_p"), "_nr_first", "_nr_before")
    cond = F.col(pid) == F.col("_nr_p")
    for k in keys:
        cond = cond & F.col(k).eqNullSafe(F.col(f"_nr_k_{k}"))
    joined = tagged.join(p, cond, "inner")
    number = (F.col("_nr_before") + F.col(mono) - F.col("_nr_first") + 1).cast("int")
    return joined.select(*df.columns, number.alias(rn))


def duplicate_audit(df: DataFrame, keys: Sequence[str], rn: str = "rn",
                    label: str = "occurrence") -> DataFrame:
    """Every row numbered within its group by all columns, labelled
    ``first`` for the first row and ``repeat`` for the others."""
    order = [c for c in df.columns if c not in keys]
    numbered = number_rows(df, keys, order, rn)
    return numbered.withColumn(
        label, F.when(F.col(rn) == 1, F.lit("first")).otherwise(F.lit("repeat")))
