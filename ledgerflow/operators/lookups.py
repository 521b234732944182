"""Lookups of fact rows in dimensions: plain, dated, wildcard and tiered.

Lookups keep the fact side streaming where dimensions are small: those are
the build side of a hash join and the facts are not shuffled.  Versions of a
large dated dimension are joined by key and time bin instead.  Dimension keys
need not be unique: each matching dimension row yields its own output row.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


#: Days in one time bin of dimension versions.
BIN_DAYS = 16


@dataclass(frozen=True)
class Const:
    """A literal key value in a lookup level (for example a wildcard)."""
    value: object


def _col(c) -> Column:
    if isinstance(c, Const):
        return F.lit(c.value)
    return F.col(c) if isinstance(c, str) else c


def _and(terms):
    out = None
    for t in terms:
        out = t if out is None else out & t
    return out


def valid_on(prefix: str, day: Column, start: str = "effective_date",
             end: str = "expiration_date") -> Column:
    """``start <= day < end``: the dimension version valid on ``day``."""
    return (F.col(prefix + start) <= day) & (day < F.col(prefix + end))


def left_lookup(facts: DataFrame, dim: DataFrame, keys: Sequence[tuple],
                take: dict[str, str], flag: str, on_date: Column | None = None,
                start: str = "effective_date", end: str = "expiration_date") -> DataFrame:
    """Left join ``facts`` to ``dim`` on ``keys``, optionally valid on a date.

    ``keys`` pairs a fact column (name or expression) with a dimension
    column; ``take`` maps output names to dimension columns; ``flag`` is
    true when a dimension row matched.  Each match yields one row, and a
    fact without a match yields one row with nulls and ``flag`` false.
    With ``on_date`` the match also needs ``start <= on_date < end``, and
    overlapping versions fan out.
    """
    prefix = f"_{flag}_"
    needed = [d for _, d in keys] + list(take.values())
    if on_date is not None:
        needed += [start, end]
    side = dim.select(*[F.col(c).alias(prefix + c) for c in dict.fromkeys(needed)],
                      F.lit(True).alias(prefix + "hit"))
    cond = _and(_col(f) == F.col(prefix + d) for f, d in keys)
    if on_date is not None:
        cond = cond & valid_on(prefix, on_date, start, end)
    joined = facts.join(side, cond, "left")
    out = [F.col(c) for c in facts.columns]
    out += [F.col(prefix + d).alias(name) for name, d in take.items()]
    out.append(F.coalesce(F.col(prefix + "hit"), F.lit(False)).alias(flag))
    return joined.select(*out)


def day_bin(day: Column) -> Column:
    """The time bin that a date lies in."""
    return F.floor(F.unix_date(day) / BIN_DAYS)


def binned_versions(dim: DataFrame, days: DataFrame, start: str = "effective_date",
                    end: str = "expiration_date") -> DataFrame:
    """``dim`` once for every time bin, as ``time_bin``, in which a version may be valid.

    Only bins that hold one of ``days`` (a single date column) count, so a
    version without an end is not repeated for ever.  A version that is never
    valid, or lacks a date, has no bin.
    """
    used = days.select(day_bin(F.col(days.columns[0])).alias("b")).agg(F.collect_set("b")).scalar()
    touched = F.filter("used_bins", lambda b: b.between(day_bin(F.col(start)), day_bin(F.col(end))))
    return (dim.where(F.col(start) < F.col(end)).withColumn("used_bins", used)
            .select(*dim.columns, F.explode(touched).alias("time_bin")))


def interval_lookup(facts: DataFrame, dim: DataFrame, keys: Sequence[tuple], take: dict[str, str],
                    flag: str, on_date: Column, start: str = "effective_date",
                    end: str = "expiration_date") -> DataFrame:
    """``left_lookup`` on a date for dimensions too large to broadcast.

    Facts and versions meet by key and time bin.  The versions of one key,
    however many, are so spread over tasks, and a fact is compared only with
    those around its date.  Each fact has one bin, so no match counts twice.
    """
    versions = binned_versions(dim, facts.select(on_date.alias("day")), start, end)
    return left_lookup(facts, versions, [*keys, (day_bin(on_date), "time_bin")], take, flag,
                       on_date, start, end)


def grouped_dimension(dim: DataFrame, key_cols: Sequence[str], values: dict[str, str],
                      prefix: str) -> DataFrame:
    """One row per dimension key with all its rows as an array of structs."""
    element = F.struct(*[F.col(d).alias(name) for name, d in values.items()])
    return (dim.groupBy(*[F.col(k).alias(prefix + k) for k in key_cols])
            .agg(F.collect_list(element).alias(prefix + "rows")))


def _tag_level(n: int):
    def tag(x):
        return F.struct(x.alias("r"), F.lit(n).alias("lvl"))
    return tag


def join_levels(facts: DataFrame, dim: DataFrame, key_cols: Sequence[str],
                levels: Sequence[Sequence], values: dict[str, str], name: str,
                row_filter=None, broadcast: bool = True,
                grouped: DataFrame | None = None) -> tuple[DataFrame, Column]:
    """Join the grouped dimension once per level; return the frame and the
    expression of the winning level's matches (see ``attach_matches``).

    The frame keeps every fact row once and gains one array column per
    level; callers select the expression and drop the helpers in one
    projection, which keeps plans with many lookups cheap to analyse.
    """
    prefix = f"_{name}_"
    if grouped is None:
        grouped = grouped_dimension(dim, key_cols, values, "_g_")
    if broadcast:
        grouped = F.broadcast(grouped)
    out = facts
    level_arrays = []
    for n, level in enumerate(levels, start=1):
        rows_col = f"{prefix}{n}_rows"
        if all(isinstance(expr, Const) for expr in level):
            # A level made only of constants matches the same dimension
            # group for every fact: read it once as a scalar subquery
            # (at most one group has these keys) instead of joining.
            match = _and(F.col("_g_" + k) == F.lit(e.value) for k, e in zip(key_cols, level))
            out = out.withColumn(rows_col, grouped.where(match).select("_g_rows").scalar())
        else:
            side = grouped.select(*[F.col("_g_" + k).alias(f"{prefix}{n}_{k}") for k in key_cols],
                                  F.col("_g_rows").alias(rows_col))
            cond = _and(_col(expr) == F.col(f"{prefix}{n}_{k}")
                        for k, expr in zip(key_cols, level))
            out = out.join(side, cond, "left")
        rows = F.col(rows_col)
        if row_filter is not None:
            rows = F.filter(rows, row_filter)
        level_arrays.append(F.when(F.size(rows) > 0, F.transform(rows, _tag_level(n))))
    winner = level_arrays[0] if len(level_arrays) == 1 else F.coalesce(*level_arrays)
    return out, winner


def attach_matches(facts: DataFrame, dim: DataFrame, key_cols: Sequence[str],
                   levels: Sequence[Sequence], values: dict[str, str], out_col: str,
                   row_filter=None, broadcast: bool = True) -> DataFrame:
    """Add ``out_col``: the dimension rows of the first key pattern that matches.

    ``key_cols`` are the dimension's key columns and each entry of
    ``levels`` gives, per key column, the fact expression to look up at
    that level (a literal for a wildcard).  The dimension is grouped once
    to one row per key, holding its rows as an array, and joined once per
    level as a broadcast hash join, so the facts are neither shuffled nor
    multiplied and a later level needs no anti-join against earlier ones.
    ``row_filter(element)`` (for example validity on a date) removes
    dimension rows before a level counts as matched, so an expired match
    falls through.  ``out_col`` holds an array of ``struct(r, lvl)`` with
    ``r`` carrying ``values`` (output name to dimension column) and
    ``lvl`` the 1-based level; it is null when no level matched.
    """
    joined, winner = join_levels(facts, dim, key_cols, levels, values, out_col, row_filter,
                                 broadcast)
    return joined.select(*[F.col(c) for c in facts.columns], winner.alias(out_col))


def explode_matches(df: DataFrame, match_col: str, values: Sequence[str],
                    level_col: str | None = None, keep_unmatched: bool = False) -> DataFrame:
    """One row per attached match, carrying its values (and level)."""
    explode = F.explode_outer if keep_unmatched else F.explode
    base = [c for c in df.columns if c != match_col]
    tmp = f"_{match_col}_one"
    exploded = df.select(*base, explode(match_col).alias(tmp))
    cols = [F.col(c) for c in base] + [F.col(f"{tmp}.r.{v}").alias(v) for v in values]
    if level_col:
        cols.append(F.col(f"{tmp}.lvl").alias(level_col))
    return exploded.select(*cols)


def ordered_fallback_lookup(facts: DataFrame, dim: DataFrame, key_cols: Sequence[str],
                            levels: Sequence[Sequence], values: dict[str, str],
                            level_col: str = "level", row_filter=None,
                            keep_unmatched: bool = False, broadcast: bool = True) -> DataFrame:
    """Try key patterns in order; every dimension row of the first match wins.

    See ``attach_matches``; the winning rows are exploded into output rows
    carrying ``values`` and ``level_col``.  Facts with no match are
    dropped unless ``keep_unmatched``.
    """
    attached = attach_matches(facts, dim, key_cols, levels, values, "_fb", row_filter, broadcast)
    return explode_matches(attached, "_fb", list(values), level_col, keep_unmatched)


def explode_product(df: DataFrame, matches: dict[str, Sequence[str]],
                    level_cols: dict[str, str] | None = None,
                    keep_unmatched: bool = False) -> DataFrame:
    """Fan a row out over every combination of several attached match arrays.

    Equivalent to exploding each ``matches`` array in turn (the product of
    all their matches), but done with a single generator: the row is
    repeated ``n1 * n2 * ...`` times and each copy picks its element of
    every array by mixed-radix index.  One projection instead of one per
    array keeps wide lookup plans cheap to build.  ``matches`` maps each
    array column to the value fields taken from its elements;
    ``level_cols`` names an output column for an array's level.  Rows
    with an empty array are dropped unless ``keep_unmatched`` (then that
    array's values are null).
    """
    level_cols = level_cols or {}
    sizes = {}
    for m in matches:
        n = F.coalesce(F.size(m), F.lit(0)).cast("bigint")
        sizes[m] = F.greatest(n, F.lit(1).cast("bigint")) if keep_unmatched else n
    total = None
    for n in sizes.values():
        total = n if total is None else total * n
    combos = F.when(total > 0, F.sequence(F.lit(0).cast("bigint"), total - 1)) \
        .otherwise(F.array().cast("array<bigint>"))
    base = [c for c in df.columns if c not in matches]
    exploded = df.select(*base, *matches, F.explode(combos).alias("_combo"))
    cols = [F.col(c) for c in base]
    stride = F.lit(1).cast("bigint")
    for m, fields in matches.items():
        idx = F.floor(F.col("_combo") / stride).cast("bigint") % sizes[m]
        element = F.try_element_at(F.col(m), (idx + 1).cast("int"))
        cols += [element["r"][f].alias(f) for f in fields]
        if m in level_cols:
            cols.append(element["lvl"].alias(level_cols[m]))
        stride = stride * sizes[m]
    return exploded.select(*cols)
