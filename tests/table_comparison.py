"""Comparing Spark results with DuckDB statements over the same tables."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os
import re
from collections import Counter

import duckdb

TABLES = [
    "dim_feed_lines", "billing_extract", "recycle_queue", "balance_history",
    "credit_balances", "balance_statuses", "bad_debt_counts", "cash_credits",
    "balance_impacts", "writeoffs", "bill_transactions", "payout_feed_lines", "accounts",
]


def data_root() -> str:
    """The folder that holds ``sf0.001``, ``sf0.01``, ``sf0.1`` and ``odd``."""
    return os.environ["TEST_DATA_DIR"]


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for name in TABLES:
        path = os.path.join(data_dir, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def norm(v):
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, (float, decimal.Decimal)):
        f = float(v)
        if math.isnan(f):
            return "nan"
        return round(f, 6) + 0.0
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None).isoformat(sep=" ")
    if isinstance(v, dt.date):
        return v.isoformat()
    return v


def rows_of(records) -> Counter:
    return Counter(tuple(norm(v) for v in r) for r in records)


def assert_same_rows(df, sql: str, data_dir: str, columns: list[str] | None = None):
    """The DataFrame and the DuckDB statement give the same multiset of rows."""
    if columns is not None:
        assert df.columns == columns, (df.columns, columns)
    got = rows_of(df.collect())
    con = duck(data_dir)
    want = rows_of(con.execute(sql).fetchall())
    missing = want - got
    extra = got - want
    assert not missing and not extra, (
        f"{sum(missing.values())} missing, e.g. {list(missing)[:3]}; "
        f"{sum(extra.values())} extra, e.g. {list(extra)[:3]}")
    return sum(got.values())


def ddl_of(df) -> list[tuple[str, str]]:
    return [(f.name, f.dataType.simpleString()) for f in df.schema.fields]


def parse_ddl(text: str) -> list[tuple[str, str]]:
    """``"a string, b decimal(18,4)"`` as ``[("a", "string"), ("b", "decimal(18,4)")]``."""
    parts = re.split(r",\s*(?=[A-Za-z_][A-Za-z0-9_]* )", text.strip())
    return [tuple(p.strip().split(" ", 1)) for p in parts]
