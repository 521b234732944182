"""SQL fragments shared by the DuckDB statements of the jobs."""

from __future__ import annotations

from ledgerflow.sources.dimensions import FEEDS, ISO, NUM, YMD

TRIM_CLASS = r"[\x00-\x20]"


def latest_day(table: str = "billing_extract") -> str:
    return f"(SELECT max(run_dt) FROM {table})"


def trim(expr: str) -> str:
    """Strip characters up to U+0020 from both ends."""
    return f"regexp_replace({expr}, '^{TRIM_CLASS}+|{TRIM_CLASS}+$', '', 'g')"


def _field(i: int, tag) -> str:
    raw = f"nullif(string_split(line, '|')[{i + 1}], '')"
    if tag == YMD:
        return (f"CASE WHEN regexp_full_match({raw}, '[0-9]{{8}}') "
                f"THEN CAST(try_strptime({raw}, '%Y%m%d') AS DATE) END")
    if tag == ISO:
        return (f"CASE WHEN regexp_full_match({raw}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') "
                f"THEN try_cast({raw} AS DATE) END")
    if tag == NUM:
        return (f"CASE WHEN regexp_full_match({raw}, '-?[0-9]+(\\.[0-9]+)?') "
                f"THEN try_cast({raw} AS DECIMAL(18,4)) END")
    return raw


def feed_cte(feed: str, name: str | None = None) -> str:
    """A CTE parsing one dimension feed from ``dim_feed_lines``."""
    cols = ",\n    ".join(f"{_field(i, tag)} AS {col}" for i, (col, tag) in enumerate(FEEDS[feed]))
    return (f"{name or feed} AS (\n  SELECT\n    {cols}\n  FROM dim_feed_lines\n"
            f"  WHERE feed = '{feed}' AND line <> '')")


def text_ts(expr: str) -> str:
    """``yyyy-MM-dd HH:mm:ss`` text as a timestamp, else null."""
    return (f"CASE WHEN regexp_full_match({expr}, "
            f"'[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}} [0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}') "
            f"THEN try_cast({expr} AS TIMESTAMP) END")


def money(expr: str) -> str:
    return f"CAST({expr} AS DECIMAL(18,4))"


def ar_txn_select(**exprs) -> str:
    """A select list in the receivable transaction layout; missing columns are null."""
    from ledgerflow.schemas import AR_TXN
    duck = {"timestamp_ntz": "TIMESTAMP", "bigint": "BIGINT", "string": "VARCHAR",
            "decimal(18,4)": "DECIMAL(18,4)"}
    cols = []
    for name, dtype in AR_TXN:
        expr = exprs.get(name, "NULL")
        cols.append(f"CAST({expr} AS {duck[dtype]}) AS {name}")
    return ",\n       ".join(cols)
