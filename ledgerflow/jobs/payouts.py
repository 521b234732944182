"""Jobs of the payout flow and the dimension load, with DuckDB statements."""

from __future__ import annotations

import datetime as _dt
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.jobs.sqltext import feed_cte
from ledgerflow.jobs.streams import run_payout_address_history
from ledgerflow.plans import payouts
from ledgerflow.sources import dimensions, payout_lines
from ledgerflow.sources.dimensions import Dimensions
from ledgerflow.sources.sinks import publish
from ledgerflow.sources.tables import latest_run_day, read_table
from ledgerflow.streaming.address_history import lines_valid_on


def run_payout_feed_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    """The six partner feeds typed; unreadable lines are quarantined."""
    lines = read_table(spark, data_dir, "payout_feed_lines")
    parsed = payout_lines.parse_feed(lines, payout_lines.SP_FEEDS)
    bad = parsed.where(~F.col("valid")).select("file_name", "line_no", "feed", "reason")
    publish(bad, "payout_quarantine_partner", latest_run_day(lines))
    return parsed.drop("reason")


def _sp_sql() -> str:
    layout = payout_lines.SP_LAYOUT
    parts = "string_split_regex(line, '\\{\\^\\}|\\|')"
    num = "'-?[0-9]+(\\.[0-9]+)?'"
    cols, bad = [], []
    for i, name in enumerate(layout.fields, start=1):
        raw = f"nullif({parts}[{i}], '')"
        if name in layout.numbers:
            cols.append(f"CASE WHEN regexp_full_match({raw}, {num}) THEN TRY_CAST({raw} AS DECIMAL(18,4)) END AS {name}")
        elif name in layout.ids:
            cols.append(f"CASE WHEN regexp_full_match({raw}, {num}) THEN TRY_CAST(trunc(TRY_CAST({raw} AS DECIMAL(38,4))) AS BIGINT) END AS {name}")
        else:
            cols.append(f"{raw} AS {name}")
        if name in layout.numbers + layout.ids:
            bad.append(f"coalesce({raw} IS NOT NULL AND NOT regexp_full_match({raw}, {num}), FALSE)")
    valid = f"NOT (len({parts}) < {len(layout.fields)} OR {' OR '.join(bad)})"
    feeds = ", ".join(f"'{f}'" for f in payout_lines.SP_FEEDS)
    return (f"SELECT feed, file_name, line_no, run_dt, {', '.join(cols)}, {valid} AS valid\n"
            f"FROM payout_feed_lines WHERE feed IN ({feeds})")


PAYOUT_FEED_PARSE_SQL = _sp_sql()


def run_payout_line_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    return payout_lines.quarantine(read_table(spark, data_dir, "payout_feed_lines"))


def _quarantine_sql() -> str:
    num = "'-?[0-9]+(\\.[0-9]+)?'"
    arms = []
    for feed, layout in payout_lines.LAYOUTS.items():
        sep = "'\\{\\^\\}|\\|'" if layout.separator != r"\|" else "'\\|'"
        parts = f"string_split_regex(line, {sep})"
        bad = [f"coalesce({parts}[{layout.fields.index(n) + 1}] <> '' AND NOT "
               f"regexp_full_match({parts}[{layout.fields.index(n) + 1}], {num}), FALSE)"
               for n in layout.numbers + layout.ids] or ["FALSE"]
        arms.append(f"WHEN feed = '{feed}' THEN CASE WHEN len({parts}) < {len(layout.fields)} "
                    f"THEN 'short' WHEN {' OR '.join(bad)} THEN 'bad_number' END")
    reason = "CASE " + " ".join(arms) + " END"
    return (f"SELECT * FROM (SELECT file_name, line_no, feed, {reason} AS reason, line "
            f"FROM payout_feed_lines) WHERE reason IS NOT NULL")


PAYOUT_LINE_QUARANTINE_SQL = _quarantine_sql()


def _dims(spark, data_dir) -> Dimensions:
    return Dimensions(read_table(spark, data_dir, "dim_feed_lines"))


def run_payout_method_map(spark: SparkSession, data_dir: str) -> DataFrame:
    return payouts.payout_method_map(_dims(spark, data_dir))


PAYOUT_METHOD_MAP_SQL = f"""
WITH {feed_cte('pm_mapping')}
SELECT description, max(CASE WHEN regexp_full_match(portal_pm_id, '-?[0-9]+(\\.0+)?')
       THEN TRY_CAST(regexp_extract(portal_pm_id, '^(-?[0-9]+)', 1) AS BIGINT) END) AS portal_pm_id
FROM pm_mapping WHERE description IS NOT NULL
GROUP BY description HAVING portal_pm_id IS NOT NULL
"""


def _day_inputs(spark, data_dir):
    """The newest day's payout lines with the addresses and currencies valid then, and the day."""
    lines = read_table(spark, data_dir, "payout_feed_lines")
    day = latest_run_day(lines)
    known = lines_valid_on(run_payout_address_history(spark, data_dir), day)
    return payouts.payout_inputs(lines, day, known), day


def run_payout_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage 02 for the newest landed day: payouts as extract rows."""
    inputs, day = _day_inputs(spark, data_dir)
    conformed = payouts.conform_payouts_with_drops(inputs, _dims(spark, data_dir))
    publish(conformed.dropped, "payout_dropped_lines", day)
    publish(conformed.unaddressed, "payout_unaddressed_lines", day)
    return payouts.payout_rollup(conformed.rows, inputs.payable_address, inputs.offer_currency)


def run_payout_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """The rolled-up payouts with the number of payout rows behind each."""
    inputs, _ = _day_inputs(spark, data_dir)
    conformed = payouts.conform_payouts(inputs, _dims(spark, data_dir))
    return payouts.payout_rollup(conformed, inputs.payable_address, inputs.offer_currency,
                                 count_col="source_rows")


def run_dimension_feed_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-feed line counts; each typed dimension table is written too."""
    lines = read_table(spark, data_dir, "dim_feed_lines")
    load_day = _dt.datetime.now(_dt.timezone.utc).date()
    with ThreadPoolExecutor(max_workers=8) as pool:
        # One small write job per feed, submitted side by side.
        list(pool.map(lambda feed: publish(dimensions.parse_feed(lines, feed),
                                           f"dimensions/{feed}", load_day), dimensions.FEEDS))
    names = spark.createDataFrame([(f,) for f in dimensions.FEEDS], "feed string")
    counts = dimensions.feed_line_counts(lines)
    return (names.join(counts, "feed", "left")
            .select("feed", *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c)
                              for c in ["lines_read", "blank_lines", "rows_loaded"]]))


DIMENSION_FEED_LOAD_SQL = """
SELECT feed, count(*) AS lines_read, count(*) FILTER (WHERE line = '') AS blank_lines,
       count(*) FILTER (WHERE line <> '') AS rows_loaded
FROM dim_feed_lines GROUP BY feed
"""

