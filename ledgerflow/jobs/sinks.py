"""Jobs that write a day's extract: dated segment, flat feed, loader text."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from ledgerflow.jobs.sqltext import latest_day
from ledgerflow.schemas import EXTRACT, names
from ledgerflow.sources.delimited import CONTROL_SEPARATOR, LINE_END, read_lines, render_feed, render_lines
from ledgerflow.sources.sinks import output_root, read_segment, write_segment
from ledgerflow.sources.tables import for_day, latest_run_day, read_table


def _day_extract(spark: SparkSession, data_dir: str):
    extract = read_table(spark, data_dir, "billing_extract")
    day = latest_run_day(extract)
    return for_day(extract, day).select(*names(EXTRACT)), day


def run_segment_write(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the newest day as its own committed segment and read it back."""
    rows, day = _day_extract(spark, data_dir)
    root = os.path.join(output_root(spark), "extract_segments")
    write_segment(rows, root, day)
    return read_segment(spark, root, day)


SEGMENT_WRITE_SQL = f"""
SELECT {", ".join(names(EXTRACT))} FROM billing_extract WHERE run_dt = {latest_day()}
"""


def run_feed_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """The newest day's extract as the published ``{^}`` flat feed."""
    rows, day = _day_extract(spark, data_dir)
    root = os.path.join(output_root(spark), "feed_export")
    # Rendered in parallel; only the finished lines go to the task that writes the file.
    path = write_segment(render_feed(rows).repartition(1), root, day, fmt="text", options={"lineSep": LINE_END})
    return read_lines(spark, path)


def _duck_field(name: str, dtype: str) -> str:
    if dtype == "double":
        return (f"CASE WHEN {name} IS NULL THEN '' ELSE regexp_replace(regexp_replace("
                f"CAST(CAST({name} AS DECIMAL(38,10)) AS VARCHAR), '0+$', ''), '\\.$', '.0') END")
    if dtype.startswith("timestamp"):
        return f"coalesce(strftime({name}, '%Y-%m-%d %H:%M:%S'), '')"
    return f"coalesce(CAST({name} AS VARCHAR), '')"


FEED_EXPORT_SQL = f"""
SELECT {" || ".join(_duck_field(n, t) + " || '{^}'" for n, t in EXTRACT)} AS line
FROM billing_extract WHERE run_dt = {latest_day()}
"""


def run_delimited_write(spark: SparkSession, data_dir: str) -> DataFrame:
    """The newest day's extract as bzip2 part files joined by U+0005."""
    rows, day = _day_extract(spark, data_dir)
    root = os.path.join(output_root(spark), "loader_text")
    path = write_segment(render_lines(rows, CONTROL_SEPARATOR), root, day, fmt="text",
                         options={"compression": "bzip2", "lineSep": LINE_END})
    return read_lines(spark, path)


DELIMITED_WRITE_SQL = f"""
SELECT {" || chr(5) || ".join(_duck_field(n, t) for n, t in EXTRACT)} AS line
FROM billing_extract WHERE run_dt = {latest_day()}
"""
