"""Writers: dated segments, delimited text and flat feeds.

A dated segment is the folder ``run_dt=<day>`` of a data set.  A rerun
replaces it completely, and any reader of partitioned data can use it.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.session import checkpoint_dir
from ledgerflow.sources.delimited import LINE_END, render_feed, render_lines
from ledgerflow.sources.tables import as_date, create_file, path_exists


def output_root(spark: SparkSession) -> str:
    """Where jobs publish: ``ledgerflow.output.dir``, else beside the checkpoints."""
    configured = spark.conf.get("ledgerflow.output.dir", None)
    return configured or os.path.join(checkpoint_dir(spark), "published")


def segment_path(root: str, day) -> str:
    return os.path.join(root, f"run_dt={as_date(day).isoformat()}")


def write_segment(df: DataFrame, root: str, day, fmt: str = "parquet",
                  options: dict | None = None) -> str:
    """Write one business day's rows as the whole content of the day's folder.

    Spark's overwrite replaces what an earlier run of the day has left, also
    if there are fewer rows or none now, and touches no other day.  Its
    ``_SUCCESS`` file appears once all data is written and marks the day
    complete.  ``df`` must not read the folder that it replaces.
    """
    path = segment_path(root, day)
    df.write.mode("overwrite").format(fmt).options(**(options or {})).save(path)
    return path


def write_segments(df: DataFrame, root: str, days: list) -> dict:
    """``write_segment`` for several days in one job; returns each day's number of rows.

    ``df`` has the day of each row as ``run_dt``.  Only the given ``days``
    are replaced, also those without rows now.
    """
    spark, days = df.sparkSession, [as_date(day) for day in days]
    df = df.where(F.col("run_dt").isin(days))
    df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("run_dt").parquet(root)
    written = spark.read.schema(df.schema).parquet(root).where(F.col("run_dt").isin(days))
    counts = {row["run_dt"]: row["count"] for row in written.groupBy("run_dt").count().collect()}
    for day in days:
        if day in counts:
            create_file(spark, os.path.join(segment_path(root, day), "_SUCCESS"))
        else:
            write_segment(spark.createDataFrame([], df.drop("run_dt").schema), root, day)
    return {day: counts.get(day, 0) for day in days}


def is_complete(spark: SparkSession, root: str, day) -> bool:
    """Whether a day's segment has been written to its end."""
    return path_exists(spark, os.path.join(segment_path(root, day), "_SUCCESS"))


def read_segment(spark: SparkSession, root: str, day, schema: str | None = None) -> DataFrame:
    """The complete content of one day (empty with ``schema`` if there is none)."""
    if not is_complete(spark, root, day):
        if schema is None:
            raise FileNotFoundError(f"no complete segment for {day} under {root}")
        return spark.createDataFrame([], schema)
    reader = spark.read if schema is None else spark.read.schema(schema)
    return reader.parquet(segment_path(root, day))


def publish(df: DataFrame, dataset: str, day, fmt: str = "parquet",
            options: dict | None = None) -> DataFrame:
    """Write a job's result as the day's segment of ``dataset`` and read it back."""
    spark = df.sparkSession
    root = os.path.join(output_root(spark), dataset)
    path = write_segment(df, root, day, fmt, options)
    if fmt == "parquet":
        return spark.read.parquet(path)
    return spark.read.format(fmt).schema(df.schema).load(path)


def write_delimited(df: DataFrame, path: str, separator: str = "|",
                    codec: str | None = None) -> str:
    """Part-file text, fields joined by ``separator``, optionally compressed."""
    writer = render_lines(df, separator).write.mode("errorifexists").option("lineSep", LINE_END)
    if codec:
        writer = writer.option("compression", codec)
    writer.text(path)
    return path


def export_feed(df: DataFrame, path: str, single_file: bool = True) -> str:
    """The published flat feed of one dataset: ``{^}`` after every field.

    With ``single_file`` the rendered lines are written by one task as
    one file (the published form); the rendering itself stays parallel.
    """
    lines = render_feed(df)
    if single_file:
        lines = lines.repartition(1)
    lines.write.mode("errorifexists").option("lineSep", LINE_END).text(path)
    return path
