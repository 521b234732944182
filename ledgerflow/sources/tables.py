"""Named input tables of a landing folder."""

from __future__ import annotations

import datetime as _dt
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def table_path(root: str, name: str) -> str:
    return os.path.join(root, f"{name}.parquet")


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """One landed table, read lazily; Catalyst prunes columns and rows."""
    return spark.read.parquet(table_path(root, name))


def _store(spark: SparkSession, path: str):
    """The store that a path names, and the path in its terms."""
    found = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return found.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), found


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists, in whichever store the path names."""
    store, found = _store(spark, path)
    return store.exists(found)


def create_file(spark: SparkSession, path: str) -> None:
    """An empty file, which marks something as done."""
    store, new = _store(spark, path)
    store.create(new).close()


def as_date(day) -> _dt.date:
    if isinstance(day, _dt.datetime):
        return day.date()
    if isinstance(day, _dt.date):
        return day
    return _dt.date.fromisoformat(str(day))


def latest_run_day(df: DataFrame, column: str = "run_dt") -> _dt.date | None:
    """The newest business day present in a table (one scalar to the driver).

    A scheduler passes the business day explicitly; this default serves
    ad hoc runs that mean "the latest day landed".
    """
    row = df.select(F.max(column).alias("d")).first()
    return row["d"] if row else None


def for_day(df: DataFrame, day, column: str = "run_dt") -> DataFrame:
    """Rows of one business day; the literal filter reaches the Parquet scan."""
    return df.where(F.col(column) == F.lit(as_date(day)))
