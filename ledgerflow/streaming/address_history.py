"""The dated history of payout addresses and offer currencies.

Their lines land when something changes, not every day, and may land late or
again.  What each run day said about a key is kept as a small written table;
the stretches of equal values follow from it, so a late line corrects them and
a rerun of an earlier day finds what was valid then.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerflow.sources.payout_lines import keyed_values
from ledgerflow.sources.tables import as_date
from ledgerflow.streaming.landing import landed_lines_stream
from ledgerflow.streaming.versions import merge_batches, newest_version

FEEDS = ("SYND_ADDR", "PAYABLE_ADDR", "OFFER_CURRENCY")
KEY = ["feed", "key_value"]
SAID_SCHEMA = "feed string, key_value string, run_dt date, file_name string, line_no bigint, values array<string>"


def _newest_of_day(said: DataFrame, lines: DataFrame) -> DataFrame:
    """Of a key's lines of one run day, the one with the highest file name and line number."""
    rows = reduce(DataFrame.unionByName, [keyed_values(lines, feed) for feed in FEEDS], said)
    return (rows.groupBy(*KEY, "run_dt").agg(F.max(F.struct("file_name", "line_no", "values")).alias("line"))
            .select(*KEY, "run_dt", "line.*"))


def run_address_history_stream(spark: SparkSession, source: str, root: str, checkpoint: str,
                               max_files: int | None = None) -> None:
    """Take in every payout line landed under ``source`` since the last call."""
    query = (landed_lines_stream(spark, source, max_files).where(F.col("feed").isin(*FEEDS)).writeStream
             .foreachBatch(merge_batches(root, checkpoint, SAID_SCHEMA, _newest_of_day))
             .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    query.awaitTermination()


def address_history(spark: SparkSession, root: str) -> DataFrame:
    """One row per feed, key and unbroken stretch of equal values, valid on ``[from_dt, to_dt)``."""
    days = Window.partitionBy(*KEY).orderBy("run_dt")
    said = newest_version(spark, root, SAID_SCHEMA)
    changes = said.withColumn("before", F.lag("values").over(days)).where(~F.col("before").eqNullSafe(F.col("values")))
    return changes.select(*KEY, F.col("run_dt").alias("from_dt"), F.lead("run_dt").over(days).alias("to_dt"), "values")


def lines_valid_on(history: DataFrame, day) -> DataFrame:
    """The history's rows of one day as landed lines, one per feed and key."""
    on = F.lit(as_date(day))
    return (history.where((F.col("from_dt") <= on) & (F.col("to_dt").isNull() | (F.col("to_dt") > on)))
            .select("feed", F.lit("").alias("file_name"), F.lit(0).cast("bigint").alias("line_no"),
                    F.concat_ws("|", "key_value", "values").alias("line"), F.col("from_dt").alias("run_dt")))
