"""Control totals maintained continuously as extract rows arrive.

Rows are filtered exactly as the validation extract filters them and
aggregated per (run day, line item, transaction type) in streaming
state, which the checkpoint keeps across a stop and restart.  Each
micro-batch emits the groups it changed; they are merged into the
current totals, which are written as a new committed version, so a
reader always sees whole, consistent totals.

A day that lands again is restated: its rows carry the number of the
landing, totals are kept per landing, and the newest one counts.  No
earlier row has to be found and taken back.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerflow.functions.numbers import money
from ledgerflow.plans.validation import validation_extract
from ledgerflow.schemas import EXTRACT, ddl
from ledgerflow.streaming.landing import ROCKSDB, stream_reader
from ledgerflow.streaming.versions import merge_batches, newest_version

TOTALS_SCHEMA = ("run_dt date, lineitem string, trans_type string, row_count bigint, "
                 "sum_trans_amt decimal(20,2)")
KEYS = ["run_dt", "lineitem", "trans_type"]
LANDINGS_SCHEMA = "landing int, " + TOTALS_SCHEMA
LANDING_KEYS = ["landing", *KEYS]


def streaming_totals(extract_rows: DataFrame, keys: list[str] = KEYS) -> DataFrame:
    """Per (run day, line item, type): rows with an account and amount in units."""
    rows = validation_extract(extract_rows)
    return (rows.groupBy(*keys).agg(
        F.count("global_acct_id").alias("row_count"),
        (F.sum(money("trans_amount")) * F.lit(0.01).cast("decimal(3,2)"))
        .cast("decimal(20,2)").alias("sum_trans_amt")))


def current_totals(spark: SparkSession, root: str) -> DataFrame:
    """The newest committed totals (empty before the first batch)."""
    return newest_version(spark, root, TOTALS_SCHEMA)


def restated_totals(spark: SparkSession, root: str) -> DataFrame:
    """Totals of each day's newest landing, beside those of its first one.

    A group that the first landing lacked has ``earlier_row_count`` 0 and no
    ``earlier_sum_trans_amt``.  One that only earlier landings had is gone.
    """
    totals = newest_version(spark, root, LANDINGS_SCHEMA).withColumn(
        "newest", F.max("landing").over(Window.partitionBy("run_dt")))

    def of(landing, column):
        return F.sum(F.when(F.col("landing") == landing, F.col(column)))
    return (totals.groupBy(*KEYS)
            .agg(of(F.col("newest"), "row_count").alias("row_count"),
                 of(F.col("newest"), "sum_trans_amt").cast("decimal(20,2)").alias("sum_trans_amt"),
                 F.coalesce(of(F.lit(1), "row_count"), F.lit(0)).cast("bigint").alias("earlier_row_count"),
                 of(F.lit(1), "sum_trans_amt").cast("decimal(20,2)").alias("earlier_sum_trans_amt"))
            .where(F.col("row_count").isNotNull()))


def _replace_groups(keys: list[str]) -> Callable[[DataFrame, DataFrame], DataFrame]:
    """A batch carries whole totals, which take the place of those that the table has."""
    def merge(current: DataFrame, changed: DataFrame) -> DataFrame:
        keep = current.join(changed.select(*keys), [current[k].eqNullSafe(changed[k]) for k in keys], "left_anti")
        return keep.unionByName(changed.select(*current.columns))
    return merge


def _run(spark: SparkSession, source: str, root: str, checkpoint: str, max_files: int | None,
         columns: list[tuple[str, str]], keys: list[str], schema: str) -> None:
    if spark.conf.get("spark.sql.streaming.stateStore.providerClass", None) is None:
        spark.conf.set("spark.sql.streaming.stateStore.providerClass", ROCKSDB)
    rows = stream_reader(spark, source, ddl(EXTRACT + columns), max_files)
    query = (streaming_totals(rows, keys).writeStream.outputMode("update")
             .foreachBatch(merge_batches(root, checkpoint, schema, _replace_groups(keys)))
             .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    query.awaitTermination()


def run_control_totals_stream(spark: SparkSession, source: str, root: str, checkpoint: str,
                              max_files: int | None = None) -> None:
    """Fold every extract file landed under ``source`` into the totals."""
    _run(spark, source, root, checkpoint, max_files, [("run_dt", "date")], KEYS, TOTALS_SCHEMA)


def run_landing_totals_stream(spark: SparkSession, source: str, root: str, checkpoint: str,
                              max_files: int | None = None) -> None:
    """Fold extract files into totals per landing; ``landing`` counts a day's landings from 1."""
    _run(spark, source, root, checkpoint, max_files, [("run_dt", "date"), ("landing", "int")],
         LANDING_KEYS, LANDINGS_SCHEMA)
