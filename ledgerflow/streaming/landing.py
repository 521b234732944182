"""Continuous ingest of payout landing lines, exactly once per line.

The file source records which files it has consumed in the checkpoint,
and ``dropDuplicates`` on the line identity ``(file_name, line_no)``
keeps a line that lands again (a re-sent file, a replayed batch) from
being delivered twice.  The Parquet sink commits each micro-batch
through its own log, so a stop and restart resumes from saved progress
without loss or duplicates.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from ledgerflow.schemas import ddl

LANDED_LINE = [("feed", "string"), ("file_name", "string"), ("line_no", "bigint"),
               ("line", "string"), ("run_dt", "date")]

# Keeps streaming state on local disk of each executor, backed up to the
# checkpoint folder, so a large dedup state does not live on the heap.
ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def stream_reader(spark: SparkSession, landing: str, schema: str,
                  max_files: int | None = None):
    """A Parquet stream reader for a landing folder or a single landed file."""
    reader = spark.readStream.schema(schema)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    if landing.endswith(".parquet"):
        # One landed file: watch it through a glob rooted at its folder.
        folder, name = os.path.split(landing)
        reader = reader.option("basePath", folder)
        landing = os.path.join(folder, name[:-1] + "[" + name[-1] + "]")
    return reader.format("parquet").load(landing)


def landed_lines_stream(spark: SparkSession, landing: str, max_files: int | None = None) -> DataFrame:
    """Landed lines as a stream of Parquet files under ``landing``."""
    return stream_reader(spark, landing, ddl(LANDED_LINE), max_files)


def deliver_once(lines: DataFrame) -> DataFrame:
    """Each (file_name, line_no) once, exactly as landed."""
    return lines.dropDuplicates(["file_name", "line_no"])


def run_landing_ingest(spark: SparkSession, landing: str, sink: str, checkpoint: str,
                       max_files: int | None = None) -> None:
    """Ingest everything landed so far, then stop (restartable)."""
    if spark.conf.get("spark.sql.streaming.stateStore.providerClass", None) is None:
        spark.conf.set("spark.sql.streaming.stateStore.providerClass", ROCKSDB)
    query = (deliver_once(landed_lines_stream(spark, landing, max_files))
             .writeStream.format("parquet").option("path", sink)
             .option("checkpointLocation", checkpoint).outputMode("append")
             .trigger(availableNow=True).start())
    query.awaitTermination()
