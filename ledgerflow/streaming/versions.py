"""Small tables that a stream keeps up to date.

Every micro-batch writes the whole table anew and then notes it in a log, so a
reader sees either the table before the batch or the one after it.
"""

from __future__ import annotations

import os
import time
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.sources.tables import path_exists


def newest_version(spark: SparkSession, root: str, schema: str, stream: str | None = None) -> DataFrame:
    """The table written last, by one stream if given; empty if there is none."""
    log = os.path.join(root, "_commits")
    if path_exists(spark, log):
        versions = spark.read.parquet(log)
        if stream:
            versions = versions.where(F.col("stream") == stream)
        newest = versions.orderBy(F.col("written").desc()).select("path").first()
        if newest:
            return spark.read.schema(schema).parquet(newest["path"])
    return spark.createDataFrame([], schema)


def merge_batches(root: str, checkpoint: str, schema: str, merge: Callable[[DataFrame, DataFrame], DataFrame]):
    """A batch function that replaces the table by ``merge(table, batch)``.

    A batch may be replayed after a crash, so merging it twice must give the
    same as once.  A new checkpoint reads everything anew; its table starts
    from nothing and doesn't mix with that of an earlier one.
    """
    def run(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        stream = spark.read.json(os.path.join(checkpoint, "metadata")).first()["id"]
        target = os.path.join(root, "versions", uuid.uuid4().hex)
        merge(newest_version(spark, root, schema, stream), batch).write.parquet(target)
        (spark.createDataFrame([(stream, time.time(), target)], "stream string, written double, path string")
         .coalesce(1).write.mode("append").parquet(os.path.join(root, "_commits")))
    return run
