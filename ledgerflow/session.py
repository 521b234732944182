"""Spark session defaults and the shared checkpoint location."""

from __future__ import annotations

import os
import re
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings every ledgerflow job relies on.  Adaptive execution re-plans
# joins and shuffle sizes from runtime statistics and splits skewed join
# partitions (one house account holds a large share of the rows).
JOB_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Post-shuffle partitions of about 128 MB: large days are split finely,
    # small ones are coalesced, whatever spark.sql.shuffle.partitions says.
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "128m",
    "spark.sql.session.timeZone": "UTC",
}


def build_session(master: str = "local[*]", app: str = "ledgerflow",
                  shuffle_partitions: int = 8, extra: dict | None = None) -> SparkSession:
    """A session for local runs and tests; clusters pass their own settings."""
    builder = (SparkSession.builder.master(master).appName(app)
               .config("spark.ui.enabled", "false")
               .config("spark.sql.shuffle.partitions", str(shuffle_partitions)))
    for key, value in {**JOB_CONF, **(extra or {})}.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared folder for checkpoints and intermediate tables.

    A cluster names it in ``spark.checkpoint.dir``; every executor and the
    driver must reach it.  Only a session that runs in a single process
    may leave it unset and gets a private folder.
    """
    context = spark.sparkContext
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        if not context.getCheckpointDir():
            context.setCheckpointDir(configured)
        return configured
    if context.getCheckpointDir():
        return context.getCheckpointDir()
    if not re.fullmatch(r"local(\[[^]]*\])?", context.master):
        raise ValueError("spark.checkpoint.dir is not set: name a folder that the driver "
                         "and all executors share")
    context.setCheckpointDir(tempfile.mkdtemp(prefix="ledgerflow-"))
    return context.getCheckpointDir()


def scratch_path(spark: SparkSession, name: str) -> str:
    """A new path under the checkpoint folder for a written intermediate table."""
    return os.path.join(checkpoint_dir(spark), f"{name}-{uuid.uuid4().hex}")


def written_table(df: DataFrame, name: str) -> DataFrame:
    """``df`` computed once, written to the shared folder and read back.

    What follows then starts from files that outlive any executor, and
    Spark knows their size when it plans the joins.
    """
    path = scratch_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
