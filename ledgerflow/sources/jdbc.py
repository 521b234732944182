"""Range-partitioned database extracts through Spark's JDBC source."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_jdbc(spark: SparkSession, url: str, query: str, split_by: str, lower: int, upper: int,
              partitions: int = 4, fetch_size: int = 10_000,
              properties: dict | None = None) -> DataFrame:
    """Read ``query`` in ``partitions`` parallel range slices of ``split_by``.

    Each executor task reads one slice ``[lower, upper)`` of the split
    column through its own connection, ``fetch_size`` rows per round trip.
    The bounds only shape the slices; rows outside them are still read.
    """
    reader = (spark.read.format("jdbc").option("url", url)
              .option("dbtable", f"({query}) extract")
              .option("partitionColumn", split_by)
              .option("lowerBound", str(lower)).option("upperBound", str(upper))
              .option("numPartitions", str(partitions))
              .option("fetchsize", str(fetch_size)))
    for key, value in (properties or {}).items():
        reader = reader.option(key, value)
    return reader.load()
