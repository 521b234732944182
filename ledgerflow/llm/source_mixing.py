"""Mixing sources to target weights by Poisson replication.

Every document is repeated a random number of times, with the mean that
brings its source to its target share.  The number is drawn by inverting the
Poisson distribution at a hash of the document's id, so a rerun or a
recomputed task draws the same, and documents need not know of each other.
The copies are then shuffled globally.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.session import written_table
from ledgerflow.sources.tables import read_table

#: Without given weights a source weighs its number of documents to this
#: power: below 1, small sources are repeated and large ones thinned.
DAMPING = 0.7
SEED = 17

#: Largest mean of a single draw.  A higher rate is the sum of several draws.
_DRAW_MEAN = 16.0
# Cumulative chances of 0, 1, 2, ... copies at mean ``mean``, up to where they
# can't be told from 1: P(k) = P(k - 1) * mean / k.
_CUMULATIVE = """aggregate(sequence(1, 80),
    named_struct('chance', exp(-mean), 'sums', array(exp(-mean))),
    (s, k) -> named_struct('chance', s.chance * mean / k,
                           'sums', array_append(s.sums, element_at(s.sums, -1) + s.chance * mean / k)),
    s -> filter(s.sums, x -> x < 1 - 1e-15))"""


def repetition_rates(docs: DataFrame, weights: DataFrame | None = None,
                     total: int | None = None) -> DataFrame:
    """``source`` and the mean number of copies of its documents (``rate``).

    ``weights`` (source, weight) states the target shares, in any unit; a
    source that it lacks is left out of the mix.  Without it, sources are
    weighed by size and DAMPING.  ``total`` is the expected number of rows,
    by default that of the input.  A null source is a source of its own.
    """
    sizes = docs.groupBy("source").agg(F.count("*").alias("rows"))
    if weights is None:
        sizes = sizes.withColumn("weight", F.pow("rows", F.lit(DAMPING)))
    else:
        given = weights.select(F.col("source").alias("given"), F.col("weight").cast("double").alias("weight"))
        sizes = (sizes.join(given, F.col("source").eqNullSafe(F.col("given")), "left")
                 .select("source", "rows", F.coalesce("weight", F.lit(0.0)).alias("weight")))
    sizes = written_table(sizes, "source-sizes")
    sums = sizes.agg(F.sum("rows").alias("rows"), F.sum("weight").alias("weight")).first()
    if not sums["weight"]:
        return sizes.select("source", F.lit(0.0).alias("rate"))
    wanted = sums["rows"] if total is None else total
    return sizes.select("source", (F.col("weight") / sums["weight"] * wanted / F.col("rows")).alias("rate"))


def _copies(key: Column, seed: int) -> Column:
    """Number of copies of one document, from the ``sums`` and ``draws`` of its source."""
    def draw(i: Column) -> Column:
        uniform = F.shiftrightunsigned(F.xxhash64(F.lit(seed), i, key), 11) / F.lit(float(1 << 53))
        return F.size(F.filter("sums", lambda x: x <= uniform))
    return F.aggregate(F.transform(F.sequence(F.lit(1), "draws"), draw), F.lit(0), lambda a, b: a + b)


def mix_sources(docs: DataFrame, weights: DataFrame | None = None, total: int | None = None,
                seed: int = SEED) -> DataFrame:
    """The rows of ``docs``, each repeated as its source's target share asks, in random order.

    The columns are those of ``docs``, which needs ``doc_id`` and
    ``source``.  Rows with equal ids are repeated equally often; rows with a
    null id count as one id.  An empty input gives an empty result.
    """
    rates = repetition_rates(docs, weights, total)
    draws = rates.withColumn("draws", F.greatest(F.ceil(F.col("rate") / _DRAW_MEAN), F.lit(1)).cast("int"))
    draws = draws.withColumn("mean", F.col("rate") / F.col("draws"))
    # Written, so that Spark knows its size: a few sources are broadcast to
    # the documents, while very many are joined by a shuffle.
    draws = written_table(draws.select(F.col("source").alias("of"), "draws", F.expr(_CUMULATIVE).alias("sums")),
                          "source-rates")
    rows = docs.select(F.struct(*docs.columns).alias("row"))
    copies = (rows.join(draws, F.col("row.source").eqNullSafe(F.col("of")))
              .withColumn("copies", _copies(F.col("row.doc_id"), seed)).where("copies > 0")
              .select("row", F.explode(F.sequence(F.lit(1), "copies")).alias("copy")))
    order = F.xxhash64(F.lit(seed + 1), "row.doc_id", "copy")
    return (copies.withColumn("order", order).repartition("order").sortWithinPartitions("order")
            .select("row.*"))


def mix_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents, mixed so that small sources gain on large ones."""
    return mix_sources(read_table(spark, data_dir, "documents"))
