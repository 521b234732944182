"""Dated lookups by time bins: the same matches as a plain join on validity dates."""

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from ledgerflow.jobs import ledger as jobs
from ledgerflow.operators.lookups import binned_versions, interval_lookup, left_lookup
from ledgerflow.plans import ledger
from ledgerflow.sources import dimensions

DAY = dt.date(2026, 2, 1)


def rows_of(df):
    return sorted(map(repr, df.collect()))


def test_equals_plain_lookup(spark):
    pick = random.Random(5)
    day = lambda: DAY + dt.timedelta(pick.randrange(-60, 60))
    versions = [(pick.choice("abc"), str(i), day(), day()) for i in range(200)]
    versions += [("a", "open", DAY, dt.date(9999, 12, 31)), ("b", "first", dt.date(1, 1, 1), DAY), ("a", "no end", DAY, None),
                 (None, "no key", DAY, dt.date(9999, 12, 31)), ("c", "twice", DAY, DAY + dt.timedelta(1)),
                 ("c", "twice", DAY, DAY + dt.timedelta(1))]
    dim = spark.createDataFrame(versions, "code string, sk string, effective_date date, expiration_date date")
    facts = spark.createDataFrame(
        [(i, pick.choice(["a", "b", "c", "d", None]), pick.choice([day(), DAY, None, dt.date(9999, 12, 30), dt.date(1, 1, 1)]))
         for i in range(300)], "n int, code string, applied date")
    for rows in (facts, facts.limit(0)):
        args = [("code", "code")], {"key": "sk"}, "hit", F.col("applied")
        assert rows_of(interval_lookup(rows, dim, *args)) == rows_of(left_lookup(rows, dim, *args))
    assert interval_lookup(facts, dim.limit(0), *args).where("hit").count() == 0


def test_versions_of_one_key_are_spread(spark):
    """100,000 versions of a single key, each valid for a day: every bin has its own few."""
    start = F.date_add(F.lit(DAY), (F.col("id") % 1600).cast("int"))
    dim = spark.range(100_000).select(F.lit("a").alias("code"), F.col("id").cast("string").alias("sk"),
                                      start.alias("effective_date"), F.date_add(start, 1).alias("expiration_date"))
    facts = spark.range(1600).select(F.lit("a").alias("code"), F.date_add(F.lit(DAY), F.col("id").cast("int")).alias("applied"))
    sizes = [row["count"] for row in binned_versions(dim, facts.select("applied")).groupBy("time_bin").count().collect()]
    assert len(sizes) >= 100 and max(sizes) <= 2200
    found = interval_lookup(facts, dim, [("code", "code")], {"key": "sk"}, "hit", F.col("applied"))
    assert found.where("hit").count() == found.select("key").distinct().count() == 100_000


def test_ledger_resolves_large_dimensions_alike(spark, data_dir, monkeypatch):
    def resolved():
        extract, recycled, dims, day = jobs._inputs(spark, data_dir)
        found = ledger.resolve_dimensions(ledger.stage_facts(extract, recycled, day), dims)
        hits = [c for c in found.columns if c.startswith("hit_")]
        counts = [F.size(c).alias(c) for c in found.columns if c.startswith("m_")]
        return rows_of(found.select("line_item_balance_id", "segment_dt", "accepted", *hits, *counts))
    expected = resolved()
    monkeypatch.setattr(dimensions, "MAX_BROADCAST_BYTES", 0)
    assert resolved() == expected
