"""Relational operators, delimited sources and writers on rows built here."""

import datetime as dt
import os

from pyspark.sql import functions as F
from ledgerflow.operators import windows
from ledgerflow.operators.grouping import rollup_with_representative
from ledgerflow.operators.windows import ASC, DESC, dedup_by_key, number_rows, top_per_group
from ledgerflow.sources import delimited, sinks


def test_top_per_group_orders_and_nulls(spark):
    # Latest date wins; on a tie the earliest second key; nulls sort lowest.
    rows = [(1, dt.date(2026, 1, 2), 5, "a"), (1, dt.date(2026, 1, 2), 3, "b"),
            (1, None, 1, "c"), (2, None, None, "d"), (2, None, 4, "e")]
    df = spark.createDataFrame(rows, "k int, d date, n int, v string")
    got = {r.k: r.v for r in top_per_group(df, ["k"], [("d", DESC), ("n", ASC)]).collect()}
    assert got == {1: "b", 2: "d"}


def test_number_rows_matches_a_window(spark):
    # A hot key holding most rows, repeated rows and a null key.
    rows = [(1, i % 7, "x") for i in range(300)] + [(2, 1, "y"), (2, 1, "y"), (None, 3, "z")]
    df = spark.createDataFrame(rows, "k int, o int, v string").repartition(5)
    got = sorted((repr(r.k), r.o, r.v, r.rn) for r in number_rows(df, ["k"], ["o", "v"]).collect())
    from pyspark.sql.window import Window
    w = Window.partitionBy("k").orderBy("o", "v")
    want = sorted((repr(r.k), r.o, r.v, r.rn)
                  for r in df.withColumn("rn", F.row_number().over(w)).collect())
    assert got == want


def test_dedup_and_rollup(spark):
    df = spark.createDataFrame([(1, 2.0, "b"), (1, 3.0, "a"), (None, 1.0, "c"), (None, None, "d")],
                               "k int, amt double, v string")
    assert dedup_by_key(df, ["k"]).count() == 2
    rolled = {r.k: r for r in rollup_with_representative(
        df, ["k"], {"total": F.col("amt")}, [("amt", DESC)], ["v"], "n").collect()}
    assert rolled[1].total == 5.0 and rolled[1].v == "a" and rolled[1].n == 2
    assert rolled[None].total == 1.0 and rolled[None].n == 2


def test_delimited_round_trip(spark, tmp_path):
    layout = [("id", "bigint"), ("name", "string"), ("amount", "double"), ("day", "date")]
    df = spark.createDataFrame([(1, "a", 12.5, dt.date(2026, 2, 1)), (2, None, None, None)],
                               ", ".join(f"{n} {t}" for n, t in layout))
    path = sinks.write_delimited(df, str(tmp_path / "text"), "|", codec="bzip2")
    back = delimited.read_delimited(spark, path, layout, line_end=delimited.LINE_END)
    assert sorted(back.collect(), key=lambda r: r.id) == sorted(df.collect(), key=lambda r: r.id)


def test_mixed_separators(spark, tmp_path):
    # Made-up landed lines: both separators, a short line, a non-number.
    path = str(tmp_path / "mixed.txt")
    with open(path, "w") as f:
        f.write("1{^}x|2.0\n2|y\n3|z|12a\n")
    layout = [("id", "bigint"), ("name", "string"), ("amount", "double")]
    rows = {r.id: r for r in delimited.read_delimited(spark, path, layout, ("{^}", "|")).collect()}
    assert rows[1].name == "x" and rows[1].amount == 2.0
    assert rows[2].amount is None and rows[3].amount is None


def test_export_feed_single_file(spark, tmp_path):
    df = spark.createDataFrame([(1, "a|b", 1234.0), (2, None, -5.5)], "id bigint, s string, x double")
    path = sinks.export_feed(df.repartition(3), str(tmp_path / "feed"))
    parts = [p for p in os.listdir(path) if p.startswith("part-")]
    assert len(parts) == 1
    lines = sorted(r.line for r in delimited.read_lines(spark, path).collect())
    assert lines == ["1{^}a|b{^}1234.0{^}", "2{^}{^}-5.5{^}"]


def test_explode_product_equals_chained_explodes(spark):
    from ledgerflow.operators.lookups import explode_matches, explode_product
    elem = "array<struct<r:struct<v:string>,lvl:int>>"
    df = spark.createDataFrame(
        [(1, [{"r": {"v": "a"}, "lvl": 1}, {"r": {"v": "b"}, "lvl": 1}],
          [{"r": {"v": "x"}, "lvl": 2}, {"r": {"v": "y"}, "lvl": 2}, {"r": {"v": "z"}, "lvl": 2}]),
         (2, [{"r": {"v": "c"}, "lvl": 1}], None), (3, [], [{"r": {"v": "q"}, "lvl": 1}])],
        f"id int, m1 {elem}, m2 {elem}")
    df = df.select("id", "m1", F.col("m2").alias("m2"))
    for keep in (False, True):
        chained = explode_matches(df.withColumnRenamed("m1", "m1"), "m1", ["v"],
                                  keep_unmatched=keep).withColumnRenamed("v", "v1")
        chained = explode_matches(chained, "m2", ["v"], level_col="l2", keep_unmatched=keep)
        once = explode_product(df, {"m1": ["v"], "m2": ["v"]}, {"m2": "l2"}, keep_unmatched=keep)
        once = once.toDF("id", "v1", "v", "l2")
        assert sorted(map(repr, once.collect())) == sorted(map(repr, chained.select(
            "id", "v1", "v", "l2").collect()))


def test_row_ids_unique_and_stable(spark, data_dir):
    from ledgerflow.jobs import ledger as ledger_jobs
    from ledgerflow.operators.rowid import with_row_id
    first = ledger_jobs.run_row_id_assign(spark, data_dir)
    rows = first.collect()
    ids = [r.unique_id for r in rows]
    assert all(ids) and len(ids) == len(set(ids))
    # The same rows, partitioned and ordered differently, get the same pairs.
    source = first.drop("unique_id")
    again = with_row_id(source.repartition(7).orderBy(F.rand(5)))
    assert sorted(map(repr, again.collect())) == sorted(map(repr, rows))


def test_row_ids_number_copies(spark):
    # A block of identical made-up rows gets consecutive copy numbers.
    from ledgerflow.operators.rowid import with_row_id
    df = spark.createDataFrame([(1, "a")] * 50 + [(2, None)] * 3, "k int, v string")
    ids = [r.unique_id for r in with_row_id(df.repartition(4)).collect()]
    assert len(set(ids)) == 53
    suffixes = sorted(int(i.rsplit("-", 1)[1]) for i in ids)
    assert suffixes == sorted(list(range(1, 51)) + [1, 2, 3])


def test_first_of_group_by_text_in_ascending_order(spark):
    rows = [(k, v, n) for k in (1, 2) for v, n in [("b", 1), ("a", 2), ("a", 3), ("é", 4)]] + [(3, None, 5), (3, "a", 6)]
    df = spark.createDataFrame(rows, "k int, v string, n int")
    found = {r.k: (r.v, r.n) for r in top_per_group(df, ["k"], [("v", ASC), ("n", DESC)]).collect()}
    assert found == {1: ("a", 3), 2: ("a", 3), 3: (None, 5)}


def test_equal_rows_are_numbered_by_several_tasks(spark, monkeypatch):
    seen = {}
    written = windows.written_table

    def watch(df, name):
        seen["tasks"] = written(df, name)
        return seen["tasks"]

    monkeypatch.setattr(windows, "written_table", watch)
    merging = "spark.sql.adaptive.coalescePartitions.enabled"
    was = spark.conf.get(merging)
    spark.conf.set(merging, "false")  # the rows are few enough for one task
    df = spark.range(0, 200_000, 1, 4).select(F.lit("same").alias("k"))
    numbered = number_rows(df, ["k"], [], rn="n")
    assert numbered.agg(F.count_distinct("n"), F.max("n")).first()[:] == (200_000, 200_000)
    assert seen["tasks"].select("_nr_pid").distinct().count() > 1
    spark.conf.set(merging, was)
