"""Segment writes, flat feeds and loader text."""

import pytest

from table_comparison import assert_same_rows
from ledgerflow.jobs import sinks as jobs
from ledgerflow.sources import sinks
from ledgerflow.sources.delimited import read_lines

CASES = {
    "segment_write": (jobs.run_segment_write, jobs.SEGMENT_WRITE_SQL),
    "feed_export": (jobs.run_feed_export, jobs.FEED_EXPORT_SQL),
    "delimited_write": (jobs.run_delimited_write, jobs.DELIMITED_WRITE_SQL),
}


@pytest.mark.parametrize("name", sorted(CASES))
def test_sinks_match_sql(spark, data_dir, name):
    job, sql = CASES[name]
    assert assert_same_rows(job(spark, data_dir), sql, data_dir) > 0


def test_rerun_replaces_only_its_day(spark, tmp_path):
    root = str(tmp_path / "segments")
    day1 = spark.createDataFrame([(1, "a"), (2, "b")], "id bigint, v string")
    day2 = spark.createDataFrame([(3, "c")], "id bigint, v string")
    sinks.write_segment(day1, root, "2026-02-01")
    sinks.write_segment(day2, root, "2026-02-02")
    # Rerun day 1 with fewer rows, then with none at all.
    sinks.write_segment(day1.where("id = 1"), root, "2026-02-01")
    assert sorted(r.id for r in sinks.read_segment(spark, root, "2026-02-01").collect()) == [1]
    sinks.write_segment(day1.where("id = 0"), root, "2026-02-01")
    assert sinks.read_segment(spark, root, "2026-02-01").count() == 0
    assert [r.id for r in sinks.read_segment(spark, root, "2026-02-02").collect()] == [3]
    # Running the same day twice leaves the same content as running once.
    sinks.write_segment(day2, root, "2026-02-02")
    assert [r.id for r in sinks.read_segment(spark, root, "2026-02-02").collect()] == [3]
    # A plain read of the data set gives exactly the rows of all days.
    assert [(r.id, str(r.run_dt)) for r in spark.read.parquet(root).collect()] == [(3, "2026-02-02")]


def test_uncommitted_day_reads_empty(spark, tmp_path):
    root = str(tmp_path / "segments")
    sinks.write_segment(spark.createDataFrame([(1,)], "id bigint"), root, "2026-02-01")
    assert sinks.read_segment(spark, root, "2026-02-03", schema="id bigint").count() == 0


def test_written_lines_read_back_whole(spark, tmp_path):
    rows = spark.createDataFrame([("1 Main St\nFlat 2", 0.0, 1e30), ("a|b\r\n", -5.5, None), (None, 1234.56, 1e-3)],
                                 "street string, a double, b double")
    expected = ["1 Main St\nFlat 2|0.0|1" + "0" * 30 + ".0", "a|b\r\n|-5.5|", "|1234.56|0.001"]
    for codec in (None, "bzip2"):
        path = sinks.write_delimited(rows, str(tmp_path / f"lines-{codec}"), "|", codec)
        assert sorted(r.line for r in read_lines(spark, path).collect()) == sorted(expected)


def test_loader_text_is_compressed(spark, data_dir):
    assert jobs.run_delimited_write(spark, data_dir).inputFiles()[0].endswith(".bz2")
    assert len(jobs.run_feed_export(spark, data_dir).inputFiles()) == 1
