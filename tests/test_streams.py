"""Streaming jobs: exactly-once landing ingest and restartable totals."""

import os

import pytest
from pyspark.sql import functions as F

from table_comparison import assert_same_rows
from ledgerflow.jobs import streams as jobs
from ledgerflow.schemas import EXTRACT, names
from ledgerflow.sources.tables import read_table
from ledgerflow.streaming import control_totals, landing

CASES = {
    "landing_file_stream": (jobs.run_landing_file_stream, jobs.LANDING_FILE_STREAM_SQL),
    "control_totals_stream": (jobs.run_control_totals_stream, jobs.CONTROL_TOTALS_STREAM_SQL),
}


@pytest.mark.parametrize("name", sorted(CASES))
def test_streams_match_sql(spark, data_dir, name):
    job, sql = CASES[name]
    assert assert_same_rows(job(spark, data_dir), sql, data_dir) > 0
    # Calling again resumes from saved progress and changes nothing.
    assert assert_same_rows(job(spark, data_dir), sql, data_dir) > 0


def test_landing_survives_restarts_and_resends(spark, data_dir, tmp_path):
    lines = read_table(spark, data_dir, "payout_feed_lines").select(
        *[n for n, _ in landing.LANDED_LINE])
    incoming = str(tmp_path / "incoming")
    sink, ckpt = str(tmp_path / "sink"), str(tmp_path / "ckpt")
    parts = lines.randomSplit([1.0, 1.0, 1.0], seed=3)
    for i, part in enumerate(parts):
        part.coalesce(1).write.parquet(os.path.join(incoming, f"b{i}.parquet_dir"))
        # Stop and restart between arrivals.
        landing.run_landing_ingest(spark, incoming + "/*", sink, ckpt, max_files=1)
    # A file is sent again after a restart.
    parts[0].coalesce(1).write.parquet(os.path.join(incoming, "resent.parquet_dir"))
    landing.run_landing_ingest(spark, incoming + "/*", sink, ckpt)
    out = spark.read.parquet(sink)
    assert out.count() == lines.select("file_name", "line_no").distinct().count()
    assert out.subtract(lines).count() == 0 and lines.subtract(out).count() == 0


def test_totals_survive_restarts(spark, data_dir, tmp_path):
    extract = read_table(spark, data_dir, "billing_extract").select(*names(EXTRACT), "run_dt")
    incoming, root, ckpt = str(tmp_path / "in"), str(tmp_path / "totals"), str(tmp_path / "ck")
    for i, part in enumerate(extract.randomSplit([1.0, 2.0, 1.0], seed=11)):
        part.coalesce(1).write.parquet(os.path.join(incoming, f"b{i}"))
        control_totals.run_control_totals_stream(spark, incoming + "/*", root, ckpt)
    got = control_totals.current_totals(spark, root)
    want = control_totals.streaming_totals(extract)
    assert got.subtract(want).count() == 0 and want.subtract(got).count() == 0
    assert got.agg(F.sum("row_count")).first()[0] == want.agg(F.sum("row_count")).first()[0]


def test_totals_after_a_crash_and_with_a_new_checkpoint(spark, data_dir, tmp_path):
    extract = read_table(spark, data_dir, "billing_extract").select(*names(EXTRACT), "run_dt")
    incoming, root, ckpt = str(tmp_path / "in"), str(tmp_path / "totals"), tmp_path / "ck"
    extract.coalesce(1).write.parquet(os.path.join(incoming, "b0"))
    control_totals.run_control_totals_stream(spark, incoming + "/*", root, str(ckpt))
    want = sorted(control_totals.current_totals(spark, root).collect(), key=str)
    # Spark's own note of the finished batch is missing, as after a crash: the batch is replayed.
    for note in [*(ckpt / "commits").glob("*0"), *(ckpt / "commits").glob(".*0.crc")]:
        note.rename(tmp_path / note.name)
    control_totals.run_control_totals_stream(spark, incoming + "/*", root, str(ckpt))
    assert sorted(control_totals.current_totals(spark, root).collect(), key=str) == want
    control_totals.run_control_totals_stream(spark, incoming + "/*", root, str(tmp_path / "new"))
    assert sorted(control_totals.current_totals(spark, root).collect(), key=str) == want


def test_unreadable_totals_are_an_error(spark, tmp_path):
    (tmp_path / "_commits").mkdir()
    (tmp_path / "_commits" / "part-0.parquet").write_text("damaged on purpose for the test")
    with pytest.raises(Exception, match="(?i)parquet|footer"):
        control_totals.current_totals(spark, str(tmp_path)).collect()
