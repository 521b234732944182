"""Ledger stage: staging, measures, rollups, rejects and their laws."""

import pytest
from pyspark.sql import functions as F

from table_comparison import assert_same_rows, ddl_of, parse_ddl
from ledgerflow.jobs import ledger as jobs
from ledgerflow.plans import ledger
from ledgerflow.schemas import RECYCLE

CASES = {
    "recycle_restart": (jobs.run_recycle_restart, jobs.RECYCLE_RESTART_SQL),
    "stage_facts": (jobs.run_stage_facts, jobs.STAGE_FACTS_SQL),
    "ledger_measures": (jobs.run_ledger_measures, jobs.LEDGER_MEASURES_SQL),
    "lookup_error_summary": (jobs.run_lookup_error_summary, jobs.LOOKUP_ERROR_SUMMARY_SQL),
    "ledger_grain_rollup": (jobs.run_ledger_grain_rollup, jobs.LEDGER_GRAIN_ROLLUP_SQL),
}


@pytest.mark.parametrize("name", sorted(CASES))
def test_ledger_matches_sql(spark, data_dir, name):
    job, sql = CASES[name]
    assert assert_same_rows(job(spark, data_dir), sql, data_dir) > 0


def test_staged_layout(spark, data_dir):
    assert ddl_of(jobs.run_stage_facts(spark, data_dir)) == list(RECYCLE)
    assert ddl_of(jobs.run_recycle_restart(spark, data_dir)) == list(RECYCLE)


def test_measure_layout(spark, data_dir):
    assert ddl_of(jobs.run_ledger_measures(spark, data_dir)) == parse_ddl(
        "line_item_balance_id bigint, line_item_bill_id bigint, result_code string, "
        "trans_type string, lineitem string, bid string, sid string, billkey bigint, "
        "gl_segment string, charge_amount decimal(18,4), billed_amount decimal(18,4), "
        "adjust_amount decimal(18,4), paid_amount decimal(18,4), trans_amount decimal(18,4), "
        "nb_amount decimal(18,4), tax_amount decimal(18,4), write_off_key string, paid_dt date")


def test_staged_rows_are_accepted_or_rejected(spark, data_dir):
    extract, recycled, dims, day = jobs._inputs(spark, data_dir)
    staged = ledger.stage_facts(extract, recycled, day)
    resolved = ledger.resolve_dimensions(staged, dims)
    assert resolved.count() == staged.count()
    accepted = resolved.where("accepted").count()
    rejected = ledger.rejected_rows(resolved).count()
    assert accepted + rejected == staged.count()
    assert ledger.recycle_rejects(resolved, day).count() == rejected
    diag = ledger.diagnose_rejects(resolved)
    codes = {r["error_code"] for r in diag.select("error_code").distinct().collect()}
    assert codes <= set(ledger.ALL_CODES)
    assert diag.select("segment_dt", "bid", "sid", "global_acct_id", "line_item_balance_id",
                       "line_item_bill_id", "recycle_count").distinct().count() >= 1


def test_rollup_preserves_totals(spark, data_dir):
    built, _ = jobs._ledger_day(spark, data_dir)
    before = built.enriched.agg(F.sum("trans_amount")).first()[0]
    after = (built.feeds.insert.unionByName(built.feeds.merge)
             .agg(F.sum("trans_amount")).first()[0])
    groups = built.feeds.insert.count() + built.feeds.merge.count()
    assert before is not None
    assert abs(float(before) - float(after)) <= 0.005 * groups + 1e-9


def test_code_99_suppresses_others(spark):
    # Made-up staged-like row flags: check 99 failed together with check 12.
    flags = {f"hit_{c}": True for c in ledger.ALL_CODES}
    flags.update({"hit_99": False, "hit_12": False, "accepted": False})
    cols = {n: None for n in ledger.REJECT_LAYOUT if n not in ("error_code", "error_desc")}
    cols["segment_dt"] = None
    row = {**cols, **flags}
    schema = ", ".join([f"`{n}` {t}" for n, t in RECYCLE] +
                       [f"`{k}` boolean" for k in flags])
    df = spark.createDataFrame([tuple(row.get(n) for n, _ in RECYCLE) +
                                tuple(flags.values())], schema)
    out = ledger.diagnose_rejects(df).collect()
    assert [(r["error_code"], r["error_desc"]) for r in out] == [
        ("99", "line_item_map lookup mismatch")]


def test_bill_key_example(spark):
    df = spark.createDataFrame([("2017-01-01", "31", "1"), ("2017-01-01", "31", "0")],
                               "billed string, cycle string, sub string")
    keys = [r[0] for r in df.select(ledger.bill_key(F.to_date("billed"), F.col("cycle"),
                                                    F.col("sub"))).collect()]
    assert keys == [20161231, 20170101]


def test_account_totals_add_up(spark, data_dir):
    built, _ = jobs._ledger_day(spark, data_dir)
    totals = ledger.ledger_account_totals(built.feeds)
    facts = built.feeds.insert.count() + built.feeds.merge.count()
    counted = totals.agg(F.sum("fact_rows")).first()[0]
    assert (counted or 0) == facts
    posted = built.feeds.insert.unionByName(built.feeds.merge).agg(F.sum("trans_amount")).first()[0]
    summed = totals.agg(F.sum("trans_amount")).first()[0]
    assert (posted is None and summed is None) or float(posted) == float(summed)


def test_reject_aging_counts_every_diagnosis(spark, data_dir):
    built, _ = jobs._ledger_day(spark, data_dir)
    aging = ledger.reject_aging(built.resolved)
    assert aging.agg(F.sum("reject_rows")).first()[0] == built.rejects.count()
    assert aging.where(F.col("recycle_count") < 0).count() == 0
