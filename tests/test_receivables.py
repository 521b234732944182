"""Receivable stages 03 and 04 against DuckDB statements and invariants."""

import pytest
from pyspark.sql import functions as F

from table_comparison import assert_same_rows, ddl_of
from ledgerflow.jobs import receivables as jobs
from ledgerflow.plans import receivables as rcv
from ledgerflow.schemas import AR_TXN

AR_DDL = [(n, t) for n, t in AR_TXN]

CASES = {
    "payment_history_merge": (jobs.run_payment_history_merge, jobs.PAYMENT_HISTORY_MERGE_SQL),
    "refund_classify": (jobs.run_refund_classify, jobs.REFUND_CLASSIFY_SQL),
    "refund_tax_match": (jobs.run_refund_tax_match, jobs.REFUND_TAX_MATCH_SQL),
    "writeoff_transactions": (jobs.run_writeoff_transactions, jobs.WRITEOFF_TRANSACTIONS_SQL),
    "bill_transaction_rows": (jobs.run_bill_transaction_rows, jobs.BILL_TRANSACTION_ROWS_SQL),
    "activity_screen": (jobs.run_activity_screen, jobs.ACTIVITY_SCREEN_SQL),
    "cash_credit_dedup": (jobs.run_cash_credit_dedup, jobs.CASH_CREDIT_DEDUP_SQL),
    "newest_bill_per_account": (jobs.run_newest_bill_per_account,
                                jobs.NEWEST_BILL_PER_ACCOUNT_SQL),
    "history_duplicate_audit": (jobs.run_history_duplicate_audit,
                                jobs.HISTORY_DUPLICATE_AUDIT_SQL),
}


@pytest.mark.parametrize("name", sorted(CASES))
def test_receivables_match_sql(spark, data_dir, name):
    job, sql = CASES[name]
    df = job(spark, data_dir)
    n = assert_same_rows(df, sql, data_dir)
    assert n > 0 or name in SPARSE


# Queries that may legitimately find nothing on one day of a small sample.
SPARSE = {"refund_tax_match"}


@pytest.mark.parametrize("job", [jobs.run_refund_classify, jobs.run_writeoff_transactions,
                                 jobs.run_bill_transaction_rows, jobs.run_refund_tax_split])
def test_transaction_layout(spark, data_dir, job):
    assert ddl_of(job(spark, data_dir)) == AR_DDL


@pytest.mark.parametrize("copies", [1, 2])
def test_refund_tax_split_example(spark, copies):
    # Made-up refunds: 4120 with a -120 tax line by balance, and 399 on the
    # sentinel balance with a -120 tax line found by account.
    credits = spark.createDataFrame(
        [("1", 7, "2026-02-01 10:00:00", "100", "R", 4120.0, "2", 11, 4120.0, "1", 55),
         ("1", 8, "2026-02-01 11:00:00", "100", "N", 399.0, "2", 12, 399.0, "1", None)],
        "approve string, acct_id bigint, processed_dt string, bill_activity_type string, "
        "action_code string, credit_amount double, ppv_id string, cash_credit_id bigint, "
        "credited_amount double, taxed_flag string, line_item_balance_id bigint")
    for c, t in [("payment_method_id", "string"), ("pm_id", "string"), ("lineitem", "string"),
                 ("line_item_bill_id", "bigint"), ("reason_code", "string"), ("sid", "string"),
                 ("bid", "string"), ("global_acct_id", "string"),
                 ("processing_division", "string"), ("campaign_id", "string"),
                 ("payment_processor_activity_id", "bigint"), ("brandi", "string"),
                 ("cycle", "string"), ("cc_reason_code", "string"), ("txn_id", "string"),
                 ("credit_type_id", "string"), ("pm_acct_num", "string")]:
        credits = credits.withColumn(c, F.lit(None).cast(t))
    credits = credits.withColumn("created_dt", F.col("processed_dt"))
    for _ in range(copies - 1):
        credits = credits.union(credits)
    impacts = spark.createDataFrame(
        [(55, None, "REFUND_TAX=11", -120.0), (66, 8, "TAX ADJ=12", -120.0),
         (77, 8, "TAX ADJ=12=note", -5.0)],
        "line_item_balance_id bigint, acct_id bigint, reason_text string, gross_amount double")
    rows = rcv.split_refund_tax(credits, impacts).collect()
    out = {(r["line_item_balance_id"], r["trans_type"]): r for r in rows}
    assert len(rows) == 4
    assert float(out[(55, "R")]["trans_amount"]) == 4000.0
    assert float(out[(55, "RT")]["trans_amount"]) == 120.0
    assert float(out[(55, "R")]["bill_applied_amount"]) == 4120.0
    assert float(out[(-1, "N")]["trans_amount"]) == 279.0
    assert float(out[(66, "RT")]["trans_amount"]) == 120.0
    assert len(out) == 4


def test_every_history_row_in_one_branch(spark, data_dir):
    from ledgerflow.sources.tables import read_table
    screened = jobs.run_activity_screen(spark, data_dir)
    main = screened.where(F.col("branch") != "main").count()
    history = read_table(spark, data_dir, "balance_history")
    day = history.agg(F.max("run_dt")).first()[0]
    non_main = history.where(F.col("run_dt") == day)
    assert main <= non_main.count()
    assert set(r["branch"] for r in screened.select("branch").distinct().collect()) <= {
        "main", "zero_amount", "unrouted"}
