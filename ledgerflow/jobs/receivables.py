"""Jobs of the receivable stages 03 and 04, with their DuckDB statements."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.jobs.sqltext import ar_txn_select, latest_day, money, text_ts, trim
from ledgerflow.plans import receivables as rcv
from ledgerflow.plans.activity_types import activity_types
from ledgerflow.schemas import HISTORY, names
from ledgerflow.sources.sinks import publish
from ledgerflow.sources.tables import for_day, latest_run_day, read_table


def _day_rows(spark, data_dir, name):
    df = read_table(spark, data_dir, name)
    day = latest_run_day(df)
    return for_day(df, day), day


def run_payment_history_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    history, day = _day_rows(spark, data_dir, "balance_history")
    return rcv.payment_history_merge(history, read_table(spark, data_dir, "credit_balances"),
                                     read_table(spark, data_dir, "balance_statuses"), day)


def _history_merge_cols() -> str:
    cols = []
    for name in names(HISTORY):
        if name in rcv.HISTORY_MERGE_DROPS:
            continue
        cols.append("coalesce(h.trxn_pm_id, h.pm_id) AS pm_id" if name == "pm_id" else f"h.{name}")
    return ", ".join(cols)


HISTORY_DAY = latest_day("balance_history")

PAYMENT_HISTORY_MERGE_SQL = f"""
SELECT {_history_merge_cols()}, c.cb_created_dt,
       CASE WHEN h.fw_id IS NOT NULL
             AND {text_ts('h.fw_created_dt')} <= CAST({HISTORY_DAY} AS TIMESTAMP) + INTERVAL '23:59:59'
            THEN '105' ELSE {trim('s.bsh_status')} END AS bsh_status
FROM balance_history h
LEFT JOIN credit_balances c ON c.payment_processor_activity_id = h.payment_processor_activity_id
LEFT JOIN balance_statuses s ON s.line_item_balance_id = h.line_item_balance_id
WHERE h.run_dt = {HISTORY_DAY}
"""

CREDIT_DAY = latest_day("cash_credits")
REFUND_ELIGIBLE_SQL = ("(bill_activity_type = '500' OR (bill_activity_type = '100' AND "
                       "(action_code IN ('N', 'R') OR cc_reason_code IN ('510', '450'))))")


def run_refund_classify(spark: SparkSession, data_dir: str) -> DataFrame:
    credits, day = _day_rows(spark, data_dir, "cash_credits")
    classes = rcv.classify_refunds(credits)
    publish(classes.errors, "refund_errors", day)
    return classes.refunds


REFUND_CLASSIFY_SQL = f"""
SELECT {ar_txn_select(
    bill_applied_date=text_ts('created_dt'),
    line_item_balance_id="coalesce(line_item_balance_id, -1)",
    cash_credit_id="cash_credit_id",
    payment_processor_activity="payment_processor_activity_id",
    trans_type=("CASE WHEN bill_activity_type = '500' THEN 'U' WHEN cc_reason_code = '450' "
                "THEN 'RO' WHEN cc_reason_code = '510' THEN 'RA' ELSE action_code END"),
    retry_count="'0'",
    result_code="CASE WHEN approve = '1' THEN 'A' WHEN approve <> '1' THEN 'C' END",
    account_no="acct_id", trans_date=text_ts('processed_dt'), pay_method="pm_id",
    line_item="lineitem", reason_code="reason_code",
    trans_amount=f"abs({money('credit_amount')})", sid="sid", bid="bid",
    global_acct_id="global_acct_id",
    processing_division=("CASE WHEN (processing_division IS NULL OR bill_activity_type = '900' "
                         "OR ppv_id <> '2') THEN '-1' WHEN NOT (processing_division IS NULL OR "
                         "bill_activity_type = '900' OR ppv_id <> '2') THEN processing_division END"),
    payment_processor="ppv_id", campaign_id="coalesce(campaign_id, '0')",
    bill_id="line_item_bill_id", bill_cycle="coalesce(cycle, '0')",
    bill_date=text_ts(f"CASE WHEN {trim('processed_dt')} IS NULL OR {trim('processed_dt')} = '' "
                      "THEN created_dt ELSE processed_dt END"),
    write_off_source="cc_reason_code", master_acct_num="acct_id",
    bill_applied_amount=f"abs({money('credited_amount')})", charge_amount="0", bill_amount="0",
    resub_flg="'0'", brandi="brandi", payment_method_id="payment_method_id",
    pm_acct_num="pm_acct_num")}
FROM cash_credits
WHERE run_dt = {CREDIT_DAY} AND {REFUND_ELIGIBLE_SQL}
"""


def run_refund_tax_match(spark: SparkSession, data_dir: str) -> DataFrame:
    credits, _ = _day_rows(spark, data_dir, "cash_credits")
    return rcv.match_refund_tax(credits, read_table(spark, data_dir, "balance_impacts"))


REFUND_TAX_MATCH_SQL = f"""
WITH r AS (
  SELECT cash_credit_id, acct_id, coalesce(line_item_balance_id, -1) AS refund_balance_id
  FROM cash_credits
  WHERE run_dt = {CREDIT_DAY} AND {REFUND_ELIGIBLE_SQL} AND taxed_flag = '1'),
t AS (
  SELECT line_item_balance_id AS tax_balance_id, acct_id AS tax_acct, gross_amount,
         CASE WHEN strpos(reason_text, '=') > 0
              THEN substr(reason_text, strpos(reason_text, '=') + 1) END AS embedded
  FROM balance_impacts)
SELECT r.cash_credit_id, r.refund_balance_id, t.tax_balance_id, t.gross_amount, 'account' AS match_path
FROM r JOIN t ON r.refund_balance_id = -1 AND t.tax_acct IS NOT NULL AND t.tax_acct = r.acct_id
 AND t.embedded = CAST(r.cash_credit_id AS VARCHAR)
UNION ALL
SELECT r.cash_credit_id, r.refund_balance_id, t.tax_balance_id, t.gross_amount, 'balance'
FROM r JOIN t ON r.refund_balance_id <> -1 AND t.tax_acct IS NULL
 AND t.tax_balance_id = r.refund_balance_id AND t.embedded = CAST(r.cash_credit_id AS VARCHAR)
"""


def run_refund_tax_split(spark: SparkSession, data_dir: str) -> DataFrame:
    credits, _ = _day_rows(spark, data_dir, "cash_credits")
    return rcv.split_refund_tax(credits, read_table(spark, data_dir, "balance_impacts"))


def run_writeoff_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    writeoffs, _ = _day_rows(spark, data_dir, "writeoffs")
    return rcv.writeoff_transactions(writeoffs)


WRITEOFF_DAY = latest_day("writeoffs")
_WO_COLS = ["line_item_balance_id", "acct_id", "payment_method_id", "created_dt", "pm_id",
            "lineitem", "amount", "sid", "bid", "global_acct_id", "line_item_bill_id", "cycle",
            "bill_dt", "brandi", "prior_osb_bucket", "pm_acct_num", "run_dt"]
_WO_TIE = ", ".join(f"{c} DESC NULLS LAST" for c in _WO_COLS[1:] + ["bill_ts", "created_ts"])

WRITEOFF_TRANSACTIONS_SQL = f"""
WITH w AS (
  SELECT *, {text_ts('bill_dt')} AS bill_ts, {text_ts('created_dt')} AS created_ts
  FROM writeoffs WHERE run_dt = {WRITEOFF_DAY}),
latest AS (
  SELECT * FROM w
  QUALIFY row_number() OVER (PARTITION BY line_item_balance_id
    ORDER BY bill_ts DESC NULLS LAST, created_ts ASC NULLS FIRST,
             line_item_bill_id ASC NULLS FIRST, amount ASC NULLS FIRST, {_WO_TIE}) = 1)
SELECT {ar_txn_select(
    bill_applied_date="created_ts", line_item_balance_id="line_item_balance_id",
    cash_credit_id="-1", payment_processor_activity="0",
    trans_type=("CASE WHEN prior_osb_bucket = '3' THEN 'E3' WHEN prior_osb_bucket IN ('0', '2') "
                "THEN 'E2' ELSE 'E' END"),
    retry_count="'0'", result_code="'A'", account_no="acct_id", trans_date="created_ts",
    pay_method="pm_id", line_item="lineitem", trans_amount=f"abs({money('amount')})",
    sid="sid", bid="bid", global_acct_id="global_acct_id", processing_division="'-1'",
    payment_processor="'0'", campaign_id="'0'", bill_id="line_item_bill_id",
    bill_cycle="coalesce(cycle, '0')", bill_date="bill_ts", write_off_source="'AR'",
    master_acct_num="acct_id", bill_applied_amount=f"abs({money('amount')})",
    charge_amount="0", bill_amount="0", resub_flg="'0'", brandi="brandi",
    payment_method_id="payment_method_id", pm_acct_num="pm_acct_num")}
FROM latest
"""


def run_bill_transaction_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    bills, _ = _day_rows(spark, data_dir, "bill_transactions")
    return rcv.bill_transaction_rows(bills)


BILL_TRANSACTION_ROWS_SQL = f"""
SELECT {ar_txn_select(
    bill_applied_date=f"{text_ts('created_dt')} + INTERVAL 15 HOUR",
    line_item_balance_id="line_item_balance_id", cash_credit_id="-1",
    payment_processor_activity="0", trans_type="'BL'", retry_count="'0'", result_code="'A'",
    account_no="acct_id", trans_date=text_ts('created_dt'), pay_method="pm_id",
    line_item="lineitem", trans_amount=money('last_transaction_amount'), sid="sid", bid="bid",
    global_acct_id="global_acct_id", processing_division="'0'", payment_processor="'0'",
    campaign_id="'0'", bill_id="line_item_bill_id", bill_cycle="coalesce(cycle, '0')",
    bill_date=text_ts('bill_dt'), master_acct_num="acct_id", bill_applied_amount="0",
    charge_amount=money('gross_amount'), bill_amount=money('last_transaction_amount'),
    resub_flg=(f"CASE WHEN {trim('first_bill_flag')} = '1' THEN '0' "
               f"WHEN {trim('first_bill_flag')} <> '1' THEN '1' END"),
    brandi="brandi", payment_method_id="payment_method_id", pm_acct_num="pm_acct_num")}
FROM bill_transactions WHERE run_dt = {latest_day('bill_transactions')}
"""


def run_activity_screen(spark: SparkSession, data_dir: str) -> DataFrame:
    history, day = _day_rows(spark, data_dir, "balance_history")
    screened = rcv.activity_screen(history.select(*names(HISTORY), "history_feed"),
                                   read_table(spark, data_dir, "bad_debt_counts"))
    publish(screened.where(F.col("branch") == "zero_amount"), "activity_zero_amount", day)
    return screened


ACTIVITY_SCREEN_SQL = f"""
WITH z AS (
  SELECT *, ((approve = '1' OR bill_activity_type IN ('500', '600', '1010'))
             AND activity_amount = 0) AS zero
  FROM balance_history WHERE run_dt = {HISTORY_DAY}),
h AS (SELECT *, CASE WHEN zero THEN 'zero_amount' WHEN NOT zero THEN 'main'
                     ELSE 'unrouted' END AS branch FROM z)
SELECT {", ".join("h." + c for c in names(HISTORY))}, h.history_feed, h.branch,
       CAST(CASE WHEN h.branch = 'main' THEN
              CASE WHEN b.count_bad_debt = 1 THEN 1 WHEN b.count_bad_debt > 1 THEN 2 ELSE 0 END
            END AS INTEGER) AS bad_debt_cnt
FROM h LEFT JOIN bad_debt_counts b
  ON b.line_item_balance_id = h.line_item_balance_id AND h.branch = 'main'
"""


def run_cash_credit_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    return rcv.cash_credit_dedup(read_table(spark, data_dir, "cash_credits"))


CASH_CREDIT_DEDUP_SQL = """
SELECT * FROM cash_credits
QUALIFY row_number() OVER (PARTITION BY cash_credit_id) = 1
"""


def run_newest_bill_per_account(spark: SparkSession, data_dir: str) -> DataFrame:
    return rcv.newest_bill_per_account(read_table(spark, data_dir, "bill_transactions"))


NEWEST_BILL_PER_ACCOUNT_SQL = f"""
WITH b AS (
  SELECT acct_id, line_item_bill_id, line_item_balance_id, bill_dt, created_dt, bill_amount,
         {text_ts('bill_dt')} AS bill_ts, {text_ts('created_dt')} AS created_ts
  FROM bill_transactions)
SELECT acct_id, line_item_bill_id, line_item_balance_id, bill_dt, created_dt, bill_amount
FROM b
QUALIFY row_number() OVER (PARTITION BY acct_id ORDER BY
  bill_ts DESC NULLS LAST, line_item_bill_id DESC NULLS LAST, created_ts DESC NULLS LAST,
  line_item_balance_id DESC NULLS LAST, line_item_bill_id DESC NULLS LAST,
  line_item_balance_id DESC NULLS LAST, bill_dt DESC NULLS LAST, created_dt DESC NULLS LAST,
  bill_amount DESC NULLS LAST) = 1
"""


def run_history_duplicate_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    history = read_table(spark, data_dir, "balance_history")
    audited = rcv.history_duplicate_audit(history)
    day = latest_run_day(history)
    publish(audited.where(F.col("occurrence") == "first"), "history_first_rows", day)
    publish(audited.where(F.col("occurrence") == "repeat"), "history_repeat_rows", day)
    return audited


_AUDIT_ORDER = ", ".join(f"{c} ASC NULLS FIRST" for c in names(HISTORY) + ["history_feed", "run_dt"]
                         if c not in ("line_item_balance_id", "payment_processor_activity_id"))

HISTORY_DUPLICATE_AUDIT_SQL = f"""
WITH n AS (
  SELECT *, CAST(row_number() OVER (PARTITION BY line_item_balance_id, payment_processor_activity_id
                                    ORDER BY {_AUDIT_ORDER}) AS INTEGER) AS rn
  FROM balance_history)
SELECT *, CASE WHEN rn = 1 THEN 'first' ELSE 'repeat' END AS occurrence FROM n
"""


def receivable_inputs(spark: SparkSession, data_dir: str, day=None) -> dict:
    """The feeds of ``receivables_for_day`` for ``day``, or for the newest landed one."""
    history = read_table(spark, data_dir, "balance_history")
    day = day or latest_run_day(history)
    history = for_day(history, day)

    def day_of(name):
        return for_day(read_table(spark, data_dir, name), day)
    return dict(
        history=history, credit_balances=read_table(spark, data_dir, "credit_balances"),
        statuses=read_table(spark, data_dir, "balance_statuses"),
        bad_debt=read_table(spark, data_dir, "bad_debt_counts"),
        cash_credits=day_of("cash_credits"),
        impacts=read_table(spark, data_dir, "balance_impacts"),
        writeoffs=day_of("writeoffs"), bills=day_of("bill_transactions"), day=day)


def _screened(spark: SparkSession, data_dir: str):
    """The day's merged activity that goes on to classification, and the day."""
    inputs = receivable_inputs(spark, data_dir)
    merged = rcv.payment_history_merge(inputs["history"], inputs["credit_balances"],
                                       inputs["statuses"], inputs["day"])
    screened = rcv.activity_screen(merged, inputs["bad_debt"])
    return screened.where(F.col("branch") == "main"), inputs["day"]


def _classified(spark: SparkSession, data_dir: str):
    activity, day = _screened(spark, data_dir)
    return rcv.classify_transactions(activity), day


def run_activity_type_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """The billing rules' type of every screened activity row of the newest day."""
    return activity_types(_screened(spark, data_dir)[0])


def run_transaction_classify(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage 05 over the day's merged and screened history."""
    classified, day = _classified(spark, data_dir)
    publish(classified.diverted, "classify_diverted", day)
    return classified.transactions


def run_amount_allocation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage 06 over the day's classified transactions."""
    classified, day = _classified(spark, data_dir)
    allocated = rcv.allocate_amounts(classified.transactions, day)
    publish(allocated.dropped, "allocation_dropped", day)
    return allocated.transactions


def run_transaction_consolidation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage 07 over the day's allocated transactions."""
    classified, day = _classified(spark, data_dir)
    allocated = rcv.allocate_amounts(classified.transactions, day)
    consolidated = rcv.consolidate_transactions(allocated.transactions)
    first, repeats = consolidated.audit()
    publish(consolidated.null_amount, "consolidation_null_amount", day)
    publish(first, "consolidation_first_rows", day)
    publish(repeats, "consolidation_repeat_rows", day)
    return consolidated.transactions


def run_receivables_gather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stages 03 to 08: the day's receivable transactions from every feed."""
    return rcv.receivables_for_day(**receivable_inputs(spark, data_dir)).transactions
