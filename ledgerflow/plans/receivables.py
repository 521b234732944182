"""Receivable flow, stages 03 to 08: history, refunds, write-offs, bills.

Each source feed becomes rows of the 32-column receivable transaction
layout (``AR_TXN``): payments from the balance history (merged, screened,
classified, allocated and consolidated), refunds with their tax split
out, write-offs and bills.  Stage 08 unions the four branches.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerflow.functions.dates import end_of_day, text_timestamp
from ledgerflow.functions.numbers import money
from ledgerflow.functions.text import ctl_trim, whole_number
from ledgerflow.operators.grouping import rollup_with_representative
from ledgerflow.operators.windows import (
    ASC, DESC, dedup_by_key, duplicate_audit, number_rows, top_per_group,
)
from ledgerflow.plans.activity_types import Classified, classify_transactions
from ledgerflow.schemas import AR_TXN, HISTORY, ar_txn, conform, names
from ledgerflow.session import written_table
from ledgerflow.sources.tables import as_date

# Refund eligibility: chargebacks (activity 500), or payments (activity
# 100) with action N or R or one of the two refund credit reasons.
REFUND_CHARGEBACK = "500"
REFUND_PAYMENT = "100"
REFUND_ACTIONS = ["N", "R"]
REFUND_REASON = "450"
REFUND_ANNUAL_REASON = "510"
CHARGEBACK_ACTIVITY = "900"
# Refunds keep their processing division only for payment vendor 2.
REFUND_DIVISION_VENDOR = "2"
# Bills are applied fifteen hours after they are created.
BILL_APPLY_DELAY = "INTERVAL 15 HOURS"


# ---------------------------------------------------------------- stage 03A

HISTORY_MERGE_DROPS = ["trxn_pm_id", "fw_id", "fw_created_dt"]


def payment_history_merge(history: DataFrame, credit_balances: DataFrame,
                          statuses: DataFrame, day) -> DataFrame:
    """Both history feeds with credit time, status and written-off marking.

    Each row left-joins its credit rows by processor activity and its
    status rows by balance; every partner row yields an output row.  A
    transaction method overrides the method, and a balance written off by
    the end of ``day`` gets status ``105``.
    """
    eod = end_of_day(F.lit(as_date(day)))
    credits = credit_balances.select(
        F.col("payment_processor_activity_id").alias("_cb_ppa"), "cb_created_dt")
    status = statuses.select(F.col("line_item_balance_id").alias("_bs_bal"),
                             F.col("bsh_status").alias("_bsh"))
    joined = (history
              .join(credits, history["payment_processor_activity_id"] == F.col("_cb_ppa"), "left")
              .join(status, history["line_item_balance_id"] == F.col("_bs_bal"), "left"))
    written_off = (F.col("fw_id").isNotNull()
                   & (text_timestamp("fw_created_dt") <= eod))
    out = []
    for name in names(HISTORY):
        if name in HISTORY_MERGE_DROPS:
            continue
        if name == "pm_id":
            out.append(F.coalesce("trxn_pm_id", "pm_id").alias("pm_id"))
        else:
            out.append(F.col(name))
    out.append(F.col("cb_created_dt"))
    out.append(F.when(written_off, F.lit("105")).otherwise(ctl_trim("_bsh")).alias("bsh_status"))
    return joined.select(*out)


# ---------------------------------------------------------------- stage 03B

def refund_eligible() -> Column:
    activity = F.col("bill_activity_type")
    return ((activity == REFUND_CHARGEBACK)
            | ((activity == REFUND_PAYMENT)
               & (F.col("action_code").isin(REFUND_ACTIONS)
                  | F.col("cc_reason_code").isin(REFUND_ANNUAL_REASON, REFUND_REASON))))


REFUND_ERROR_COLUMNS = [
    "approve", "acct_id", "payment_method_id", "processed_dt", "pm_id", "lineitem",
    "bill_activity_type", "reason_code", "action_code", "credit_amount", "sid", "bid",
    "global_acct_id", "processing_division", "ppv_id", "campaign_id", "cash_credit_id",
    "payment_processor_activity_id", "created_dt", "credited_amount", "brandi", "cycle",
]


@dataclass
class RefundClasses:
    refunds: DataFrame   # eligible rows as receivable transactions
    errors: DataFrame    # the rest, with the reason they were not taken


def classify_refunds(cash_credits: DataFrame) -> RefundClasses:
    """Type eligible refunds and chargebacks; route the rest to errors.

    A row whose eligibility cannot be decided because of a null goes to
    the errors as ``undecidable`` instead of vanishing.
    """
    eligible = refund_eligible()
    activity, reason = F.col("bill_activity_type"), F.col("cc_reason_code")
    trans_type = (F.when(activity == REFUND_CHARGEBACK, "U").when(reason == REFUND_REASON, "RO")
                  .when(reason == REFUND_ANNUAL_REASON, "RA").otherwise(F.col("action_code")))
    approve = F.col("approve")
    result = F.when(approve == "1", "A").when(approve != "1", "C")
    division = F.col("processing_division")
    keep_minus_one = (division.isNull() | (activity == CHARGEBACK_ACTIVITY)
                      | (F.col("ppv_id") != REFUND_DIVISION_VENDOR))
    processed = ctl_trim("processed_dt")
    bill_date = F.when(processed.isNull() | (processed == ""), F.col("created_dt")) \
        .otherwise(F.col("processed_dt"))
    refunds = ar_txn(
        cash_credits.where(eligible),
        bill_applied_date=text_timestamp("created_dt"),
        line_item_balance_id=F.coalesce("line_item_balance_id", F.lit(-1)),
        cash_credit_id="cash_credit_id",
        payment_processor_activity="payment_processor_activity_id",
        trans_type=trans_type, retry_count=F.lit("0"), result_code=result,
        account_no="acct_id", trans_date=text_timestamp("processed_dt"), pay_method="pm_id",
        line_item="lineitem", reason_code="reason_code",
        trans_amount=F.abs(money("credit_amount")), sid="sid", bid="bid",
        global_acct_id="global_acct_id",
        processing_division=F.when(keep_minus_one, F.lit("-1")).when(~keep_minus_one, division),
        payment_processor="ppv_id", campaign_id=F.coalesce("campaign_id", F.lit("0")),
        bill_id="line_item_bill_id", bill_cycle=F.coalesce("cycle", F.lit("0")),
        bill_date=text_timestamp(bill_date), write_off_source="cc_reason_code",
        master_acct_num="acct_id", bill_applied_amount=F.abs(money("credited_amount")),
        charge_amount=F.lit(0), bill_amount=F.lit(0), resub_flg=F.lit("0"),
        brandi="brandi", payment_method_id="payment_method_id", pm_acct_num="pm_acct_num")
    errors = (cash_credits.where(~eligible | eligible.isNull())
              .select(*REFUND_ERROR_COLUMNS,
                      F.when(eligible.isNull(), "undecidable").otherwise("ineligible")
                      .alias("error_reason")))
    return RefundClasses(refunds, errors)


def embedded_id(text: Column | str) -> Column:
    """Text after the first ``=`` of a tax line's reason text."""
    t = F.col(text) if isinstance(text, str) else text
    return F.get(F.split(t, "=", 2), 1)


def match_refund_tax(cash_credits: DataFrame, impacts: DataFrame) -> DataFrame:
    """Pair taxed refunds with their tax lines.

    Sentinel-balance refunds match tax lines of their account; the others
    match account-less tax lines of their own balance.  The id embedded in
    the reason text is part of the join key, so a hot account or the
    ``-1`` balance meets only the tax lines meant for each refund.
    """
    refunds = (cash_credits.where(refund_eligible() & (F.col("taxed_flag") == "1"))
               .select("cash_credit_id", "acct_id",
                       F.coalesce("line_item_balance_id", F.lit(-1)).alias("refund_balance_id"),
                       F.col("cash_credit_id").cast("string").alias("_ccid")))
    lines = impacts.select(F.col("line_item_balance_id").alias("tax_balance_id"),
                           F.col("acct_id").alias("_tax_acct"), "gross_amount",
                           embedded_id("reason_text").alias("_embedded"))
    by_account = refunds.where(F.col("refund_balance_id") == -1).join(
        lines.where(F.col("_tax_acct").isNotNull()),
        (F.col("acct_id") == F.col("_tax_acct")) & (F.col("_ccid") == F.col("_embedded")))
    by_balance = refunds.where(F.col("refund_balance_id") != -1).join(
        lines.where(F.col("_tax_acct").isNull()),
        (F.col("refund_balance_id") == F.col("tax_balance_id"))
        & (F.col("_ccid") == F.col("_embedded")))
    cols = ["cash_credit_id", "refund_balance_id", "tax_balance_id", "gross_amount"]
    return (by_account.select(*cols, F.lit("account").alias("match_path"))
            .unionByName(by_balance.select(*cols, F.lit("balance").alias("match_path"))))


def split_refund_tax(cash_credits: DataFrame, impacts: DataFrame) -> DataFrame:
    """Refund rows with tax split out as ``RT`` rows, deduplicated.

    One ``RT`` row per tax balance carries ``|sum(gross)|`` and the
    columns of one of its refunds; each refund meeting an ``RT`` row is
    netted by it (a refund with two tax balances yields two net rows).
    The union is deduplicated on every column except ``pm_acct_num``.
    Repeated rows of one cash credit are copies and count once.
    """
    cash_credits = cash_credit_dedup(cash_credits)
    refunds = classify_refunds(cash_credits).refunds
    pairs = match_refund_tax(cash_credits, impacts)
    taxed = refunds.join(
        pairs.select("cash_credit_id", "tax_balance_id", "gross_amount"), "cash_credit_id")
    carry = [c for c in names(AR_TXN) if c != "line_item_balance_id"]
    rt = rollup_with_representative(
        taxed, ["tax_balance_id"], {"_tax": money("gross_amount")},
        order=[("cash_credit_id", ASC), ("line_item_balance_id", ASC)], carry=carry)
    rt = rt.withColumn("trans_type", F.lit("RT")).withColumn("trans_amount", F.abs("_tax"))
    rt = conform(rt.withColumnRenamed("tax_balance_id", "line_item_balance_id"), AR_TXN)
    tax_by_credit = rt.select(F.col("cash_credit_id").alias("_rt_cc"),
                              F.col("trans_amount").alias("_rt_amount"))
    netted = refunds.join(tax_by_credit, F.col("cash_credit_id") == F.col("_rt_cc"), "left")
    netted = netted.withColumn(
        "trans_amount",
        F.when(F.col("_rt_cc").isNotNull(), F.col("trans_amount") - F.col("_rt_amount"))
        .otherwise(F.col("trans_amount")))
    union = rt.unionByName(conform(netted, AR_TXN))
    keys = [c for c in names(AR_TXN) if c != "pm_acct_num"]
    return dedup_by_key(union, keys)


# ---------------------------------------------------------------- stage 03C

def writeoff_transactions(writeoffs: DataFrame) -> DataFrame:
    """One write-off transaction per balance, from its latest-billed row."""
    ranked = (writeoffs.withColumn("_bill_ts", text_timestamp("bill_dt"))
              .withColumn("_created_ts", text_timestamp("created_dt")))
    latest = top_per_group(ranked, ["line_item_balance_id"],
                           [("_bill_ts", DESC), ("_created_ts", ASC),
                            ("line_item_bill_id", ASC), ("amount", ASC)])
    bucket = F.col("prior_osb_bucket")
    trans_type = F.when(bucket == "3", "E3").when(bucket.isin("0", "2"), "E2").otherwise("E")
    amount = F.abs(money("amount"))
    return ar_txn(
        latest, bill_applied_date="_created_ts", line_item_balance_id="line_item_balance_id",
        cash_credit_id=F.lit(-1), payment_processor_activity=F.lit(0), trans_type=trans_type,
        retry_count=F.lit("0"), result_code=F.lit("A"), account_no="acct_id",
        trans_date="_created_ts", pay_method="pm_id", line_item="lineitem",
        trans_amount=amount, sid="sid", bid="bid", global_acct_id="global_acct_id",
        processing_division=F.lit("-1"), payment_processor=F.lit("0"), campaign_id=F.lit("0"),
        bill_id="line_item_bill_id", bill_cycle=F.coalesce("cycle", F.lit("0")),
        bill_date="_bill_ts", write_off_source=F.lit("AR"), master_acct_num="acct_id",
        bill_applied_amount=amount, charge_amount=F.lit(0), bill_amount=F.lit(0),
        resub_flg=F.lit("0"), brandi="brandi", payment_method_id="payment_method_id",
        pm_acct_num="pm_acct_num")


# ---------------------------------------------------------------- stage 03D

def bill_transaction_rows(bills: DataFrame) -> DataFrame:
    """Each bill as a ``BL`` transaction applied fifteen hours after creation."""
    created = text_timestamp("created_dt")
    first = ctl_trim("first_bill_flag")
    return ar_txn(
        bills, bill_applied_date=created + F.expr(BILL_APPLY_DELAY),
        line_item_balance_id="line_item_balance_id", cash_credit_id=F.lit(-1),
        payment_processor_activity=F.lit(0), trans_type=F.lit("BL"), retry_count=F.lit("0"),
        result_code=F.lit("A"), account_no="acct_id", trans_date=created, pay_method="pm_id",
        line_item="lineitem", trans_amount=money("last_transaction_amount"), sid="sid",
        bid="bid", global_acct_id="global_acct_id", processing_division=F.lit("0"),
        payment_processor=F.lit("0"), campaign_id=F.lit("0"), bill_id="line_item_bill_id",
        bill_cycle=F.coalesce("cycle", F.lit("0")), bill_date=text_timestamp("bill_dt"),
        master_acct_num="acct_id", bill_applied_amount=F.lit(0),
        charge_amount=money("gross_amount"), bill_amount=money("last_transaction_amount"),
        resub_flg=F.when(first == "1", "0").when(first != "1", "1"), brandi="brandi",
        payment_method_id="payment_method_id", pm_acct_num="pm_acct_num")


# ---------------------------------------------------------------- stage 04

ZERO_AMOUNT_ACTIVITIES = ["500", "600", "1010"]


def activity_screen(history: DataFrame, bad_debt: DataFrame) -> DataFrame:
    """Branch each activity row and class the main rows by bad-debt count.

    ``zero_amount``: approved or chargeback-like activity of amount 0;
    ``main``: the rest; ``unrouted``: the test is unknown because of a
    null.  Only main rows are joined to their bad-debt count rows.
    """
    zero = (((F.col("approve") == "1") | F.col("bill_activity_type").isin(ZERO_AMOUNT_ACTIVITIES))
            & (F.col("activity_amount") == 0))
    branch = F.when(zero, "zero_amount").when(~zero, "main").otherwise("unrouted")
    rows = history.withColumn("branch", branch)
    counts = bad_debt.select(F.col("line_item_balance_id").alias("_bd_bal"),
                             F.col("count_bad_debt").alias("_bd_n"))
    joined = rows.join(counts, (F.col("line_item_balance_id") == F.col("_bd_bal"))
                       & (F.col("branch") == "main"), "left")
    n = F.col("_bd_n")
    cls = F.when(n == 1, 1).when(n > 1, 2).otherwise(0)
    return joined.select(*history.columns, "branch",
                         F.when(F.col("branch") == "main", cls).cast("int").alias("bad_debt_cnt"))


# ---------------------------------------------------------------- audits

def cash_credit_dedup(cash_credits: DataFrame) -> DataFrame:
    """One row per cash credit id, chosen repeatably."""
    return dedup_by_key(cash_credits, ["cash_credit_id"])


def newest_bill_per_account(bills: DataFrame) -> DataFrame:
    """Each account's latest bill; ties by bill id, creation, then balance."""
    cols = ["acct_id", "line_item_bill_id", "line_item_balance_id", "bill_dt", "created_dt",
            "bill_amount"]
    ranked = (bills.select(*cols).withColumn("_bill_ts", text_timestamp("bill_dt"))
              .withColumn("_created_ts", text_timestamp("created_dt")))
    top = top_per_group(ranked, ["acct_id"],
                        [("_bill_ts", DESC), ("line_item_bill_id", DESC), ("_created_ts", DESC),
                         ("line_item_balance_id", DESC)])
    return top.select(*cols)


def history_duplicate_audit(history: DataFrame) -> DataFrame:
    """History rows numbered per (balance, activity), first or repeat."""
    return duplicate_audit(history, ["line_item_balance_id", "payment_processor_activity_id"])


# ---------------------------------------------------------------- stage 06

@dataclass
class Allocated:
    transactions: DataFrame  # receivable transactions with their final amounts
    dropped: DataFrame       # rows left out, with the reason


def allocate_amounts(txns: DataFrame, day) -> Allocated:
    """Drop future bills, dedup, merge overpayments, count declines once.

    1. Keep bills dated on or before ``day``.
    2. Keep one row per (balance, activity): earliest transaction date,
       then latest bill date.
    3. ``AO`` rows merge per bill: the transaction amount is the summed
       applied amount; charge and bill are their sums when summed bill
       equals summed applied, else 0; the lowest balance represents.
    4. Other rows with a positive applied amount take it as transaction
       amount.
    5. The rest are declines: retried declines keep the highest balance
       per (account, bill, amount); then per (account, bill), ordered by
       resubmit flag and balance, only the first keeps its amount.

    Rows without a bill date, of a future bill, without a type or, unless
    they are overpayments, without an applied amount are dropped with
    that reason.
    """
    too_early = (F.when(F.col("bill_date").isNull(), "no_bill_date")
                 .when(F.to_date("bill_date") > F.lit(as_date(day)), "future_bill"))
    current = txns.where(too_early.isNull())
    one = top_per_group(current, ["line_item_balance_id", "payment_processor_activity"],
                        [("trans_date", ASC), ("bill_date", DESC)])
    # Written once: overpayments, payments, declines and dropped rows all read it.
    one = written_table(one, "allocation-input")
    unusable = (F.when(F.col("trans_type").isNull(), "no_type")
                .when((F.col("trans_type") != "AO") & F.col("bill_applied_amount").isNull(), "no_applied_amount"))
    dropped = (txns.withColumn("reason", too_early).where("reason is not null")
               .unionByName(one.withColumn("reason", unusable).where("reason is not null")))
    one = one.where(unusable.isNull())
    is_ao = F.col("trans_type") == "AO"
    carry = [c for c in names(AR_TXN) if c != "bill_id"]
    ao = rollup_with_representative(
        one.where(is_ao), ["bill_id"],
        {"_sum_trans": F.col("trans_amount"), "_sum_applied": F.col("bill_applied_amount"),
         "_sum_charge": F.col("charge_amount"), "_sum_bill": F.col("bill_amount")},
        order=[("line_item_balance_id", ASC)], carry=carry)
    balanced = F.col("_sum_bill") == F.col("_sum_applied")
    ao = (ao.withColumn("trans_amount", F.col("_sum_applied"))
          .withColumn("charge_amount", F.when(balanced, F.col("_sum_charge")).otherwise(F.lit(0)))
          .withColumn("bill_amount", F.when(balanced, F.col("_sum_bill")).otherwise(F.lit(0))))
    others = one.where(~is_ao)
    paid = others.where(F.col("bill_applied_amount") > 0).withColumn(
        "trans_amount", F.col("bill_applied_amount"))
    declines = others.where(~(F.col("bill_applied_amount") > 0))
    retried = F.coalesce(whole_number("retry_count") != 0, F.lit(False))
    kept_retries = top_per_group(declines.where(retried), ["account_no", "bill_id", "trans_amount"],
                                 [("line_item_balance_id", DESC)])
    all_declines = kept_retries.unionByName(declines.where(~retried))
    order = ["resub_flg", "line_item_balance_id"] + [
        c for c in names(AR_TXN) if c not in ("account_no", "bill_id", "resub_flg",
                                                "line_item_balance_id")]
    numbered = number_rows(all_declines, ["account_no", "bill_id"], order, rn="_rn")
    counted_once = numbered.withColumn(
        "trans_amount", F.when(F.col("_rn") == 1, F.col("trans_amount")).otherwise(F.lit(0)))
    return Allocated(conform(ao, AR_TXN).unionByName(conform(paid, AR_TXN))
                     .unionByName(conform(counted_once, AR_TXN)), dropped)


# ---------------------------------------------------------------- stage 07

CONSOLIDATION_KEYS = ["line_item_balance_id", "payment_processor_activity", "trans_type",
                      "retry_count"]


@dataclass
class Consolidated:
    transactions: DataFrame   # one row per (balance, activity, type, retry)
    null_amount: DataFrame    # groups with neither transaction nor charge amount
    rows: DataFrame           # the input rows, retry defaulted, for the audit

    def audit(self) -> tuple[DataFrame, DataFrame]:
        """First rows and repeats of each group, numbered on demand."""
        keys = CONSOLIDATION_KEYS
        numbered = number_rows(self.rows, keys, [c for c in names(AR_TXN) if c not in keys],
                               rn="_rn")
        return (numbered.where(F.col("_rn") == 1).drop("_rn"),
                numbered.where(F.col("_rn") > 1).drop("_rn"))


def consolidate_transactions(txns: DataFrame) -> Consolidated:
    """Per (balance, activity, type, retry defaulted to 0), sum applied and
    charge amounts onto one representative row; divert groups whose
    representative transaction amount and summed charge are both null;
    audit repeated rows."""
    rows = txns.withColumn("retry_count", F.coalesce("retry_count", F.lit("0")))
    keys = CONSOLIDATION_KEYS
    carry = [c for c in names(AR_TXN) if c not in keys]
    rolled = rollup_with_representative(
        rows, keys, {"_applied": F.col("bill_applied_amount"), "_charge": F.col("charge_amount")},
        order=[], carry=carry)
    rolled = (rolled.withColumn("bill_applied_amount", F.col("_applied"))
              .withColumn("charge_amount", F.col("_charge")))
    # Both outputs read the rolled-up groups; compute them once.
    rolled = written_table(rolled, "consolidated")
    amountless = F.col("trans_amount").isNull() & F.col("charge_amount").isNull()
    return Consolidated(
        transactions=conform(rolled.where(~amountless), AR_TXN),
        null_amount=conform(rolled.where(amountless), AR_TXN), rows=rows)


# ---------------------------------------------------------------- stage 08

def gather_receivables(refunds: DataFrame, writeoffs: DataFrame, bills: DataFrame,
                       payments: DataFrame) -> DataFrame:
    """Bag union of the four receivable branches in one layout."""
    out = conform(refunds, AR_TXN)
    for branch in (writeoffs, bills, payments):
        out = out.unionByName(conform(branch, AR_TXN))
    return out


@dataclass
class ReceivableDay:
    transactions: DataFrame
    screened: DataFrame      # merged history rows with the branch that they took
    classified: Classified
    allocated: Allocated
    consolidated: Consolidated


def receivables_for_day(history, credit_balances, statuses, bad_debt, cash_credits,
                        impacts, writeoffs, bills, day) -> ReceivableDay:
    """Stages 03 to 08 for one business day's landed feeds."""
    merged = payment_history_merge(history, credit_balances, statuses, day)
    # Written once: what goes on and what each test leaves out both read it.
    screened = written_table(activity_screen(merged, bad_debt), "screened-activity")
    classified = classify_transactions(screened.where(F.col("branch") == "main"))
    allocated = allocate_amounts(classified.transactions, day)
    consolidated = consolidate_transactions(allocated.transactions)
    gathered = gather_receivables(split_refund_tax(cash_credits, impacts),
                                  writeoff_transactions(writeoffs),
                                  bill_transaction_rows(bills), consolidated.transactions)
    return ReceivableDay(gathered, screened, classified, allocated, consolidated)
