"""Billing rules for receivable activity, case by case, and what happens to amounts.

All activity rows are made up for the tests.
"""

import pytest
from pyspark.sql import functions as F

from ledgerflow.plans import receivables as rcv
from ledgerflow.schemas import AR_TXN, HISTORY, ddl, names

EXTRA = [("cb_created_dt", "string"), ("bsh_status", "string"), ("bad_debt_cnt", "int")]
LAYOUT = [(name, kind) for name, kind in HISTORY if name not in rcv.HISTORY_MERGE_DROPS] + EXTRA
EARLY, LATE = "2026-02-01 08:00:00", "2026-02-01 09:00:00"
WO, WO2 = {"bsh_status": "105", "prior_osb_bucket": "0"}, {"bsh_status": "105", "prior_osb_bucket": "2"}
OVER = {"cb_created_dt": EARLY, "libh_created_dt": LATE}

# (activity, other columns, expected type)
CASES = [
    ("100", {"merchant_order_number": "AJ1"}, "J"), ("800", {"merchant_order_number": " AJ1 ", **WO}, "J"),
    ("100", {"merchant_order_number": "AS1"}, "S"), ("100", {"merchant_order_number": "AS1", **WO}, "S1"),
    ("100", {"action_code": "D", "forced_trans_flag": "0"}, "S"), ("100", {"action_code": "D", "forced_trans_flag": "0", **WO2}, "S2"),
    ("100", {"action_code": " B "}, "B"), ("800", {"action_code": "D", "forced_trans_flag": "1"}, "D"),
    ("100", {"action_code": "H", **WO}, "S1"), ("100", {"action_code": "X"}, None), ("100", {}, None),
    ("300", {}, "P"), ("400", WO2, "P2"), ("400", WO, "PE"), ("1000", {}, "PA"), ("1000", WO2, "M2"), ("1000", WO, "M1"),
    ("300", OVER, "AO"), ("1000", {**OVER, **WO2}, "02"), ("400", {**OVER, **WO}, "01"),
    ("300", {"cb_created_dt": LATE, "libh_created_dt": EARLY}, "P"), ("300", {"cb_created_dt": EARLY}, None),
    ("500", {"action_code": "H"}, "X"), ("500", {"action_code": "D", "forced_trans_flag": "1"}, "X"),
    ("500", {"action_code": "R"}, "U"), ("500", {"action_code": "N"}, "U"),
    *[("500", {"action_code": "B", "bad_debt_cnt": n}, t) for n, t in enumerate(["G", "G1", "G2"])],
    ("500", {"action_code": "Q", "ppv_id": "28"}, "X"), ("500", {"action_code": "Q", "ppv_id": "2"}, None),
    ("600", {}, "C"), ("900", WO, "W"), ("1010", {}, "WA"),
    ("700", {"reason_code": "1", "prior_osb_bucket": "2"}, "E2"), ("1020", {"reason_code": "1", "prior_osb_bucket": "3"}, "E"),
    ("700", {"prior_osb_bucket": "2"}, None), ("700", {"reason_code": "1"}, None), ("1020", {"bsh_status": "105"}, "ME"),
    ("1030", {"prior_osb_bucket": "2"}, "A2"), ("1200", {"prior_osb_bucket": "1"}, "A1"), ("1200", WO, "A3"),
    ("1200", {}, None), ("300", {"bsh_status": "105"}, None), ("42", {}, None),
]


def activity(spark, rows):
    defaults = {"bad_debt_cnt": 0}
    return spark.createDataFrame(
        [tuple({**defaults, **row}.get(name) for name, _ in LAYOUT) for row in rows], ddl(LAYOUT))


def transactions(spark, rows):
    """Transactions with a bill of the day; each balance has its own id unless given."""
    base = {"bill_date": "2026-02-01 00:00:00", "retry_count": "0", "resub_flg": "1", "account_no": 1, "payment_processor_activity": 1}
    frame = spark.createDataFrame([tuple(
        None if (value := {**base, "line_item_balance_id": i, **row}.get(name)) is None else str(value)
        for name in names(AR_TXN)) for i, row in enumerate(rows)], ", ".join(f"{name} string" for name in names(AR_TXN)))
    return frame.select(*[F.col(name).cast(kind) for name, kind in AR_TXN])


def test_allocation_accounts_for_every_row(spark):
    rows = [
        {"trans_type": "AO", "bill_id": 9, "trans_amount": 1, "bill_applied_amount": 30, "charge_amount": 4, "bill_amount": 20},
        {"trans_type": "AO", "bill_id": 9, "trans_amount": 1, "bill_applied_amount": 10, "charge_amount": 5, "bill_amount": 20},
        {"trans_type": "P", "bill_id": 8, "trans_amount": 7, "bill_applied_amount": 6},
        {"trans_type": "P", "bill_id": 7, "trans_amount": 5, "bill_applied_amount": 0, "resub_flg": "0"},
        {"trans_type": "P", "bill_id": 7, "trans_amount": 5, "bill_applied_amount": 0},
        {"trans_type": None, "bill_id": 6, "bill_applied_amount": 1}, {"trans_type": "P", "bill_id": 6},
        {"trans_type": "P", "bill_date": None}, {"trans_type": "P", "bill_date": "2026-02-02 00:00:00"}]
    allocated = rcv.allocate_amounts(transactions(spark, rows), "2026-02-01")
    found = {r.line_item_balance_id: float(r.trans_amount) for r in allocated.transactions.collect()}
    assert found == {0: 40, 2: 6, 3: 5, 4: 0}
    merged = next(r for r in allocated.transactions.collect() if r.trans_type == "AO")
    assert (merged.charge_amount, merged.bill_amount, merged.bill_applied_amount) == (9, 40, 30)
    assert {r.line_item_balance_id: r.reason for r in allocated.dropped.collect()} == {
        5: "no_type", 6: "no_applied_amount", 7: "no_bill_date", 8: "future_bill"}


def test_consolidation_sums_and_audits(spark):
    rows = [{"trans_type": "P", "line_item_balance_id": 1, "retry_count": retry, "trans_amount": 5, "bill_applied_amount": 2,
             "charge_amount": 1} for retry in (None, "0", "1")] + [{"trans_type": "P", "line_item_balance_id": 2}]
    parts = rcv.consolidate_transactions(transactions(spark, rows).withColumn(
        "retry_count", F.when(F.col("retry_count") != "None", F.col("retry_count"))))
    found = {(r.line_item_balance_id, r.retry_count): (float(r.trans_amount), float(r.bill_applied_amount), float(r.charge_amount))
             for r in parts.transactions.collect()}
    assert found == {(1, "0"): (5, 4, 2), (1, "1"): (5, 2, 1)}
    assert [r.line_item_balance_id for r in parts.null_amount.collect()] == [2]
    first, repeats = parts.audit()
    assert (first.count(), repeats.count()) == (3, 1)


@pytest.mark.parametrize("copies", [1, 3])
def test_gathering_keeps_every_branch(spark, copies):
    branch = transactions(spark, [{"trans_type": "P"}] * copies)
    assert rcv.gather_receivables(branch, branch, branch, branch).count() == 4 * copies
