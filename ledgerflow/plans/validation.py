"""Validation extract and control totals (the day's published extract).

The validation extract is the union of receivable and payout extract
rows with test accounts and id-less accounts removed.  Control totals
count its rows and total its transaction amounts per line item and
transaction type; the completion file carries the row count.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerflow.functions.numbers import money
from ledgerflow.functions.text import render_id_list
from ledgerflow.sources.tables import as_date

# Accounts whose upper-cased id contains this marker are test accounts.
TEST_ACCOUNT_MARKER = "OBIPROD"
# Refunds (type R) on line item 117 carry no tax in the published extract.
UNTAXED_LINE_ITEM, UNTAXED_TYPE = "117", "R"


def validation_extract(*extracts: DataFrame) -> DataFrame:
    """Union the flows, drop test and id-less accounts, fix 117 refund tax."""
    rows = extracts[0]
    for other in extracts[1:]:
        rows = rows.unionByName(other)
    gid = F.col("global_acct_id")
    real_account = gid.isNotNull() & ~F.upper(gid).contains(TEST_ACCOUNT_MARKER)
    untaxed = (F.col("lineitem") == UNTAXED_LINE_ITEM) & (F.col("trans_type") == UNTAXED_TYPE)
    kept = rows.where(real_account & untaxed.isNotNull())
    out = []
    for c in extracts[0].columns:
        if c == "tax_amount":
            out.append(F.when(untaxed, F.lit(0.0)).otherwise(F.col(c)).alias(c))
        elif c == "payment_ref_id":
            out.append(render_id_list(c).alias(c))
        else:
            out.append(F.col(c))
    return kept.select(*out)


def _units_total(col: str):
    total = F.sum(money(col))
    return (total * F.lit(0.01).cast("decimal(3,2)")).cast("decimal(20,2)")


def control_row_count(extract: DataFrame, day) -> DataFrame:
    """Exactly one row: the day and its number of rows with an account id."""
    return extract.agg(F.count("global_acct_id").alias("row_count")).select(
        F.lit(as_date(day)).alias("run_dt"), "row_count")


def control_totals(extract: DataFrame, day) -> DataFrame:
    """Rows and transaction amount in currency units per (line item, type)."""
    return (extract.groupBy("lineitem", "trans_type")
            .agg(F.count("global_acct_id").alias("row_count"),
                 _units_total("trans_amount").alias("sum_trans_amt"))
            .select(F.lit(as_date(day)).alias("run_dt"), "lineitem", "trans_type",
                    "row_count", "sum_trans_amt"))
