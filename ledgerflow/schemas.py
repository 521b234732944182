"""Named record layouts shared by the billing stages.

Each layout is an ordered list of ``(name, spark type)`` pairs.  Layouts
are positional at the text edges and named inside the engine.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

S, L, I, D, TS, DT = "string", "bigint", "int", "double", "timestamp_ntz", "date"
MONEY = "decimal(18,4)"

# The 47-column daily transaction extract (receivable and payout rows).
EXTRACT = [
    ("bid", S), ("sid", S), ("global_acct_id", S), ("obi_acct", S),
    ("ar_payment_method_id", S), ("pm_id", S), ("pm_acct_num", S),
    ("routing_number", S), ("cycle", S), ("billed_dt", TS), ("trans_type", S),
    ("retry_count", S), ("result_code", S), ("reason_code", S), ("lineitem", S),
    ("charge_amount", D), ("bill_amount", D), ("paid_amount", D),
    ("trans_amount", D), ("tax_amount", D), ("trans_source_id", S), ("ppv_id", S),
    ("nb_reason_code", S), ("nb_amount", D), ("processing_division", S),
    ("trans_apply_dt", TS), ("adjust_amount", D), ("line_item_balance_id", L),
    ("line_item_bill_id", L), ("resub_flg", S), ("write_off_source", S),
    ("write_off_reason_cd", S), ("city", S), ("state", S), ("zipcode", S),
    ("country_code", S), ("iso_currency_id", S), ("origin_of_sales", S),
    ("paid_dt", TS), ("first_name", S), ("last_name", S), ("email_address", S),
    ("phone_number", S), ("street", S), ("payment_ref_id", S),
    ("ext_transaction_id", S), ("ext_transaction_init_dt", TS),
]

# The 48-column recycle layout: staged ledger rows offered again later.
RECYCLE = [
    ("segment_dt", DT), ("bid", S), ("sid", S), ("global_acct_id", S),
    ("payment_acct", S), ("ar_payment_method_id", S), ("payment_method_id", S),
    ("cycle", S), ("billed_dt", S), ("transaction_type", S), ("retry_count", S),
    ("result_code", S), ("reason_code", S), ("lineitem", S),
    ("origin_of_sales", S), ("pm_id", S), ("charge_amount", D),
    ("billed_amount", D), ("trans_amount", D), ("trans_source_id", S),
    ("ppv_id", S), ("nb_reason_code_id", S), ("nb_amount", D),
    ("processing_division", S), ("transaction_applied_dt", S),
    ("adjust_amount", D), ("line_item_balance_id", L), ("line_item_bill_id", L),
    ("write_off_source", S), ("write_off_reason_code", S), ("resub_flag", S),
    ("paid_amount", D), ("tax_amount", D), ("currency_id", S),
    ("recycle_count", I), ("city", S), ("state", S), ("zip", S),
    ("country_code", S), ("paid_dt", S), ("first_name", S), ("last_name", S),
    ("email_address", S), ("phone_number", S), ("street", S),
    ("payment_ref_id", S), ("ext_transaction_id", S),
    ("ext_transaction_init_dt", S),
]

# The 36 columns of either balance-history feed.
HISTORY = [
    ("approve", S), ("forced_trans_flag", S), ("ar_result", S), ("acct_id", L),
    ("payment_method_id", S), ("bill_activity_type", S), ("bill_dt", S),
    ("ppa_created_dt", S), ("pm_id", S), ("lineitem", S), ("trxn_pm_id", S),
    ("retry_count", S), ("action_code", S), ("reason_code", S),
    ("processed_amount", D), ("sid", S), ("bid", S), ("global_acct_id", S),
    ("processing_division", S), ("ppv_id", S), ("campaign_id", S),
    ("line_item_bill_id", L), ("cycle", S), ("payment_processor_activity_id", L),
    ("libh_created_dt", S), ("activity_amount", D), ("net_amount", D),
    ("first_bill_flag", S), ("bill_amount", D), ("line_item_balance_id", L),
    ("brandi", S), ("prior_osb_bucket", S), ("merchant_order_number", S),
    ("fw_id", S), ("fw_created_dt", S), ("pm_acct_num", S),
]

# The 32-column receivable transaction layout shared by stages 03 to 08.
AR_TXN = [
    ("bill_applied_date", TS), ("line_item_balance_id", L), ("cash_credit_id", L),
    ("payment_processor_activity", L), ("trans_type", S), ("retry_count", S),
    ("result_code", S), ("account_no", L), ("trans_date", TS), ("pay_method", S),
    ("line_item", S), ("seq_no", S), ("reason_code", S), ("trans_amount", MONEY),
    ("sid", S), ("bid", S), ("global_acct_id", S), ("processing_division", S),
    ("payment_processor", S), ("campaign_id", S), ("bill_id", L),
    ("bill_cycle", S), ("bill_date", TS), ("write_off_source", S),
    ("master_acct_num", L), ("bill_applied_amount", MONEY),
    ("charge_amount", MONEY), ("bill_amount", MONEY), ("resub_flg", S),
    ("brandi", S), ("payment_method_id", S), ("pm_acct_num", S),
]

# Cash credits (refunds and chargebacks), 29 feed columns.
CASH_CREDIT = [
    ("approve", S), ("acct_id", L), ("payment_method_id", S), ("processed_dt", S),
    ("pm_id", S), ("lineitem", S), ("line_item_bill_id", L),
    ("bill_activity_type", S), ("reason_code", S), ("action_code", S),
    ("credit_amount", D), ("sid", S), ("bid", S), ("global_acct_id", S),
    ("processing_division", S), ("ppv_id", S), ("campaign_id", S),
    ("cash_credit_id", L), ("payment_processor_activity_id", L),
    ("created_dt", S), ("credited_amount", D), ("brandi", S), ("cycle", S),
    ("cc_reason_code", S), ("txn_id", S), ("taxed_flag", S),
    ("credit_type_id", S), ("pm_acct_num", S), ("line_item_balance_id", L),
]


def names(layout) -> list[str]:
    return [name for name, _ in layout]


def ddl(layout) -> str:
    """A DDL schema string for a layout (used for empty frames and streams)."""
    return ", ".join(f"`{n}` {t}" for n, t in layout)


def conform(df: DataFrame, layout) -> DataFrame:
    """Select a layout's columns by name, cast to its types, in its order."""
    return df.select([F.col(n).cast(t).alias(n) for n, t in layout])


def empty(spark, layout) -> DataFrame:
    return spark.createDataFrame([], ddl(layout))


def ar_txn(df: DataFrame, **exprs) -> DataFrame:
    """Project ``df`` onto the receivable transaction layout.

    Keyword arguments give each layout column's expression; columns not
    given are null.
    """
    cols = []
    for name, dtype in AR_TXN:
        expr = exprs.get(name)
        if expr is None:
            expr = F.lit(None)
        elif isinstance(expr, str):
            expr = F.col(expr)
        cols.append(expr.cast(dtype).alias(name))
    return df.select(*cols)
