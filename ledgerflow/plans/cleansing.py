"""Row-level cleansing and derived values over extract and history rows.

These are the scalar rules the stages apply before lookups and before
publishing: key normalisation, address scrubbing, id-list rendering and
the string, date and numeric derivations the classifiers rely on.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerflow.functions.dates import day_key, end_of_day, subscription_bill_key
from ledgerflow.functions.numbers import MONEY, money
from ledgerflow.functions.text import (
    clean_region, clean_street, ctl_trim, index_of, render_id_list, strip_dot_zero,
    strip_leading_zeros, substr0, whole_number,
)

EXTRACT_IDS = ["line_item_balance_id", "line_item_bill_id", "run_dt"]
HISTORY_IDS = ["line_item_balance_id", "payment_processor_activity_id", "run_dt"]

# Whole numbers as the numeric derivations read them: digits, or digits
# followed by exactly ".0".
DIGITS_OR_DOT_ZERO = r"^-?[0-9]+(\.0)?\z"


def normalize_keys(extract: DataFrame) -> DataFrame:
    """Division keys without leading zeros and codes without a float ``.0``."""
    return extract.select(
        *EXTRACT_IDS, "processing_division",
        strip_leading_zeros("processing_division").alias("division_key"),
        "ppv_id", strip_dot_zero("ppv_id").alias("ppv_key"))


def clean_address(extract: DataFrame) -> DataFrame:
    """Street, city and state scrubbed for the published extract."""
    return extract.select(
        *EXTRACT_IDS, clean_street("street").alias("street_clean"),
        clean_region("city").alias("city_clean"), clean_region("state").alias("state_clean"))


def render_id_lists(extract: DataFrame) -> DataFrame:
    """Packed subscription ids rendered with commas for publishing."""
    return extract.select(*EXTRACT_IDS, "payment_ref_id",
                          render_id_list("payment_ref_id").alias("payment_ref_list"))


def numeric_functions(extract: DataFrame) -> DataFrame:
    """Magnitude, units, netting, sign and lenient code reads of each row."""
    trans = money("trans_amount")
    units = trans * F.lit(0.01).cast("decimal(3,2)")
    return extract.select(
        *EXTRACT_IDS,
        F.abs(trans).cast(MONEY).alias("trans_abs"),
        F.bround(units, 2).cast("decimal(18,2)").alias("trans_units"),
        (trans - F.coalesce(money("tax_amount"), F.lit(0))).cast(MONEY).alias("net_of_tax"),
        F.signum("trans_amount").try_cast("int").alias("amount_sign"),
        whole_number("retry_count", "int", DIGITS_OR_DOT_ZERO).alias("retry_num"),
        whole_number("ppv_id", "int", DIGITS_OR_DOT_ZERO).alias("ppv_num"))


def date_functions(extract: DataFrame) -> DataFrame:
    """Day keys, subscription bill keys, lags, shifts and end-of-day tests."""
    return extract.select(
        *EXTRACT_IDS,
        day_key("billed_dt").alias("bill_ymd"),
        subscription_bill_key("billed_dt", whole_number("cycle")).alias("sub_billkey"),
        F.datediff("run_dt", F.to_date("trans_apply_dt")).alias("apply_lag_days"),
        (F.col("trans_apply_dt") + F.expr("INTERVAL 15 HOURS")).alias("applied_plus_15h"),
        (F.col("billed_dt") <= end_of_day("run_dt")).alias("billed_by_day_end"),
        F.date_format("billed_dt", "yyyy-MM-dd").alias("billed_text"))


def string_functions(history: DataFrame) -> DataFrame:
    """Trimming, upper-casing, offsets, digits and pattern tests on history rows."""
    order = F.col("merchant_order_number")
    return history.select(
        *HISTORY_IDS,
        ctl_trim("action_code").alias("action_trim"),
        F.upper(ctl_trim("ar_result")).alias("result_upper"),
        index_of(order, "J").alias("order_j_pos"),
        index_of(order, "S").alias("order_s_pos"),
        substr0("bill_dt", 8, 10).alias("bill_day"),
        F.regexp_replace(order, "[^0-9]", "").alias("order_digits"),
        order.rlike(r"^[JS]{2}[0-9]+\z").alias("order_marked"),
        F.concat("global_acct_id", F.lit("|"), "pm_id").alias("acct_pm"))


# History columns read as whole numbers by the typed activity layout.
HISTORY_NUMBER_CODES = [
    "acct_id", "payment_method_id", "bill_activity_type", "pm_id", "lineitem",
    "retry_count", "sid", "bid", "ppv_id", "campaign_id", "cycle", "brandi",
    "prior_osb_bucket", "line_item_bill_id", "payment_processor_activity_id",
    "line_item_balance_id",
]
HISTORY_AMOUNTS = ["processed_amount", "activity_amount", "net_amount", "bill_amount"]


def conform_history(history: DataFrame) -> DataFrame:
    """Balance history cast by position to the typed activity layout.

    Unreadable numbers become null instead of failing the job; amounts
    are truncated toward zero.
    """
    cols = []
    for name, dtype in history.dtypes:
        if name in HISTORY_NUMBER_CODES and dtype == "string":
            cols.append(whole_number(name).alias(name))
        elif name in HISTORY_NUMBER_CODES:
            cols.append(F.col(name).cast("bigint").alias(name))
        elif name in HISTORY_AMOUNTS:
            cols.append(F.col(name).try_cast("bigint").alias(name))
        else:
            cols.append(F.col(name))
    return history.select(*cols)
