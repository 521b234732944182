"""Row-level derivations against independent DuckDB statements."""

import pytest
from pyspark.sql import functions as F

from table_comparison import assert_same_rows, ddl_of, parse_ddl
from ledgerflow.jobs import rows as jobs
from ledgerflow.plans import cleansing

IDS = "line_item_balance_id bigint, line_item_bill_id bigint, run_dt date, "
CASES = {
    "normalize_keys": (jobs.run_normalize_keys, jobs.NORMALIZE_KEYS_SQL,
                       IDS + "processing_division string, division_key string, ppv_id string, "
                       "ppv_key string"),
    "clean_address": (jobs.run_clean_address, jobs.CLEAN_ADDRESS_SQL,
                      IDS + "street_clean string, city_clean string, state_clean string"),
    "render_id_list": (jobs.run_render_id_list, jobs.RENDER_ID_LIST_SQL,
                       IDS + "payment_ref_id string, payment_ref_list string"),
    "numeric_functions": (jobs.run_numeric_functions, jobs.NUMERIC_FUNCTIONS_SQL,
                          IDS + "trans_abs decimal(18,4), trans_units decimal(18,2), "
                          "net_of_tax decimal(18,4), amount_sign int, retry_num int, ppv_num int"),
    "date_functions": (jobs.run_date_functions, jobs.DATE_FUNCTIONS_SQL,
                       IDS + "bill_ymd bigint, sub_billkey bigint, apply_lag_days int, "
                       "applied_plus_15h timestamp_ntz, billed_by_day_end boolean, "
                       "billed_text string"),
    "string_functions": (jobs.run_string_functions, jobs.STRING_FUNCTIONS_SQL,
                         "line_item_balance_id bigint, payment_processor_activity_id bigint, "
                         "run_dt date, action_trim string, result_upper string, order_j_pos int, "
                         "order_s_pos int, bill_day string, order_digits string, "
                         "order_marked boolean, acct_pm string"),
    "conform_history": (jobs.run_conform_history, jobs.CONFORM_HISTORY_SQL, None),
}



@pytest.mark.parametrize("name", sorted(CASES))
def test_rows_match_sql(spark, data_dir, name):
    job, sql, ddl = CASES[name]
    df = job(spark, data_dir)
    if ddl:
        assert ddl_of(df) == parse_ddl(ddl)
    assert assert_same_rows(df, sql, data_dir) > 0


def test_sub_billkey_example(spark):
    # 2017-01-01 with cycle 31 keys to 20161231, not a valid date.
    df = spark.createDataFrame(
        [(1, 2, "2017-01-01", "2017-01-01 10:00:00", "31")],
        "line_item_balance_id bigint, line_item_bill_id bigint, run_dt string, "
        "billed string, cycle string")
    df = df.select("line_item_balance_id", "line_item_bill_id",
                   F.to_date("run_dt").alias("run_dt"),
                   F.col("billed").cast("timestamp_ntz").alias("billed_dt"),
                   F.col("billed").cast("timestamp_ntz").alias("trans_apply_dt"), "cycle")
    row = cleansing.date_functions(df).first()
    assert row["sub_billkey"] == 20161231
    assert row["bill_ymd"] == 20170101


def test_cleaning_rules_are_idempotent(spark):
    rows = [(1, 2, None, ",,,12 Main St,,,Apt 4,|\n", "Île-de-France", "KY\t"),
            (3, 4, None, None, None, None), (5, 6, None, "plain", "Glendale", "ON")]
    df = spark.createDataFrame(rows, "line_item_balance_id bigint, line_item_bill_id bigint, "
                               "run_dt date, street string, city string, state string")
    once = cleansing.clean_address(df)
    twice = cleansing.clean_address(
        once.select("line_item_balance_id", "line_item_bill_id", "run_dt",
                    F.col("street_clean").alias("street"), F.col("city_clean").alias("city"),
                    F.col("state_clean").alias("state")))
    assert sorted(once.collect()) == sorted(twice.collect())
    got = {r["line_item_balance_id"]: r for r in once.collect()}
    assert got[1]["street_clean"] == "12 Main StApt 4"
    assert got[1]["city_clean"] == "le-de-France"
    assert got[1]["state_clean"] == "KY"
    assert got[3]["street_clean"] is None
