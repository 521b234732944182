"""Jobs over every extract or history row, with their DuckDB statements."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerflow.jobs.sqltext import trim
from ledgerflow.plans import cleansing
from ledgerflow.sources.tables import read_table


def _extract(spark, data_dir):
    return read_table(spark, data_dir, "billing_extract")


def _history(spark, data_dir):
    return read_table(spark, data_dir, "balance_history")


def run_normalize_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleansing.normalize_keys(_extract(spark, data_dir))


NORMALIZE_KEYS_SQL = r"""
SELECT line_item_balance_id, line_item_bill_id, run_dt, processing_division,
       regexp_replace(processing_division, '^0+', '') AS division_key,
       ppv_id, regexp_replace(ppv_id, '\.0$', '') AS ppv_key
FROM billing_extract
"""


def run_clean_address(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleansing.clean_address(_extract(spark, data_dir))


def _street_sql(c: str) -> str:
    s = f"regexp_replace({c}, '[|\\n]', '', 'g')"
    s = f"regexp_replace({s}, ',,,', '', 'g')"
    s = f"regexp_replace({s}, '^,+|,+$', '', 'g')"
    return trim(s)


def _region_sql(c: str) -> str:
    return trim(f"regexp_replace({c}, '[^A-Za-z0-9\\-'' \\t\\n\\x0B\\f\\r]', '', 'g')")


CLEAN_ADDRESS_SQL = f"""
SELECT line_item_balance_id, line_item_bill_id, run_dt,
       {_street_sql('street')} AS street_clean,
       {_region_sql('city')} AS city_clean,
       {_region_sql('state')} AS state_clean
FROM billing_extract
"""


def run_render_id_list(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleansing.render_id_lists(_extract(spark, data_dir))


RENDER_ID_LIST_SQL = """
SELECT line_item_balance_id, line_item_bill_id, run_dt, payment_ref_id,
       replace(replace(payment_ref_id, '#', ','), 'null', '') AS payment_ref_list
FROM billing_extract
"""


def run_numeric_functions(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleansing.numeric_functions(_extract(spark, data_dir))


def _lenient_int(c: str) -> str:
    return (f"CASE WHEN regexp_full_match({c}, '-?[0-9]+(\\.0)?') "
            f"THEN TRY_CAST(regexp_extract({c}, '^(-?[0-9]+)', 1) AS INTEGER) END")


NUMERIC_FUNCTIONS_SQL = f"""
SELECT line_item_balance_id, line_item_bill_id, run_dt,
       abs(CAST(trans_amount AS DECIMAL(18,4))) AS trans_abs,
       CAST(round_even(CAST(trans_amount AS DECIMAL(18,4)) * 0.01, 2) AS DECIMAL(18,2)) AS trans_units,
       CAST(trans_amount AS DECIMAL(18,4)) - coalesce(CAST(tax_amount AS DECIMAL(18,4)), 0) AS net_of_tax,
       CAST(sign(trans_amount) AS INTEGER) AS amount_sign,
       {_lenient_int('retry_count')} AS retry_num,
       {_lenient_int('ppv_id')} AS ppv_num
FROM billing_extract
"""


def run_date_functions(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleansing.date_functions(_extract(spark, data_dir))


DATE_FUNCTIONS_SQL = """
SELECT line_item_balance_id, line_item_bill_id, run_dt,
       CAST(strftime(billed_dt, '%Y%m%d') AS BIGINT) AS bill_ymd,
       CAST(strftime(CAST(billed_dt AS DATE) - INTERVAL 1 DAY, '%Y%m') AS BIGINT) * 100
         + CASE WHEN regexp_full_match(cycle, '-?[0-9]+(\\.0+)?')
                THEN TRY_CAST(regexp_extract(cycle, '^(-?[0-9]+)', 1) AS BIGINT) END AS sub_billkey,
       CAST(run_dt - CAST(trans_apply_dt AS DATE) AS INTEGER) AS apply_lag_days,
       trans_apply_dt + INTERVAL 15 HOUR AS applied_plus_15h,
       billed_dt <= CAST(run_dt AS TIMESTAMP) + INTERVAL '23:59:59' AS billed_by_day_end,
       strftime(billed_dt, '%Y-%m-%d') AS billed_text
FROM billing_extract
"""


def run_string_functions(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleansing.string_functions(_history(spark, data_dir))


STRING_FUNCTIONS_SQL = f"""
SELECT line_item_balance_id, payment_processor_activity_id, run_dt,
       {trim('action_code')} AS action_trim,
       upper({trim('ar_result')}) AS result_upper,
       CAST(instr(merchant_order_number, 'J') - 1 AS INTEGER) AS order_j_pos,
       CAST(instr(merchant_order_number, 'S') - 1 AS INTEGER) AS order_s_pos,
       CASE WHEN length(bill_dt) >= 10 THEN substring(bill_dt, 9, 2) END AS bill_day,
       regexp_replace(merchant_order_number, '[^0-9]', '', 'g') AS order_digits,
       regexp_full_match(merchant_order_number, '[JS]{{2}}[0-9]+') AS order_marked,
       global_acct_id || '|' || pm_id AS acct_pm
FROM balance_history
"""


def run_conform_history(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleansing.conform_history(_history(spark, data_dir))


def _conform_history_sql() -> str:
    from ledgerflow.schemas import HISTORY
    cols = []
    for name, dtype in HISTORY + [("history_feed", None), ("run_dt", None)]:
        if name in cleansing.HISTORY_NUMBER_CODES and dtype == "string":
            cols.append(f"CASE WHEN regexp_full_match({name}, '-?[0-9]+(\\.0+)?') THEN "
                        f"TRY_CAST(regexp_extract({name}, '^(-?[0-9]+)', 1) AS BIGINT) END AS {name}")
        elif name in cleansing.HISTORY_AMOUNTS:
            cols.append(f"TRY_CAST(trunc({name}) AS BIGINT) AS {name}")
        else:
            cols.append(name)
    return "SELECT " + ",\n       ".join(cols) + "\nFROM balance_history"


CONFORM_HISTORY_SQL = _conform_history_sql()
