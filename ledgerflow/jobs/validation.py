"""Jobs of the validation stage, with their DuckDB statements.

Each job publishes its result as the day's segment of a dataset (the
validation extract, the completion count, the control-total report) and
returns what was written.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerflow.jobs.sqltext import latest_day
from ledgerflow.plans import validation
from ledgerflow.schemas import EXTRACT, names
from ledgerflow.sources.sinks import publish
from ledgerflow.sources.tables import for_day, latest_run_day, read_table


def _day_validation(spark: SparkSession, data_dir: str):
    extract = read_table(spark, data_dir, "billing_extract")
    day = latest_run_day(extract)
    return validation.validation_extract(for_day(extract, day).select(*names(EXTRACT))), day


def run_validation_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    rows, day = _day_validation(spark, data_dir)
    return publish(rows, "validation_extract", day)


def run_control_row_count(spark: SparkSession, data_dir: str) -> DataFrame:
    rows, day = _day_validation(spark, data_dir)
    return publish(validation.control_row_count(rows, day), "control_row_count", day)


def run_control_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    rows, day = _day_validation(spark, data_dir)
    return publish(validation.control_totals(rows, day), "control_totals", day)


def _validation_cols() -> str:
    cols = []
    for c in names(EXTRACT):
        if c == "tax_amount":
            cols.append("CASE WHEN lineitem = '117' AND trans_type = 'R' THEN 0.0 ELSE tax_amount END "
                        "AS tax_amount")
        elif c == "payment_ref_id":
            cols.append("replace(replace(payment_ref_id, '#', ','), 'null', '') AS payment_ref_id")
        else:
            cols.append(c)
    return ", ".join(cols)


VALIDATION_EXTRACT_SQL = f"""
SELECT {_validation_cols()}
FROM billing_extract
WHERE run_dt = {latest_day()}
  AND global_acct_id IS NOT NULL
  AND NOT contains(upper(global_acct_id), 'OBIPROD')
  AND (lineitem = '117' AND trans_type = 'R') IS NOT NULL
"""

CONTROL_ROW_COUNT_SQL = f"""
WITH v AS ({VALIDATION_EXTRACT_SQL})
SELECT {latest_day()} AS run_dt, count(global_acct_id) AS row_count FROM v
"""

CONTROL_TOTALS_SQL = f"""
WITH v AS ({VALIDATION_EXTRACT_SQL})
SELECT {latest_day()} AS run_dt, lineitem, trans_type, count(global_acct_id) AS row_count,
       CAST(sum(CAST(trans_amount AS DECIMAL(18,4))) * 0.01 AS DECIMAL(20,2)) AS sum_trans_amt
FROM v GROUP BY lineitem, trans_type
"""
