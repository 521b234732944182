"""Validation extract and control totals against DuckDB statements."""

import pytest

from table_comparison import assert_same_rows, ddl_of, parse_ddl
from ledgerflow.jobs import validation as jobs
from ledgerflow.schemas import EXTRACT

CASES = {
    "validation_extract": (jobs.run_validation_extract, jobs.VALIDATION_EXTRACT_SQL, None),
    "control_row_count": (jobs.run_control_row_count, jobs.CONTROL_ROW_COUNT_SQL,
                          "run_dt date, row_count bigint"),
    "control_totals": (jobs.run_control_totals, jobs.CONTROL_TOTALS_SQL,
                       "run_dt date, lineitem string, trans_type string, row_count bigint, "
                       "sum_trans_amt decimal(20,2)"),
}


@pytest.mark.parametrize("name", sorted(CASES))
def test_validation_matches_sql(spark, data_dir, name):
    job, sql, ddl = CASES[name]
    df = job(spark, data_dir)
    if ddl:
        assert ddl_of(df) == parse_ddl(ddl)
    else:
        assert ddl_of(df) == list(EXTRACT)
    assert assert_same_rows(df, sql, data_dir) > 0


def test_control_totals_sum_to_row_count(spark, data_dir):
    totals = jobs.run_control_totals(spark, data_dir)
    count = jobs.run_control_row_count(spark, data_dir).first()["row_count"]
    assert sum(r["row_count"] for r in totals.collect()) == count
