"""Enrichment stages against DuckDB statements."""

import pytest

from table_comparison import assert_same_rows, ddl_of, parse_ddl
from ledgerflow.jobs import enrichment as jobs
from ledgerflow.schemas import EXTRACT

CASES = {
    "subscription_id_list": (jobs.run_subscription_id_list, jobs.SUBSCRIPTION_ID_LIST_SQL),
    "resubmit_reconcile": (jobs.run_resubmit_reconcile, jobs.RESUBMIT_RECONCILE_SQL),
}


@pytest.mark.parametrize("name", sorted(CASES))
def test_enrichment_matches_sql(spark, data_dir, name):
    job, sql = CASES[name]
    assert assert_same_rows(job(spark, data_dir), sql, data_dir) > 0


def test_layouts(spark, data_dir):
    assert ddl_of(jobs.run_subscription_id_list(spark, data_dir)) == parse_ddl(
        "line_item_balance_id bigint, payment_ref_ids string, id_count int")
    assert ddl_of(jobs.run_resubmit_reconcile(spark, data_dir)) == list(EXTRACT)
