"""Jobs of the enrichment stages, with their DuckDB statements."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerflow.jobs.sqltext import latest_day, trim
from ledgerflow.plans import enrichment
from ledgerflow.plans.activity_types import PAYMENT_TYPES
from ledgerflow.schemas import EXTRACT, names
from ledgerflow.sources.tables import for_day, latest_run_day, read_table


def run_subscription_id_list(spark: SparkSession, data_dir: str) -> DataFrame:
    return enrichment.subscription_id_list(read_table(spark, data_dir, "billing_extract"))


SUBSCRIPTION_ID_LIST_SQL = """
WITH p AS (
  SELECT DISTINCT line_item_balance_id, unnest(string_split(payment_ref_id, '#')) AS piece
  FROM billing_extract WHERE payment_ref_id IS NOT NULL)
SELECT line_item_balance_id, array_to_string(list_sort(list(piece)), '#') AS payment_ref_ids,
       CAST(count(*) AS INTEGER) AS id_count
FROM p WHERE piece <> '' GROUP BY line_item_balance_id
"""


def run_resubmit_reconcile(spark: SparkSession, data_dir: str) -> DataFrame:
    extract = read_table(spark, data_dir, "billing_extract")
    day = latest_run_day(extract)
    return enrichment.reconcile_resubmits(for_day(extract, day).select(*names(EXTRACT)))


def _resubmit_sql() -> str:
    cols = names(EXTRACT)
    types = ", ".join(f"'{t}'" for t in PAYMENT_TYPES)
    others = [c for c in cols if c not in ("line_item_bill_id", "line_item_balance_id")]
    order = ", ".join(["line_item_balance_id DESC NULLS LAST"]
                      + [f"{c} DESC NULLS LAST" for c in others])
    reason = f"coalesce({trim('reason_code')}, '100')"

    def select(**over):
        return ", ".join(f"{over[c]} AS {c}" if c in over else c for c in cols)
    return f"""
WITH d AS (SELECT {", ".join(cols)} FROM billing_extract WHERE run_dt = {latest_day()}),
rest AS (SELECT * FROM d WHERE NOT coalesce({trim('trans_type')} IN ({types}), FALSE)
         AND trans_type IS NOT NULL AND resub_flg IS NOT NULL AND line_item_bill_id IS NOT NULL),
orig AS (SELECT * FROM rest WHERE {trim('resub_flg')} <> '1'),
resub AS (SELECT * FROM rest WHERE {trim('resub_flg')} = '1'
          QUALIFY row_number() OVER (PARTITION BY line_item_bill_id ORDER BY {order}) = 1)
SELECT {", ".join(cols)} FROM d WHERE {trim('trans_type')} IN ({types})
UNION ALL
SELECT {select(resub_flg="CASE WHEN EXISTS (SELECT 1 FROM resub r WHERE r.line_item_bill_id = o.line_item_bill_id) THEN '1' ELSE 'N' END", reason_code=reason)}
FROM orig o
UNION ALL
SELECT {select(trans_amount=f"CASE WHEN {trim('trans_type')} IN ('E', 'E2', 'E3') THEN trans_amount ELSE bill_amount END", reason_code=reason)}
FROM resub r WHERE NOT EXISTS (SELECT 1 FROM orig o WHERE o.line_item_bill_id = r.line_item_bill_id)
"""


RESUBMIT_RECONCILE_SQL = _resubmit_sql()
