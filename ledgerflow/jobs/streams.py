"""Streaming jobs over a landing folder, restartable from saved progress.

Each job keeps its sink and checkpoint under the output root, keyed by
the source it reads, so calling it again resumes where the previous run
stopped: files already consumed are not read again and the result is
the same.
"""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import DataFrame, SparkSession

from ledgerflow.plans.validation import TEST_ACCOUNT_MARKER
from ledgerflow.sources.payout_lines import LAYOUTS
from ledgerflow.sources.sinks import output_root
from ledgerflow.sources.tables import table_path
from ledgerflow.streaming import address_history, control_totals, landing


def _home(spark: SparkSession, name: str, source: str) -> str:
    key = hashlib.sha256(source.encode()).hexdigest()[:16]
    return os.path.join(output_root(spark), "streams", name, key)


def run_landing_file_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    source = table_path(data_dir, "payout_feed_lines")
    home = _home(spark, "landing", source)
    sink, ckpt = os.path.join(home, "lines"), os.path.join(home, "checkpoint")
    landing.run_landing_ingest(spark, source, sink, ckpt)
    return spark.read.parquet(sink).select(*[n for n, _ in landing.LANDED_LINE])


LANDING_FILE_STREAM_SQL = """
SELECT feed, file_name, line_no, line, run_dt FROM payout_feed_lines
QUALIFY row_number() OVER (PARTITION BY file_name, line_no) = 1
"""


def run_control_totals_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    source = table_path(data_dir, "billing_extract")
    home = _home(spark, "control_totals", source)
    control_totals.run_control_totals_stream(spark, source, os.path.join(home, "totals"),
                                             os.path.join(home, "checkpoint"))
    return control_totals.current_totals(spark, os.path.join(home, "totals"))


CONTROL_TOTALS_STREAM_SQL = f"""
SELECT run_dt, lineitem, trans_type, count(global_acct_id) AS row_count,
       CAST(sum(CAST(trans_amount AS DECIMAL(18,4))) * 0.01 AS DECIMAL(20,2)) AS sum_trans_amt
FROM billing_extract
WHERE global_acct_id IS NOT NULL AND NOT contains(upper(global_acct_id), '{TEST_ACCOUNT_MARKER}')
  AND (lineitem = '117' AND trans_type = 'R') IS NOT NULL
GROUP BY run_dt, lineitem, trans_type
"""


def run_payout_address_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which payout addresses and offer currencies were valid when."""
    source = table_path(data_dir, "payout_feed_lines")
    home = _home(spark, "payout_addresses", source)
    address_history.run_address_history_stream(spark, source, os.path.join(home, "said"),
                                               os.path.join(home, "checkpoint"))
    return address_history.address_history(spark, os.path.join(home, "said"))


def _address_history_sql() -> str:
    arms = []
    for feed in address_history.FEEDS:
        layout = LAYOUTS[feed]
        numbers = " AND ".join([f"(f[{layout.fields.index(name) + 1}] = '' OR regexp_full_match("
                                f"f[{layout.fields.index(name) + 1}], '-?[0-9]+(\\.[0-9]+)?'))" for name in layout.ids] or ["TRUE"])
        key = "CAST(trunc(TRY_CAST(nullif(f[1], '') AS DECIMAL(38,4))) AS BIGINT)" if layout.fields[0] in layout.ids else "nullif(f[1], '')"
        arms.append(f"SELECT feed, CAST({key} AS VARCHAR) AS key_value, run_dt, file_name, line_no, "
                    f"f[2:{len(layout.fields)}] AS vals FROM split WHERE feed = '{feed}' AND len(f) >= {len(layout.fields)} AND {numbers}")
    return f"""
WITH split AS (SELECT *, string_split(line, '|') AS f FROM payout_feed_lines WHERE run_dt IS NOT NULL),
said AS (
  SELECT * FROM ({" UNION ALL ".join(arms)}) WHERE key_value IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY feed, key_value, run_dt ORDER BY file_name DESC, line_no DESC) = 1),
changes AS (
  SELECT * FROM said
  QUALIFY vals IS DISTINCT FROM lag(vals) OVER (PARTITION BY feed, key_value ORDER BY run_dt))
SELECT feed, key_value, run_dt AS from_dt,
       lead(run_dt) OVER (PARTITION BY feed, key_value ORDER BY run_dt) AS to_dt, vals AS "values"
FROM changes
"""


PAYOUT_ADDRESS_HISTORY_SQL = _address_history_sql()
