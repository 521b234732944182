"""Jobs of the ledger stage and its rejects, with their DuckDB statements."""

from __future__ import annotations

import os
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.jobs.sqltext import feed_cte, latest_day, money, trim
from ledgerflow.operators.rowid import with_row_id
from ledgerflow.plans import backfill, ledger, reject_repair
from ledgerflow.schemas import EXTRACT, RECYCLE, names
from ledgerflow.sources.dimensions import Dimensions
from ledgerflow.sources.recycle import latest_recycle_day, read_previous_segment
from ledgerflow.sources.sinks import output_root, publish, write_segments
from ledgerflow.sources.tables import for_day, latest_run_day, read_table, table_path

DAY = latest_day()


def _inputs(spark: SparkSession, data_dir: str):
    extract = read_table(spark, data_dir, "billing_extract")
    day = latest_run_day(extract)
    recycled = read_previous_segment(spark, table_path(data_dir, "recycle_queue"), day)
    dims = Dimensions(read_table(spark, data_dir, "dim_feed_lines"))
    return for_day(extract, day).select(*names(EXTRACT)), recycled, dims, day


def run_recycle_restart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recycle rows due on the newest run day (empty when there are none)."""
    path = table_path(data_dir, "recycle_queue")
    return read_previous_segment(spark, path, latest_recycle_day(spark, path))


RECYCLE_RESTART_SQL = f"""
SELECT {", ".join(names(RECYCLE))} FROM recycle_queue
WHERE run_dt = {latest_day('recycle_queue')}
"""


def run_stage_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    extract, recycled, _, day = _inputs(spark, data_dir)
    return ledger.stage_facts(extract, recycled, day)


def _stage_sql() -> str:
    def default(c, v):
        return f"coalesce({trim(c)}, '{v}')"
    street = ("CASE WHEN ends_with(street, ',') THEN substr(street, 1, length(street) - 1) "
              "ELSE street END")
    mapped = {
        "segment_dt": DAY,
        "global_acct_id": trim("global_acct_id"),
        "payment_acct": default("obi_acct", "-1"),
        "payment_method_id": "pm_id",
        "billed_dt": "strftime(billed_dt, '%Y-%m-%d')",
        "transaction_type": trim("trans_type"),
        "pm_id": (f"CASE WHEN {trim('routing_number')} IS NULL OR {trim('routing_number')} = '' "
                  f"OR {trim('routing_number')} = '-1' THEN pm_acct_num ELSE routing_number END"),
        "billed_amount": "bill_amount",
        "trans_source_id": default("trans_source_id", "OBI_AR"),
        "nb_reason_code_id": default("nb_reason_code", "-1"),
        "processing_division": "regexp_replace(processing_division, '^0+', '')",
        "transaction_applied_dt": "strftime(trans_apply_dt, '%Y-%m-%d')",
        "write_off_source": default("write_off_source", "-1"),
        "write_off_reason_code": default("write_off_reason_cd", "-1"),
        "resub_flag": "resub_flg",
        "currency_id": "iso_currency_id",
        "recycle_count": "0",
        "city": trim("city"), "state": trim("state"), "zip": trim("zipcode"),
        "country_code": default("country_code", "-1"),
        "paid_dt": "strftime(paid_dt, '%Y-%m-%d')",
        "first_name": trim("replace(first_name, chr(10), '')"),
        "last_name": trim("replace(last_name, chr(10), '')"),
        "street": trim(f"replace({street}, chr(10), '')"),
        "ext_transaction_init_dt": "CAST(ext_transaction_init_dt AS VARCHAR)",
    }
    duck = {"date": "DATE", "string": "VARCHAR", "double": "DOUBLE", "bigint": "BIGINT",
            "int": "INTEGER"}
    cols = ", ".join(f"CAST({mapped.get(n, n)} AS {duck[t]}) AS {n}" for n, t in RECYCLE)
    return (f"SELECT {cols} FROM billing_extract WHERE run_dt = {DAY}\n"
            f"UNION ALL\nSELECT {', '.join(names(RECYCLE))} FROM recycle_queue "
            f"WHERE run_dt = {DAY}")


STAGE_FACTS_SQL = _stage_sql()


def run_ledger_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    extract, _, dims, _ = _inputs(spark, data_dir)
    return ledger.extract_ledger_measures(extract, dims)


def _units(c: str, factor: str | None = None) -> str:
    u = f"{money(c)} * 0.01"
    if factor:
        u = f"CAST({factor} AS DECIMAL(18,4)) * ({u})"
    return f"CAST({u} AS DECIMAL(18,4))"


_WHOLE = "CASE WHEN regexp_full_match({c}, '-?[0-9]+(\\.0+)?') THEN TRY_CAST(regexp_extract({c}, '^(-?[0-9]+)', 1) AS BIGINT) END"

LEDGER_MEASURES_SQL = f"""
WITH {feed_cte('line_item_map')}, {feed_cte('obi_billing_config')},
f AS (SELECT *, {trim('trans_type')} AS tt, CAST(trans_apply_dt AS DATE) AS applied
      FROM billing_extract WHERE run_dt = {DAY}),
j AS (
  SELECT f.*, m.billed_factor, m.paid_factor, m.charge_factor, m.adjust_factor, c.subscription_ind
  FROM f JOIN line_item_map m ON m.result_code = f.result_code AND m.trans_type = f.tt
  JOIN obi_billing_config c ON c.lineitem = f.lineitem AND c.bid = f.bid AND c.sid = f.sid
   AND c.effective_date <= f.applied AND f.applied < c.expiration_date)
SELECT line_item_balance_id, line_item_bill_id, result_code, trans_type, lineitem, bid, sid,
  CASE WHEN {trim('subscription_ind')} = '1'
       THEN CAST(strftime(CAST(billed_dt AS DATE) - INTERVAL 1 DAY, '%Y%m') AS BIGINT) * 100
            + {_WHOLE.format(c='cycle')}
       ELSE CAST(strftime(billed_dt, '%Y%m%d') AS BIGINT) END AS billkey,
  CASE WHEN {trim('lineitem')} IN ('1', '6') AND {trim('sid')} = '2' AND {trim('bid')} = '1' THEN '2001'
       WHEN {trim('sid')} = '2' AND {trim('bid')} = '1' THEN '492'
       ELSE CAST(TRY_CAST({trim('sid')} AS INTEGER) * 1000 + TRY_CAST({trim('bid')} AS INTEGER) AS VARCHAR)
  END AS gl_segment,
  {_units('charge_amount', 'charge_factor')} AS charge_amount,
  {_units('bill_amount', 'billed_factor')} AS billed_amount,
  {_units('adjust_amount', 'adjust_factor')} AS adjust_amount,
  {_units('trans_amount', 'paid_factor')} AS paid_amount,
  {_units('trans_amount')} AS trans_amount,
  {_units('nb_amount')} AS nb_amount,
  {_units('tax_amount')} AS tax_amount,
  CASE WHEN write_off_reason_cd IN ('951', '954') THEN '1' ELSE '0' END AS write_off_key,
  coalesce(CAST(paid_dt AS DATE), applied) AS paid_dt
FROM j
"""


def run_lookup_error_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    extract, recycled, dims, day = _inputs(spark, data_dir)
    summary = ledger.lookup_error_summary(ledger.stage_facts(extract, recycled, day), dims)
    return publish(summary, "lookup_error_summary", day)


LOOKUP_ERROR_SUMMARY_SQL = f"""
WITH {feed_cte('line_item_map')}, staged AS ({STAGE_FACTS_SQL})
SELECT segment_dt, transaction_type, lineitem, result_code,
       CAST(sum({money('trans_amount')}) * 0.01 AS DECIMAL(20,2)) AS total_trans_amount,
       count(*) AS total_record_count
FROM staged s
WHERE NOT EXISTS (SELECT 1 FROM line_item_map m
                  WHERE m.result_code = s.result_code AND m.trans_type = s.transaction_type)
GROUP BY segment_dt, transaction_type, lineitem, result_code
"""


def run_ledger_grain_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    return ledger.ledger_grain_rollup(read_table(spark, data_dir, "billing_extract"))


_GRAIN = ", ".join(ledger.EXTRACT_GRAIN)
LEDGER_GRAIN_ROLLUP_SQL = f"""
WITH r AS (
  SELECT *, row_number() OVER (PARTITION BY {_GRAIN}
      ORDER BY billed_dt DESC NULLS LAST, trans_apply_dt DESC NULLS LAST,
               paid_dt DESC NULLS LAST) AS rn
  FROM billing_extract),
s AS (
  SELECT {_GRAIN},
         {", ".join(f"sum({money(a)} * 0.01) AS {a}" for a in ledger.EXTRACT_AMOUNTS)},
         count(*) AS record_count
  FROM billing_extract GROUP BY {_GRAIN})
SELECT {", ".join("s." + g for g in ledger.EXTRACT_GRAIN)},
       {", ".join(f"CAST(round_even(s.{a}, 2) AS DECIMAL(18,2)) AS {a}" for a in ledger.EXTRACT_AMOUNTS)},
       r.billed_dt, r.trans_apply_dt, r.paid_dt, s.record_count
FROM s JOIN r ON r.rn = 1 AND {" AND ".join(f"r.{g} IS NOT DISTINCT FROM s.{g}" for g in ledger.EXTRACT_GRAIN)}
"""


def run_dated_dimension_resolve(spark: SparkSession, data_dir: str) -> DataFrame:
    extract, recycled, dims, day = _inputs(spark, data_dir)
    return ledger.dated_dimension_resolve(ledger.stage_facts(extract, recycled, day), dims)


def resolved_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """The newest day's staged rows with their dimension matches."""
    extract, recycled, dims, day = _inputs(spark, data_dir)
    return ledger.resolve_dimensions(ledger.stage_facts(extract, recycled, day), dims)


def _ledger_day(spark: SparkSession, data_dir: str):
    extract, recycled, dims, day = _inputs(spark, data_dir)
    return ledger.build_ledger(extract, recycled, dims, day), day


def run_ledger_fact_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """The day's fact: insert feed and merge feed, labelled by feed."""
    built, day = _ledger_day(spark, data_dir)
    # Both feeds are parts of the same written facts.
    insert = publish(built.feeds.insert, "ledger_insert_feed", day)
    merge = publish(built.feeds.merge, "ledger_merge_feed", day)
    return (insert.withColumn("feed", F.lit("insert"))
            .unionByName(merge.withColumn("feed", F.lit("merge"))))


def run_recycle_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """The newest day's rejected rows, published for the day on which they are due."""
    built, day = _ledger_day(spark, data_dir)
    return publish(built.recycle, "recycle_queue_out", day + timedelta(days=1))


def run_reject_diagnosis(spark: SparkSession, data_dir: str) -> DataFrame:
    built, _ = _ledger_day(spark, data_dir)
    return built.rejects


def run_row_id_assign(spark: SparkSession, data_dir: str) -> DataFrame:
    extract = read_table(spark, data_dir, "billing_extract")
    day = latest_run_day(extract)
    return with_row_id(for_day(extract, day).select(*names(EXTRACT)))


def run_daily_ledger_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every stage for the newest landed day; one row per published dataset."""
    from ledgerflow.plans import daily
    tables = daily.LandingTables(spark, data_dir)
    day = latest_run_day(tables.table("billing_extract"))
    return daily.daily_ledger_run(tables, day, os.path.join(output_root(spark), "daily"))


def run_daily_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ledger rerun for every landed day, rejects tried again on each later one."""
    from ledgerflow.plans import daily
    tables = daily.LandingTables(spark, data_dir)
    return daily.daily_backfill(tables, daily.run_days(tables),
                                os.path.join(output_root(spark), "backfill"))


def run_ledger_account_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Posted totals per ledger id and segment for the newest day."""
    built, _ = _ledger_day(spark, data_dir)
    return ledger.ledger_account_totals(built.feeds)


def run_reject_aging(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rejected rows and amounts per failed check and age for the newest day."""
    built, _ = _ledger_day(spark, data_dir)
    return ledger.reject_aging(built.resolved)


def run_ledger_table_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """The standing ledger table after the facts of every landed day.

    A day's facts are kept as its own segment, which a rerun of the day
    replaces, so they are in the table once.
    """
    extract = read_table(spark, data_dir, "billing_extract")
    days = [row["run_dt"] for row in extract.select("run_dt").distinct().collect()]
    resolved = backfill.resolve_days(extract, read_table(spark, data_dir, "recycle_queue"),
                                     Dimensions(read_table(spark, data_dir, "dim_feed_lines")), days)
    facts, postings = backfill.posted_facts(resolved), os.path.join(output_root(spark), "ledger_postings")
    write_segments(facts, postings, days)
    posted = spark.read.schema(facts.schema).parquet(postings)
    return publish(backfill.ledger_table(posted), "ledger_table", max(days))


def run_dimension_repair_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """The dimension keys that hold back the newest day's rejected rows."""
    dims = Dimensions(read_table(spark, data_dir, "dim_feed_lines"))
    return reject_repair.dimension_repair_list(resolved_day(spark, data_dir), dims)


def run_reject_nearest_version(spark: SparkSession, data_dir: str) -> DataFrame:
    """The nearest dimension version of each of the newest day's rows that miss one by its date."""
    dims = Dimensions(read_table(spark, data_dir, "dim_feed_lines"))
    return reject_repair.reject_nearest_version(resolved_day(spark, data_dir), dims)
