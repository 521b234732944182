"""The dated history of payout addresses and offer currencies."""

import datetime as dt
import os
import random

from table_comparison import assert_same_rows
from pyspark.sql import functions as F
from ledgerflow.jobs import streams as jobs
from ledgerflow.plans.payouts import payout_inputs
from ledgerflow.sources.tables import read_table
from ledgerflow.streaming import address_history as addresses

DAY = dt.date(2026, 2, 1)


def test_matches_sql_and_resumes(spark, data_dir):
    sql = f"SELECT * REPLACE (array_to_string(\"values\", '|') AS \"values\") FROM ({jobs.PAYOUT_ADDRESS_HISTORY_SQL})"
    for _ in range(2):
        found = jobs.run_payout_address_history(spark, data_dir).withColumn("values", F.concat_ws("|", "values"))
        assert assert_same_rows(found, sql, data_dir, ["feed", "key_value", "from_dt", "to_dt", "values"]) > 0


def test_any_order_gives_the_newest_line_of_each_day(spark, tmp_path):
    # Made-up currencies of six offers over ten days, landing in mixed order.
    pick, lines = random.Random(2), []
    for number in range(60):
        lines.append(("OFFER_CURRENCY", f"f{pick.randrange(3)}", number, f"{pick.randrange(6)}.0|{pick.choice('AB')}||more",
                      DAY + dt.timedelta(days=pick.randrange(10))))
    lines += [("OFFER_CURRENCY", "f0", 90, "|A|", DAY), ("OFFER_CURRENCY", "f0", 91, "1|A", DAY), ("OFFER_CURRENCY", "f0", 92, None, DAY)]
    incoming, root, checkpoint = (str(tmp_path / name) for name in ("in", "said", "checkpoint"))
    for part in range(3):
        spark.createDataFrame(lines[part::3], "feed string, file_name string, line_no long, line string, run_dt date").coalesce(1).write.parquet(
            os.path.join(incoming, str(part)))
        addresses.run_address_history_stream(spark, incoming + "/*", root, checkpoint)
    stretches = addresses.address_history(spark, root).collect()
    for offer in range(6):
        own = [row for row in stretches if row.key_value == str(offer)]
        for day in (DAY + dt.timedelta(days=i) for i in range(11)):
            known = [(line[4], line[1], line[2], line[3].split("|")[1:3]) for line in lines[:60] if line[3][0] == str(offer) and line[4] <= day]
            valid = [row["values"] for row in own if row.from_dt <= day and (row.to_dt is None or day < row.to_dt)]
            assert valid == ([max(known)[3]] if known else [])
    ordered = sorted((row.key_value, row.from_dt, row["values"]) for row in stretches)
    assert all(a[0] != b[0] or a[2] != b[2] for a, b in zip(ordered, ordered[1:]))


def test_history_gives_the_addresses_that_a_scan_of_all_lines_gives(spark, data_dir):
    lines, history = read_table(spark, data_dir, "payout_feed_lines"), jobs.run_payout_address_history(spark, data_dir)
    for day in ("2026-02-03", "2026-02-14"):
        scanned, kept = payout_inputs(lines, day), payout_inputs(lines, day, addresses.lines_valid_on(history, day))
        for name, key in (("synd_address", "global_acct_id"), ("payable_address", "global_acct_id"), ("offer_currency", "offer_id")):
            a, b = (getattr(inputs, name).drop("file_name", "line_no", "run_dt").where(f"{key} IS NOT NULL") for inputs in (scanned, kept))
            assert sorted(map(str, a.collect())) == sorted(map(str, b.collect()))
