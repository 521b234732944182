"""Payout landing lines, method map, payout extract and dimension load."""

import pytest
from pyspark.sql import functions as F

from table_comparison import assert_same_rows, ddl_of, parse_ddl
from ledgerflow.jobs import payouts as jobs
from ledgerflow.schemas import EXTRACT
from ledgerflow.sources import dimensions, payout_lines

CASES = {
    "payout_feed_parse": (jobs.run_payout_feed_parse, jobs.PAYOUT_FEED_PARSE_SQL),
    "payout_line_quarantine": (jobs.run_payout_line_quarantine, jobs.PAYOUT_LINE_QUARANTINE_SQL),
    "payout_method_map": (jobs.run_payout_method_map, jobs.PAYOUT_METHOD_MAP_SQL),
    "dimension_feed_load": (jobs.run_dimension_feed_load, jobs.DIMENSION_FEED_LOAD_SQL),
}


@pytest.mark.parametrize("name", sorted(CASES))
def test_payouts_match_sql(spark, data_dir, name):
    job, sql = CASES[name]
    assert assert_same_rows(job(spark, data_dir), sql, data_dir) > 0


def test_parse_layout(spark, data_dir):
    df = jobs.run_payout_feed_parse(spark, data_dir)
    assert ddl_of(df) == parse_ddl(
        "feed string, file_name string, line_no bigint, run_dt date, global_acct_id string, "
        "offer_id bigint, obi_acct string, payment_reference_id string, payment_method_id string, "
        "transaction_type string, billed_dt string, charge_amount decimal(18,4), "
        "billed_amount decimal(18,4), paid_amount decimal(18,4), trans_amount decimal(18,4), "
        "tax_amount decimal(18,4), ppv_id string, trans_applied_dt string, bill_id string, "
        "business_unit_id string, paid_dt string, valid boolean")


def test_parse_rules(spark):
    # Made-up landed lines covering both separators, a short line, an extra
    # field, a float-formatted id and an unreadable amount.
    good = "{^}".join(["g1", "499.0", "acct", "ref", "Method 1", "P", "2026-02-01 00:00:00",
                       "10", "20", "30", "40", "5", "21", "2026-02-01 01:00:00", "b1", "7", ""])
    rows = [("SP1", "f", 1, good), ("SP1", "f", 2, "a|b|c"),
            ("SX", "f", 3, good.replace("{^}", "|") + "|extra"),
            ("SD", "f", 4, good.replace("40", "12a")), ("SB", "f", 5, "x|y")]
    lines = spark.createDataFrame(rows, "feed string, file_name string, line_no bigint, "
                                        "line string").withColumn("run_dt", F.current_date())
    parsed = {r["line_no"]: r for r in payout_lines.parse_feed(lines, payout_lines.SP_FEEDS)
              .collect()}
    assert parsed[1]["valid"] and parsed[1]["offer_id"] == 499 and parsed[1]["paid_dt"] is None
    assert not parsed[2]["valid"] and parsed[3]["valid"]
    assert not parsed[4]["valid"] and parsed[4]["trans_amount"] is None
    bad = {r["line_no"]: r["reason"] for r in payout_lines.quarantine(lines).collect()}
    assert bad == {2: "short", 4: "bad_number", 5: "short"}


def test_payout_extract(spark, data_dir):
    from ledgerflow.plans import payouts
    from ledgerflow.sources.dimensions import Dimensions
    from ledgerflow.sources.tables import read_table
    assert [c for c, _ in ddl_of(jobs.run_payout_extract(spark, data_dir))] == [
        c for c, _ in EXTRACT]
    df = payouts.payout_extract(read_table(spark, data_dir, "payout_feed_lines"),
                                Dimensions(read_table(spark, data_dir, "dim_feed_lines")))
    rows = df.collect()
    assert rows, "payout extract is empty"
    for r in rows:
        for c in ["paid_amount", "trans_amount", "tax_amount", "adjust_amount"]:
            assert r[c] is None or r[c] >= 0
        assert r["pm_acct_num"] == "111111" and r["routing_number"] == "-1"


def test_payout_rollup_keeps_every_payout_row(spark, data_dir):
    from ledgerflow.plans import payouts
    from ledgerflow.sources.dimensions import Dimensions
    from ledgerflow.sources.tables import read_table
    lines = read_table(spark, data_dir, "payout_feed_lines")
    inputs = payouts.payout_inputs(lines)
    conformed = payouts.conform_payouts(inputs, Dimensions(read_table(spark, data_dir,
                                                                      "dim_feed_lines")))
    rolled = payouts.payout_rollup(conformed, inputs.payable_address, inputs.offer_currency,
                                   count_col="source_rows")
    # Every payout row is counted once (address and currency lookups may
    # repeat a group when they hold several rows for one key).
    per_group = rolled.dropDuplicates(["obi_acct", "trans_type", "pm_id", "billed_dt",
                                       "result_code", "reason_code", "lineitem"])
    assert per_group.agg(F.sum("source_rows")).first()[0] == conformed.count()


def test_dimension_tables_typed(spark, data_dir):
    from ledgerflow.sources.tables import read_table
    dims = dimensions.Dimensions(read_table(spark, data_dir, "dim_feed_lines"))
    for feed in dimensions.DATED_FEEDS:
        types = dict(dims.table(feed).dtypes)
        assert types["effective_date"] == "date" and types["expiration_date"] == "date"
    assert "cash_flow_type" not in dims.table("lineitem").columns
    assert len(dimensions.DATED_FEEDS) == 10
    counts = {r["feed"]: r["rows_loaded"] for r in jobs.run_dimension_feed_load(spark, data_dir)
              .collect()}
    assert len(counts) == 19
    assert dims.table("currency").count() == counts["currency"]


def test_dropped_lines_are_explained(spark, data_dir):
    from ledgerflow.plans import payouts
    from ledgerflow.sources.dimensions import Dimensions
    from ledgerflow.sources.tables import read_table
    lines = read_table(spark, data_dir, "payout_feed_lines")
    inputs = payouts.payout_inputs(lines)
    conformed = payouts.conform_payouts_with_drops(
        inputs, Dimensions(read_table(spark, data_dir, "dim_feed_lines")))
    kept = conformed.rows.count()
    lost = conformed.dropped.select("file_name", "line_no").distinct().count()
    valid = inputs.sb.count() + inputs.sg.count() + inputs.partner.count()
    # Each valid line is either kept (possibly several times) or explained.
    assert lost <= valid and (kept > 0 or lost == valid)
    reasons = {r.reason for r in conformed.dropped.select("reason").distinct().collect()}
    assert reasons <= {"no_syndication_address", "no_method_mapping", "no_offer_line_item",
                       "zero_bill_amount", "no_business_unit_line_item",
                       "no_method"}


def test_partner_payouts_find_method_and_newest_address(spark):
    # Made-up dimension and payout lines: a method by description and by id, and an address that has changed.
    from ledgerflow.plans import payouts
    from ledgerflow.sources.dimensions import Dimensions
    dims = Dimensions(spark.createDataFrame(
        [("pm_mapping", 1, "5|77|Wire"), ("bu_line_item", 1, "9|117"), ("offer_line_item", 1, "499|117|x")],
        "feed string, line_no bigint, line string"))
    sp = "g1|499|acct|ref|{}|P|2026-02-02 00:00:00|100|200|-300|-400|-50|-1|2026-02-02 01:00:00|b1|9|"
    address = "g1|{}|B|1|e@example.com|Street 1|City|ST|123|US"
    rows = [("SP1", "f", 1, sp.format("Wire"), 2), ("SX", "f", 2, sp.format("77"), 2), ("SX", "f", 3, sp.format("78"), 2),
            ("SD", "f", 4, sp.format("Wire"), 1), ("PAYABLE_ADDR", "f", 5, address.format("Old"), 1),
            ("PAYABLE_ADDR", "f", 6, address.format("New"), 2), ("PAYABLE_ADDR", "f", 7, address.format("Later"), 3),
            ("OFFER_CURRENCY", "f", 8, "499|826|GB", 1)]
    lines = spark.createDataFrame([(*row[:4], f"2026-02-0{row[4]}") for row in rows],
                                  "feed string, file_name string, line_no bigint, line string, run_dt string")
    lines = lines.withColumn("run_dt", F.to_date("run_dt"))
    found = payouts.payout_extract(lines, dims, "2026-02-02").collect()
    assert len(found) == 1
    row = found[0]
    assert (row.pm_id, row.lineitem, row.charge_amount, row.paid_amount, row.trans_amount, row.tax_amount) == ("77", "117", 20, 60, 80, 10)
    assert (row.first_name, row.iso_currency_id, row.bid, row.ppv_id, row.cycle) == ("New", "826", "3", "0", "-1")
    conformed = payouts.conform_payouts_with_drops(payouts.payout_inputs(lines, "2026-02-02"), dims)
    lost = conformed.dropped.collect()
    assert conformed.unaddressed.count() == 0
    unknown = payouts.payout_inputs(lines.where("feed != 'PAYABLE_ADDR'"), "2026-02-02")
    missing = payouts.conform_payouts_with_drops(unknown, dims).unaddressed.collect()
    assert sorted((r.line_no, r.reason) for r in missing) == [(1, "no_payable_address"), (2, "no_payable_address")]
    assert [(r.line_no, r.reason) for r in lost] == [(3, "no_method")]
