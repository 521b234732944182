"""Partner payout flow (stage 02): eight feeds to extract rows.

``conform_payouts`` maps the SB, SG and six partner-shaped feeds to one
payout layout through inner lookups (syndication address, method map and
line-item maps), ``payout_rollup`` rolls them up per payee, type, method,
billed date, result, reason and line item, fixes signs and adds the
payable address and the offer's currency, giving extract rows.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerflow.functions.dates import text_timestamp
from ledgerflow.functions.text import ctl_trim, substr0, whole_number
from ledgerflow.operators.grouping import rollup_with_representative
from ledgerflow.operators.windows import ASC, DESC, top_per_group
from ledgerflow.schemas import EXTRACT
from ledgerflow.sources.dimensions import Dimensions
from ledgerflow.sources.payout_lines import SP_FEEDS, parse_feed
from ledgerflow.sources.tables import as_date, for_day

# SB payouts are booked to vendor 24 for payment type 8, else vendor 21.
SB_TYPE_VENDOR = ("8", "24", "21")
# Partner-shaped feeds land amounts in tenths of a cent.
PARTNER_AMOUNT_DIVISOR = 10
DEFAULT_CURRENCY = "840"
# Country whose offers book to business 3; all others book to business 1.
GB_COUNTRY, GB_BID, DEFAULT_BID = "GB", "3", "1"

PAYOUT_COLUMNS = [
    "bid", "sid", "guid", "offer_id", "obi_acct", "iso_currency_id", "payment_ref_id",
    "ar_payment_method_id", "pm_id", "cycle", "billed_dt", "trans_type", "retry_cnt",
    "result_code", "reason_code", "lineitem", "charge_amt", "bill_amt", "paid_amt", "trans_amt",
    "tax_amt", "trans_source_id", "ppv_id", "nb_reason_code", "nb_amt", "processing_division",
    "trans_apply_dt", "adjust_amt", "balance_id", "bill_id", "resub_flg", "write_off_source",
    "write_off_reason_cd", "city", "state", "zipcode", "country_code", "first_name",
    "last_name", "email_address", "phone_number", "street", "paid_dt",
]
MONEY = "decimal(18,4)"


def payout_method_map(dims: Dimensions) -> DataFrame:
    """Highest portal method id per method description."""
    pm = dims.table("pm_mapping")
    return (pm.select("description", whole_number("portal_pm_id").alias("portal_pm_id"))
            .where(F.col("description").isNotNull() & F.col("portal_pm_id").isNotNull())
            .groupBy("description").agg(F.max("portal_pm_id").alias("portal_pm_id")))


def _payout(df: DataFrame, **exprs) -> DataFrame:
    common = {"bid": F.lit("1"), "sid": F.lit("2"), "ar_payment_method_id": F.lit("-1"),
              "retry_cnt": F.lit("0"), "result_code": F.lit("A"), "reason_code": F.lit("100"),
              "trans_source_id": F.lit("OBI_AR"), "processing_division": F.lit("-1"),
              "resub_flg": F.lit("N"), "write_off_reason_cd": F.lit("-1"),
              "charge_amt": F.lit(0), "bill_amt": F.lit(0), "paid_amt": F.lit(0),
              "tax_amt": F.lit(0), "nb_amt": F.lit(0), "adjust_amt": F.lit(0),
              "balance_id": F.lit("-1")}
    common.update(exprs)
    cols = []
    for name in PAYOUT_COLUMNS:
        expr = common.get(name, F.lit(None))
        expr = F.col(expr) if isinstance(expr, str) else expr
        if name.endswith("_amt"):
            expr = expr.cast(MONEY)
        elif name == "offer_id":
            expr = expr.cast("bigint")
        else:
            expr = expr.cast("string")
        cols.append(expr.alias(name))
    return df.select(*cols)


@dataclass
class PayoutInputs:
    sb: DataFrame
    sg: DataFrame
    partner: DataFrame
    synd_address: DataFrame
    payable_address: DataFrame
    offer_currency: DataFrame


def payout_inputs(lines: DataFrame, day=None, known: DataFrame | None = None) -> PayoutInputs:
    """Valid typed rows of each payout feed for ``day`` (all days without one).

    Addresses and currencies land on the day they change, not every day: of
    all lines up to ``day``, the newest one per account or offer counts.
    ``known`` holds these lines if they have been gathered before, so that only
    the day itself is read.
    """
    due = lines if day is None else for_day(lines, day)
    if known is None:
        known = lines if day is None else lines.where(F.col("run_dt") <= F.lit(as_date(day)))

    def valid(rows, feeds):
        return parse_feed(rows, feeds).where("valid").drop("valid", "reason")

    def newest(feed, key):
        return top_per_group(valid(known, [feed]), [key], [("run_dt", DESC), ("file_name", DESC), ("line_no", DESC)])
    return PayoutInputs(valid(due, ["SB"]), valid(due, ["SG"]), valid(due, SP_FEEDS), newest("SYND_ADDR", "global_acct_id"),
                        newest("PAYABLE_ADDR", "global_acct_id"), newest("OFFER_CURRENCY", "offer_id"))


@dataclass
class ConformedPayouts:
    rows: DataFrame      # payouts in the payout layout
    dropped: DataFrame   # (feed, file_name, line_no, reason) of lines lost to a lookup
    unaddressed: DataFrame   # the same of payouts whose account has no payable address


def _hit(df: DataFrame, name: str) -> DataFrame:
    return df.withColumn(name, F.lit(True))


def _first_miss(checks: list[tuple[str, str]]):
    """The reason of the first lookup a row missed, or null."""
    reason = F.lit(None).cast("string")
    for flag, why in reversed(checks):
        reason = F.when(F.col(flag).isNull(), F.lit(why)).otherwise(reason)
    return reason


def conform_payouts_with_drops(inputs: PayoutInputs, dims: Dimensions) -> ConformedPayouts:
    """SB, SG and partner payouts in one layout, plus the lines each lookup lost.

    Every lookup is an inner match: a line without a syndication address,
    method mapping, offer or business-unit line item (or an SB line with a
    zero or missing bill amount) is not a payout.  Such lines are reported
    with the first lookup they missed instead of vanishing.  Payouts to an account
    without a payable address stay in the rows and are listed as well.
    """
    methods = payout_method_map(dims)
    pm = _hit(dims.lookup("pm_mapping").select(F.col("billing_pm_id").alias("_pm_key"),
                                               F.col("portal_pm_id").alias("_pm_portal")), "_pm_hit")
    offers = _hit(dims.lookup("offer_line_item").select(
        F.col("offer_id").alias("_offer_key"), F.col("line_item_id").alias("_offer_li")), "_of_hit")
    units = _hit(dims.lookup("bu_line_item").select(
        F.col("business_unit_id").alias("_bu_key"), F.col("lineitem").alias("_bu_li")), "_bu_hit")
    by_desc = F.broadcast(methods) if dims.is_small("pm_mapping") else methods
    by_desc = by_desc.select(F.col("description").alias("_md"), F.col("portal_pm_id").alias("_mp_desc"))
    known_ids = dims.lookup("pm_mapping").select(whole_number("portal_pm_id").alias("_mp_id")).distinct()

    def with_method(df: DataFrame) -> DataFrame:
        """``_mp``: the method by its description, else a number that is a known method id."""
        found = (df.join(by_desc, F.col("payment_method_id") == F.col("_md"), "left")
                 .join(known_ids, whole_number("payment_method_id") == F.col("_mp_id"), "left"))
        return found.withColumn("_mp", F.coalesce("_mp_desc", "_mp_id"))

    synd = _hit(inputs.synd_address.select(
        F.col("global_acct_id").alias("_sa_acct"), F.col("payment_type").alias("_sa_type"),
        F.col("offer_id").alias("_sa_offer"),
        *[F.col(c).alias(f"_sa_{c}") for c in ["first_name", "last_name", "email_address",
                                                "phone_number", "street", "city", "state",
                                                "zipcode", "country_code"]]), "_sa_hit")
    sb = (inputs.sb.join(synd, F.col("global_acct_id") == F.col("_sa_acct"), "left")
          .join(pm, F.col("_sa_type") == F.col("_pm_key"), "left")
          .join(offers, F.col("_sa_offer").cast("string") == F.col("_offer_key"), "left")
          .withColumn("_bill_ok", F.when(F.col("bill_amt") != 0, F.lit(True))))
    sb = sb.withColumn("_reason", _first_miss([
        ("_sa_hit", "no_syndication_address"), ("_pm_hit", "no_method_mapping"),
        ("_of_hit", "no_offer_line_item"), ("_bill_ok", "zero_bill_amount")]))
    vendor_type, vendor_yes, vendor_no = SB_TYPE_VENDOR
    sb_rows = _payout(
        sb.where(F.col("_reason").isNull()), guid="global_acct_id", offer_id="offer_id",
        obi_acct="obi_acct",
        iso_currency_id=F.coalesce(ctl_trim("iso_currency_id"), F.lit(DEFAULT_CURRENCY)),
        pm_id="_pm_portal", cycle=substr0("billed_dt", 8, 10), billed_dt="billed_dt",
        trans_type="trans_type", lineitem="_offer_li", charge_amt="charge_amt",
        bill_amt="bill_amt", trans_amt="trans_amt",
        ppv_id=F.when(F.col("_sa_type") == vendor_type, vendor_yes).otherwise(vendor_no),
        trans_apply_dt="trans_apply_dt", balance_id="balance_id", bill_id="bill_id",
        **{c: f"_sa_{c}" for c in ["city", "state", "zipcode", "country_code", "first_name",
                                   "last_name", "email_address", "phone_number", "street"]})

    unit_checks = [("_bu_hit", "no_business_unit_line_item"), ("_mp", "no_method")]
    sg = (with_method(inputs.sg.join(units, F.col("business_unit_id") == F.col("_bu_key"), "left"))
          .withColumn("_reason", _first_miss(unit_checks)))
    sg_rows = _payout(
        sg.where(F.col("_reason").isNull()), guid="guid", offer_id="offer_id",
        obi_acct="obi_acct", iso_currency_id=F.lit(DEFAULT_CURRENCY),
        pm_id="_mp", cycle=substr0("billed_dt", 8, 10), billed_dt="billed_dt",
        trans_type="trans_type", lineitem="_bu_li", trans_amt="trans_amt", ppv_id="ppv_id",
        trans_apply_dt="trans_apply_dt", adjust_amt="adjust_amt", bill_id="bill_id",
        paid_dt="paid_dt")

    sp = (with_method(inputs.partner.join(units, F.col("business_unit_id") == F.col("_bu_key"), "left"))
          .withColumn("_reason", _first_miss(unit_checks)))

    def tenth(c):
        return F.col(c) / F.lit(PARTNER_AMOUNT_DIVISOR)
    sp_rows = _payout(
        sp.where(F.col("_reason").isNull()), guid="global_acct_id", offer_id="offer_id",
        obi_acct="obi_acct", iso_currency_id=F.lit(DEFAULT_CURRENCY),
        payment_ref_id="payment_reference_id",
        pm_id="_mp", cycle=F.lit("-1"), billed_dt="billed_dt", trans_type="transaction_type",
        lineitem="_bu_li", charge_amt=tenth("charge_amount"), bill_amt=tenth("billed_amount"),
        paid_amt=tenth("paid_amount"), trans_amt=tenth("trans_amount"),
        tax_amt=tenth("tax_amount"), ppv_id="ppv_id", trans_apply_dt="trans_applied_dt",
        bill_id="bill_id", paid_dt="paid_dt")
    payable = inputs.payable_address.select(F.col("global_acct_id").alias("_pa_acct"))
    dropped, unaddressed = [], []
    for part, account in ((sb, "global_acct_id"), (sg, "guid"), (sp, "global_acct_id")):
        line = ["feed", "file_name", "line_no"]
        dropped.append(part.where(F.col("_reason").isNotNull()).select(*line, F.col("_reason").alias("reason")).distinct())
        unaddressed.append(part.where(F.col("_reason").isNull()).join(payable, F.col(account) == F.col("_pa_acct"), "left_anti")
                           .select(*line, F.lit("no_payable_address").alias("reason")).distinct())
    return ConformedPayouts(sb_rows.unionByName(sg_rows).unionByName(sp_rows),
                            reduce(DataFrame.unionByName, dropped), reduce(DataFrame.unionByName, unaddressed))


def conform_payouts(inputs: PayoutInputs, dims: Dimensions) -> DataFrame:
    """SB, SG and partner payouts in one payout layout (inner lookups)."""
    return conform_payouts_with_drops(inputs, dims).rows


ROLLUP_KEYS = ["obi_acct", "trans_type", "pm_id", "billed_dt", "result_code", "reason_code",
               "lineitem"]
ROLLUP_SUMS = ["charge_amt", "bill_amt", "paid_amt", "trans_amt", "tax_amt", "adjust_amt"]


def _blank_sentinel(c):
    return F.when(F.col(c) == "-1", F.lit(None)).otherwise(F.col(c))


def payout_rollup(payouts: DataFrame, payable_address: DataFrame,
                  offer_currency: DataFrame, count_col: str | None = None) -> DataFrame:
    """Roll payouts up, fix signs, add payable address and currency.

    One row per (payee account, type, method, billed date, result,
    reason, line item): six amounts summed, the earliest applied row
    representing the rest.  Paid, transaction, tax and adjustment become
    magnitudes after summing; charge and bill keep their sign.
    """
    carry = [c for c in PAYOUT_COLUMNS if c not in ROLLUP_KEYS + ROLLUP_SUMS]
    rolled = rollup_with_representative(
        payouts.withColumn("_applied_ts", text_timestamp("trans_apply_dt")), ROLLUP_KEYS,
        {c: F.col(c) for c in ROLLUP_SUMS}, order=[("_applied_ts", ASC)], carry=carry,
        count_col=count_col)
    addr = payable_address.select(
        F.col("global_acct_id").alias("_pa_acct"),
        *[F.col(c).alias(f"_pa_{c}") for c in ["first_name", "last_name", "phone_number",
                                                "email_address", "street_address", "city",
                                                "state", "zip", "country_code"]])
    with_addr = rolled.join(addr, F.col("guid") == F.col("_pa_acct"), "left")
    cur = offer_currency.select(F.col("offer_id").alias("_oc_offer"),
                                F.col("iso_currency_id").alias("_oc_iso"),
                                F.col("country_code").alias("_oc_country"))
    rows = with_addr.join(cur, F.col("offer_id") == F.col("_oc_offer"), "left")
    country = ctl_trim("_oc_country")
    out = {
        "bid": F.when(country == GB_COUNTRY, GB_BID).when(F.col("_oc_offer").isNotNull(), DEFAULT_BID),
        "sid": F.col("sid"), "global_acct_id": F.col("guid"), "obi_acct": F.col("obi_acct"),
        "ar_payment_method_id": F.coalesce("ar_payment_method_id", F.lit("-1")),
        "pm_id": F.col("pm_id"), "pm_acct_num": F.lit("111111"), "routing_number": F.lit("-1"),
        "cycle": whole_number("cycle").cast("string"),
        "billed_dt": text_timestamp("billed_dt"), "trans_type": F.col("trans_type"),
        "retry_count": F.col("retry_cnt"), "result_code": F.col("result_code"),
        "reason_code": _blank_sentinel("reason_code"), "lineitem": F.col("lineitem"),
        "charge_amount": F.col("charge_amt"), "bill_amount": F.col("bill_amt"),
        "paid_amount": F.abs("paid_amt"), "trans_amount": F.abs("trans_amt"),
        "tax_amount": F.abs("tax_amt"),
        "trans_source_id": F.coalesce(ctl_trim("trans_source_id"), F.lit("OBI_AR")),
        "ppv_id": F.when(F.col("ppv_id") == "-1", F.lit("0")).otherwise(F.col("ppv_id")),
        "nb_reason_code": _blank_sentinel("nb_reason_code"), "nb_amount": F.abs("nb_amt"),
        "processing_division": F.col("processing_division"),
        "trans_apply_dt": text_timestamp("trans_apply_dt"), "adjust_amount": F.abs("adjust_amt"),
        "line_item_balance_id": whole_number("balance_id"),
        "line_item_bill_id": whole_number("bill_id"), "resub_flg": F.col("resub_flg"),
        "write_off_source": F.col("write_off_source"),
        "write_off_reason_cd": _blank_sentinel("write_off_reason_cd"),
        "city": ctl_trim("_pa_city"), "state": ctl_trim("_pa_state"), "zipcode": ctl_trim("_pa_zip"),
        "country_code": ctl_trim("_pa_country_code"), "iso_currency_id": F.col("_oc_iso"),
        "origin_of_sales": F.lit("-1"), "paid_dt": text_timestamp("paid_dt"),
        "first_name": ctl_trim("_pa_first_name"), "last_name": ctl_trim("_pa_last_name"),
        "email_address": ctl_trim("_pa_email_address"),
        "phone_number": ctl_trim("_pa_phone_number"),
        "street": ctl_trim("_pa_street_address"), "payment_ref_id": F.col("payment_ref_id"),
        "ext_transaction_id": F.lit(None), "ext_transaction_init_dt": F.lit(None),
    }
    cols = [out[n].cast(t).alias(n) for n, t in EXTRACT]
    return rows.select(*cols, *([F.col(count_col)] if count_col else []))


def payout_extract(lines: DataFrame, dims: Dimensions, day=None) -> DataFrame:
    """Stage 02: the day's payout lines as rolled-up extract rows."""
    inputs = payout_inputs(lines, day)
    return payout_rollup(conform_payouts(inputs, dims), inputs.payable_address,
                         inputs.offer_currency)
