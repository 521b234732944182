"""Ledger stage: staged extract rows to the general-ledger line-item fact.

1. ``stage_facts`` maps the day's extract rows to the recycle layout and
   adds the rejected rows offered again that day.
2. ``resolve_dimensions`` runs every ledger check in one pass: each
   dimension is grouped to one row per key and broadcast, each staged row
   gets the array of its valid matches and a hit flag, and nothing fans
   out yet.  Rows with every gate hit are accepted; the others are
   rejected once each.
3. ``ledger_measures`` fans accepted rows out over their matches and
   computes bill keys, ledger segments and signed amounts in currency
   units.
4. ``ledger_facts`` sums to the fact grain, rounds half-even and tells the
   insert feed (new rows) from the merge feed (recycled rows).
5. ``recycle_rejects`` and ``diagnose_rejects`` turn the rejected rows
   into tomorrow's recycle input and one explanation row per failed check.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass, field
from functools import cached_property, partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerflow.functions.dates import text_date
from ledgerflow.functions.numbers import MONEY, money
from ledgerflow.functions.text import (
    ctl_trim, render_id_list, strip_dot_zero, strip_leading_zeros, whole_number,
)
from ledgerflow.operators.grouping import rollup_with_representative
from ledgerflow.operators.lookups import (
    attach_matches, binned_versions, day_bin, explode_matches, explode_product, grouped_dimension,
)
from ledgerflow.operators.windows import DESC
from ledgerflow.schemas import RECYCLE, conform, names
from ledgerflow.session import checkpoint_dir, written_table
from ledgerflow.sources.dimensions import Dimensions
from ledgerflow.sources.tables import as_date

def _cent() -> Column:
    return F.lit(0.01).cast("decimal(3,2)")


# ---------------------------------------------------------------- staging

def _drop_newlines(c) -> Column:
    return F.regexp_replace(F.col(c) if isinstance(c, str) else c, "\n", "")


def stage_facts(extract: DataFrame, recycled: DataFrame, day) -> DataFrame:
    """The day's extract rows in the recycle layout, plus the recycled rows, which keep their
    own segment date and count."""
    return extract.select(*_staged_columns(F.lit(as_date(day)))).unionByName(conform(recycled, RECYCLE))


def stage_days(extract: DataFrame, recycled: DataFrame) -> DataFrame:
    """``stage_facts`` for every day that either input has, with the day as ``run_dt``."""
    return (extract.select(*_staged_columns(F.col("run_dt")), "run_dt")
            .unionByName(recycled.select(*[F.col(n).cast(t).alias(n) for n, t in RECYCLE], "run_dt")))


def _staged_columns(segment: Column) -> list[Column]:
    """Extract rows in the recycle layout, for the given segment date.

    Codes are trimmed and defaulted, dates cut to ``yyyy-MM-dd``, the
    instrument is the routing number unless it is blank or ``-1`` (then
    the account number), divisions lose leading zeros and names and
    street lose newlines.
    """
    def default(c, value):
        return F.coalesce(ctl_trim(c), F.lit(value))

    routing = ctl_trim("routing_number")
    no_routing = routing.isNull() | (routing == "") | (routing == "-1")
    street = F.col("street")
    street_cut = F.when(street.endswith(","), F.expr("substring(street, 1, length(street) - 1)")) \
        .otherwise(street)
    mapped = {
        "segment_dt": segment,
        "global_acct_id": ctl_trim("global_acct_id"),
        "payment_acct": default("obi_acct", "-1"),
        "payment_method_id": F.col("pm_id"),
        "billed_dt": F.date_format("billed_dt", "yyyy-MM-dd"),
        "transaction_type": ctl_trim("trans_type"),
        "pm_id": F.when(no_routing, F.col("pm_acct_num")).otherwise(F.col("routing_number")),
        "billed_amount": F.col("bill_amount"),
        "trans_source_id": default("trans_source_id", "OBI_AR"),
        "nb_reason_code_id": default("nb_reason_code", "-1"),
        "processing_division": strip_leading_zeros("processing_division"),
        "transaction_applied_dt": F.date_format("trans_apply_dt", "yyyy-MM-dd"),
        "write_off_source": default("write_off_source", "-1"),
        "write_off_reason_code": default("write_off_reason_cd", "-1"),
        "resub_flag": F.col("resub_flg"),
        "currency_id": F.col("iso_currency_id"),
        "recycle_count": F.lit(0),
        "city": ctl_trim("city"), "state": ctl_trim("state"), "zip": ctl_trim("zipcode"),
        "country_code": default("country_code", "-1"),
        "paid_dt": F.date_format("paid_dt", "yyyy-MM-dd"),
        "first_name": ctl_trim(_drop_newlines("first_name")),
        "last_name": ctl_trim(_drop_newlines("last_name")),
        "street": ctl_trim(_drop_newlines(street_cut)),
        "ext_transaction_init_dt": F.col("ext_transaction_init_dt").cast("string"),
    }
    return [(mapped[n] if n in mapped else F.col(n)).cast(t).alias(n) for n, t in RECYCLE]


# ---------------------------------------------------------------- checks

@dataclass(frozen=True)
class Check:
    """One ledger check: a dimension matched on keys, maybe on a date."""
    code: str
    feed: str
    dimension: str                      # name used in reject descriptions
    keys: tuple                          # (staged expression, dimension column) pairs
    values: dict = field(default_factory=dict)   # output name -> dimension column
    dated: bool = False
    gates: bool = True                   # a miss rejects the row


def _staged_division_for_ledger_map() -> Column:
    d = F.col("processing_division")
    return F.when(d == "", F.lit("0")).otherwise(d)


# The ledger checks with their reject codes.  Dated checks use the version
# valid on the row's applied date.
CHECKS = [
    Check("99", "line_item_map", "line_item_map",
          (("result_code", "result_code"), ("transaction_type", "trans_type")),
          {"billed_factor": "billed_factor", "paid_factor": "paid_factor",
           "charge_factor": "charge_factor", "adjust_factor": "adjust_factor"}),
    Check("11", "transtype", "trans_type", (("transaction_type", "trans_type"),),
          {"transaction_type_code": "trans_type"}),
    Check("12", "returncode", "return_code", (("result_code", "return_code"),),
          {"return_code_key": "sk"}, dated=True),
    Check("13", "lineitem", "lineitem",
          (("lineitem", "lineitem"), ("bid", "bid"), ("sid", "sid")),
          {"line_item_key": "sk"}, dated=True),
    Check("14", "tranxsource", "tranx_source", (("trans_source_id", "trans_source_desc"),),
          {"trans_source_key": "trans_source_id"}),
    Check("15", "paymentmethod", "payment_method", (("payment_method_id", "payment_method_id"),),
          {"payment_method_key": "payment_method_id"}, dated=True),
    Check("16", "paymentvendor", "payment_vendor", (("ppv_id", "ppv_id"),),
          {"ppv_key": "ppv_id"}, dated=True),
    Check("17", "nb_reason_code", "nb_reason_code", (("nb_reason_code_id", "nb_reason_code_id"),),
          {"nb_reason_key": "nb_reason_code_id"}, dated=True),
    Check("18", "pd_to_ma_map", "pd_to_ma_map", (("processing_division", "processing_division"),),
          {"merchant_account": "merchant_account"}, dated=True),
    Check("20", "obi_writeoff_reason_code", "writeoff_reason_code",
          (("write_off_reason_code", "adjustment_type_id"),), {}, gates=False),
    Check("21", "currency", "currency", (("currency_id", "currency_cd"),),
          {"currency_key": "currency_id"}),
    Check("30", "obi_billing_config", "billing_config",
          (("lineitem", "lineitem"), ("bid", "bid"), ("sid", "sid")),
          {"subscription_ind": "subscription_ind"}, dated=True),
]
LEDGER_ID_CODE = "19"
LEDGER_ID_KEYS = ["pm_id", "line_item_id", "transaction_type", "processing_division",
                  "business_id", "service_id", "trans_status"]
ALL_CODES = ["99", "11", "12", "13", "14", "15", "16", "17", "18", "19", "20", "21", "30"]
DESCRIPTIONS = {c.code: f"{c.dimension} lookup mismatch" for c in CHECKS}
DESCRIPTIONS[LEDGER_ID_CODE] = "line_item_glid_map lookup mismatch"


def hit_flag(code: str) -> str:
    return f"hit_{code}"


def _matches(code: str) -> str:
    return f"m_{code}"


def _valid_on(day: Column):
    def test(e):
        return (e["_eff"] <= day) & (day < e["_exp"])
    return test


def _dimension_values(check: Check, dim: DataFrame) -> tuple[DataFrame, dict]:
    values = dict(check.values)
    if check.feed in ("returncode", "lineitem"):
        dim = dim.withColumn("sk", strip_dot_zero("sk"))
    if check.dated:
        values.update({"_eff": "effective_date", "_exp": "expiration_date"})
    return dim, values


def resolve_dimensions(staged: DataFrame, dims: Dimensions) -> DataFrame:
    """Attach every check's valid matches and hit flag to each staged row.

    The output has one row per staged row: ``m_<code>`` arrays of matches
    and ``hit_<code>`` flags (``accepted`` when every gating check hit).
    Each dimension is grouped once to one row per key (its rows as an
    array) and broadcast after a size check, so this is a single pipelined
    pass of left joins over the staged rows.  A dated dimension that is too
    large for that is grouped by key and time bin, so that no array holds more
    than the versions around a row's date.  The pass is one SQL
    statement over temporary views, so Catalyst analyses the whole plan
    once instead of once per lookup.
    """
    spark = staged.sparkSession
    tag = uuid.uuid4().hex[:12]
    staged_view = f"_staged_{tag}"
    staged = staged.withColumn("_applied", text_date("transaction_applied_dt"))
    staged.withColumn("_bin", day_bin(F.col("_applied"))).createOrReplaceTempView(staged_view)
    views, joins, matches, hints = [staged_view], [], [], []

    def view_of(key, build):
        name = f"_dim_{key}_{tag}"
        dims.prepared(("ledger", key), build).createOrReplaceTempView(name)
        views.append(name)
        return name

    def valid(rows):
        return f"filter({rows}, x -> x._eff <= s._applied AND s._applied < x._exp)"

    def tagged(rows, level):
        return (f"CASE WHEN size({rows}) > 0 "
                f"THEN transform({rows}, x -> named_struct('r', x, 'lvl', {level})) END")

    for check in CHECKS:
        dim, values = _dimension_values(check, dims.table(check.feed))
        alias, pairs = f"g{check.code}", list(check.keys)
        if dims.is_small(check.feed):
            hints.append(alias)
        elif check.dated:
            dim = binned_versions(dim, staged.select("_applied"))
            pairs.append(("_bin", "time_bin"))
        keys = [d for _, d in pairs]
        group = partial(grouped_dimension, dim, keys, values, "_g_")
        if "time_bin" in keys:  # holds for these rows' dates alone
            name = f"_dim_{check.code}_{tag}"
            group().createOrReplaceTempView(name)
            views.append(name)
        else:
            name = view_of(check.code, group)
        on = " AND ".join(f"{alias}.`_g_{d}` = s.`{f}`" for f, d in pairs)
        joins.append(f"LEFT JOIN {name} {alias} ON {on}")
        rows = valid(f"{alias}._g_rows") if check.dated else f"{alias}._g_rows"
        matches.append(f"{tagged(rows, 1)} AS {_matches(check.code)}")

    glid_values = {"glid": "glid", "gl_seg_desc": "gl_seg_desc", "_eff": "effective_date",
                   "_exp": "expiration_date"}
    glid = view_of(LEDGER_ID_CODE, lambda: grouped_dimension(
        dims.table("line_item_glid_map"), LEDGER_ID_KEYS, glid_values, "_g_"))
    division = "CASE WHEN s.processing_division = '' THEN '0' ELSE s.processing_division END"
    tiers = [["s.payment_method_id", "s.lineitem", "s.transaction_type", division, "s.bid",
              "s.sid", "'1'"],
             ["s.payment_method_id", "s.lineitem", "'-1'", division, "s.bid", "s.sid", "'1'"],
             ["'0'"] * 7]
    arms = []
    for n, tier in enumerate(tiers[:2], start=1):
        alias = f"g{LEDGER_ID_CODE}t{n}"
        if dims.is_small("line_item_glid_map"):
            hints.append(alias)
        on = " AND ".join(f"{alias}.`_g_{k}` = {e}" for k, e in zip(LEDGER_ID_KEYS, tier))
        joins.append(f"LEFT JOIN {glid} {alias} ON {on}")
        arms.append(tagged(valid(f"{alias}._g_rows"), n))
    # The default tier does not depend on the row's keys: its rows (at most
    # one group, all seven keys 0) are read once as a scalar subquery and
    # only their validity is tested per row, so no join is needed.
    default_rows = ("(SELECT _g_rows FROM " + glid + " WHERE "
                    + " AND ".join(f"`_g_{k}` = '0'" for k in LEDGER_ID_KEYS) + ")")
    arms.append(tagged(valid("s._default_rows"), len(tiers)))
    matches.append(f"coalesce({', '.join(arms)}) AS {_matches(LEDGER_ID_CODE)}")

    hits = []
    for check in CHECKS:
        hit = f"{_matches(check.code)} IS NOT NULL"
        if check.code == "20":
            hit = f"({hit} OR write_off_reason_code IS NULL OR write_off_reason_code = '-1')"
        hits.append(f"{hit} AS {hit_flag(check.code)}")
    hits.append(f"{_matches(LEDGER_ID_CODE)} IS NOT NULL AS {hit_flag(LEDGER_ID_CODE)}")
    gates = " AND ".join(hit_flag(c.code) for c in CHECKS if c.gates) + f" AND {hit_flag(LEDGER_ID_CODE)}"
    hint = f"/*+ BROADCAST({', '.join(hints)}) */ " if hints else ""
    staged_cols = ", ".join(f"s.`{c}`" for c in staged.columns)
    source = f"(SELECT *, {default_rows} AS _default_rows FROM {staged_view})"
    lookups = (f"SELECT {hint}{staged_cols}, {', '.join(matches)} "
               f"FROM {source} s {' '.join(joins)}")
    flagged = f"SELECT *, {', '.join(hits)} FROM ({lookups})"
    resolved = spark.sql(f"SELECT *, {gates} AS accepted FROM ({flagged})")
    for name in views:
        spark.catalog.dropTempView(name)
    return resolved


def dated_dimension_resolve(staged: DataFrame, dims: Dimensions) -> DataFrame:
    """Staged rows with every check's resolved keys and hit flags.

    Matched rows fan out over their matches; a check without a match
    leaves its keys null with the flag false.
    """
    resolved = resolve_dimensions(staged, dims)
    out = explode_product(resolved.drop(*FLAG_ONLY, "_applied"), _posting_matches(),
                          level_cols={_matches(LEDGER_ID_CODE): "glid_tier"},
                          keep_unmatched=True)
    return out


# ---------------------------------------------------------------- measures

def bill_key(billed: Column, cycle: Column, subscription: Column) -> Column:
    """``yyyyMM(billed - 1 day) * 100 + cycle`` for subscriptions, else ``yyyyMMdd``.

    ``billed`` is a date; ``cycle`` is code text read as a whole number.
    """
    prev = F.date_sub(billed, 1)
    sub = (F.year(prev) * 100 + F.month(prev)).cast("bigint") * 100 + whole_number(cycle)
    plain = (F.year(billed) * 10000 + F.month(billed) * 100 + F.dayofmonth(billed)).cast("bigint")
    return F.when(ctl_trim(subscription) == "1", sub).otherwise(plain)


# Segment rules: bid 1, sid 2 books line items 1 and 6 to 2001 and the
# rest to 492; other businesses book to sid * 1000 + bid.
SEGMENT_BID, SEGMENT_SID = "1", "2"
SEGMENT_LINE_ITEMS, SEGMENT_MAIN, SEGMENT_OTHER = ["1", "6"], "2001", "492"


def ledger_segment(lineitem: Column, bid: Column, sid: Column) -> Column:
    home = (ctl_trim(sid) == SEGMENT_SID) & (ctl_trim(bid) == SEGMENT_BID)
    number = (ctl_trim(sid).try_cast("int") * 1000 + ctl_trim(bid).try_cast("int")).cast("string")
    return (F.when(ctl_trim(lineitem).isin(SEGMENT_LINE_ITEMS) & home, F.lit(SEGMENT_MAIN))
            .when(home, F.lit(SEGMENT_OTHER)).otherwise(number))


# Write-off reasons that set the write-off key.
WRITE_OFF_KEY_REASONS = ["951", "954"]


def signed_units(amount: Column, factor: Column | None = None) -> Column:
    units = money(amount) * _cent()
    if factor is not None:
        units = factor.cast(MONEY) * units
    return units.cast(MONEY)


#: Matches of checks that only tell a hit from a miss.
FLAG_ONLY = [_matches(c.code) for c in CHECKS if not c.values]


def _posting_matches() -> dict[str, list[str]]:
    """The match arrays over which an accepted row fans out, with the values taken from them."""
    return {_matches(c.code): list(c.values) for c in CHECKS if c.values} | {
        _matches(LEDGER_ID_CODE): ["glid", "gl_seg_desc"]}


def fan_out() -> Column:
    """How many rows ``ledger_measures`` makes of an accepted row."""
    times = F.lit(1).cast("bigint")
    for matches in _posting_matches():
        times = times * F.size(matches)
    return times


def ledger_measures(accepted: DataFrame, keep: tuple = ()) -> DataFrame:
    """Fan accepted rows out over their matches and compute measures.

    Produces the enriched layout: keys from the dimensions, bill key,
    ledger segment, amounts in currency units signed by the line-item
    factors (paid is the paid factor times the transaction amount) and
    the paid date defaulted to the applied date.  The columns ``keep`` come
    first, unchanged.
    """
    rows = explode_product(accepted, _posting_matches())
    return rows.select(
        *keep, "segment_dt", "global_acct_id", "payment_acct", "ar_payment_method_id",
        F.col("payment_method_key").alias("payment_method_id"),
        bill_key(text_date("billed_dt"), F.col("cycle"), F.col("subscription_ind")).alias("billkey"),
        "billed_dt", "transaction_type_code", "retry_count", "return_code_key",
        F.col("reason_code").alias("reason_code_id"), "line_item_key", "origin_of_sales",
        "pm_id",
        signed_units(F.col("charge_amount"), F.col("charge_factor")).alias("charge_amount"),
        signed_units(F.col("billed_amount"), F.col("billed_factor")).alias("billed_amount"),
        signed_units(F.col("trans_amount")).alias("trans_amount"),
        F.col("trans_source_key").alias("trans_source_id"), F.col("ppv_key").alias("ppv_id"),
        F.col("nb_reason_key").alias("nb_reason_code_id"),
        signed_units(F.col("nb_amount")).alias("nb_amount"), "processing_division",
        "transaction_applied_dt",
        signed_units(F.col("adjust_amount"), F.col("adjust_factor")).alias("adjust_amount"),
        "line_item_balance_id", "line_item_bill_id", "write_off_source",
        F.when(F.col("write_off_reason_code").isin(WRITE_OFF_KEY_REASONS), "1").otherwise("0")
        .alias("write_off_reason_code_key"),
        "resub_flag", "merchant_account", "glid",
        ledger_segment(F.col("lineitem"), F.col("bid"), F.col("sid")).alias("gl_segment"),
        F.coalesce("paid_dt", "transaction_applied_dt").alias("paid_dt"),
        signed_units(F.col("trans_amount"), F.col("paid_factor")).alias("paid_amount"),
        signed_units(F.col("tax_amount")).alias("tax_amount"),
        F.col("currency_key").alias("currency_id"), "recycle_count", "city", "state", "zip",
        "country_code", "first_name", "last_name", "email_address", "phone_number", "street",
        "payment_ref_id", "ext_transaction_id", "ext_transaction_init_dt")


def extract_ledger_measures(extract: DataFrame, dims: Dimensions) -> DataFrame:
    """Bill key, ledger segment and signed amounts of extract rows.

    Key columns are returned as landed.  Rows join the line-item map on
    (result, trimmed type) and the billing
    configuration valid on the applied date; every match fans out and
    rows without both are absent.
    """
    applied = F.to_date("trans_apply_dt")
    rows = extract.withColumn("_type", ctl_trim("trans_type")).withColumn("_applied", applied)
    factors = {"billed_factor": "billed_factor", "paid_factor": "paid_factor",
               "charge_factor": "charge_factor", "adjust_factor": "adjust_factor"}
    rows = attach_matches(rows, dims.table("line_item_map"), ["result_code", "trans_type"],
                          [[F.col("result_code"), F.col("_type")]], factors, "_lim",
                          broadcast=dims.is_small("line_item_map"))
    rows = attach_matches(rows, dims.table("obi_billing_config"), ["lineitem", "bid", "sid"],
                          [[F.col("lineitem"), F.col("bid"), F.col("sid")]],
                          {"subscription_ind": "subscription_ind", "_eff": "effective_date",
                           "_exp": "expiration_date"}, "_cfg",
                          row_filter=_valid_on(F.col("_applied")),
                          broadcast=dims.is_small("obi_billing_config"))
    rows = explode_matches(rows, "_lim", list(factors))
    rows = explode_matches(rows, "_cfg", ["subscription_ind"])
    return rows.select(
        "line_item_balance_id", "line_item_bill_id", "result_code",
        "trans_type", "lineitem", "bid", "sid",
        bill_key(F.to_date("billed_dt"), F.col("cycle"), F.col("subscription_ind")).alias("billkey"),
        ledger_segment(F.col("lineitem"), F.col("bid"), F.col("sid")).alias("gl_segment"),
        signed_units(F.col("charge_amount"), F.col("charge_factor")).alias("charge_amount"),
        signed_units(F.col("bill_amount"), F.col("billed_factor")).alias("billed_amount"),
        signed_units(F.col("adjust_amount"), F.col("adjust_factor")).alias("adjust_amount"),
        signed_units(F.col("trans_amount"), F.col("paid_factor")).alias("paid_amount"),
        signed_units(F.col("trans_amount")).alias("trans_amount"),
        signed_units(F.col("nb_amount")).alias("nb_amount"),
        signed_units(F.col("tax_amount")).alias("tax_amount"),
        F.when(F.col("write_off_reason_cd").isin(WRITE_OFF_KEY_REASONS), "1").otherwise("0")
        .alias("write_off_key"),
        F.coalesce(F.to_date("paid_dt"), F.col("_applied")).alias("paid_dt"))


# ---------------------------------------------------------------- rollup

FACT_GRAIN = ["segment_dt", "global_acct_id", "payment_acct", "transaction_type_code",
              "return_code_key", "reason_code_id", "line_item_balance_id", "line_item_bill_id",
              "gl_segment"]
FACT_AMOUNTS = ["charge_amount", "billed_amount", "trans_amount", "nb_amount", "adjust_amount",
                "paid_amount", "tax_amount"]


class LedgerFeeds:
    """The day's facts, summed once and written, in two feeds."""

    def __init__(self, facts: DataFrame):
        self._facts = facts

    @cached_property
    def written(self) -> DataFrame:
        return written_table(self._facts, "ledger-facts")

    def _feed(self, name: str) -> DataFrame:
        return self.written.where(F.col("feed") == name).drop("feed")

    @property
    def insert(self) -> DataFrame:
        """Facts of rows staged for the first time."""
        return self._feed("insert")

    @property
    def merge(self) -> DataFrame:
        """Facts of recycled rows."""
        return self._feed("merge")


def ledger_facts(enriched: DataFrame, by: tuple = ()) -> DataFrame:
    """Sum to the fact grain (within ``by``), round half-even, and name each fact's feed.

    The representative row has the latest billed, then applied, then
    paid date.  Null keys are ordinary groups.
    """
    grain = [*by, *FACT_GRAIN]
    carry = [c for c in enriched.columns if c not in grain + FACT_AMOUNTS]
    rolled = rollup_with_representative(
        enriched, grain, {a: F.col(a) for a in FACT_AMOUNTS},
        order=[("billed_dt", DESC), ("transaction_applied_dt", DESC), ("paid_dt", DESC)],
        carry=carry)
    value = lambda c: F.bround(c, 2).cast("decimal(18,2)").alias(c) if c in FACT_AMOUNTS else F.col(c)
    return rolled.select(*[value(c) for c in enriched.columns if c != "recycle_count"],
                         F.lit(None).cast("string").alias("original_bill_id"),
                         F.when(F.col("recycle_count") == 0, "insert").otherwise("merge").alias("feed"))


# ---------------------------------------------------------------- rejects

def rejected_rows(resolved: DataFrame) -> DataFrame:
    """Staged rows that failed a gating check, once each, with their flags."""
    return resolved.where(~F.col("accepted"))


def recycle_rejects(resolved: DataFrame, day) -> DataFrame:
    """Tomorrow's recycle input: rejected rows aged in days since segment, with the day they are due as ``run_dt``."""
    rows = rejected_rows(resolved)
    next_day = F.date_add(F.lit(as_date(day)), 1)
    aged = rows.withColumn("recycle_count",
                           (F.datediff(F.lit(as_date(day)), "segment_dt") + 1).cast("int"))
    return conform(aged, RECYCLE).withColumn("run_dt", next_day)


REJECT_LAYOUT = (names(RECYCLE)[:names(RECYCLE).index("currency_id") + 1]
                 + ["error_code", "error_desc"]
                 + names(RECYCLE)[names(RECYCLE).index("currency_id") + 1:])


def diagnose_rejects(resolved: DataFrame, sort: bool = True, keep: tuple = ()) -> DataFrame:
    """One row per failed check of each rejected row, sorted for review, with the columns ``keep`` at the end.

    Code 99 (no line-item map entry) suppresses every other code.  The
    failed codes of a row are an array built from its flags and exploded,
    so rows are never rejoined to the dimensions.
    """
    rows = rejected_rows(resolved)
    only_99 = ~F.col(hit_flag("99"))
    failed = F.array_compact(F.array(*[
        F.when(~F.col(hit_flag(code)), F.lit(code)) for code in ALL_CODES]))
    codes = F.when(only_99, F.array(F.lit("99"))).otherwise(failed)
    desc = F.create_map(*[x for code in ALL_CODES for x in (F.lit(code), F.lit(DESCRIPTIONS[code]))])
    exploded = rows.withColumn("error_code", F.explode(codes)) \
        .withColumn("error_desc", desc[F.col("error_code")]) \
        .withColumn("payment_ref_id", render_id_list("payment_ref_id"))
    out = exploded.select(*REJECT_LAYOUT, *keep)
    return out.orderBy("segment_dt", "bid", "sid", "global_acct_id") if sort else out


def lookup_error_summary(staged: DataFrame, dims: Dimensions) -> DataFrame:
    """Rows with no line-item map entry, summed per segment, type, line item
    and result (validity dates are not tested)."""
    keys = dims.table("line_item_map").select(
        F.col("result_code").alias("_r"), F.col("trans_type").alias("_t")).distinct()
    if dims.is_small("line_item_map"):
        keys = F.broadcast(keys)
    missing = staged.join(keys, (F.col("result_code") == F.col("_r"))
                          & (F.col("transaction_type") == F.col("_t")), "left_anti")
    return (missing.groupBy("segment_dt", "transaction_type", "lineitem", "result_code")
            .agg((F.sum(money("trans_amount")) * _cent()).cast("decimal(20,2)")
                 .alias("total_trans_amount"),
                 F.count(F.lit(1)).alias("total_record_count")))


# ---------------------------------------------------------------- the stage

@dataclass
class LedgerDay:
    staged: DataFrame
    resolved: DataFrame
    enriched: DataFrame
    feeds: LedgerFeeds
    recycle: DataFrame
    rejects: DataFrame
    lookup_errors: DataFrame


def build_ledger(extract: DataFrame, recycled: DataFrame, dims: Dimensions, day,
                 materialize: bool = True) -> LedgerDay:
    """Stage, resolve, measure, roll up and reject one business day.

    The resolved rows feed four outputs (insert and merge feeds, recycle
    rows, reject diagnoses), so by default they are checkpointed once to
    the shared checkpoint folder and every output reads them from there.
    """
    staged = stage_facts(extract, recycled, day)
    resolved = resolve_dimensions(staged, dims)
    if materialize:
        checkpoint_dir(resolved.sparkSession)
        resolved = resolved.checkpoint(eager=True)
    enriched = ledger_measures(resolved.where(F.col("accepted")))
    return LedgerDay(staged=staged, resolved=resolved, enriched=enriched,
                     feeds=LedgerFeeds(ledger_facts(enriched)), recycle=recycle_rejects(resolved, day),
                     rejects=diagnose_rejects(resolved),
                     lookup_errors=lookup_error_summary(staged, dims))


# ---------------------------------------------------------------- extract grain

EXTRACT_GRAIN = ["run_dt", "global_acct_id", "obi_acct", "trans_type", "result_code",
                 "reason_code", "line_item_balance_id", "line_item_bill_id"]
EXTRACT_AMOUNTS = ["charge_amount", "bill_amount", "paid_amount", "trans_amount", "tax_amount",
                   "nb_amount", "adjust_amount"]


def ledger_grain_rollup(extract: DataFrame) -> DataFrame:
    """Extract rows summed to the ledger grain in currency units.

    One aggregate: seven sums of ``amount / 100`` rounded half-even to
    cents, the dates of the row with the latest billed, applied and paid
    dates (nulls lowest) and the row count.
    """
    aggs = [F.sum(money(a) * _cent()).alias(a) for a in EXTRACT_AMOUNTS]
    aggs.append(F.max(F.struct("billed_dt", "trans_apply_dt", "paid_dt")).alias("_rep"))
    aggs.append(F.count(F.lit(1)).alias("record_count"))
    out = extract.groupBy(*EXTRACT_GRAIN).agg(*aggs)
    return out.select(*EXTRACT_GRAIN,
                      *[F.bround(a, 2).cast("decimal(18,2)").alias(a) for a in EXTRACT_AMOUNTS],
                      "_rep.billed_dt", "_rep.trans_apply_dt", "_rep.paid_dt", "record_count")


# ---------------------------------------------------------------- reports

def ledger_account_totals(feeds: LedgerFeeds) -> DataFrame:
    """What posts to each ledger account on the day, per feed.

    Per (segment date, ledger id, ledger segment, feed): fact rows and the
    seven posted amounts summed.  One aggregate over both feeds.
    """
    return (feeds.written.groupBy("segment_dt", "glid", "gl_segment", "feed")
            .agg(F.count(F.lit(1)).alias("fact_rows"),
                 *[F.sum(a).cast("decimal(20,2)").alias(a) for a in FACT_AMOUNTS]))


def reject_aging(resolved: DataFrame) -> DataFrame:
    """Rejected rows per failed check and age in days since their segment.

    Rows are counted once per failed code (code 99 alone when it fails),
    with the transaction amount in currency units, so a team can see which
    dimension gaps hold how much money back and for how long.
    """
    diagnosed = diagnose_rejects(resolved, sort=False)
    return (diagnosed.groupBy("error_code", "error_desc", "recycle_count")
            .agg(F.count(F.lit(1)).alias("reject_rows"),
                 (F.sum(money("trans_amount")) * _cent()).cast("decimal(20,2)")
                 .alias("trans_amount")))
