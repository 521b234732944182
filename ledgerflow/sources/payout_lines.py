"""Payout landing lines: positional text of eight feeds and three lookups.

Every landed line is split into its feed's fields, checked and typed in
one pass.  A line is bad when it has fewer fields than its feed needs
(``short``) or when a non-empty numeric field is not a number
(``bad_number``); extra trailing fields are ignored.  Bad lines go to a
quarantine with their reason instead of failing the load.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerflow.functions.text import NUMBER


@dataclass(frozen=True)
class Layout:
    fields: tuple
    numbers: tuple = ()          # decimal fields
    ids: tuple = ()              # whole-number fields (offer ids)
    separator: str = r"\|"


SP_FIELDS = ("global_acct_id", "offer_id", "obi_acct", "payment_reference_id",
             "payment_method_id", "transaction_type", "billed_dt", "charge_amount",
             "billed_amount", "paid_amount", "trans_amount", "tax_amount", "ppv_id",
             "trans_applied_dt", "bill_id", "business_unit_id", "paid_dt")
SP_LAYOUT = Layout(SP_FIELDS, ("charge_amount", "billed_amount", "paid_amount", "trans_amount",
                               "tax_amount"), ("offer_id",), r"\{\^\}|\|")
# Feeds that share the 17-field partner payout layout.
SP_FEEDS = ["SP1", "SP2", "SP3", "SX", "SD", "SE"]

LAYOUTS = {
    "SB": Layout(("global_acct_id", "offer_id", "obi_acct", "busybid", "iso_currency_id",
                  "billed_dt", "charge_amt", "bill_amt", "trans_amt", "trans_apply_dt", "bill_id",
                  "balance_id", "trans_type"),
                 ("charge_amt", "bill_amt", "trans_amt"), ("offer_id",)),
    "SG": Layout(("guid", "offer_id", "obi_acct", "payment_method_id", "billed_dt", "trans_type",
                  "trans_amt", "ppv_id", "trans_apply_dt", "adjust_amt", "bill_id",
                  "business_unit_id", "paid_dt"),
                 ("trans_amt", "adjust_amt"), ("offer_id",)),
    **{feed: SP_LAYOUT for feed in SP_FEEDS},
    "SYND_ADDR": Layout(("global_acct_id", "payment_type", "offer_id", "first_name", "last_name",
                         "email_address", "phone_number", "street", "city", "state", "zipcode",
                         "country_code"), (), ("offer_id",)),
    "PAYABLE_ADDR": Layout(("global_acct_id", "first_name", "last_name", "phone_number",
                            "email_address", "street_address", "city", "state", "zip",
                            "country_code")),
    "OFFER_CURRENCY": Layout(("offer_id", "iso_currency_id", "country_code"), (), ("offer_id",)),
}


def _fields(layout: Layout) -> Column:
    return F.split(F.col("line"), layout.separator, -1)


def _checked(layout: Layout) -> tuple[Column, Column]:
    """(reason, parts): reason is null for a good line."""
    parts = _fields(layout)
    bad_number = F.lit(False)
    for name in layout.numbers + layout.ids:
        i = layout.fields.index(name)
        value = F.get(parts, i)
        bad_number = bad_number | (F.coalesce(value != "", F.lit(False)) & ~value.rlike(NUMBER))
    reason = (F.when(F.size(parts) < len(layout.fields), F.lit("short"))
              .when(bad_number, F.lit("bad_number")))
    return reason, parts


def parse_feed(lines: DataFrame, feeds: list[str], money: str = "decimal(18,4)") -> DataFrame:
    """Typed rows of feeds sharing one layout, with ``valid`` and ``reason``.

    Missing trailing fields and empty fields are null; numbers convert
    when they are numbers (``499.0`` is 499) and are null otherwise;
    text stays as landed.
    """
    layout = LAYOUTS[feeds[0]]
    reason, parts = _checked(layout)
    cols = []
    for i, name in enumerate(layout.fields):
        raw = F.nullif(F.get(parts, i), F.lit(""))
        if name in layout.numbers:
            cols.append(F.when(raw.rlike(NUMBER), raw.try_cast(money)).alias(name))
        elif name in layout.ids:
            cols.append(F.when(raw.rlike(NUMBER), raw.try_cast("decimal(38,4)"))
                        .try_cast("bigint").alias(name))
        else:
            cols.append(raw.alias(name))
    return (lines.where(F.col("feed").isin(feeds))
            .select("feed", "file_name", "line_no", "run_dt", *cols,
                    reason.isNull().alias("valid"), reason.alias("reason")))


def keyed_values(lines: DataFrame, feed: str) -> DataFrame:
    """Valid lines of a feed as its first field, the key, and the other fields as landed.

    A key that is a whole number is written plainly (``499.0`` is ``499``).
    Lines without a key or a run day are left out, and so are extra fields.
    """
    layout = LAYOUTS[feed]
    reason, parts = _checked(layout)
    key = F.nullif(F.get(parts, 0), F.lit(""))
    if layout.fields[0] in layout.ids:
        key = F.when(key.rlike(NUMBER), key.try_cast("decimal(38,4)")).try_cast("bigint").cast("string")
    return (lines.where((F.col("feed") == feed) & reason.isNull() & F.col("run_dt").isNotNull())
            .select("feed", key.alias("key_value"), "run_dt", "file_name", "line_no",
                    F.slice(parts, 2, len(layout.fields) - 1).alias("values"))
            .where(F.col("key_value").isNotNull()))


def quarantine(lines: DataFrame) -> DataFrame:
    """Every landed line that cannot be read under its feed's layout."""
    reason = F.lit(None).cast("string")
    for feed, layout in LAYOUTS.items():
        feed_reason, _ = _checked(layout)
        reason = F.when(F.col("feed") == feed, feed_reason).otherwise(reason)
    return (lines.withColumn("reason", reason).where(F.col("reason").isNotNull())
            .select("file_name", "line_no", "feed", "reason", "line"))
