"""The nineteen dimension feeds: raw pipe-separated lines to typed tables.

Each feed arrives as positional, pipe-separated text without header or
quoting.  An empty field is null, missing trailing fields are null and
extra fields are ignored; values are not trimmed.  Ten feeds carry
``yyyyMMdd`` validity dates, which become ``DateType``; ``obi_billing_config``
already uses ``yyyy-MM-dd``.

Dimensions are small and fixed in size whatever the fact volume, so the
catalog counts every feed once and offers each as a broadcast side when
its row count is under a bound; a larger feed falls back to a shuffled
join.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerflow.functions.text import NUMBER

YMD = "yyyymmdd"
ISO = "iso"
NUM = "number"

# Field order of each feed as landed.  A type tag marks fields that are
# converted: validity dates (YMD or ISO) and decimal numbers (NUM).
FEEDS: dict[str, list[tuple[str, str | None]]] = {
    "obi_billing_config": [
        ("billing_config_key", None), ("bid", None), ("sid", None), ("lineitem", None),
        ("subscription_ind", None), ("effective_date", ISO), ("expiration_date", ISO),
        ("update_dt", None), ("status", None)],
    "line_item_glid_map": [
        ("line_item_glid_key", None), ("pm_id", None), ("line_item_id", None),
        ("transaction_type", None), ("business_id", None), ("service_id", None),
        ("processing_division", None), ("base_glid", None), ("glid_offset", None),
        ("glid", None), ("glid_desc", None), ("trans_status", None), ("status", None),
        ("effective_date", YMD), ("expiration_date", YMD), ("gl_seg_desc", None)],
    "transtype": [
        ("trans_type", None), ("descr", None), ("trans_type_token", None), ("is_tax", None),
        ("is_taxable", None), ("forecast_method", None), ("active", None),
        ("effective_date", YMD), ("expiration_date", YMD), ("bill_flg", None)],
    "returncode": [
        ("sk", None), ("return_code", None), ("descr", None), ("active", None),
        ("effective_date", YMD), ("expiration_date", YMD)],
    "lineitem": [
        ("sk", None), ("lineitem", None), ("bid", None), ("sid", None), ("title", None),
        ("active", None), ("effective_date", YMD), ("expiration_date", YMD),
        ("cash_basis_flg", None), ("is_tax", None), ("is_taxable", None),
        ("cash_frcst_mthd", None), ("vendor_id", NUM), ("paid_service_flg", None),
        ("paid_service_bundle_flg", None)],
    "line_item_map": [
        ("result_code", None), ("trans_type", None), ("billed_factor", NUM),
        ("paid_factor", NUM), ("charge_factor", NUM), ("adjust_factor", NUM),
        ("active", None), ("trans_status", None), ("effective_date", YMD),
        ("expiration_date", YMD)],
    "tranxsource": [
        ("trans_source_id", None), ("trans_source_desc", None), ("active", None),
        ("effective_date", YMD), ("expiration_date", YMD)],
    "paymentmethod": [
        ("payment_method_id", None), ("short_name", None), ("payment_group_id", NUM),
        ("active", None), ("effective_date", YMD), ("expiration_date", YMD),
        ("cash_basis_flg", None)],
    "paymentvendor": [
        ("ppv_id", None), ("ppv_code", None), ("ppv_name", None), ("ppv_dir_name", None),
        ("ppv_id_name", None), ("active", None), ("effective_date", YMD),
        ("expiration_date", YMD)],
    "nb_reason_code": [
        ("nb_reason_code_id", None), ("descr", None), ("active", None),
        ("effective_date", YMD), ("expiration_date", YMD)],
    "pd_to_ma_map": [
        ("processing_division", None), ("merchant_account", None), ("description", None),
        ("status", None), ("effective_date", YMD), ("expiration_date", YMD),
        ("line_item_id", None)],
    "obi_writeoff_reason_code": [
        ("adjustment_type_id", None), ("adjustment_type_name", None),
        ("adjustment_type_desc", None), ("update_dt", None)],
    "currency": [
        ("currency_id", None), ("currency_cd", None), ("currency_desc", None),
        ("status", None)],
    "iso_currency": [("bid", None), ("sid", None), ("iso_currency_id", None)],
    "cdb_pay_info": [
        ("pm_id", None), ("bid", None), ("sid", None), ("ppv_id", None),
        ("sibling_pm", None), ("long_name", None), ("language", None),
        ("reg_bill_argument", None), ("reg_bill_token", None), ("edit_rule", None),
        ("pm_actn_id", None), ("authorize_amount", NUM), ("monetary_cap", None),
        ("long_addr_format", None), ("show_in_cris", None), ("show_in_autorep", None),
        ("cvv2", None), ("get_bank_info", None), ("pm_code", None)],
    "vendor_merchant": [
        ("ppv_id", None), ("lineitem", None), ("bid", None), ("sid", None),
        ("merchant", None), ("settlement", None)],
    "offer_line_item": [("offer_id", None), ("line_item_id", None), ("description", None)],
    "bu_line_item": [("business_unit_id", None), ("lineitem", None)],
    "pm_mapping": [("billing_pm_id", None), ("portal_pm_id", None), ("description", None)],
}

# Feeds whose validity dates arrive as yyyyMMdd and are rewritten as dates.
DATED_FEEDS = sorted(f for f, cols in FEEDS.items() if any(t == YMD for _, t in cols))

# Dimensions are offered as broadcast sides, smallest first, while all of them
# together have at most this many bytes of feed lines.
MAX_BROADCAST_BYTES = 128_000_000


def _convert(field: Column, tag: str | None) -> Column:
    if tag == YMD:
        iso = F.concat_ws("-", F.substring(field, 1, 4), F.substring(field, 5, 2),
                          F.substring(field, 7, 2))
        return F.when(field.rlike(r"^[0-9]{8}\z"), iso.try_cast("date"))
    if tag == ISO:
        return F.when(field.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"), field.try_cast("date"))
    if tag == NUM:
        return F.when(field.rlike(NUMBER), field.try_cast("decimal(18,4)"))
    return field


def parse_feed(lines: DataFrame, feed: str) -> DataFrame:
    """Typed rows of one feed from its raw lines; blank lines are skipped."""
    layout = FEEDS[feed]
    parts = F.split(F.col("line"), r"\|", -1)
    fields = [_convert(F.nullif(F.get(parts, i), F.lit("")), tag).alias(name)
              for i, (name, tag) in enumerate(layout)]
    return (lines.where((F.col("feed") == feed) & (F.col("line") != ""))
            .select(*fields))


def feed_line_counts(lines: DataFrame) -> DataFrame:
    """Per feed: all lines, blank lines and the rows loaded (non-blank)."""
    blank = F.col("line") == ""
    return (lines.groupBy("feed").agg(
        F.count(F.lit(1)).alias("lines_read"),
        F.count(F.when(blank, 1)).alias("blank_lines"),
        F.count(F.when(~blank, 1)).alias("rows_loaded")))


class Dimensions:
    """Lazily parsed dimension tables over one set of feed lines."""

    def __init__(self, lines: DataFrame):
        self.lines = lines
        self._small: set[str] | None = None
        self._tables: dict[str, DataFrame] = {}
        self._prepared: dict[tuple, DataFrame] = {}
        self.materialize = False

    def table(self, feed: str) -> DataFrame:
        if feed not in self._tables:
            self._tables[feed] = parse_feed(self.lines, feed)
        return self._tables[feed]

    def small_feeds(self) -> set[str]:
        """Feeds without lines or small enough for broadcasts, found once in a single small job."""
        if self._small is None:
            sizes = self.lines.groupBy("feed").agg(F.sum(F.octet_length("line")).alias("bytes"))
            self._small, total = set(FEEDS), 0
            for row in sorted(sizes.collect(), key=lambda row: (row["bytes"], row["feed"])):
                total += row["bytes"]
                if total > MAX_BROADCAST_BYTES:
                    self._small.discard(row["feed"])
        return self._small

    def prepared(self, key: tuple, build) -> DataFrame:
        """A frame derived from the dimensions, built once per catalog.

        With ``materialize`` set (runs over several days), the frame is
        checkpointed on first use so later days read it instead of
        re-aggregating the feed.
        """
        if key not in self._prepared:
            frame = build()
            if self.materialize:
                from ledgerflow.session import checkpoint_dir
                checkpoint_dir(frame.sparkSession)
                frame = frame.checkpoint(eager=True)
            self._prepared[key] = frame
        return self._prepared[key]

    def is_small(self, feed: str) -> bool:
        return feed in self.small_feeds()

    def lookup(self, feed: str) -> DataFrame:
        """The feed as a join side: broadcast when its size is proven small,
        otherwise a plain side that Spark joins by shuffling both inputs."""
        df = self.table(feed)
        return F.broadcast(df) if self.is_small(feed) else df
