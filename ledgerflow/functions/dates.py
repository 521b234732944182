"""Date operations: parsing text dates, day keys and bill keys."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

TIMESTAMP_TEXT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z"
DATE_TEXT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def text_timestamp(c) -> Column:
    """``yyyy-MM-dd HH:mm:ss`` text as a zone-less timestamp; else null."""
    c = _col(c)
    return F.when(c.rlike(TIMESTAMP_TEXT), c.try_cast("timestamp_ntz"))


def whole_seconds(ts) -> Column:
    """Seconds from 1970 to a zone-less timestamp, as if every day had 24 hours."""
    ts = _col(ts)
    return (F.date_diff(F.to_date(ts), F.lit("1970-01-01").cast("date")).cast("bigint") * 86400
            + F.hour(ts) * 3600 + F.minute(ts) * 60 + F.second(ts))


def text_date(c) -> Column:
    """``yyyy-MM-dd`` text as a date; else null."""
    c = _col(c)
    return F.when(c.rlike(DATE_TEXT), c.try_cast("date"))


def day_key(ts) -> Column:
    """``yyyyMMdd`` of a date or timestamp as a number."""
    d = F.to_date(_col(ts))
    return (F.year(d) * 10000 + F.month(d) * 100 + F.dayofmonth(d)).cast("bigint")


def subscription_bill_key(billed, cycle_number) -> Column:
    """``yyyyMM`` of the day before the billed date, times 100, plus the cycle.

    The result need not be a valid date: billed 2017-01-01 with cycle 31
    gives 20161231.
    """
    prev = F.date_sub(F.to_date(_col(billed)), 1)
    return ((F.year(prev) * 100 + F.month(prev)).cast("bigint") * 100
            + _col(cycle_number).cast("bigint"))


def end_of_day(day) -> Column:
    """The last second of a day, ``day 23:59:59``, as a timestamp."""
    return (F.to_date(_col(day)).cast("timestamp_ntz")
            + F.expr("INTERVAL '23:59:59' HOUR TO SECOND"))
