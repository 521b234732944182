"""String operations with the billing feeds' semantics.

Offsets are 0-based and end-exclusive, pattern tests are full matches,
and trimming removes every character up to U+0020 from both ends (not
only spaces), as the feeds' producers did.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Every character from U+0000 to U+0020: what "trim" strips from both ends.
CONTROL_AND_SPACE = "".join(chr(code) for code in range(0x21))

# Patterns end in \z: a $ would also accept a line break after the text.
WHOLE_NUMBER = r"^-?[0-9]+(\.0+)?\z"
# Characters removed from city and state: all but ASCII letters, digits,
# hyphen, apostrophe and ASCII white space.
SAFE_REGION_REJECT = r"[^A-Za-z0-9\-' \t\n\x0B\f\r]"
NUMBER = r"^-?[0-9]+(\.[0-9]+)?\z"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def ctl_trim(c) -> Column:
    """Strip characters up to U+0020 from both ends."""
    return F.btrim(_col(c), F.lit(CONTROL_AND_SPACE))


def blank_to_null(c) -> Column:
    """An empty field is a null field."""
    return F.nullif(_col(c), F.lit(""))


def substr0(c, start: int, end: int) -> Column:
    """Characters at 0-based offsets ``[start, end)``; null when too short."""
    c = _col(c)
    return F.when(F.length(c) >= end, F.substring(c, start + 1, end - start))


def index_of(c, needle: str) -> Column:
    """0-based position of the first occurrence, -1 when absent."""
    return F.instr(_col(c), needle) - 1


def full_match(c, pattern: str) -> Column:
    """Whether the whole text matches ``pattern``."""
    return _col(c).rlike(rf"^(?:{pattern})\z")


def strip_leading_zeros(c) -> Column:
    """``000120`` becomes ``120`` and ``0`` becomes the empty string."""
    return F.regexp_replace(_col(c), r"^0+", "")


def strip_dot_zero(c) -> Column:
    """Remove one trailing ``.0`` left by a float export (``2.0`` is ``2``)."""
    return F.regexp_replace(_col(c), r"\.0\z", "")


def is_number_text(c) -> Column:
    """An optional minus sign, digits and an optional fraction."""
    return _col(c).rlike(NUMBER)


def whole_number(c, to: str = "bigint", pattern: str = WHOLE_NUMBER) -> Column:
    """Read code text as a whole number; anything else is null.

    Accepts an optional minus sign and digits, optionally followed by a
    point and zeros (``2.0`` reads as 2).  Surrounding spaces, letters and
    values out of range give null instead of failing the job.
    """
    c = _col(c)
    digits = F.regexp_extract(c, r"^(-?[0-9]+)", 1)
    return F.when(c.rlike(pattern), digits.try_cast(to))


def decimal_text(c, to: str = "decimal(18,4)") -> Column:
    """Read a number with an optional fraction; anything else is null."""
    c = _col(c)
    return F.when(c.rlike(NUMBER), c.try_cast(to))


def render_id_list(c) -> Column:
    """Packed ``#``-joined ids rendered with commas, without ``null`` text."""
    return F.regexp_replace(F.regexp_replace(_col(c), "#", ","), "null", "")


def clean_street(c) -> Column:
    """Street for publishing: no pipes, newlines, ``,,,`` runs or edge commas."""
    c = F.regexp_replace(_col(c), r"[|\n]", "")
    c = F.regexp_replace(c, ",,,", "")
    c = F.regexp_replace(c, r"^,+|,+\z", "")
    return ctl_trim(c)


def clean_region(c) -> Column:
    """City or state limited to ASCII letters, digits, ``-``, ``'`` and white space."""
    return ctl_trim(F.regexp_replace(_col(c), SAFE_REGION_REJECT, ""))
