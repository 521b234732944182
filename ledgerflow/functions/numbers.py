"""Money arithmetic: cents held as doubles become exact decimals."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MONEY = "decimal(18,4)"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def money(c) -> Column:
    """An amount as an exact decimal; out-of-range values become null."""
    return _col(c).try_cast(MONEY)


def cents_to_units(c) -> Column:
    """Cents to currency units as an exact decimal (multiplies by 0.01)."""
    return (money(c) * F.lit(0.01).cast("decimal(3,2)")).cast(MONEY)


def half_even(c, scale: int = 2) -> Column:
    """Round half to even, as ledger totals are rounded."""
    return F.bround(_col(c), scale).cast(f"decimal(18,{scale})")
