"""Column expressions shared by the billing stages.

All helpers return built-in Spark ``Column`` expressions, so they stay
inside whole-stage code generation; none is a Python UDF.
"""

from ledgerflow.functions.text import (
    ctl_trim, blank_to_null, substr0, index_of, full_match, strip_leading_zeros,
    strip_dot_zero, whole_number, decimal_text, is_number_text, render_id_list,
    clean_street, clean_region,
)
from ledgerflow.functions.dates import (
    text_timestamp, text_date, day_key, subscription_bill_key, end_of_day,
)
from ledgerflow.functions.numbers import cents_to_units, money, half_even

__all__ = [
    "ctl_trim", "blank_to_null", "substr0", "index_of", "full_match",
    "strip_leading_zeros", "strip_dot_zero", "whole_number", "decimal_text",
    "is_number_text", "render_id_list", "clean_street", "clean_region",
    "text_timestamp", "text_date", "day_key", "subscription_bill_key",
    "end_of_day", "cents_to_units", "money", "half_even",
]
