"""Locale-independent display formatting. Exact values are rounded with HALF_EVEN."""

from pyspark.sql import Column
from pyspark.sql.functions import bround, concat, format_number, format_string, lit

from freightloom.functions.arithmetic import ColumnOrName, rounded_ratio


def format_count(count: ColumnOrName) -> Column:
    """Format a count with thousands separators, e.g. ``12,345``."""
    return format_number(count, 0)


def format_ratio(
    numerator: ColumnOrName, denominator: ColumnOrName, scale: int, unit: str
) -> Column:
    """Format a ratio with a unit, e.g. ``81.0%`` or ``1234.50M``; return null on a zero divisor."""
    rounded = rounded_ratio(numerator, denominator, scale, ties_to_even=True)
    return concat(rounded.cast("string"), lit(unit))


def format_rupees(amount: ColumnOrName) -> Column:
    """``INR 1,234,568``; rounding before formatting keeps a small loss from showing as ``-0``."""
    return concat(lit("INR "), format_number(bround(amount, 0), 0))


def customer_label(customer_id: ColumnOrName) -> Column:
    """Format a zero-padded customer label, e.g. ``Customer_007``; longer ids are not truncated."""
    return format_string("Customer_%03d", customer_id)
