"""Date and timestamp arithmetic that is independent of the session time zone."""

from datetime import date

from pyspark.sql import Column
from pyspark.sql.functions import (
    ceil,
    col,
    date_add,
    date_from_unix_date,
    explode,
    floor,
    lit,
    sequence,
    substring_index,
    transform,
    trunc,
    unix_date,
)

from freightloom.functions.arithmetic import ColumnOrName, as_column

SECONDS_PER_HOUR = 3600


def date_literal(value: date) -> Column:
    """Create a date literal. Unlike ``lit``, it accepts any year, so ``date.min`` works as a bound."""
    return lit(value.isoformat()).cast("date")


def shipped_between(start: date, end: date) -> Column:
    """Check whether ``shipment_date`` is between ``start`` and ``end``, inclusive."""
    return col("shipment_date").between(date_literal(start), date_literal(end))


def ship_month() -> Column:
    """Truncate ``shipment_date`` to the first day of the month."""
    return trunc("shipment_date", "month").alias("ship_month")


def format_month(date_col: ColumnOrName) -> Column:
    """Format a date as year and month, e.g. ``2026-03``; return null for a null date."""
    return substring_index(as_column(date_col).cast("string"), "-", 2)


def explode_date_range(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Generate one row per day from ``start`` to ``end``, inclusive; no rows if either is null."""
    return explode(transform(sequence(unix_date(start), unix_date(end)), _as_date))


def _as_date(day_number: Column) -> Column:
    return date_from_unix_date(day_number)


def seconds_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the exact seconds between two TIMESTAMP_NTZ values, unaffected by daylight saving."""
    return (as_column(end) - as_column(start)).cast("decimal(20,6)")


def planned_whole_days() -> Column:
    """Round the planned transit time up to whole days, after which a shipment is overdue."""
    return ceil("planned_transit_days").cast("int")


def arrival_date() -> Column:
    """Compute the arrival date from the shipment date and actual transit time."""
    return date_add("shipment_date", floor("actual_transit_days").cast("int"))
