"""Business rules that derive shipments from bookings.

All arithmetic is decimal with half-even rounding, so results are the same on any machine.
"""

from datetime import date
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bround,
    ceil,
    coalesce,
    col,
    date_add,
    greatest,
    least,
    lit,
    when,
)

from freightloom.functions import status
from freightloom.functions.arithmetic import rounded_ratio, zero_if_null
from freightloom.functions.dates import arrival_date
from freightloom.operators.rules import has_any_null
from freightloom.schemas import BOOKINGS, SHIPMENTS

# A booking gets the first exception status whose threshold exceeds its status_roll.
EXCEPTION_STATUS_THRESHOLDS = {
    status.CANCELLED: Decimal("0.03"),
    status.RETURNED: Decimal("0.05"),
    status.DELAYED: Decimal("0.20"),
}
# Planned transit days are clamped to this range.
SHORTEST_PLAN, LONGEST_PLAN = 1, 10
# Fraction of the declared value that is billed on top of the base freight.
VALUE_SURCHARGE = Decimal("0.03")

_OPTIONAL_COLUMNS = ("extra_days", "penalty_ratio")


def is_complete() -> Column:
    """Check that no required booking column is null. Null optional columns are treated as zero."""
    return ~has_any_null(
        column for column in BOOKINGS.fieldNames() if column not in _OPTIONAL_COLUMNS
    )


def derive_shipments(bookings: DataFrame, as_of: date) -> DataFrame:
    """Transform complete bookings into fact table rows as of the date ``as_of``."""
    derived_df = (
        bookings.transform(with_status, as_of)
        .transform(with_transit)
        .transform(with_money)
    )
    return derived_df.select(
        *(col(field.name).cast(field.dataType) for field in SHIPMENTS.schema)
    )


def with_status(bookings: DataFrame, as_of: date) -> DataFrame:
    """Add the status and on-time flag. Shipments with no exception status arrive as planned."""
    exception_cases = [
        when(col("status_roll") < threshold, name)
        for name, threshold in EXCEPTION_STATUS_THRESHOLDS.items()
    ]
    is_due = date_add("shipment_date", ceil(_clamp_planned_days()).cast("int")) <= as_of
    default_status = when(is_due, status.DELIVERED).otherwise(status.IN_TRANSIT)
    status_df = bookings.withColumn(
        "delivery_status", coalesce(*exception_cases, default_status)
    )
    return status_df.withColumn("on_time_flag", status.expected_on_time_flag())


def with_transit(bookings: DataFrame) -> DataFrame:
    """Add planned and actual transit days and the delivery date. Requires ``delivery_status``."""
    transit_columns = {
        "planned_transit_days": bround(_clamp_planned_days(), 1),
        "actual_transit_days": bround(
            _clamp_planned_days() + _zero_unless_delayed_or_returned("extra_days"), 1
        ),
    }
    delivery_date = when(status.has_arrived(), arrival_date())
    return bookings.withColumns(transit_columns).withColumn(
        "delivery_date", delivery_date
    )


def with_money(bookings: DataFrame) -> DataFrame:
    """Add the monetary columns, rounding each before it is reused. Requires ``delivery_status``."""
    value = col("shipment_value_inr")
    revenue = col("freight_revenue_inr")
    cost_ratio = col("base_cost_ratio") + _zero_unless_delayed_or_returned(
        "penalty_ratio"
    )
    price = _zero_unless_billed("base_freight") + value * VALUE_SURCHARGE
    margin = rounded_ratio(col("profit_inr") * 100, revenue, 2, ties_to_even=True)
    return (
        bookings.withColumn("shipment_value_inr", _zero_unless_billed("declared_value"))
        .withColumn("freight_revenue_inr", bround(price, 2))
        .withColumn("operational_cost_inr", bround(revenue * cost_ratio, 2))
        .withColumn("profit_inr", revenue - col("operational_cost_inr"))
        .withColumn(
            "profit_margin_pct", when(status.has_revenue(), margin).otherwise(0)
        )
    )


def _clamp_planned_days() -> Column:
    return least(greatest("planned_days", lit(SHORTEST_PLAN)), lit(LONGEST_PLAN))


def _zero_unless_delayed_or_returned(column: str) -> Column:
    return zero_if_null(
        when(status.has_status(status.DELAYED, status.RETURNED), col(column))
    )


def _zero_unless_billed(column: str) -> Column:
    return when(status.is_billed(), col(column)).otherwise(0)
