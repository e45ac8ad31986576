"""Delivery status constants and predicates. Statuses are always compared by exact match."""

from pyspark.sql import Column
from pyspark.sql.functions import col, when

# Valid delivery statuses, in dashboard display order.
DELIVERED = "Delivered"
DELAYED = "Delayed"
IN_TRANSIT = "In Transit"
RETURNED = "Returned"
CANCELLED = "Cancelled"
STATUSES = (DELIVERED, DELAYED, IN_TRANSIT, RETURNED, CANCELLED)


def has_status(*statuses: str) -> Column:
    """Check whether ``delivery_status`` is one of the given statuses."""
    return col("delivery_status").isin(*statuses)


def is_billed() -> Column:
    """Check whether a shipment counts towards revenue and profit, i.e. is not cancelled."""
    return col("delivery_status") != CANCELLED


def has_revenue() -> Column:
    """Check whether freight revenue is positive; margins are not meaningful otherwise."""
    return col("freight_revenue_inr") > 0


def is_completed() -> Column:
    """Check whether a shipment arrived and was not returned, so its transit time is comparable."""
    return has_status(DELIVERED, DELAYED)


def has_arrived() -> Column:
    """Check whether the status implies that the shipment has a delivery date."""
    return has_status(DELIVERED, DELAYED, RETURNED)


def expected_on_time_flag() -> Column:
    """Return the on-time flag implied by a valid status, or null while in transit."""
    return when(~has_status(IN_TRANSIT), has_status(DELIVERED))
