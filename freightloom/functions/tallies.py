"""Shared definitions of the count and sum aggregations behind every KPI.

All measures are additive, so they can be computed at a fine grain and rolled up to a coarser one.
Rates, margins and means are ratios of two measures, computed after the final aggregation.
"""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit, when

from freightloom.functions import status
from freightloom.functions.arithmetic import money_sum, zero_if_null
from freightloom.functions.status import (
    has_status,
    is_billed,
    is_completed,
    has_revenue,
)


def _sum_money(column: str, condition: Column | None = None) -> Column:
    return money_sum(_value_if(condition, col(column)))


def _sum_decimal(column: str, condition: Column | None = None) -> Column:
    """Sum days or margins in a decimal type that fits 64 bits and allows for trillions of rows."""
    return zero_if_null(F.sum(_value_if(condition, col(column).cast("decimal(8,2)"))))


def _value_if(condition: Column | None, value: Column) -> Column:
    return value if condition is None else when(condition, value)


def _sum_delay_days() -> Column:
    actual = _sum_decimal("actual_transit_days", is_completed())
    return (actual - _sum_decimal("planned_transit_days", is_completed())).cast(
        "decimal(18,2)"
    )


AGGREGATIONS: dict[str, Callable[[], Column]] = {
    "shipments": lambda: count(lit(1)),
    "rated": lambda: count("on_time_flag"),
    "on_time": lambda: count_if("on_time_flag"),
    "delivered": lambda: count_if(has_status(status.DELIVERED)),
    "delayed": lambda: count_if(has_status(status.DELAYED)),
    "in_transit": lambda: count_if(has_status(status.IN_TRANSIT)),
    "returned": lambda: count_if(has_status(status.RETURNED)),
    "cancelled": lambda: count_if(has_status(status.CANCELLED)),
    "total_value": lambda: _sum_money("shipment_value_inr"),
    "total_revenue": lambda: _sum_money("freight_revenue_inr"),
    "total_cost": lambda: _sum_money("operational_cost_inr"),
    "total_profit": lambda: _sum_money("profit_inr"),
    "planned_days": lambda: _sum_decimal("planned_transit_days"),
    "actual_days": lambda: _sum_decimal("actual_transit_days"),
    "margin_points": lambda: _sum_decimal("profit_margin_pct"),
    "billed": lambda: count_if(is_billed()),
    "billed_revenue": lambda: _sum_money("freight_revenue_inr", is_billed()),
    "billed_profit": lambda: _sum_money("profit_inr", is_billed()),
    "billed_margin_points": lambda: _sum_decimal("profit_margin_pct", is_billed()),
    "paid": lambda: count_if(has_revenue()),
    "paid_margin_points": lambda: _sum_decimal("profit_margin_pct", has_revenue()),
    "completed": lambda: count_if(is_completed()),
    "delay_days": _sum_delay_days,
}


def tallies(*names: str) -> list[Column]:
    """Return the requested shipment aggregations, aliased by name; each is 0 if no rows match."""
    return [AGGREGATIONS[name]().alias(name) for name in names]
