"""Star schema constraints, shared by the load, merge and audit jobs.

Parquet enforces none of them. As in SQL, a check constraint is violated only when it evaluates to
false: a null value passes and is caught by the not-null rule on required columns instead.
"""

import operator
from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, isnull, length, lit, size, when

from freightloom.functions.status import (
    CANCELLED,
    IN_TRANSIT,
    STATUSES,
    has_arrived,
    has_status,
)
from freightloom.operators.lookup import flag_unknown
from freightloom.operators.reshape import evaluate_once, true_condition_names
from freightloom.schemas import CUSTOMERS, DATE_DIM, SHIPMENTS, WAREHOUSES, StarTable

# Allowed customer segments.
SEGMENTS = ("Retail", "E-commerce", "Wholesale", "Enterprise")

# Maps each shipment foreign key column to the dimension it references.
FOREIGN_KEYS = {
    "customer_id": CUSTOMERS,
    "warehouse_id": WAREHOUSES,
    "shipment_date": DATE_DIM,
    "delivery_date": DATE_DIM,
}


def get_table_checks(table: StarTable) -> dict[str, Column]:
    """Return the table's check constraints, keyed by rule name."""
    if table is CUSTOMERS:
        return {"segment_domain": col("customer_segment").isin(*SEGMENTS)}
    if table is DATE_DIM:
        return {
            "month_range": col("month").between(1, 12),
            "quarter_range": col("quarter").between(1, 4),
        }
    if table is SHIPMENTS:
        return {**_status_checks(), **_range_checks()}
    return {}


def _status_checks() -> dict[str, Column]:
    has_delivery_date = col("delivery_date").isNotNull()
    date_matches_status = when(has_delivery_date, has_arrived()).otherwise(
        has_status(IN_TRANSIT, CANCELLED)
    )
    return {
        "status_domain": has_status(*STATUSES),
        "delivery_date_logic": date_matches_status,
    }


def _range_checks() -> dict[str, Column]:
    return {
        "value_non_negative": col("shipment_value_inr") >= 0,
        "revenue_non_negative": col("freight_revenue_inr") >= 0,
        "cost_non_negative": col("operational_cost_inr") >= 0,
        "actual_days_non_negative": col("actual_transit_days") >= 0,
        "planned_days_positive": col("planned_transit_days") > 0,
    }


def any_of(conditions: Iterable[Column]) -> Column:
    """Combine the conditions with OR; the result is false if there are none."""
    return reduce(operator.or_, conditions, lit(False))


def has_any_null(columns: Iterable[str]) -> Column:
    """Return a condition that is true if any of the columns is null."""
    return any_of(isnull(column) for column in columns)


def violates_any_check(table: StarTable) -> Column:
    """Return a condition that is true if a row violates any of the table's check constraints."""
    return any_of(~check for check in get_table_checks(table).values())


def build_length_violation_flags(table: StarTable) -> dict[str, Column]:
    """Return a flag for each string column that is true if it exceeds its declared length."""
    return {
        column: length(column) > max_length
        for column, max_length in table.lengths.items()
    }


def flag_unknown_references(
    shipments: DataFrame, dimensions: Mapping[str, DataFrame], row_id: str
) -> DataFrame:
    """Add an ``unknown_<column>`` flag for each foreign key. Null values are not flagged."""
    for column, table in FOREIGN_KEYS.items():
        dimension_keys_df = dimensions[table.name].select(table.key)
        shipments = flag_unknown(shipments, column, dimension_keys_df, row_id=row_id)
    return shipments


def validate_shipment_feed(
    feed: DataFrame, dimensions: Mapping[str, DataFrame]
) -> DataFrame:
    """Add ``failed_rules``, listing the rules that each shipment message violates."""
    failed_rules = true_condition_names(
        {
            "not_null": has_any_null(SHIPMENTS.required),
            **{name: ~check for name, check in _status_checks().items()},
            "value_range": any_of(~check for check in _range_checks().values()),
            "unknown_warehouse": col("unknown_warehouse_id"),
            "unknown_customer": col("unknown_customer_id"),
            "unknown_date": col("unknown_shipment_date") | col("unknown_delivery_date"),
        }
    )
    flagged_df = flag_unknown_references(feed, dimensions, row_id="feed_id")
    return flagged_df.select(*feed.columns, evaluate_once(failed_rules=failed_rules))


def validate_customer_feed(feed: DataFrame) -> DataFrame:
    """Add ``failed_rules``, listing the rules that each customer message violates."""
    failed_rules = true_condition_names(
        {
            "not_null": has_any_null(CUSTOMERS.required),
            "text_length": any_of(build_length_violation_flags(CUSTOMERS).values()),
            **{name: ~check for name, check in get_table_checks(CUSTOMERS).items()},
        }
    )
    return feed.withColumn("failed_rules", failed_rules)


def is_valid() -> Column:
    """Return a condition that is true if a validated feed row has no failed rules."""
    return size("failed_rules") == 0
