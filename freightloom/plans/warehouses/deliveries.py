"""Reports on monthly delivery volume and overdue shipments."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, date_add, datediff, isnull, when

from freightloom.functions.arithmetic import zero_if_null
from freightloom.functions.dates import planned_whole_days
from freightloom.functions.status import IN_TRANSIT, has_status
from freightloom.operators.lookup import lookup
from freightloom.operators.views import latest_ship_date
from freightloom.sources.tables import read_tables


def find_overdue_shipments(
    shipments: DataFrame, warehouses: DataFrame, customers: DataFrame
) -> DataFrame:
    """Return in-transit shipments that were due on or before the latest ship date.

    Shipments with an unknown warehouse or customer are still overdue, so are kept with a null name.
    """
    overdue_df = (
        shipments.where(has_status(IN_TRANSIT))
        .withColumn("due_date", date_add("shipment_date", planned_whole_days()))
        .withColumn("days_overdue", datediff(latest_ship_date(shipments), "due_date"))
        .where(col("days_overdue") >= 0)
    )
    for dimension_df in (
        warehouses.select("warehouse_id", "warehouse_name"),
        customers.select("customer_id", "customer_name"),
    ):
        overdue_df = lookup(
            overdue_df,
            dimension_df,
            dimension_df.columns[:1],
            row_id="shipment_id",
            how="left",
        )
    return overdue_df.select(
        "shipment_id",
        "warehouse_name",
        "customer_name",
        "shipment_date",
        "due_date",
        "days_overdue",
        "shipment_value_inr",
    )


def compute_delivery_month_volume(
    shipments: DataFrame, date_dim: DataFrame
) -> DataFrame:
    """Count shipments by ship month and delivery month (null if unmatched in ``date_dim``)."""

    def alias_date_dim(role: str, date_column: str) -> DataFrame:
        date_parts = [col(part).alias(f"{role}_{part}") for part in ("year", "month")]
        return date_dim.select(col("date").alias(date_column), *date_parts)

    ship_months = alias_date_dim("ship", "shipment_date")
    delivery_months = alias_date_dim("delivery", "delivery_date")
    undelivered_count = F.sum(when(isnull("delivery_date"), col("count")))
    return (
        shipments.groupBy("shipment_date", "delivery_date")
        .count()
        .join(ship_months, "shipment_date")
        .join(delivery_months, "delivery_date", "left")
        .groupBy("ship_year", "ship_month", "delivery_year", "delivery_month")
        .agg(
            F.sum("count").alias("shipments"),
            zero_if_null(undelivered_count).alias("undelivered"),
        )
    )


def run_overdue_shipments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report shipments still in transit after their planned transit time has elapsed."""
    return find_overdue_shipments(
        *read_tables(spark, data_dir, "shipments", "warehouses", "customers")
    )


def run_delivery_month_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report shipment volume by ship month and delivery month."""
    return compute_delivery_month_volume(
        *read_tables(spark, data_dir, "shipments", "date_dim")
    )
