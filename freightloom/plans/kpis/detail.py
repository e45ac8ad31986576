"""The detail view: each shipment with its warehouse, customer and ship-date attributes."""

from pyspark.sql import DataFrame, SparkSession

from freightloom.operators.views import build_flat_table, join_ship_date
from freightloom.sources.tables import StarSchema, read_star

DETAIL_VIEW = "shipment_detail"


def shipment_detail(star: StarSchema) -> DataFrame:
    """Return one row per shipment, of any status, with a matching warehouse, customer and date."""
    date_cols = ["ship_year", "ship_month_num", "ship_month_name", "ship_quarter"]
    warehouse_cols = ["warehouse_name", "warehouse_region"]
    customer_cols = ["customer_name", "customer_segment", "customer_region"]
    transit_cols = ["planned_transit_days", "actual_transit_days", "delivery_status"]
    money_cols = [
        "shipment_value_inr",
        "freight_revenue_inr",
        "operational_cost_inr",
        "profit_inr",
    ]
    flat_df = build_flat_table(star.shipments, star.warehouses, star.customers)
    return join_ship_date(flat_df, star.date_dim).select(
        "shipment_id",
        "shipment_date",
        *date_cols,
        "delivery_date",
        *warehouse_cols,
        *customer_cols,
        *transit_cols,
        *money_cols,
        "profit_margin_pct",
        "on_time_flag",
    )


def register_detail_view(star: StarSchema) -> DataFrame:
    """Register and return the ``shipment_detail`` temporary view."""
    shipment_detail(star).createOrReplaceTempView(DETAIL_VIEW)
    return star.shipments.sparkSession.table(DETAIL_VIEW)


def run_shipment_detail(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each shipment with its warehouse, customer and ship-date attributes."""
    return register_detail_view(read_star(spark, data_dir))
