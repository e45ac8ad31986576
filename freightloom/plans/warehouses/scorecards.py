"""Warehouse and lane performance metrics over all input shipments."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct, desc, when

from freightloom.functions.arithmetic import percent, ratio, zero_if_null
from freightloom.functions.dates import ship_month
from freightloom.functions.status import is_completed
from freightloom.functions.tallies import tallies
from freightloom.operators.views import ShipmentView, read_flat_view
from freightloom.sources.tables import read_table, read_tables

PERCENTILES = (50, 90, 99)

_SCORECARD_METRICS = (
    "shipments",
    "rated",
    "on_time",
    "billed_revenue",
    "billed_profit",
    "completed",
    "delay_days",
)


def build_warehouse_scorecard(shipments: DataFrame, warehouses: DataFrame) -> DataFrame:
    """Return one row per warehouse, including idle ones, ranked by profit within its region.

    Distinct customers are counted in a separate aggregation, so only the two ids of each
    warehouse-customer pair are shuffled.
    """
    by_warehouse = shipments.groupBy("warehouse_id")
    customer_counts = by_warehouse.agg(count_distinct("customer_id").alias("customers"))
    metrics_df = (
        warehouses.join(
            by_warehouse.agg(*tallies(*_SCORECARD_METRICS)), "warehouse_id", "left"
        )
        .join(customer_counts, "warehouse_id", "left")
        .withColumns(
            {name: zero_if_null(name) for name in (*_SCORECARD_METRICS, "customers")}
        )
    )
    rank = F.rank().over(Window.partitionBy("region").orderBy(desc("billed_profit")))
    return metrics_df.select(
        "warehouse_id",
        "warehouse_name",
        "region",
        "shipments",
        col("customers").alias("active_customers"),
        percent("on_time", "rated").alias("on_time_pct"),
        col("billed_revenue").alias("total_revenue"),
        col("billed_profit").alias("total_profit"),
        percent("billed_profit", "billed_revenue").alias("margin_pct"),
        ratio("delay_days", "completed").alias("avg_delay_days"),
        rank.cast("long").alias("region_rank"),
    )


def compute_lane_performance(flat_view: ShipmentView) -> DataFrame:
    """Compute volume, on-time rate and margin per lane (warehouse region to customer region)."""
    lane_keys = ["warehouse_region", "customer_region"]
    origin_total = F.sum("shipments").over(Window.partitionBy("warehouse_region"))
    return flat_view.totals(lane_keys, _SCORECARD_METRICS).select(
        *lane_keys,
        "shipments",
        percent("shipments", origin_total).alias("origin_share_pct"),
        percent("on_time", "rated").alias("on_time_pct"),
        ratio("delay_days", "completed").alias("avg_delay_days"),
        percent("billed_profit", "billed_revenue").alias("margin_pct"),
    )


def compute_transit_percentiles(shipments: DataFrame) -> DataFrame:
    """Compute exact nearest-rank transit time percentiles per warehouse and month.

    Only completed shipments are included. Transit times have a resolution of 0.1 days, so a
    group of any size reduces to a small histogram.
    """
    group_keys = ["warehouse_id", "ship_month"]
    days = col("actual_transit_days")
    group_window = Window.partitionBy(group_keys)
    histogram = (
        shipments.where(is_completed())
        .groupBy("warehouse_id", ship_month(), days)
        .count()
        .withColumn("up_to_here", F.sum("count").over(group_window.orderBy(days)))
        .withColumn("shipments", F.sum("count").over(group_window))
    )
    percentiles = [
        F.min(when(col("up_to_here") * 100 >= col("shipments") * p, days)).alias(
            f"p{p}_days"
        )
        for p in PERCENTILES
    ]
    return histogram.groupBy(*group_keys, "shipments").agg(
        *percentiles, F.max(days).alias("max_days")
    )


def run_warehouse_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the inputs and compute volume, on-time rate, profit and regional rank per warehouse."""
    return build_warehouse_scorecard(
        *read_tables(spark, data_dir, "shipments", "warehouses")
    )


def run_lane_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the flat view and compute volume, on-time rate and margin per lane."""
    return compute_lane_performance(read_flat_view(spark, data_dir))


def run_transit_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read shipments and compute median and tail transit times per warehouse and month."""
    return compute_transit_percentiles(read_table(spark, data_dir, "shipments"))
