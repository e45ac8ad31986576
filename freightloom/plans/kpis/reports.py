"""Standard KPI reports.

Reports group by display name, so warehouses or customers that share a name are aggregated together.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, lag

from freightloom.functions.arithmetic import (
    cast_money_total,
    rounded_percent,
    rounded_ratio,
)
from freightloom.functions.status import is_billed, is_completed
from freightloom.operators.views import ShipmentView, build_detail_view
from freightloom.sources.tables import read_star


def on_time_by_warehouse(detail: ShipmentView) -> DataFrame:
    """Compute the on-time rate per warehouse, highest first, ignoring null ``on_time_flag`` values.

    Only the flag is used: it is null for in-transit shipments, and cancelled ones count as late.
    """
    terminal_shipments = detail.where(col("on_time_flag").isNotNull())
    return (
        terminal_shipments.totals(["warehouse_name"], ["rated", "on_time"])
        .select(
            "warehouse_name",
            col("rated").alias("terminal_shipments"),
            col("on_time").alias("on_time_shipments"),
            rounded_percent("on_time", "rated").alias("on_time_pct"),
        )
        .orderBy(desc("on_time_pct"))
    )


def monthly_trend(detail: ShipmentView) -> DataFrame:
    """Compute monthly billed revenue, profit, margin and growth over the previous billed month."""
    month_cols = ["ship_year", "ship_month_num"]
    # Reaggregate so that inconsistent month names in the date dimension do not split a month.
    monthly_totals = (
        detail.where(is_billed())
        .totals([*month_cols, "ship_month_name"], ["total_revenue", "total_profit"])
        .groupBy(month_cols)
        .agg(
            F.min("ship_month_name").alias("ship_month_name"),
            cast_money_total(F.sum("total_revenue")).alias("total_revenue"),
            cast_money_total(F.sum("total_profit")).alias("total_profit"),
        )
    )
    # An unpartitioned window is safe here because there is only one row per month.
    previous_revenue = lag("total_revenue").over(Window.orderBy(month_cols))
    revenue_change = cast_money_total(col("total_revenue") - previous_revenue)
    return monthly_totals.select(
        "*",
        rounded_percent("total_profit", "total_revenue").alias("profit_margin_pct"),
        revenue_change.alias("mom_revenue_change"),
        rounded_percent(revenue_change, previous_revenue).alias("mom_growth_pct"),
    ).orderBy(month_cols)


def status_by_region(detail: ShipmentView) -> DataFrame:
    """Pivot shipment counts by status per warehouse region; ``total`` includes unknown statuses."""
    measures = [
        "delivered",
        "delayed",
        "in_transit",
        "cancelled",
        "returned",
        "shipments",
    ]
    return (
        detail.totals(["warehouse_region"], measures)
        .withColumnRenamed("shipments", "total")
        .orderBy("warehouse_region")
    )


def segment_profitability(detail: ShipmentView) -> DataFrame:
    """Compute billed revenue, profit and margin per customer segment, most profitable first."""
    return (
        detail.where(is_billed())
        .totals(["customer_segment"], ["total_revenue", "total_profit"])
        .withColumn(
            "profit_margin_pct", rounded_percent("total_profit", "total_revenue")
        )
        .orderBy(desc("total_profit"))
    )


def top_customers(detail: ShipmentView, places: int = 10) -> DataFrame:
    """Return the top customers by billed profit. Tied customers share a rank and are all included.

    Spark pushes the rank limit below the shuffle, so each task emits only its top-ranked rows.
    """
    rank = F.rank().over(Window.orderBy(desc("total_profit")))
    return (
        detail.where(is_billed())
        .totals(["customer_name", "customer_segment"], ["total_profit"])
        .withColumn("rnk", rank)
        .where(col("rnk") <= places)
        .withColumn("rnk", col("rnk").cast("long"))
    )


def transit_vs_planned(detail: ShipmentView) -> DataFrame:
    """Average planned and actual days of completed shipments per warehouse, longest delay first."""
    numerators = {
        "avg_planned_days": col("planned_days"),
        "avg_actual_days": col("actual_days"),
        "avg_delay_days": col("actual_days") - col("planned_days"),
    }
    averages = [
        rounded_ratio(total_days, "shipments", 2).cast("double").alias(name)
        for name, total_days in numerators.items()
    ]
    return (
        detail.where(is_completed())
        .totals(["warehouse_name"], ["shipments", "planned_days", "actual_days"])
        .select("warehouse_name", *averages)
        .orderBy(desc("avg_delay_days"))
    )


def run_on_time_by_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the on-time delivery rate per warehouse."""
    return on_time_by_warehouse(build_detail_view(read_star(spark, data_dir)))


def run_monthly_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly revenue, profit and margin with month-over-month growth."""
    return monthly_trend(build_detail_view(read_star(spark, data_dir)))


def run_status_by_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return shipment counts per warehouse region, pivoted by status."""
    return status_by_region(build_detail_view(read_star(spark, data_dir)))


def run_segment_profitability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return revenue, profit and margin per customer segment."""
    return segment_profitability(build_detail_view(read_star(spark, data_dir)))


def run_top_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten customers by profit, including ties."""
    return top_customers(build_detail_view(read_star(spark, data_dir)))


def run_transit_vs_planned(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare actual and planned transit times per warehouse."""
    return transit_vs_planned(build_detail_view(read_star(spark, data_dir)))
