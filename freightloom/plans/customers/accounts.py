"""Per-customer metrics over time, excluding cancelled shipments."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import col, lag, lit

from freightloom.functions.arithmetic import cast_money_total, rounded_percent
from freightloom.functions.dates import ship_month
from freightloom.functions.status import is_billed
from freightloom.functions.tallies import tallies
from freightloom.operators.sliced_window import SlicedWindow
from freightloom.sources.tables import read_table


def compute_customer_monthly_trend(shipments: DataFrame) -> DataFrame:
    """Compute monthly revenue and profit per customer, with growth over the prior active month."""
    customer_window = Window.partitionBy("customer_id").orderBy("ship_month")
    previous_revenue = lag("total_revenue").over(customer_window)
    revenue_change = cast_money_total(col("total_revenue") - previous_revenue)
    return (
        shipments.where(is_billed())
        .groupBy("customer_id", ship_month())
        .agg(*tallies("total_revenue", "total_profit"))
        .select(
            "*",
            lag("ship_month").over(customer_window).alias("previous_month"),
            revenue_change.alias("revenue_change"),
            rounded_percent(revenue_change, previous_revenue).alias("growth_pct"),
        )
    )


def build_customer_statement(shipments: DataFrame) -> DataFrame:
    """Return billed shipments with a sequence number and running totals per customer."""
    billed = shipments.where(is_billed())
    customer_window = SlicedWindow(
        billed, keys=["customer_id"], order=["shipment_date", "shipment_id"]
    )
    statement_lines = customer_window.running_sums(
        billed,
        sequence_no=lit(1),
        running_revenue=col("freight_revenue_inr"),
        running_profit=col("profit_inr"),
    )
    return statement_lines.select(
        "shipment_id",
        "customer_id",
        "shipment_date",
        "sequence_no",
        cast_money_total("running_revenue").alias("running_revenue"),
        cast_money_total("running_profit").alias("running_profit"),
    )


def run_customer_monthly_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each customer's monthly revenue, profit and growth."""
    return compute_customer_monthly_trend(read_table(spark, data_dir, "shipments"))


def run_customer_statement(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each customer's billed shipments in sequence, with running revenue and profit."""
    return build_customer_statement(read_table(spark, data_dir, "shipments"))
