"""Financial metrics per warehouse: delay and return costs, and year-over-year revenue growth."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from freightloom.functions import status
from freightloom.functions.arithmetic import cast_money_total, ratio, rounded_percent
from freightloom.functions.tallies import tallies
from freightloom.operators.lookup import lookup
from freightloom.sources.tables import read_table, read_tables


def compute_delay_cost_impact(shipments: DataFrame) -> DataFrame:
    """Compute the excess cost of delays and returns over each warehouse's on-time cost ratio."""
    is_on_time = status.has_status(status.DELIVERED)
    is_comparable = status.has_revenue() & status.has_arrived()

    def on_time_total(col_name: str) -> Column:
        return F.max(when(is_on_time, col(col_name))).over(
            Window.partitionBy("warehouse_id")
        )

    expected_cost = col("total_revenue") * col("normal_cost_ratio")
    return (
        shipments.where(is_comparable)
        .groupBy("warehouse_id", "delivery_status")
        .agg(*tallies("shipments", "total_revenue", "total_cost"))
        .withColumn(
            "normal_cost_ratio",
            ratio(on_time_total("total_cost"), on_time_total("total_revenue")),
        )
        .where(~is_on_time)
        .withColumn("excess_cost", col("total_cost") - expected_cost)
    )


def compute_quarterly_year_over_year(
    shipments: DataFrame, date_dim: DataFrame
) -> DataFrame:
    """Compute billed revenue per calendar quarter, with YTD totals and year-over-year growth."""
    quarters = date_dim.select(col("date").alias("shipment_date"), "year", "quarter")
    billed_df = lookup(
        shipments.where(status.is_billed()),
        quarters,
        ["shipment_date"],
        row_id="shipment_id",
    )
    ytd_window = Window.partitionBy("warehouse_id", "year").orderBy("quarter")
    prior_year_window = (
        Window.partitionBy("warehouse_id", "quarter")
        .orderBy("year")
        .rangeBetween(-1, -1)
    )
    revenue = col("total_revenue")
    prior_revenue = col("prior_year_revenue")
    return (
        billed_df.groupBy("warehouse_id", "year", "quarter")
        .agg(*tallies("total_revenue"))
        .withColumn("ytd_revenue", cast_money_total(F.sum(revenue).over(ytd_window)))
        .withColumn("prior_year_revenue", F.max(revenue).over(prior_year_window))
        .withColumn(
            "growth_pct", rounded_percent(revenue - prior_revenue, prior_revenue)
        )
    )


def run_delay_cost_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read shipments and compute each warehouse's excess cost from delays and returns."""
    return compute_delay_cost_impact(read_table(spark, data_dir, "shipments"))


def run_quarterly_year_over_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the inputs and compare each warehouse's quarterly revenue with the prior year."""
    return compute_quarterly_year_over_year(
        *read_tables(spark, data_dir, "shipments", "date_dim")
    )
