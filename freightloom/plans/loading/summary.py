"""Audit metrics for a load, computed over the full fact table including orphan rows."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import desc

from freightloom.functions.arithmetic import percent, ratio
from freightloom.functions.tallies import tallies
from freightloom.sources.tables import read_table


def load_summary(shipments: DataFrame) -> DataFrame:
    """Return one row with volume, on-time rate, revenue, profit and mean paid-shipment margin."""
    counts = tallies("shipments", "rated", "on_time", "paid")
    sums = tallies("total_revenue", "total_profit", "paid_margin_points")
    return shipments.agg(*counts, *sums).select(
        "shipments",
        percent("on_time", "rated").alias("on_time_pct"),
        "total_revenue",
        "total_profit",
        ratio("paid_margin_points", "paid").alias("avg_margin_pct"),
    )


def status_counts(shipments: DataFrame) -> DataFrame:
    """Count shipments by status, including unrecognized values, most frequent first."""
    counts_df = shipments.groupBy("delivery_status").agg(*tallies("shipments"))
    return counts_df.orderBy(desc("shipments"))


def run_load_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the audit metrics for the full fact table."""
    return load_summary(read_table(spark, data_dir, "shipments"))


def run_status_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count shipments by status, most frequent first."""
    return status_counts(read_table(spark, data_dir, "shipments"))
