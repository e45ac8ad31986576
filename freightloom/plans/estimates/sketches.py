"""Single-pass approximate aggregations that shuffle only fixed-size, mergeable sketches."""

from math import ceil

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    get,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    percentile_approx,
    spark_partition_id,
)

from freightloom.functions.dates import ship_month
from freightloom.functions.status import is_billed
from freightloom.functions.tallies import tallies
from freightloom.operators.reshape import explode_records
from freightloom.operators.views import build_customer_view
from freightloom.sources.tables import read_table, read_tables

# 2^13 HyperLogLog registers give a standard error of about 1.1%.
REGISTER_BITS = 13
REVENUE_PERCENTILES = (5, 25, 50, 75, 95)
# The relative rank error of a percentile is at most 1 / RANK_ACCURACY.
RANK_ACCURACY = 1000
# This many counters bound the error of a customer's count to 0.05% of all shipments.
TRACKED_CUSTOMERS = 6000
HEAVY_HITTER_SHARE = 0.0045
# Merge per-partition sketches in this many groups first, so no single task reads them all.
_MERGE_GROUPS = 256


def estimate_active_customers(shipments: DataFrame) -> DataFrame:
    """Estimate distinct customers per warehouse and month; a null key marks a total.

    Totals merge the warehouse-month sketches, so a customer in several groups is counted once.
    """
    sketches = shipments.groupBy("warehouse_id", ship_month()).agg(
        *tallies("shipments"),
        hll_sketch_agg("customer_id", REGISTER_BITS).alias("sketch")
    )
    return sketches.cube("warehouse_id", "ship_month").agg(
        F.sum("shipments").alias("shipments"),
        hll_sketch_estimate(hll_union_agg("sketch")).alias("active_customers"),
    )


def estimate_revenue_percentiles(
    shipments: DataFrame, customers: DataFrame
) -> DataFrame:
    """Estimate revenue percentiles of billed shipments per segment, without interpolation."""
    quantiles = [percentile / 100 for percentile in REVENUE_PERCENTILES]
    amounts = percentile_approx("freight_revenue_inr", quantiles, RANK_ACCURACY).alias(
        "amounts"
    )
    records = (
        {
            "percentile": percentile,
            "shipments": col("shipments"),
            "revenue": get("amounts", i),
        }
        for i, percentile in enumerate(REVENUE_PERCENTILES)
    )
    segments = customers.select("customer_id", "customer_segment")
    return (
        build_customer_view(shipments.where(is_billed()), segments)
        .rows()
        .groupBy("customer_segment")
        .agg(*tallies("shipments"), amounts)
        .select("customer_segment", explode_records(records))
    )


def estimate_heavy_hitters(
    shipments: DataFrame, min_share: float = HEAVY_HITTER_SHARE
) -> DataFrame:
    """Return customers whose estimated share of all shipments is at least ``min_share``.

    The sketch's error bound is independent of row order. The default threshold therefore includes
    every customer with at least 0.5% of shipments and none with less than 0.4%.
    """
    max_tracked = lit(TRACKED_CUSTOMERS)
    sketch = call_function("approx_top_k_accumulate", col("customer_id"), max_tracked)
    merged_sketch = call_function("approx_top_k_combine", col("counters"), max_tracked)
    top_k = call_function(
        "approx_top_k_estimate", merged_sketch, lit(ceil(2 / min_share))
    )
    return (
        shipments.withColumn("group", spark_partition_id() % _MERGE_GROUPS)
        .groupBy("group")
        .agg(sketch.alias("counters"), *tallies("shipments"))
        # Group by a constant so that empty input, which has no sketches to merge, yields no rows.
        .groupBy(lit("all"))
        .agg(top_k.alias("leaders"), F.sum("shipments").alias("total_shipments"))
        .select(
            inline("leaders").alias("customer_id", "estimated_shipments"),
            "total_shipments",
        )
        .where(col("estimated_shipments") >= col("total_shipments") * min_share)
    )


def run_approx_active_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct customers by warehouse, by month, by both and overall."""
    return estimate_active_customers(read_table(spark, data_dir, "shipments"))


def run_approx_revenue_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate shipment revenue percentiles for each customer segment."""
    return estimate_revenue_percentiles(
        *read_tables(spark, data_dir, "shipments", "customers")
    )


def run_approx_heavy_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return customers that account for roughly 0.5% or more of all shipments."""
    return estimate_heavy_hitters(read_table(spark, data_dir, "shipments"))
