"""Customer history and point-in-time reporting, built from the customer change feed."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    coalesce,
    col,
    isnotnull,
    isnull,
    last,
    lit,
    max_by,
    struct,
    to_date,
    when,
)

from freightloom.functions.dates import ship_month
from freightloom.functions.status import is_billed
from freightloom.functions.tallies import tallies
from freightloom.operators.reshape import add_up
from freightloom.operators.sliced_window import SlicedWindow
from freightloom.operators.versions import VERSION_COLUMNS, newest
from freightloom.schemas import CUSTOMERS
from freightloom.sources.scratch import materialize
from freightloom.sources.tables import read_table, read_tables


def build_customer_history(feed: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of each customer's name, segment and region.

    ``valid_to`` is exclusive, and null for the current version. Incomplete messages are ignored,
    and among messages with the same timestamp the one with the highest ``feed_id`` is kept.
    """
    complete_df = feed.select(*CUSTOMERS.columns, *VERSION_COLUMNS).dropna()
    window = SlicedWindow(complete_df, keys=["customer_id"], order=["changed_at"])
    attributes = struct(*CUSTOMERS.attributes)
    deduped_df = newest(complete_df, ["customer_id", "changed_at"], order=["feed_id"])
    changes_df = window.previous(deduped_df, before=attributes).where(
        ~attributes.eqNullSafe(col("before"))
    )
    materialized_df = materialize(changes_df.drop("before", "feed_id"), "openings")
    versioned_df = window.running_sums(materialized_df, version=lit(1))
    return window.following(versioned_df, valid_to=col("changed_at")).select(
        "customer_id",
        col("version").cast("int"),
        *CUSTOMERS.attributes,
        col("changed_at").alias("valid_from"),
        "valid_to",
    )


def segment_revenue_as_shipped(
    shipments: DataFrame, customers: DataFrame, feed: DataFrame
) -> DataFrame:
    """Compute billed totals by month and customer segment as of the end of the ship date.

    Before a customer's first change the dimension's segment applies. This is an as-of join: changes
    and shipments are each aggregated to one row per customer and day, then unioned and sorted. Each
    shipment matches at most one version, and each window partition has at most two rows per day.
    """
    measures = ["shipments", "total_revenue", "total_profit"]
    daily_totals_df = (
        shipments.where(is_billed())
        .groupBy("customer_id", "shipment_date")
        .agg(*tallies(*measures))
    )
    segment_changes_df = (
        feed.dropna(subset=["customer_id", "customer_segment"])
        .groupBy("customer_id", to_date("changed_at").alias("shipment_date"))
        .agg(max_by("customer_segment", struct(*VERSION_COLUMNS)).alias("moved_to"))
    )
    as_of_window = (
        Window.partitionBy("customer_id")
        .orderBy("shipment_date", isnull("moved_to"))
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    is_reassigned = col("moved_to") != col("customer_segment")
    attributed_df = (
        daily_totals_df.unionByName(segment_changes_df, allowMissingColumns=True)
        .withColumn("moved_to", last("moved_to", ignorenulls=True).over(as_of_window))
        .where(isnotnull("shipments"))
        .join(customers, "customer_id")
        .withColumn("reassigned", when(is_reassigned, col("shipments")))
        .withColumn("customer_segment", coalesce("moved_to", "customer_segment"))
    )
    sum_columns = ["shipments", "reassigned", "total_revenue", "total_profit"]
    return add_up(attributed_df, [ship_month(), "customer_segment"], sum_columns)


def run_customer_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build an SCD Type 2 customer dimension from the customer feed."""
    return build_customer_history(read_table(spark, data_dir, "customer_feed"))


def run_segment_revenue_as_shipped(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report monthly revenue and profit by customer segment as of each ship date."""
    tables = read_tables(spark, data_dir, "shipments", "customers", "customer_feed")
    return segment_revenue_as_shipped(*tables)
