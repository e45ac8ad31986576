"""Customer activity and retention. The as-of date is the latest ship date in the data."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    date_add,
    date_sub,
    datediff,
    floor,
    isnull,
    lead,
    lit,
    months_between,
    unix_date,
)

from freightloom.functions.arithmetic import cast_money_total, percent, zero_if_null
from freightloom.functions.dates import ship_month
from freightloom.functions.labels import customer_label, format_rupees
from freightloom.functions.status import is_billed
from freightloom.functions.tallies import tallies
from freightloom.operators.views import latest_ship_date
from freightloom.sources.tables import read_tables

# A shipment of any status keeps a customer active for this many days.
ACTIVE_DAYS = 30


def inactive_customers(
    customers: DataFrame, shipments: DataFrame, days: int = ACTIVE_DAYS
) -> DataFrame:
    """Return the name and segment of customers with no recent shipments, or none at all."""
    active = _filter_recent_shipments(shipments, days).select("customer_id").distinct()
    inactive = customers.join(active, "customer_id", "left_anti")
    return inactive.select("customer_name", "customer_segment")


def compute_customer_recent_activity(
    customers: DataFrame, shipments: DataFrame, days: int = ACTIVE_DAYS
) -> DataFrame:
    """Compute recent shipments and revenue per customer (zero if none), with display labels."""
    recent_by_customer = _filter_recent_shipments(shipments, days).groupBy(
        "customer_id"
    )
    totals = recent_by_customer.agg(*tallies("shipments", "total_revenue"))
    revenue = zero_if_null("total_revenue")
    return customers.join(totals, "customer_id", "left").select(
        "customer_id",
        customer_label("customer_id").alias("customer_label"),
        zero_if_null("shipments").alias("recent_shipments"),
        revenue.alias("recent_revenue"),
        format_rupees(revenue).alias("revenue_label"),
    )


def _filter_recent_shipments(shipments: DataFrame, days: int) -> DataFrame:
    return shipments.where(
        col("shipment_date") >= latest_ship_date(shipments, days_back=days)
    )


def find_customer_inactive_periods(
    customers: DataFrame, shipments: DataFrame, days: int = ACTIVE_DAYS
) -> DataFrame:
    """Find each customer's inactive periods between their first shipment and the as-of date.

    No inactive period fits inside a bucket of ``days + 1`` days, so only the first and last ship
    dates per bucket are needed. This reduces even the largest customer to about 12 rows a year.
    """
    date_bucket = floor(unix_date("shipment_date") / (days + 1)).cast("int")
    bucket_bounds = shipments.groupBy("customer_id", date_bucket).agg(
        F.min("shipment_date").alias("first"), F.max("shipment_date").alias("last")
    )
    next_ship_date = lead("first").over(
        Window.partitionBy("customer_id").orderBy("first")
    )
    gaps = bucket_bounds.join(customers, "customer_id", "left_semi").select(
        "customer_id",
        date_add("last", days + 1).alias("spell_start"),
        next_ship_date.alias("comeback"),
    )
    return (
        gaps.withColumn(
            "spell_end", coalesce(date_sub("comeback", 1), latest_ship_date(shipments))
        )
        .where(col("spell_start") <= col("spell_end"))
        .select(
            "customer_id",
            "spell_start",
            "spell_end",
            (datediff("spell_end", "spell_start") + 1).alias("spell_days"),
            isnull("comeback").alias("ongoing"),
        )
    )


def compute_customer_cohort_retention(
    customers: DataFrame, shipments: DataFrame
) -> DataFrame:
    """Compute monthly retention on billed shipments, with cohorts by first billed month."""
    active_months = (
        shipments.where(is_billed())
        .groupBy("customer_id", ship_month())
        .agg(*tallies("total_revenue"))
        .join(customers, "customer_id", "left_semi")
        .withColumn(
            "cohort_month", F.min("ship_month").over(Window.partitionBy("customer_id"))
        )
    )
    months_since = (
        months_between("ship_month", "cohort_month").cast("int").alias("months_since")
    )
    cohorts = active_months.groupBy("cohort_month", months_since).agg(
        count(lit(1)).alias("active_customers"),
        cast_money_total(F.sum("total_revenue")).alias("total_revenue"),
    )
    # The whole cohort is active in its first month, so the maximum count is the cohort size.
    cohort_size = F.max("active_customers").over(Window.partitionBy("cohort_month"))
    return cohorts.select(
        "cohort_month",
        "months_since",
        cohort_size.alias("cohort_size"),
        "active_customers",
        percent("active_customers", cohort_size).alias("retention_pct"),
        "total_revenue",
    )


def run_inactive_customers(
    spark: SparkSession, data_dir: str, days: int = ACTIVE_DAYS
) -> DataFrame:
    """List customers with no shipments in the last 30 days of data."""
    return inactive_customers(
        *read_tables(spark, data_dir, "customers", "shipments"), days
    )


def run_customer_recent_activity(
    spark: SparkSession, data_dir: str, days: int = ACTIVE_DAYS
) -> DataFrame:
    """Report each customer's shipment count and revenue for the last 30 days of data."""
    return compute_customer_recent_activity(
        *read_tables(spark, data_dir, "customers", "shipments"), days
    )


def run_customer_inactive_spells(
    spark: SparkSession, data_dir: str, days: int = ACTIVE_DAYS
) -> DataFrame:
    """List all periods in which a customer had not shipped for more than 30 days."""
    return find_customer_inactive_periods(
        *read_tables(spark, data_dir, "customers", "shipments"), days
    )


def run_customer_cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report retention for each monthly cohort of new customers."""
    return compute_customer_cohort_retention(
        *read_tables(spark, data_dir, "customers", "shipments")
    )
