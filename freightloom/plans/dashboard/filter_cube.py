"""KPIs precomputed for all combinations of the four dashboard filters, so filtering is a lookup."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array,
    bit_or,
    call_function,
    col,
    count,
    explode,
    getbit,
    isnull,
    lit,
    make_date,
    month,
    posexplode,
    when,
    year,
)

from freightloom.functions.arithmetic import cast_money_total, percent
from freightloom.functions.dates import format_month, ship_month
from freightloom.operators.views import ShipmentView, read_flat_view
from freightloom.sources.outputs import Output
from freightloom.sources.scratch import create_scratch_folder

FILTER_COLUMNS = (
    "ship_month",
    "warehouse_region",
    "customer_segment",
    "delivery_status",
)
_SUM_COLUMNS = ("shipments", "total_revenue", "total_profit", "rated", "on_time")
# Each block of months (the ``era`` column) is encoded as a long, with one bit per month.
_MONTHS_PER_BITMASK = 64


def build_filter_cube(flat: ShipmentView) -> DataFrame:
    """Build one row per combination of filter values that has shipments; null means "all".

    Sums are rolled up from the finest-grain aggregates rather than the fact table. Distinct
    customer counts are additive only across segments, since each customer has a single segment.
    """
    totals = _expand_grouping_sets(
        flat.adding(ship_month()).totals(FILTER_COLUMNS, _SUM_COLUMNS), *FILTER_COLUMNS
    )
    customer_counts = _expand_grouping_sets(
        _count_active_customers(flat), "customer_segment"
    )
    return (
        totals.unionByName(customer_counts, allowMissingColumns=True)
        .groupBy(*FILTER_COLUMNS)
        .agg(
            F.sum("shipments").alias("shipments"),
            F.sum("active_customers").alias("active_customers"),
            cast_money_total(F.sum("total_revenue")).alias("total_revenue"),
            cast_money_total(F.sum("total_profit")).alias("total_profit"),
            percent(F.sum("on_time"), F.sum("rated")).alias("on_time_pct"),
        )
        .withColumn("ship_month", format_month("ship_month"))
    )


def _count_active_customers(flat: ShipmentView) -> DataFrame:
    """Count exact distinct customers per segment for all eight grouping sets of the other filters.

    ``cube`` with a distinct count would shuffle every shipment sixteen times. Instead, each
    customer's active months are packed into bitmasks, leaving a few rows per customer. These are
    expanded into grouping sets only after repartitioning by customer.
    """
    month_index = year("shipment_date") * 12 + month("shipment_date") - 1
    bit_index = month_index % _MONTHS_PER_BITMASK
    month_bit = call_function("shiftleft", lit(1).cast("long"), bit_index)
    cube_columns = ["era", "warehouse_region", "delivery_status"]
    activity_masks = flat.adding((month_index - bit_index).alias("era")).per_customer(
        [*cube_columns, "customer_segment"], bit_or(month_bit).alias("months")
    )
    monthly_counts = [
        F.sum(getbit("months", lit(i))) for i in range(_MONTHS_PER_BITMASK)
    ]
    counts = (
        _expand_grouping_sets(activity_masks.repartition("customer_id"), *cube_columns)
        .groupBy("customer_id", "customer_segment", *cube_columns)
        .agg(bit_or("months").alias("months"))
        .groupBy("customer_segment", *cube_columns)
        .agg(
            array(count(lit(1))).alias("ever"),
            array(*monthly_counts).alias("per_month"),
        )
    )
    exploded_counts = posexplode(
        when(isnull("era"), col("ever")).otherwise(col("per_month"))
    )
    year_zero = make_date(lit(0), lit(1), lit(1))
    return (
        counts.select("*", exploded_counts.alias("place", "active_customers"))
        .where(col("active_customers") > 0)
        .withColumn("ship_month", add_months(year_zero, col("era") + col("place")))
        .select(*FILTER_COLUMNS, "active_customers")
    )


def _expand_grouping_sets(df: DataFrame, *columns: str) -> DataFrame:
    for name in columns:
        df = df.withColumn(name, explode(array(name, lit(None))))
    return df


def publish_filter_cube(flat: ShipmentView, output_dir: str) -> DataFrame:
    """Write the cube to the ``filter_cube`` table and return it."""
    output = Output(flat.facts.sparkSession, output_dir)
    output.replace("filter_cube", build_filter_cube(flat))
    output.publish()
    return output.read("filter_cube")


def run_dashboard_filter_cube(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish KPIs for every combination of the month, region, segment and status filters."""
    output_dir = output_dir or create_scratch_folder(spark, "cube")
    return publish_filter_cube(read_flat_view(spark, data_dir), output_dir)
