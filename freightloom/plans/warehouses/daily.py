"""Daily time series per warehouse, gap-filled to include days with no activity.

The fact table is first aggregated to one row per warehouse and day. Windows run only on those rows,
so partition size depends on the date range rather than on shipment volume.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    date_sub,
    explode,
    isnotnull,
    last,
    lead,
    lit,
    row_number,
    unix_date,
    when,
)

from freightloom.functions.arithmetic import money_sum, percent, zero_if_null
from freightloom.functions.dates import explode_date_range
from freightloom.functions.status import IN_TRANSIT, has_status
from freightloom.functions.tallies import tallies
from freightloom.operators.reshape import explode_records
from freightloom.operators.views import latest_ship_date
from freightloom.sources.tables import read_table, read_tables

ROLLING_DAYS = 28
# The weight of the current day in the exponential moving average (EMA).
SMOOTHING_FACTOR = 0.2
# Over this many days a weight decays to 1e-50: negligible at double precision, but no underflow.
_BLOCK_DAYS = 512


def aggregate_daily_metrics(shipments: DataFrame, *metric_names: str) -> DataFrame:
    """Aggregate the named metrics for each ``warehouse_id`` and ``date`` that has shipments."""
    ship_date = col("shipment_date").alias("date")
    return shipments.groupBy("warehouse_id", ship_date).agg(*tallies(*metric_names))


def rolling_on_time_rate(
    shipments: DataFrame,
    warehouses: DataFrame,
    date_dim: DataFrame,
    days: int = ROLLING_DAYS,
) -> DataFrame:
    """Compute each warehouse's on-time rate over the trailing ``days``, by ship date."""
    daily_df = aggregate_daily_metrics(shipments, "rated", "on_time")
    return _compute_trailing_sums(
        daily_df, warehouses, date_dim, frame_start=1 - days
    ).select(
        "warehouse_id",
        "date",
        col("rated").alias("rated_shipments"),
        col("on_time").alias("on_time_shipments"),
        percent("on_time", "rated").alias("on_time_pct"),
    )


def daily_open_shipments(
    shipments: DataFrame, warehouses: DataFrame, date_dim: DataFrame
) -> DataFrame:
    """Compute the end-of-day count and declared value of in-transit shipments per warehouse.

    Each shipment emits a +1 event on its ship date and a -1 event on its delivery date. A running
    sum of these events avoids a range join between shipments and dates.
    """
    ship_date = col("shipment_date")
    delivery_date = col("delivery_date")
    value = col("shipment_value_inr")
    is_ever_open = (delivery_date > ship_date) | (
        delivery_date.isNull() & has_status(IN_TRANSIT)
    )
    events = [
        {"date": ship_date, "step": 1, "value": value},
        {"date": delivery_date, "step": -1, "value": -value},
    ]
    daily_df = (
        shipments.where(is_ever_open)
        .select("warehouse_id", explode_records(events))
        .where(isnotnull("date"))
        .groupBy("warehouse_id", "date")
        .agg(
            F.sum("step").alias("open_shipments"),
            money_sum("value").alias("open_value"),
        )
    )
    return _compute_trailing_sums(
        daily_df, warehouses, date_dim, frame_start=Window.unboundedPreceding
    )


def _compute_trailing_sums(
    daily_df: DataFrame, warehouses: DataFrame, date_dim: DataFrame, frame_start: int
) -> DataFrame:
    """Sum the daily metrics over a trailing window for every warehouse and calendar date."""
    calendar = date_dim.agg(collect_list("date")).scalar()
    date_spine = warehouses.withColumn("calendar", calendar).select(
        "warehouse_id",
        explode("calendar").alias("date"),
        lit(True).alias("is_reported"),
    )
    date_window = Window.partitionBy("warehouse_id").orderBy(unix_date("date"))
    trailing_window = date_window.rangeBetween(frame_start, Window.currentRow)
    sums = {
        field.name: zero_if_null(F.sum(field.name).over(trailing_window)).cast(
            field.dataType
        )
        for field in daily_df.drop("warehouse_id", "date").schema
    }
    timeline = daily_df.unionByName(date_spine, allowMissingColumns=True)
    return timeline.withColumns(sums).where("is_reported").drop("is_reported")


def smoothed_daily_volume(shipments: DataFrame) -> DataFrame:
    """Compute each warehouse's daily shipment count and its EMA, from its first ship date onward.

    The EMA is recursive, but scaling each count by its cumulative decay turns it into a running
    sum. The scale resets in each block of days, and the previous block's result is carried over.
    """
    date_window = Window.partitionBy("warehouse_id").orderBy("date")
    fill_end_date = coalesce(
        date_sub(lead("date").over(date_window), 1), latest_ship_date(shipments)
    )
    daily_df = (
        aggregate_daily_metrics(shipments, "shipments")
        .withColumn("until", fill_end_date)
        .select("*", explode_date_range("date", "until").alias("day"))
        .withColumn("shipments", when(col("day") == col("date"), col("shipments")))
        .withColumns({"date": col("day"), "shipments": zero_if_null("shipments")})
        .withColumn("age", row_number().over(date_window) - 1)
    )

    day_index = col("age")
    decay = lit(1 - SMOOTHING_FACTOR)
    block_offset = day_index % _BLOCK_DAYS
    weighted_count = col("shipments") * when(day_index == 0, 1.0).otherwise(
        SMOOTHING_FACTOR
    )
    block_window = Window.partitionBy("warehouse_id", day_index - block_offset).orderBy(
        "date"
    )
    block_ema = F.sum(weighted_count / F.pow(decay, block_offset)).over(
        block_window
    ) * F.pow(decay, block_offset)
    block_result = when(block_offset == _BLOCK_DAYS - 1, col("own"))
    preceding_window = date_window.rowsBetween(Window.unboundedPreceding, -1)
    carryover = zero_if_null(
        last(block_result, ignorenulls=True).over(preceding_window)
    )
    ema = col("own") + carryover * F.pow(decay, block_offset + 1)
    return daily_df.withColumn("own", block_ema).select(
        "warehouse_id", "date", "shipments", ema.alias("smoothed_volume")
    )


def run_rolling_on_time_rate(
    spark: SparkSession, data_dir: str, days: int = ROLLING_DAYS
) -> DataFrame:
    """Report the rolling on-time rate (four weeks by default) per warehouse and calendar date."""
    tables = read_tables(spark, data_dir, "shipments", "warehouses", "date_dim")
    return rolling_on_time_rate(*tables, days)


def run_daily_open_shipments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each warehouse's in-transit shipments at the end of each calendar date."""
    tables = read_tables(spark, data_dir, "shipments", "warehouses", "date_dim")
    return daily_open_shipments(*tables)


def run_smoothed_daily_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each warehouse's daily volume with its exponential moving average."""
    return smoothed_daily_volume(read_table(spark, data_dir, "shipments"))
