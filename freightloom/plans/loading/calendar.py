"""The date dimension."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    date_add,
    date_format,
    format_string,
    lit,
    month,
    monthname,
    quarter,
    year,
)

from freightloom.functions.dates import explode_date_range
from freightloom.sources.tables import read_table

# Extend the calendar by this many days to cover the delivery dates of the latest shipments.
DELIVERY_TAIL_DAYS = 14


def build_calendar(
    shipments: DataFrame, last_ship_date: date | None = None
) -> DataFrame:
    """Build one row per day from the earliest ``shipment_date`` to two weeks after the latest.

    ``last_ship_date`` overrides the latest date. The result is empty if the input has no dates.
    """
    max_ship_date = (
        F.max("shipment_date") if last_ship_date is None else lit(last_ship_date)
    )
    bounds = shipments.agg(
        F.min("shipment_date").alias("first"),
        date_add(max_ship_date, DELIVERY_TAIL_DAYS).alias("last"),
    )
    dates = bounds.where("first <= last").select(
        explode_date_range("first", "last").alias("date")
    )
    return dates.select(
        "date",
        year("date").alias("year"),
        month("date").alias("month"),
        format_string("%s-%04d", monthname("date"), year("date")).alias("month_name"),
        quarter("date").alias("quarter"),
        date_format("date", "EEEE").alias("day_of_week"),
    )


def run_calendar_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the date dimension covering the new bookings."""
    return build_calendar(read_table(spark, data_dir, "bookings"))
