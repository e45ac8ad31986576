"""Partition the fact table by ship month so that reads by date can skip other months."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, last_day

from freightloom.functions.dates import date_literal, ship_month
from freightloom.functions.tallies import tallies
from freightloom.schemas import SHIPMENTS
from freightloom.sources.outputs import Output
from freightloom.sources.scratch import create_scratch_folder
from freightloom.sources.tables import read_table


def write_partitioned_by_month(shipments: DataFrame, output_dir: str) -> None:
    """Overwrite and publish the full shipments table with one partition per month."""
    output = Output(shipments.sparkSession, output_dir)
    output.forget(SHIPMENTS.name)
    output.replace_parts(
        SHIPMENTS.name, _range_partition_by_date(shipments), ship_month()
    )
    output.publish()


def reload_month(shipments: DataFrame, output_dir: str, month: date) -> None:
    """Overwrite only the partition containing ``month`` with its rows from ``shipments``."""
    month_start = month.replace(day=1)
    start_col = date_literal(month_start)
    month_df = shipments.where(
        col("shipment_date").between(start_col, last_day(start_col))
    )
    output = Output(shipments.sparkSession, output_dir)
    output.replace_parts(
        SHIPMENTS.name,
        _range_partition_by_date(month_df),
        ship_month(),
        [month_start.isoformat()],
    )
    output.publish()


def _range_partition_by_date(shipments: DataFrame) -> DataFrame:
    """Range-partition by date and ID for evenly sized files spanning few days, despite skew."""
    return shipments.to(SHIPMENTS.schema).repartitionByRange(
        "shipment_date", "shipment_id"
    )


def describe_months(shipments: DataFrame) -> DataFrame:
    """Return the shipment count, date range and revenue of each month."""
    return shipments.groupBy(ship_month()).agg(
        *tallies("shipments"),
        F.min("shipment_date").alias("first_date"),
        F.max("shipment_date").alias("last_date"),
        *tallies("total_revenue"),
    )


def run_fact_table_by_month(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the fact table partitioned by month, reload the latest, and summarize the output."""
    shipments = read_table(spark, data_dir, SHIPMENTS.name)
    output_dir = output_dir or create_scratch_folder(spark, "monthly-fact")
    write_partitioned_by_month(shipments, output_dir)
    if months := Output(spark, output_dir).folders(SHIPMENTS.name):
        reload_month(shipments, output_dir, date.fromisoformat(max(months)))
    return describe_months(Output(spark, output_dir).read(SHIPMENTS.name))
