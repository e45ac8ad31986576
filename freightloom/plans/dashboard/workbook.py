"""The interactive dashboard's four worksheets. Unlike the preview, they include all statuses."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, month

from freightloom.functions.arithmetic import ratio
from freightloom.operators.reshape import add_up, unpivot_datasets
from freightloom.operators.views import ShipmentView, read_flat_view
from freightloom.sources.outputs import Output
from freightloom.sources.scratch import materialize, create_scratch_folder

_GRAIN = ("month_of_year", "warehouse_name", "delivery_status", "customer_segment")
_SUM_COLUMNS = ("shipments", "rated", "on_time", "total_revenue", "total_profit")


def build_worksheets(flat: ShipmentView) -> Mapping[str, DataFrame]:
    """Build each worksheet's dataset by rolling up one materialized aggregate of the shipments.

    The trend groups by month of year to show seasonality, combining the same month across years.
    """
    with_month = flat.adding(month("shipment_date").alias("month_of_year"))
    aggregates = materialize(with_month.totals(_GRAIN, _SUM_COLUMNS), "workbook")

    def build_sheet(dimension: str, **measures: Column) -> DataFrame:
        measure_columns = [measure.alias(name) for name, measure in measures.items()]
        return add_up(aggregates, [dimension], _SUM_COLUMNS).select(
            dimension, *measure_columns
        )

    return {
        "monthly_trend": build_sheet(
            "month_of_year", revenue=col("total_revenue"), profit=col("total_profit")
        ),
        "on_time": build_sheet(
            "warehouse_name", on_time_rate=ratio("on_time", "rated")
        ),
        "status": build_sheet("delivery_status", shipments=col("shipments")),
        "margin": build_sheet(
            "customer_segment", blended_margin=ratio("total_profit", "total_revenue")
        ),
    }


def publish_workbook(flat: ShipmentView, output_dir: str) -> Mapping[str, DataFrame]:
    """Publish the four datasets together and return them by name."""
    sheets = build_worksheets(flat)
    output = Output(flat.facts.sparkSession, output_dir)
    output.replace_all(sheets)
    output.publish()
    return {name: output.read(name) for name in sheets}


def run_workbook_datasets(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the four worksheet datasets and return their metrics in long format."""
    output_dir = output_dir or create_scratch_folder(spark, "workbook")
    return unpivot_datasets(
        publish_workbook(read_flat_view(spark, data_dir), output_dir), "sheet"
    )
