"""The two parameterised reports, callable from Python and SQL."""

from collections.abc import Mapping
from dataclasses import replace
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, desc, explode, lit

from freightloom.functions.arithmetic import rounded_percent
from freightloom.functions.dates import shipped_between
from freightloom.operators.reshape import true_condition_names
from freightloom.operators.views import ShipmentView, build_detail_view
from freightloom.plans.kpis.detail import DETAIL_VIEW, register_detail_view
from freightloom.sources.tables import StarSchema, read_shipments, read_star

DEFAULT_PERIOD = (date(2026, 1, 1), date(2026, 3, 31))

# Status summary filters as (warehouse name, region); either may be None.
StatusSummaryRequest = tuple[str | None, str | None]

_PERIOD_SUMMARY_SQL = """(start_date DATE, end_date DATE)
RETURNS TABLE RETURN
SELECT warehouse_name, total_shipments, total_revenue, total_profit,
       double(round(try_divide(100 * total_profit, total_revenue), 1)) AS profit_margin_pct,
       double(round(try_divide(100.0 * on_time, rated), 1)) AS on_time_pct
FROM (
    SELECT warehouse_name, count(*) AS total_shipments,
           sum(freight_revenue_inr) AS total_revenue, sum(profit_inr) AS total_profit,
           count_if(on_time_flag) AS on_time, count(on_time_flag) AS rated
    FROM {view}
    WHERE shipment_date >= start_date AND shipment_date <= end_date
    GROUP BY ALL
)
ORDER BY total_revenue DESC
"""

_STATUS_SUMMARY_SQL = """(warehouse STRING DEFAULT NULL, region STRING DEFAULT NULL)
RETURNS TABLE RETURN
SELECT warehouse_name, warehouse_region, delivery_status,
       count(*) AS shipment_count, sum(freight_revenue_inr) AS total_revenue
FROM {view}
WHERE coalesce(warehouse_name = warehouse, true) AND coalesce(warehouse_region = region, true)
GROUP BY ALL
ORDER BY warehouse_name, delivery_status
"""

# Signature and body of each SQL table function; ``{view}`` is the name of the detail view.
SQL_FUNCTIONS = {
    "warehouse_period_summary": _PERIOD_SUMMARY_SQL,
    "delivery_status_summary": _STATUS_SUMMARY_SQL,
}


def compute_warehouse_summary(detail: ShipmentView) -> DataFrame:
    """Compute volume, revenue, profit, margin and on-time rate per warehouse, over all statuses."""
    measures = ["shipments", "total_revenue", "total_profit", "rated", "on_time"]
    return (
        detail.totals(["warehouse_name"], measures)
        .select(
            "warehouse_name",
            col("shipments").alias("total_shipments"),
            "total_revenue",
            "total_profit",
            rounded_percent("total_profit", "total_revenue").alias("profit_margin_pct"),
            rounded_percent("on_time", "rated").alias("on_time_pct"),
        )
        .orderBy(desc("total_revenue"))
    )


def warehouse_period_summary(detail: ShipmentView, start: date, end: date) -> DataFrame:
    """Apply ``compute_warehouse_summary`` to ship dates from ``start`` to ``end``, inclusive."""
    return compute_warehouse_summary(detail.where(shipped_between(start, end)))


def delivery_status_summary(
    detail: ShipmentView, warehouse: str | None = None, region: str | None = None
) -> DataFrame:
    """Aggregate shipments and revenue by warehouse and status, with optional name/region filters."""
    group_cols = ["warehouse_name", "warehouse_region", "delivery_status"]
    return (
        detail.where(_matches_filters(warehouse, region))
        .totals(group_cols, ["shipments", "total_revenue"])
        .withColumnRenamed("shipments", "shipment_count")
        .orderBy("warehouse_name", "delivery_status")
    )


def compute_delivery_status_summaries(
    detail: ShipmentView, requests: Mapping[str, StatusSummaryRequest]
) -> DataFrame:
    """Compute the status summary for several named requests in one scan of the fact table."""
    matching_requests = true_condition_names(
        {name: _matches_filters(*request) for name, request in requests.items()}
    )
    return (
        delivery_status_summary(detail)
        .select(explode(matching_requests).alias("request"), "*")
        .orderBy("request", "warehouse_name", "delivery_status")
    )


def _matches_filters(warehouse: str | None, region: str | None) -> Column:
    condition = lit(True)
    if warehouse is not None:
        condition &= col("warehouse_name") == warehouse
    if region is not None:
        condition &= col("warehouse_region") == region
    return condition


def register_sql(star: StarSchema) -> None:
    """Register the star schema tables, detail view and both reports for SQL use in this session.

    Queries such as ``SELECT * FROM warehouse_period_summary(DATE '2026-01-01', DATE '2026-03-31')``
    and ``SELECT * FROM delivery_status_summary(region => 'South')`` then return rows in the same
    order as the functions in this module.
    """
    for name, table in vars(star).items():
        table.createOrReplaceTempView(name)
    _register_functions(star, *SQL_FUNCTIONS)


def _register_functions(star: StarSchema, *names: str) -> None:
    spark = register_detail_view(star).sparkSession
    for name in names:
        definition = SQL_FUNCTIONS[name].format(view=DETAIL_VIEW)
        spark.sql(f"CREATE OR REPLACE TEMPORARY FUNCTION {name}{definition}")


def run_warehouse_period_summary(
    spark: SparkSession,
    data_dir: str,
    start: date = DEFAULT_PERIOD[0],
    end: date = DEFAULT_PERIOD[1],
) -> DataFrame:
    """Return the warehouse summary for a ship-date range and register its SQL table function."""
    star = read_star(spark, data_dir)
    _register_functions(star, "warehouse_period_summary")
    filtered_star = replace(
        star, shipments=read_shipments(spark, data_dir, (start, end))
    )
    return compute_warehouse_summary(build_detail_view(filtered_star))


def run_delivery_status_summary(
    spark: SparkSession,
    data_dir: str,
    warehouse: str = "Velmora Hub",
    region: str = "South",
) -> DataFrame:
    """Return the status summary unfiltered and filtered by warehouse name, by region and by both.

    Also registers the report as a SQL table function.
    """
    star = read_star(spark, data_dir)
    _register_functions(star, "delivery_status_summary")
    requests = {
        "all": (None, None),
        "warehouse": (warehouse, None),
        "region": (None, region),
        "both": (warehouse, region),
    }
    return compute_delivery_status_summaries(build_detail_view(star), requests)
