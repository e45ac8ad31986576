"""The one-page preview: four KPI cards and five charts.

Each panel is computed from aggregates at its own grain or any finer one, so the whole page
needs only a single scan of the shipments.
"""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, lit, when

from freightloom.functions.arithmetic import percent, ratio
from freightloom.functions.dates import format_month, ship_month
from freightloom.functions.labels import format_count, format_ratio
from freightloom.functions.status import STATUSES
from freightloom.operators.reshape import add_up, explode_records, unpivot_datasets
from freightloom.operators.views import ShipmentView, read_flat_view
from freightloom.sources.outputs import Output
from freightloom.sources.scratch import materialize, create_scratch_folder

_ON_TIME_METRICS = ("rated", "on_time")
_BILLED_METRICS = ("billed", "billed_revenue", "billed_profit")
_CARD_METRICS = (
    "shipments",
    *_ON_TIME_METRICS,
    *_BILLED_METRICS,
    "billed_margin_points",
)
_GRAIN = (
    "ship_month",
    "warehouse_name",
    "warehouse_region",
    "customer_segment",
    "delivery_status",
)


def build_kpi_cards(aggregates: DataFrame) -> DataFrame:
    """Build one row for each of the four headline KPIs, with its title and display label."""
    # Maps each dashboard card title to its metric column and formatted label.
    cards = {
        "Total Shipments": ("shipments", format_count("shipments")),
        "On-Time Delivery Rate": (
            "on_time_pct",
            format_ratio(col("on_time") * 100, "rated", 1, "%"),
        ),
        "Total Freight Revenue (INR)": (
            "revenue",
            format_ratio("revenue", lit(10**6), 2, "M"),
        ),
        "Avg Profit Margin": (
            "avg_margin_pct",
            format_ratio("billed_margin_points", "billed", 1, "%"),
        ),
    }
    records = (
        {
            "position": position,
            "title": title,
            "value": col(metric).cast("double"),
            "label": label,
        }
        for position, (title, (metric, label)) in enumerate(cards.items(), start=1)
    )
    return _compute_headline_kpis(aggregates).select(explode_records(records))


def _compute_headline_kpis(aggregates: DataFrame) -> DataFrame:
    return add_up(aggregates, [], _CARD_METRICS).withColumns(
        {
            "on_time_pct": percent("on_time", "rated"),
            "revenue": col("billed_revenue"),
            "avg_margin_pct": ratio("billed_margin_points", "billed"),
        }
    )


def compute_monthly_period_trend(aggregates: DataFrame) -> DataFrame:
    """Compute monthly billed revenue and profit in thousands of rupees, sorted by month."""
    return (
        _aggregate_billed_by(aggregates, "ship_month")
        .orderBy("ship_month")
        .select(
            format_month("ship_month").alias("month"),
            ratio("billed_revenue", lit(1000)).alias("revenue_k"),
            ratio("billed_profit", lit(1000)).alias("profit_k"),
        )
    )


def rank_warehouses_by_on_time_pct(aggregates: DataFrame) -> DataFrame:
    """Compute the unrounded on-time rate per warehouse name, sorted ascending."""
    return (
        add_up(aggregates, ["warehouse_name"], _ON_TIME_METRICS)
        .where(col("rated") > 0)
        .select("warehouse_name", percent("on_time", "rated").alias("on_time_pct"))
        .orderBy("on_time_pct")
    )


def status_breakdown(aggregates: DataFrame) -> DataFrame:
    """Count shipments per status in ``STATUSES``, in chart order; a null count omits the bar."""
    counts = aggregates.agg(
        *(
            F.sum(when(col("delivery_status") == status, col("shipments"))).alias(
                status
            )
            for status in STATUSES
        )
    )
    records = (
        {"ordinal": ordinal, "delivery_status": status, "shipments": col(status)}
        for ordinal, status in enumerate(STATUSES, start=1)
    )
    return counts.select(explode_records(records))


def compute_segment_margin(aggregates: DataFrame) -> DataFrame:
    """Compute the unrounded billed margin per customer segment, sorted descending."""
    return (
        _aggregate_billed_by(aggregates, "customer_segment")
        .select(
            "customer_segment",
            percent("billed_profit", "billed_revenue").alias("margin_pct"),
        )
        .orderBy(desc("margin_pct"))
    )


def compute_region_volume_share(aggregates: DataFrame) -> DataFrame:
    """Compute each warehouse region's shipment count and share of the total."""
    # The unpartitioned window is safe because its input has only one row per region.
    total_shipments = F.sum("shipments").over(Window.partitionBy())
    return add_up(aggregates, ["warehouse_region"], ["shipments"]).select(
        "*",
        percent("shipments", total_shipments).alias("share_pct"),
        format_ratio(col("shipments") * 100, total_shipments, 0, "%").alias(
            "share_label"
        ),
    )


def _aggregate_billed_by(aggregates: DataFrame, column: str) -> DataFrame:
    return add_up(aggregates, [column], _BILLED_METRICS).where(col("billed") > 0)


def publish_preview(flat: ShipmentView, output_dir: str) -> Mapping[str, DataFrame]:
    """Publish one dataset per panel, each in chart order, and return them by name."""
    aggregates = materialize(
        flat.adding(ship_month()).totals(_GRAIN, _CARD_METRICS), "preview"
    )
    kpi_columns = ["shipments", "on_time_pct", "revenue", "avg_margin_pct"]
    panels = {
        "cards": _compute_headline_kpis(aggregates).select(
            lit("all").alias("scope"), *kpi_columns
        ),
        "monthly": compute_monthly_period_trend(aggregates),
        "warehouse": rank_warehouses_by_on_time_pct(aggregates),
        "status": status_breakdown(aggregates).drop("ordinal"),
        "segment": compute_segment_margin(aggregates),
        "region": compute_region_volume_share(aggregates).drop("share_label"),
    }
    output = Output(aggregates.sparkSession, output_dir)
    # Coalesce to a single file to preserve row order; each chart has only a few dozen rows.
    output.replace_all({name: df.coalesce(1) for name, df in panels.items()})
    output.publish()
    return {name: output.read(name) for name in panels}


def run_preview_datasets(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the six preview panels and return their metrics in long format."""
    output_dir = output_dir or create_scratch_folder(spark, "preview")
    return unpivot_datasets(
        publish_preview(read_flat_view(spark, data_dir), output_dir), "panel"
    )


def run_kpi_cards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the four headline KPIs with their display labels."""
    return build_kpi_cards(read_flat_view(spark, data_dir).totals([], _CARD_METRICS))


def run_status_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count shipments per known delivery status, in chart order."""
    flat = read_flat_view(spark, data_dir)
    return status_breakdown(flat.totals(["delivery_status"], ["shipments"]))


def run_region_volume_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each warehouse region's shipment count and share of the total."""
    flat = read_flat_view(spark, data_dir)
    return compute_region_volume_share(flat.totals(["warehouse_region"], ["shipments"]))
