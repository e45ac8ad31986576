"""Reporting job: run the KPI reports on one snapshot of the star schema and publish the results."""

from collections.abc import Callable, Sequence
from datetime import date
from functools import partial
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, lit

from freightloom.operators.reshape import union_all
from freightloom.operators.views import ShipmentView, build_detail_view
from freightloom.plans.customers.activity import inactive_customers
from freightloom.plans.kpis import procedures, reports
from freightloom.plans.kpis.detail import DETAIL_VIEW, register_detail_view
from freightloom.sources.outputs import Output
from freightloom.sources.scratch import create_scratch_folder
from freightloom.sources.tables import StarSchema, read_star

INACTIVE_CUSTOMERS_REPORT = "inactive_customers"

ReportBuilders = dict[str, Callable[[ShipmentView], DataFrame]]


def _get_detail_report_builders(start: date, end: date) -> ReportBuilders:
    period_summary = partial(procedures.warehouse_period_summary, start=start, end=end)
    return {
        "on_time_by_warehouse": reports.on_time_by_warehouse,
        "monthly_trend": reports.monthly_trend,
        "status_by_region": reports.status_by_region,
        "segment_profitability": reports.segment_profitability,
        "top_customers": reports.top_customers,
        "transit_vs_planned": reports.transit_vs_planned,
        "warehouse_period_summary": period_summary,
        "delivery_status_summary": procedures.delivery_status_summary,
    }


REPORTS = (
    DETAIL_VIEW,
    *_get_detail_report_builders(*procedures.DEFAULT_PERIOD),
    INACTIVE_CUSTOMERS_REPORT,
)


def publish_reports(
    star: StarSchema,
    output_dir: str,
    run_id: str,
    names: Sequence[str] = REPORTS,
    period: tuple[date, date] = procedures.DEFAULT_PERIOD,
) -> DataFrame:
    """Publish the named reports and return the row count of each.

    Reports that read the star schema directly are published together first. The rest read the
    materialized detail view, so the joins run once and all reports stay consistent even if the
    source tables change mid-run. Rerunning with the same ``run_id`` builds the missing reports; if
    that requires rereading the source tables, existing reports are rebuilt too. A new ``run_id`` or
    period triggers a full refresh.
    """
    if unknown := set(names) - set(REPORTS):
        raise ValueError(
            f"Unknown reports {sorted(unknown)}; choose from {list(REPORTS)}."
        )
    output = Output(star.shipments.sparkSession, output_dir)

    run_key = [run_id, *(day.isoformat() for day in period)]
    if output.notes.get("run") != run_key:
        output.forget(*REPORTS)
    builders = _get_detail_report_builders(*period)
    derivable = builders if DETAIL_VIEW in output else {}
    required = [name for name in REPORTS if name in names or name in output]
    if any(name not in output and name not in derivable for name in required):
        output.forget(*REPORTS)
        output.replace_all(_build_star_reports(star, required, builders))
        output.notes["run"] = run_key
        output.publish()

    if missing := [name for name in required if name not in output]:
        try:
            output.replace_all(
                _build_detail_reports(
                    ShipmentView(output.read(DETAIL_VIEW)), missing, builders
                )
            )
        finally:
            # Publish completed reports even on failure, so a retry can skip them.
            output.publish()

    row_count = count(lit(1)).alias("row_count")
    return union_all(
        output.read(name).agg(lit(name).alias("report"), row_count) for name in names
    )


def _build_star_reports(
    star: StarSchema, names: Sequence[str], builders: ReportBuilders
) -> dict[str, DataFrame]:
    """Build reports from the star schema, including the detail view only if requested or shared."""
    detail = register_detail_view(star)
    dependent_reports = [name for name in names if name in builders]
    if DETAIL_VIEW in names or len(dependent_reports) > 1:
        results = {DETAIL_VIEW: detail}
    else:
        results = _build_detail_reports(
            build_detail_view(star), dependent_reports, builders
        )
    if INACTIVE_CUSTOMERS_REPORT in names:
        results[INACTIVE_CUSTOMERS_REPORT] = inactive_customers(
            star.customers, star.shipments
        )
    return results


def _build_detail_reports(
    detail: ShipmentView, names: Sequence[str], builders: ReportBuilders
) -> dict[str, DataFrame]:
    # These reports are small, so write each as a single file to preserve row order.
    return {name: builders[name](detail).coalesce(1) for name in names}


def run_kpi_report_run(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    run_id: str | None = None,
    names: Sequence[str] = REPORTS,
    start: date = procedures.DEFAULT_PERIOD[0],
    end: date = procedures.DEFAULT_PERIOD[1],
) -> DataFrame:
    """Publish the KPI reports and return the row count of each."""
    star = read_star(spark, data_dir)
    output_dir = output_dir or create_scratch_folder(spark, "reports")
    return publish_reports(star, output_dir, run_id or uuid4().hex, names, (start, end))
