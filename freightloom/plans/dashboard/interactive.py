"""Interactive dashboard queries with user-selected filters, marks and measures."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, month

from freightloom.functions.dates import shipped_between
from freightloom.operators.reshape import add_up, unpivot_datasets, union_with_source
from freightloom.operators.views import ShipmentView, read_flat_view
from freightloom.plans.dashboard.measures import (
    resolve_measures,
    build_measure_columns,
    get_required_aggregates,
)
from freightloom.sources.parallel import run_in_parallel
from freightloom.sources.scratch import materialize

# Maps each sheet to its dimension column. The month sheet combines the same month across years.
SHEETS = {
    "month": "month_of_year",
    "warehouse": "warehouse_name",
    "status": "delivery_status",
    "segment": "customer_segment",
}


@dataclass(frozen=True)
class DashboardRequest:
    """Query parameters. ``selections`` maps sheets to labels; omitted filters match all rows."""

    start: date = date.min
    end: date = date.max
    regions: Sequence[str] = ()
    segments: Sequence[str] = ()
    selections: Mapping[str, str] = field(default_factory=dict)
    measures: Sequence[str] = ("shipments",)


STANDARD_REQUESTS = {
    "period": DashboardRequest(
        date(2026, 1, 1), date(2026, 3, 31), measures=("shipments", "on_time_rate")
    ),
    "market": DashboardRequest(
        regions=("South", "West"),
        segments=("Retail",),
        measures=("revenue", "profit", "blended_margin"),
    ),
    "selection": DashboardRequest(
        regions=("South",),
        selections={"warehouse": "Velmora Hub", "status": "Delayed"},
        measures=("shipments", "revenue"),
    ),
}


def answer_request(flat: ShipmentView, request: DashboardRequest) -> DataFrame:
    """Return the ``sheet, label, measure, value`` rows for a request, over shipments of any status.

    Filters apply to all sheets, while a selection cross-filters every sheet but its own. All sheets
    are rolled up from one materialized aggregate, so they reflect the same snapshot of the data.
    """
    if unknown := set(request.selections) - set(SHEETS):
        raise ValueError(
            f"Unknown sheets {sorted(unknown)}; choose from {list(SHEETS)}."
        )
    measures = resolve_measures(request.measures)
    sum_columns = get_required_aggregates(measures)
    flat = flat.where(shipped_between(request.start, request.end))
    if request.regions:
        flat = flat.where(col("warehouse_region").isin(*request.regions))
    with_month = flat.adding(month("shipment_date").alias(SHEETS["month"]))
    aggregates = with_month.totals(list(SHEETS.values()), sum_columns)
    if request.segments:
        aggregates = aggregates.where(col("customer_segment").isin(*request.segments))
    aggregates = materialize(aggregates, "dashboard")

    def build_sheet(sheet: str) -> DataFrame:
        filtered = aggregates
        for source_sheet, label in request.selections.items():
            if source_sheet != sheet:
                filtered = filtered.where(
                    col(SHEETS[source_sheet]).cast("string") == label
                )
        return add_up(filtered, [SHEETS[sheet]], sum_columns).select(
            SHEETS[sheet], *build_measure_columns(measures)
        )

    return unpivot_datasets({sheet: build_sheet(sheet) for sheet in SHEETS}, "sheet")


def run_dashboard_filter_actions(
    spark: SparkSession,
    data_dir: str,
    start: date | None = None,
    end: date | None = None,
    regions: Sequence[str] = (),
    segments: Sequence[str] = (),
    selections: Sequence[str] = (),
    measures: Sequence[str] = (),
) -> DataFrame:
    """Compute the four sheets for the given filters, selections (sheet=label) and measures.

    If none are given, run the three standard requests.
    """
    parsed_selections = dict(selection.split("=", 1) for selection in selections)
    options = {"start": start, "end": end, "regions": regions, "segments": segments}
    options |= {"selections": parsed_selections, "measures": measures}
    provided_options = {name: value for name, value in options.items() if value}
    requests = (
        {"custom": DashboardRequest(**provided_options)}
        if provided_options
        else STANDARD_REQUESTS
    )
    flat = read_flat_view(spark, data_dir, (start or date.min, end or date.max))
    results = run_in_parallel(
        spark, *(partial(answer_request, flat, r) for r in requests.values())
    )
    return union_with_source(dict(zip(requests, results)), "request")
