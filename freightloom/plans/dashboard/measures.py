"""The dashboard's semantic layer: named dimensions and measures that can be combined freely."""

from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, month

from freightloom.functions.arithmetic import percent, ratio, rounded_percent
from freightloom.functions.dates import ship_month
from freightloom.operators.reshape import add_up, union_all
from freightloom.operators.views import ShipmentView, read_flat_view


@dataclass(frozen=True)
class Measure:
    """A measure's required aggregates and the formula applied to them after grouping."""

    tallies: tuple[str, ...]
    formula: Callable[..., Column] = col


DEFAULT_MEASURES = {
    "shipments": Measure(("shipments",)),
    "avg_planned_days": Measure(("planned_days", "shipments"), ratio),
    "avg_actual_days": Measure(("actual_days", "shipments"), ratio),
    "avg_margin_pct": Measure(("margin_points", "shipments"), ratio),
    "total_value": Measure(("total_value",)),
    "total_revenue": Measure(("total_revenue",)),
    "total_cost": Measure(("total_cost",)),
    "total_profit": Measure(("total_profit",)),
    "on_time_rate": Measure(("on_time", "rated"), ratio),
    "blended_margin": Measure(("total_profit", "total_revenue"), ratio),
    "delayed_shipments": Measure(("delayed",)),
}

# "Profit margin" has five different definitions across the reports and dashboards.
MARGIN_MEASURES = {
    "billed_margin_pct": Measure(("billed_profit", "billed_revenue"), percent),
    "rounded_margin_pct": Measure(("billed_profit", "billed_revenue"), rounded_percent),
    "blended_margin": DEFAULT_MEASURES["blended_margin"],
    "mean_billed_margin_pct": Measure(("billed_margin_points", "billed"), ratio),
    "mean_paid_margin_pct": Measure(("paid_margin_points", "paid"), ratio),
}

# Worksheet aliases for the revenue and profit totals.
_MEASURE_ALIASES = {
    name: DEFAULT_MEASURES[f"total_{name}"] for name in ("revenue", "profit")
}

MEASURES = DEFAULT_MEASURES | MARGIN_MEASURES | _MEASURE_ALIASES

# String dimensions whose cardinality stays low regardless of shipment volume.
CATEGORICAL_DIMENSIONS = (
    "warehouse_name",
    "warehouse_region",
    "state",
    "customer_segment",
    "customer_region",
    "delivery_status",
)
_DATE_PARTS = {
    "ship_month": ship_month,
    "month_of_year": lambda: month("shipment_date").alias("month_of_year"),
}
DIMENSIONS = (
    *CATEGORICAL_DIMENSIONS,
    "customer_name",
    "shipment_id",
    "shipment_date",
    "delivery_date",
    *_DATE_PARTS,
)


def aggregate_measures(
    flat: ShipmentView,
    dimensions: Sequence[str],
    measures: Sequence[str] = tuple(DEFAULT_MEASURES),
) -> DataFrame:
    """Aggregate the given measures by the given dimensions, over shipments of any status."""
    _validate_names("dimensions", dimensions, DIMENSIONS)
    resolved = resolve_measures(measures)
    view = flat.adding(
        *(_DATE_PARTS[name]() for name in dimensions if name in _DATE_PARTS)
    )
    return view.totals(dimensions, get_required_aggregates(resolved)).select(
        *dimensions, *build_measure_columns(resolved)
    )


def aggregate_measures_per_dimension(flat: ShipmentView) -> DataFrame:
    """Aggregate the default measures per string dimension, keyed by ``dimension`` and ``member``.

    Categorical dimensions are rolled up from one small shared aggregate, which avoids duplicating
    fact rows per dimension. Customer names have high cardinality and are aggregated separately.
    """
    sum_columns = get_required_aggregates(DEFAULT_MEASURES)

    def aggregate_and_unpivot(dimensions: Sequence[str]) -> DataFrame:
        return flat.totals(dimensions, sum_columns).unpivot(
            sum_columns, list(dimensions), "dimension", "member"
        )

    category_totals = add_up(
        aggregate_and_unpivot(CATEGORICAL_DIMENSIONS),
        ["dimension", "member"],
        sum_columns,
    )
    member_totals = union_all(
        [category_totals, aggregate_and_unpivot(["customer_name"])]
    )
    return member_totals.select(
        "dimension", "member", *build_measure_columns(DEFAULT_MEASURES)
    )


def compare_margin_definitions(flat: ShipmentView) -> DataFrame:
    """Compare the five margin definitions per segment to reconcile differences between reports."""
    return aggregate_measures(flat, ["customer_segment"], list(MARGIN_MEASURES))


def resolve_measures(names: Sequence[str]) -> dict[str, Measure]:
    """Look up measures by name, raising ``ValueError`` for unknown names."""
    _validate_names("measures", names, MEASURES)
    return {name: MEASURES[name] for name in names}


def get_required_aggregates(measures: Mapping[str, Measure]) -> list[str]:
    """Return the names of the aggregates that the measures depend on."""
    return sorted({name for measure in measures.values() for name in measure.tallies})


def build_measure_columns(measures: Mapping[str, Measure]) -> list[Column]:
    """Build an aliased column expression for each measure from its aggregates."""
    return [
        measure.formula(*measure.tallies).alias(name)
        for name, measure in measures.items()
    ]


def _validate_names(
    kind: str, names: Iterable[str], valid_names: Iterable[str]
) -> None:
    if unknown := set(names) - set(valid_names):
        raise ValueError(
            f"Unknown {kind} {sorted(unknown)}; choose from {list(valid_names)}."
        )


def run_measures_by_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the default dashboard measures by each string dimension."""
    return aggregate_measures_per_dimension(read_flat_view(spark, data_dir))


def run_margin_definitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the five profit margin definitions for each customer segment."""
    return compare_margin_definitions(read_flat_view(spark, data_dir))
