"""Billed totals per month and warehouse, updated incrementally from the change feed."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, collect_set

from freightloom.functions.dates import ship_month
from freightloom.functions.tallies import tallies
from freightloom.operators.reshape import add_up, union_all
from freightloom.operators.rules import has_any_null
from freightloom.operators.versions import (
    VERSION_COLUMNS,
    with_null_version,
    get_newer_versions,
    compute_aggregate_deltas,
)
from freightloom.sources.keyed import KeyedTable
from freightloom.sources.outputs import Output
from freightloom.sources.parallel import run_in_parallel
from freightloom.sources.scratch import materialize, create_scratch_folder
from freightloom.sources.tables import read_tables

TOTALS_TABLE = "monthly_totals"

_REQUIRED_COLUMNS = (
    "shipment_id",
    "shipment_date",
    "warehouse_id",
    "delivery_status",
    "freight_revenue_inr",
    "profit_inr",
)
# Maps each aggregate to its output column name.
_METRIC_ALIASES = {
    "billed": "shipments",
    "billed_revenue": "total_revenue",
    "billed_profit": "total_profit",
}


def refresh_monthly_totals(
    shipments: DataFrame, feed: DataFrame, output_dir: str
) -> DataFrame:
    """Incrementally update the stored monthly totals from a change feed.

    The first call initializes the totals and per-shipment state from ``shipments``; later calls
    do not read it. Each new version adds its amounts and subtracts the stored ones, and only the
    affected month partitions are overwritten. State and totals are published together, so no
    change is applied twice. Feed records with a null in any required column are ignored.
    """
    output = Output(shipments.sparkSession, output_dir)
    group_keys = [ship_month(), "warehouse_id"]
    state_table = KeyedTable(output, "counted_versions", ["shipment_id"])
    if not state_table.exists:
        initial_totals = (
            shipments.groupBy(*group_keys)
            .agg(*tallies(*_METRIC_ALIASES))
            .withColumnsRenamed(_METRIC_ALIASES)
        )
        run_in_parallel(
            output.spark,
            lambda: _overwrite_month_partitions(output, initial_totals, emptied=[]),
            lambda: state_table.upsert(
                with_null_version(shipments.select(*_REQUIRED_COLUMNS))
            ),
        )
        output.publish()

    valid_feed = feed.where(~has_any_null(_REQUIRED_COLUMNS)).select(
        *_REQUIRED_COLUMNS, *VERSION_COLUMNS
    )
    current_versions = state_table.read(for_keys_of=valid_feed)
    changes = materialize(
        get_newer_versions(valid_feed, current_versions, "shipment_id"), "changes"
    )

    def update_totals() -> None:
        deltas = compute_aggregate_deltas(
            changes, group_keys, list(_METRIC_ALIASES)
        ).withColumnsRenamed(_METRIC_ALIASES)
        affected_months = deltas.agg(
            collect_set(col("ship_month").cast("string"))
        ).first()[0]
        combined = union_all([output.read(TOTALS_TABLE, affected_months), deltas])
        totals = add_up(
            combined, ["ship_month", "warehouse_id"], _METRIC_ALIASES.values()
        )
        _overwrite_month_partitions(output, totals, emptied=affected_months)

    run_in_parallel(
        output.spark,
        update_totals,
        lambda: state_table.upsert(changes.drop("replaced")),
    )
    output.publish()
    return output.read(TOTALS_TABLE)


def _overwrite_month_partitions(
    output: Output, totals: DataFrame, emptied: list[str]
) -> None:
    non_empty_totals = totals.where(col("shipments") > 0).repartition("ship_month")
    output.replace_parts(TOTALS_TABLE, non_empty_totals, col("ship_month"), emptied)


def run_monthly_totals_refresh(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Update the stored monthly totals per warehouse from the shipment feed."""
    tables = read_tables(spark, data_dir, "shipments", "shipment_feed")
    return refresh_monthly_totals(
        *tables, output_dir or create_scratch_folder(spark, "totals")
    )
