"""Refresh job that merges both change feeds and exports the flat file for the dashboards."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnull, struct

from freightloom.operators.key_filter import KeyBloomFilter, build_shared_key_filter
from freightloom.operators.rules import (
    is_valid,
    validate_customer_feed,
    validate_shipment_feed,
)
from freightloom.operators.versions import newest
from freightloom.operators.views import build_flat_export
from freightloom.plans.changes.merge import (
    apply_feed,
    get_merged_table,
    initialize_merged_table,
)
from freightloom.schemas import CUSTOMERS, FLAT_FILE, SHIPMENTS
from freightloom.sources.csv_files import publish_csv_at, read_csv
from freightloom.sources.outputs import Output
from freightloom.sources.parallel import run_in_parallel
from freightloom.sources.scratch import create_scratch_folder, short_lived_scratch
from freightloom.sources.tables import StarSchema, read_star, read_tables


class _AffectedShipments:
    """Identifies loaded shipments whose exported rows may be changed by either feed."""

    def __init__(
        self, star: StarSchema, validated_customers: DataFrame, shipment_feed: DataFrame
    ) -> None:
        attributes = struct(*CUSTOMERS.attributes)
        changed_customers = (
            newest(validated_customers.where(is_valid()), [CUSTOMERS.key])
            .join(
                star.customers.select(CUSTOMERS.key, attributes.alias("was")),
                CUSTOMERS.key,
                "left",
            )
            .where(~attributes.eqNullSafe(col("was")))
        )
        self._customers, self._shipments = run_in_parallel(
            star.shipments.sparkSession,
            lambda: KeyBloomFilter(changed_customers.select(CUSTOMERS.key)),
            lambda: build_shared_key_filter(
                star.shipments, shipment_feed.select(SHIPMENTS.key)
            ),
        )

    def flag(self, shipments: DataFrame) -> DataFrame:
        """Add a ``may_change`` flag that depends only on the row's shipment and customer IDs."""
        flagged = self._shipments.flag(
            self._customers.flag(shipments, "_by_customer"), "_by_id"
        )
        may_change = col("_by_customer") | col("_by_id")
        return flagged.select(*shipments.columns, may_change.alias("may_change"))


def refresh_dashboard(
    star: StarSchema,
    customer_feed: DataFrame,
    shipment_feed: DataFrame,
    output_dir: str,
    export_path: str,
) -> DataFrame:
    """Merge both feeds into the stored star schema, export it to ``export_path`` and read it back.

    The first call stores the loaded star schema and exports it unchanged. Customers are merged
    first, so a shipment can reference a customer from the same refresh, and both merges are
    published together. Rows unaffected by the feeds are already exported, so their files are
    reused. Later calls run a full export, since a customer update can affect every file.
    The refresh is idempotent, even after an interrupted run.
    """
    spark = star.shipments.sparkSession
    output = Output(spark, output_dir)
    validated_customers = validate_customer_feed(customer_feed)
    tables_exist = [table.name in output for table in (CUSTOMERS, SHIPMENTS)]

    def denormalize(shipments: DataFrame, customers: DataFrame) -> DataFrame:
        return build_flat_export(
            shipments.select(SHIPMENTS.columns), star.warehouses, customers
        )

    def export_initial_snapshot() -> tuple[_AffectedShipments, list[str]]:
        change_filter = _AffectedShipments(star, validated_customers, shipment_feed)
        flagged = change_filter.flag(star.shipments)
        affected = denormalize(flagged.where("may_change"), star.customers)
        unaffected = denormalize(flagged.where(~col("may_change")), star.customers)
        return change_filter, publish_csv_at(affected, export_path, lasting=unaffected)

    with short_lived_scratch(spark):
        output.replace_all({"warehouses": star.warehouses, "date_dim": star.date_dim})
        if not all(tables_exist):
            (change_filter, unaffected_files), *_ = run_in_parallel(
                spark,
                export_initial_snapshot,
                lambda: initialize_merged_table(output, CUSTOMERS, star.customers),
                lambda: initialize_merged_table(output, SHIPMENTS, star.shipments),
            )
            output.publish()
        apply_feed(output, CUSTOMERS, validated_customers)
        customers = get_merged_table(output, CUSTOMERS).read().select(CUSTOMERS.columns)
        dimensions = vars(star) | {CUSTOMERS.name: customers}
        apply_feed(output, SHIPMENTS, validate_shipment_feed(shipment_feed, dimensions))
        output.publish()
        shipments = get_merged_table(output, SHIPMENTS).read()
        if any(tables_exist):
            publish_csv_at(denormalize(shipments, customers), export_path)
        else:
            affected_or_new = change_filter.flag(shipments).where(
                col("may_change") | isnull("original")
            )
            publish_csv_at(
                denormalize(affected_or_new, customers),
                export_path,
                kept=unaffected_files,
            )
    return read_csv(spark, FLAT_FILE, export_path)


def run_feeds_to_dashboard(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    address: str | None = None,
) -> DataFrame:
    """Merge the customer and shipment feeds, and republish the flat CSV file at a fixed path."""
    output_dir = output_dir or create_scratch_folder(spark, "refreshed")
    feeds = read_tables(spark, data_dir, "customer_feed", "shipment_feed")
    address = address or f"{output_dir}/flat_file"
    return refresh_dashboard(read_star(spark, data_dir), *feeds, output_dir, address)
