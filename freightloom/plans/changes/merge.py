"""Incremental refresh: merge a change feed into a stored copy of a star schema table.

Each stored row records its source version, so feeds can be applied in any order, in any number of
batches and more than once. A merge rewrites only the affected key ranges.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, isnotnull, isnull, lit, struct, when

from freightloom.operators.rules import (
    is_valid,
    validate_customer_feed,
    validate_shipment_feed,
)
from freightloom.operators.versions import (
    VERSION_COLUMNS,
    with_null_version,
    get_newer_versions,
    deduplicate_by_key,
)
from freightloom.schemas import CUSTOMERS, SHIPMENTS, StarTable
from freightloom.sources.keyed import KeyedTable
from freightloom.sources.outputs import Output
from freightloom.sources.parallel import run_in_parallel
from freightloom.sources.scratch import (
    materialize,
    create_scratch_folder,
    short_lived_scratch,
)
from freightloom.sources.tables import read_dimensions, read_tables


def merge_shipments(
    shipments: DataFrame,
    feed: DataFrame,
    dimensions: Mapping[str, DataFrame],
    output_dir: str,
) -> DataFrame:
    """Upsert each shipment's latest valid version and return the table with an ``action`` column.

    A shipment from the initial load counts as updated once any version has been applied to it.
    """
    merged_df = _merge(
        SHIPMENTS, shipments, validate_shipment_feed(feed, dimensions), output_dir
    )
    return merged_df.select(
        *SHIPMENTS.columns, _merge_action_column(is_updated=isnotnull("feed_id"))
    )


def merge_customers(
    customers: DataFrame, feed: DataFrame, output_dir: str
) -> DataFrame:
    """Upsert each customer's latest valid version and return the table with an ``action`` column.

    A customer counts as updated only while an attribute differs from the initial load.
    """
    merged_df = _merge(CUSTOMERS, customers, validate_customer_feed(feed), output_dir)
    is_updated = struct(*CUSTOMERS.attributes) != col("original")
    return merged_df.select(*CUSTOMERS.columns, _merge_action_column(is_updated))


def get_merged_table(output: Output, table: StarTable) -> KeyedTable:
    """Return the merge target table, which includes each row's source version."""
    return KeyedTable(output, table.name, [table.key])


def get_rejected_messages_table(output: Output, table: StarTable) -> KeyedTable:
    """Return the quarantine table: distinct invalid messages of all merges, with ``failed_rules``."""
    return KeyedTable(output, f"{table.name}_quarantine", ["feed_id"])


def initialize_merged_table(
    output: Output, table: StarTable, initial_df: DataFrame
) -> None:
    """Create the target table if it does not exist. ``original`` marks the initial-load rows."""
    if table.name not in output:
        original = struct(*table.attributes) if table is CUSTOMERS else lit(True)
        get_merged_table(output, table).upsert(
            with_null_version(initial_df.withColumn("original", original))
        )


def apply_feed(output: Output, table: StarTable, validated_df: DataFrame) -> None:
    """Upsert newer valid versions into the target table and quarantine invalid messages."""
    target_table = get_merged_table(output, table)

    def upsert_valid() -> None:
        valid_df = validated_df.where(is_valid())
        current_df = target_table.read(for_keys_of=valid_df).select(
            table.key, "original", *VERSION_COLUMNS
        )
        changes_df = get_newer_versions(valid_df, current_df, table.key)
        changes_df = changes_df.select(
            *table.columns, "replaced.original", *VERSION_COLUMNS
        )
        target_table.upsert(materialize(changes_df, "changes"))

    def quarantine_invalid() -> None:
        rejected_df = deduplicate_by_key(validated_df.where(~is_valid()), "feed_id")
        get_rejected_messages_table(output, table).upsert(
            materialize(rejected_df, "rejected")
        )

    run_in_parallel(output.spark, upsert_valid, quarantine_invalid)


def _merge(
    table: StarTable, initial_df: DataFrame, validated_df: DataFrame, output_dir: str
) -> DataFrame:
    """Merge a feed and return the target table. ``initial_df`` is only read to create the table."""
    output = Output(initial_df.sparkSession, output_dir)
    if table.name not in output:
        initialize_merged_table(output, table, initial_df)
        output.publish()
    with short_lived_scratch(output.spark):
        apply_feed(output, table, validated_df)
    output.publish()
    return get_merged_table(output, table).read()


def _merge_action_column(is_updated: Column) -> Column:
    action = (
        when(isnull("original"), "inserted")
        .when(is_updated, "updated")
        .otherwise("kept")
    )
    return action.alias("action")


def run_shipment_upsert(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Merge the shipment feed into a stored copy of the fact table and return that table."""
    return merge_shipments(
        *read_tables(spark, data_dir, "shipments", "shipment_feed"),
        read_dimensions(spark, data_dir),
        output_dir or create_scratch_folder(spark, "shipments"),
    )


def run_customer_upsert(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Merge the customer feed into a stored copy of the dimension and return that table."""
    tables = read_tables(spark, data_dir, "customers", "customer_feed")
    return merge_customers(
        *tables, output_dir or create_scratch_folder(spark, "customers")
    )
