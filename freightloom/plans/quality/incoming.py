"""Validate bookings and feed messages before loading them into the star schema."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, isnotnull, isnull, lit, when

from freightloom.functions.arithmetic import zero_if_null
from freightloom.operators.lookup import prefilter_by_keys
from freightloom.operators.reshape import union_with_source
from freightloom.operators.rules import is_valid, validate_shipment_feed
from freightloom.operators.versions import deduplicate_by_key
from freightloom.plans.quality.star_audit import count_violations
from freightloom.schemas import CUSTOMERS, SHIPMENTS, StarTable
from freightloom.sources.outputs import Output
from freightloom.sources.scratch import create_scratch_folder
from freightloom.sources.tables import read_dimensions, read_table, read_tables

_FEED_TARGETS = {"shipment_feed": SHIPMENTS, "customer_feed": CUSTOMERS}


def audit_primary_keys(
    incoming_df: DataFrame, target_df: DataFrame, key: str
) -> DataFrame:
    """Return a one-row summary of null, duplicate and existing keys that would block an insert."""
    row_count = col("count")
    has_key = isnotnull(key)
    existing_keys = prefilter_by_keys(target_df, incoming_df, key).select(
        key, lit(True).alias("is_loaded")
    )
    return (
        incoming_df.groupBy(key)
        .count()
        .join(existing_keys, key, "left")
        .agg(
            zero_if_null(F.sum(row_count)).alias("checked_rows"),
            zero_if_null(F.sum(when(~has_key, row_count))).alias("null_keys"),
            count_if(has_key & (row_count > 1)).alias("repeated_keys"),
            zero_if_null(F.sum(when(has_key, row_count - 1))).alias("surplus_rows"),
            count("is_loaded").alias("loaded_keys"),
        )
    )


def audit_nulls(incoming_df: DataFrame, target: StarTable) -> DataFrame:
    """Count nulls in each column required by the target table."""
    null_flags = {column: isnull(column) for column in target.required}
    return count_violations(incoming_df, null_flags).withColumnRenamed(
        "rule", "column_name"
    )


def screen_shipment_feed(
    feed: DataFrame, dimensions: Mapping[str, DataFrame], output_dir: str
) -> Output:
    """Publish each distinct message to ``accepted``, or to ``quarantine`` with its failed rules."""
    validated_df = deduplicate_by_key(
        validate_shipment_feed(feed, dimensions), "feed_id"
    )
    columns_by_table = {"accepted": feed.columns, "quarantine": validated_df.columns}
    output = Output(feed.sparkSession, output_dir)
    output.forget(*columns_by_table)
    output.append_split(
        validated_df,
        when(is_valid(), "accepted").otherwise("quarantine"),
        columns_by_table,
    )
    output.publish()
    return output


def run_dq_primary_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count null, duplicate and already loaded keys in the bookings and both feeds."""
    audits = {
        name: audit_primary_keys(
            *read_tables(spark, data_dir, name, target.name), target.key
        )
        for name, target in {"bookings": SHIPMENTS, **_FEED_TARGETS}.items()
    }
    return union_with_source(audits, "table_name")


def run_dq_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count nulls in the required columns of both feeds."""
    audits = {
        name: audit_nulls(read_table(spark, data_dir, name), target)
        for name, target in _FEED_TARGETS.items()
    }
    return union_with_source(audits, "table_name")


def run_feed_quarantine(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Validate the shipment feed and return the quarantined messages with their failed rules."""
    feed = read_table(spark, data_dir, "shipment_feed")
    dimensions = read_dimensions(spark, data_dir)
    output = screen_shipment_feed(
        feed, dimensions, output_dir or create_scratch_folder(spark, "screened")
    )
    return output.read("quarantine").select("feed_id", "shipment_id", "failed_rules")
