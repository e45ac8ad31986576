"""Reports that inspect the shipment change feed without applying it."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    isnotnull,
    isnull,
    lit,
    size,
    struct,
    when,
)

from freightloom.functions.arithmetic import cast_money_total, ratio, zero_if_null
from freightloom.functions.dates import SECONDS_PER_HOUR, seconds_between
from freightloom.operators.lookup import prefilter_by_keys
from freightloom.operators.reshape import true_condition_names
from freightloom.operators.sliced_window import SlicedWindow
from freightloom.operators.versions import VERSION_COLUMNS, newest
from freightloom.schemas import SHIPMENTS
from freightloom.sources.tables import read_table, read_tables


def reconcile_feed(shipments: DataFrame, feed: DataFrame) -> DataFrame:
    """Compare each shipment's latest feed version, valid or not, with the fact table."""
    updates_df = feed.where(isnotnull("shipment_id")).select(
        *SHIPMENTS.columns, *VERSION_COLUMNS
    )
    existing_df = prefilter_by_keys(shipments, updates_df, "shipment_id").select(
        "shipment_id", struct(*SHIPMENTS.attributes).alias("loaded")
    )
    is_new = isnull("loaded")
    change_flags = {
        name: ~is_new & ~col(name).eqNullSafe(col(f"loaded.{name}"))
        for name in SHIPMENTS.attributes
    }
    is_changed = size("changed_columns") > 0
    outcome = when(is_new, "new").when(is_changed, "changed").otherwise("unchanged")
    revenue_change = col("freight_revenue_inr") - zero_if_null(
        "loaded.freight_revenue_inr"
    )
    return (
        newest(updates_df, ["shipment_id"])
        .join(existing_df, "shipment_id", "left")
        .withColumn("changed_columns", true_condition_names(change_flags))
        .select(
            "shipment_id",
            outcome.alias("outcome"),
            "changed_columns",
            cast_money_total(revenue_change).alias("revenue_change"),
        )
    )


def compute_status_transitions(feed: DataFrame) -> DataFrame:
    """Compute the count and average duration of each shipment status transition."""
    messages_df = feed.select(
        "shipment_id", *VERSION_COLUMNS, "delivery_status"
    ).dropna()
    lagged_df = SlicedWindow(
        messages_df, keys=["shipment_id"], order=VERSION_COLUMNS
    ).previous(
        messages_df.distinct(),
        from_status=col("delivery_status"),
        since=col("changed_at"),
    )
    transition_count = count(lit(1))
    total_seconds = F.sum(seconds_between("since", "changed_at"))
    return (
        lagged_df.where(isnotnull("from_status"))
        .groupBy("from_status", col("delivery_status").alias("to_status"))
        .agg(
            transition_count.alias("transitions"),
            count_distinct("shipment_id").alias("shipments"),
            ratio(total_seconds, transition_count * SECONDS_PER_HOUR).alias(
                "avg_hours"
            ),
        )
    )


def run_feed_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report what the shipment feed would insert or update in the fact table."""
    return reconcile_feed(*read_tables(spark, data_dir, "shipments", "shipment_feed"))


def run_status_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the feed's delivery status transitions with their counts and average durations."""
    return compute_status_transitions(read_table(spark, data_dir, "shipment_feed"))
