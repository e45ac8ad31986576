"""Per-warehouse streaming jobs: KPIs and dispatch waves."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, isnotnull, lag, lit, to_date

from freightloom.functions.arithmetic import (
    cast_money_total,
    rounded_percent,
    zero_if_null,
)
from freightloom.functions.status import IN_TRANSIT, has_status
from freightloom.operators.reshape import add_up, union_all
from freightloom.operators.versions import (
    VERSION_COLUMNS,
    get_newer_versions,
    compute_aggregate_deltas,
)
from freightloom.sources.keyed import KeyedTable
from freightloom.sources.outputs import Output
from freightloom.sources.parallel import run_in_parallel
from freightloom.sources.scratch import materialize, create_scratch_folder
from freightloom.streaming.feed import deduplicate_messages, stream_feed
from freightloom.streaming.runner import run_micro_batches

# A wave (session) ends when a warehouse has no dispatches for more than this many minutes.
SESSION_GAP_MINUTES = 30

_KPI_SUM_COLUMNS = (
    "shipments",
    "in_transit",
    "billed_revenue",
    "billed_profit",
    "rated",
    "on_time",
)


def track_warehouse_kpis(
    feed: DataFrame, output_dir: str, interval: str | None = None
) -> DataFrame:
    """Maintain ``warehouse_kpis``, aggregated over the latest version of each shipment.

    Streaming aggregations do not support retractions, so each shipment's current version is
    stored. A newer version adds its own measures and subtracts those of the one it replaces.
    """
    required_columns = ["shipment_id", "warehouse_id", "delivery_status"]
    versions = feed.dropna(subset=required_columns).select(
        *required_columns,
        *VERSION_COLUMNS,
        "freight_revenue_inr",
        "profit_inr",
        "on_time_flag",
    )
    return warehouse_kpis(
        run_micro_batches(versions, output_dir, _update_warehouse_kpis, interval)
    )


def warehouse_kpis(output: Output) -> DataFrame:
    """Return the KPIs most recently committed by ``track_warehouse_kpis``."""
    return output.read("warehouse_kpis").select(
        "warehouse_id",
        "shipments",
        "in_transit",
        col("billed_revenue").alias("total_revenue"),
        col("billed_profit").alias("total_profit"),
        "on_time_pct",
    )


def _update_warehouse_kpis(batch: DataFrame, output: Output) -> None:
    version_table = KeyedTable(output, "counted_versions", ["shipment_id"])
    current = (
        version_table.read(for_keys_of=batch)
        if version_table.exists
        else batch.limit(0)
    )
    changes = materialize(
        get_newer_versions(batch, current, "shipment_id"), "changes", output.spark
    )
    partial_aggregates = [
        compute_aggregate_deltas(changes, ["warehouse_id"], _KPI_SUM_COLUMNS)
    ]
    if "warehouse_kpis" in output:
        partial_aggregates.append(output.read("warehouse_kpis").drop("on_time_pct"))
    kpis = (
        add_up(union_all(partial_aggregates), ["warehouse_id"], _KPI_SUM_COLUMNS)
        .where(col("shipments") > 0)
        .withColumn("on_time_pct", rounded_percent("on_time", "rated"))
    )
    run_in_parallel(
        output.spark,
        lambda: version_table.upsert(changes.drop("replaced")),
        lambda: output.replace("warehouse_kpis", kpis),
    )


def track_dispatch_waves(
    feed: DataFrame, output_dir: str, interval: str | None = None
) -> DataFrame:
    """Maintain ``waves``: each warehouse's same-day dispatch messages, grouped into sessions.

    A session window would sort all of a busy warehouse's messages in one task. Instead, messages
    are pre-aggregated into tumbling windows (slots) as long as the session gap, so no slot can
    contain a session boundary. Only the slots are sessionized: at most 48 rows per warehouse and
    day. A late message may merge two sessions.
    """
    is_dispatch = has_status(IN_TRANSIT) & (
        to_date("changed_at") == col("shipment_date")
    )
    slot = F.window("changed_at", f"{SESSION_GAP_MINUTES} minutes").start.alias("slot")
    messages = feed.where(isnotnull("warehouse_id") & is_dispatch).select(
        "feed_id",
        slot,
        "warehouse_id",
        col("changed_at").alias("first"),
        col("changed_at").alias("last"),
        lit(1).cast("long").alias("shipments"),
        zero_if_null("shipment_value_inr").alias("total_value"),
    )

    def process_batch(batch: DataFrame, output: Output) -> None:
        slots = KeyedTable(output, "slots", ["slot", "warehouse_id"])
        slots.accumulate(
            deduplicate_messages(batch, output).drop("feed_id"), _merge_slots
        )
        output.replace("waves", _sessionize_slots(slots.read()))

    return run_micro_batches(messages, output_dir, process_batch, interval).read(
        "waves"
    )


def _merge_slots(slots: DataFrame) -> DataFrame:
    return slots.groupBy("slot", "warehouse_id").agg(
        F.min("first").alias("first"),
        F.max("last").alias("last"),
        F.sum("shipments").alias("shipments"),
        cast_money_total(F.sum("total_value")).alias("total_value"),
    )


def _sessionize_slots(slots: DataFrame) -> DataFrame:
    window = Window.partitionBy("warehouse_id").orderBy("slot")
    is_new_session = col("first") > lag("last").over(window) + timedelta(
        minutes=SESSION_GAP_MINUTES
    )
    return (
        slots.withColumn("opens_wave", is_new_session)
        .withColumn("wave", count_if("opens_wave").over(window))
        .groupBy("warehouse_id", "wave")
        .agg(
            F.min("first").alias("wave_start"),
            F.max("last").alias("wave_end"),
            F.sum("shipments").alias("messages"),
            cast_money_total(F.sum("total_value")).alias("total_value"),
        )
        .drop("wave")
    )


def run_stream_warehouse_kpis(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Track each warehouse's volume, revenue, profit and on-time rate from the feed."""
    output_dir = output_dir or create_scratch_folder(spark, "live-kpis")
    return track_warehouse_kpis(stream_feed(spark, data_dir), output_dir, interval)


def run_stream_dispatch_waves(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Maintain a table of each warehouse's dispatch waves (sessions)."""
    output_dir = output_dir or create_scratch_folder(spark, "waves")
    return track_dispatch_waves(stream_feed(spark, data_dir), output_dir, interval)
