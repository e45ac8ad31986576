"""Event-time window counts on ``changed_at``. Late messages update the windows they belong to."""

from datetime import timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnotnull, lit, window

from freightloom.functions.arithmetic import percent
from freightloom.functions.status import DELAYED, has_status, is_completed
from freightloom.operators.reshape import add_up
from freightloom.sources.keyed import KeyedTable
from freightloom.sources.outputs import Output
from freightloom.sources.scratch import create_scratch_folder
from freightloom.streaming.feed import deduplicate_messages, stream_feed
from freightloom.streaming.runner import run_micro_batches, maintain_aggregate_table

# A message counts as late if it is received more than this long after its event time.
LATENESS_THRESHOLD = timedelta(hours=1)


def count_hourly_statuses(
    feed: DataFrame, output_dir: str, interval: str | None = None
) -> DataFrame:
    """Maintain ``hourly_counts``: total and late message counts per hour and status."""
    is_late = col("received_at") > col("changed_at") + LATENESS_THRESHOLD
    keys = ["hour_start", "delivery_status"]
    messages = feed.where(isnotnull("delivery_status")).select(
        "feed_id",
        window("changed_at", "1 hour").start.alias("hour_start"),
        "delivery_status",
        lit(1).cast("long").alias("messages"),
        is_late.cast("long").alias("late_messages"),
    )
    combine = partial(add_up, by=keys, columns=["messages", "late_messages"])
    return maintain_aggregate_table(
        messages, combine, output_dir, "hourly_counts", keys, interval
    )


def track_delay_rate(
    feed: DataFrame, output_dir: str, interval: str | None = None
) -> DataFrame:
    """Maintain ``delay_rates`` per warehouse over 24-hour windows that slide every 6 hours."""
    period_start = window("changed_at", "24 hours", "6 hours").start.alias(
        "period_start"
    )
    completed = feed.where(isnotnull("warehouse_id") & is_completed())
    keys = ["warehouse_id", "period_start"]

    def combine(counts: DataFrame) -> DataFrame:
        totals = add_up(counts, keys, ["deliveries", "delayed"])
        return totals.withColumn("delayed_pct", percent("delayed", "deliveries"))

    def process_batch(batch: DataFrame, output: Output) -> None:
        counts = deduplicate_messages(batch, output).select(
            "warehouse_id",
            period_start,
            lit(1).cast("long").alias("deliveries"),
            has_status(DELAYED).cast("long").alias("delayed"),
        )
        KeyedTable(output, "delay_rates", keys[::-1]).accumulate(counts, combine)

    messages = completed.select(
        "feed_id", "warehouse_id", "changed_at", "delivery_status"
    )
    return run_micro_batches(messages, output_dir, process_batch, interval).read(
        "delay_rates"
    )


def run_stream_hourly_status_counts(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Count total and late feed messages by hour and status."""
    output_dir = output_dir or create_scratch_folder(spark, "hourly")
    return count_hourly_statuses(stream_feed(spark, data_dir), output_dir, interval)


def run_stream_sliding_delay_rate(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Track each warehouse's delay rate over a 24-hour sliding window."""
    output_dir = output_dir or create_scratch_folder(spark, "delay-rates")
    return track_delay_rate(stream_feed(spark, data_dir), output_dir, interval)
