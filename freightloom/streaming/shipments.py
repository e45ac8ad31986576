"""Per-shipment streaming jobs: latest status, transit times and overdue alerts."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    explode,
    floor,
    greatest,
    isnotnull,
    isnull,
    lit,
    make_dt_interval,
    max_by,
    struct,
    unix_date,
    when,
)

from freightloom.functions import status
from freightloom.functions.arithmetic import ratio
from freightloom.functions.dates import (
    SECONDS_PER_HOUR,
    planned_whole_days,
    seconds_between,
)
from freightloom.operators.lookup import grid_join, prefilter_by_keys
from freightloom.operators.reshape import union_all
from freightloom.operators.rules import has_any_null
from freightloom.operators.versions import VERSION_COLUMNS
from freightloom.sources.keyed import IS_REMOVED, KeyedTable
from freightloom.sources.outputs import Output
from freightloom.sources.parallel import run_in_parallel
from freightloom.sources.scratch import materialize, create_scratch_folder
from freightloom.streaming.feed import deduplicate_messages, stream_feed
from freightloom.streaming.runner import run_micro_batches, maintain_aggregate_table

# An arrival matches a dispatch of the same shipment at most this long before it.
MAX_TRANSIT_TIME = timedelta(days=15)


def track_latest_status(
    feed: DataFrame, output_dir: str, interval: str | None = None
) -> DataFrame:
    """Maintain ``latest_status``: the latest version and version count of each shipment."""
    status_columns = ["delivery_status", "warehouse_id", "delivery_date", "changed_at"]
    messages = feed.where(~has_any_null(["shipment_id", "delivery_status"])).select(
        "feed_id",
        "shipment_id",
        *status_columns,
        col("feed_id").alias("newest_feed_id"),
        lit(1).cast("long").alias("versions"),
        col("changed_at").alias("first_changed_at"),
    )

    def combine(df: DataFrame) -> DataFrame:
        version = struct("changed_at", "newest_feed_id")
        merged = df.groupBy("shipment_id").agg(
            max_by(struct(*status_columns, "newest_feed_id"), version).alias("newest"),
            F.sum("versions").alias("versions"),
            F.min("first_changed_at").alias("first_changed_at"),
        )
        return merged.select("shipment_id", "newest.*", "versions", "first_changed_at")

    latest = maintain_aggregate_table(
        messages, combine, output_dir, "latest_status", ["shipment_id"], interval
    )
    return latest.drop("newest_feed_id")


def match_arrivals(
    feed: DataFrame, output_dir: str, interval: str | None = None
) -> DataFrame:
    """Join each dispatch to its subsequent arrivals and append the pairs to ``transits``.

    Messages can be out of order and arbitrarily late, so a stream-stream join could never evict
    its state. The messages are stored in a table instead, and each pair is emitted by the batch
    that receives the second of its two messages.
    """
    is_transit_event = status.has_status(status.IN_TRANSIT) | status.has_arrived()
    transit_events = feed.where(isnotnull("shipment_id") & is_transit_event)
    messages = transit_events.select(
        "feed_id", "shipment_id", "changed_at", "delivery_status"
    )

    def process_batch(batch: DataFrame, output: Output) -> None:
        stored = output.read("messages") if "messages" in output else None
        incoming = output.append("messages", deduplicate_messages(batch, output))
        transits = _join_transit_events(incoming, incoming)
        if stored is not None:
            history = prefilter_by_keys(
                _filter_to_transit_window(stored, incoming), incoming, "shipment_id"
            )
            history = materialize(history, "earlier")
            transits = union_all(
                [
                    transits,
                    _join_transit_events(history, incoming),
                    _join_transit_events(incoming, history),
                ]
            )
        output.append("transits", transits)

    output = run_micro_batches(
        messages,
        output_dir,
        process_batch,
        interval,
        appends_to=["messages", "transits"],
    )
    return output.read("transits")


def _filter_to_transit_window(stored: DataFrame, incoming: DataFrame) -> DataFrame:
    start = incoming.agg(F.min("changed_at") - MAX_TRANSIT_TIME).scalar()
    end = incoming.agg(F.max("changed_at") + MAX_TRANSIT_TIME).scalar()
    return stored.where(col("changed_at").between(start, end))


def _join_transit_events(
    dispatch_source: DataFrame, arrival_source: DataFrame
) -> DataFrame:
    """Range join on ``MAX_TRANSIT_TIME`` buckets; a dispatch joins its own bucket and the next."""
    time_bucket = floor(
        unix_date(col("changed_at").cast("date")) / MAX_TRANSIT_TIME.days
    )
    dispatches = dispatch_source.where(status.has_status(status.IN_TRANSIT)).select(
        "shipment_id",
        explode(array(time_bucket, time_bucket + 1)).alias("span"),
        col("feed_id").alias("dispatch_feed_id"),
        col("changed_at").alias("left"),
    )
    arrivals = arrival_source.where(status.has_arrived()).withColumn(
        "span", time_bucket
    )
    hours = ratio(seconds_between("left", "changed_at"), lit(SECONDS_PER_HOUR))
    return (
        grid_join(
            arrivals,
            dispatches,
            ["shipment_id", "span"],
            ("feed_id", "dispatch_feed_id"),
        )
        .where(col("changed_at").between(col("left"), col("left") + MAX_TRANSIT_TIME))
        .select(
            "dispatch_feed_id",
            col("feed_id").alias("arrival_feed_id"),
            "shipment_id",
            "delivery_status",
            hours.alias("elapsed_hours"),
        )
    )


def raise_overdue_alerts(
    feed: DataFrame, output_dir: str, interval: str | None = None
) -> DataFrame:
    """Maintain ``alerts``: shipments not closed by the deadline derived from their first dispatch.

    The watermark is the maximum ``changed_at`` seen so far. Open shipments stay in ``waiting``
    until it passes their deadline. An alert is retracted if a late message invalidates it.
    """
    is_dispatch = status.has_status(status.IN_TRANSIT) & isnotnull(
        "planned_transit_days"
    )
    is_terminal = status.has_arrived() | status.has_status(status.CANCELLED)
    deadline = (col("changed_at") + make_dt_interval(planned_whole_days())).alias(
        "deadline"
    )
    # Duplicates do not affect min or max, so no deduplication is needed.
    events = feed.select(
        "shipment_id",
        when(is_dispatch, struct(*VERSION_COLUMNS, "warehouse_id", deadline)).alias(
            "dispatch"
        ),
        when(is_terminal, col("changed_at")).alias("closed_at"),
        col("changed_at").alias("clock"),
    )
    return run_micro_batches(events, output_dir, _update_overdue_alerts, interval).read(
        "alerts"
    )


def _get_earliest_events(events: DataFrame) -> DataFrame:
    min_exprs = (F.min(name).alias(name) for name in ("dispatch", "closed_at"))
    return events.groupBy("shipment_id").agg(*min_exprs)


def _update_overdue_alerts(batch: DataFrame, output: Output) -> None:
    """Re-evaluate the batch's shipments and those whose deadline the watermark has just passed."""
    progress = KeyedTable(output, "progress", ["shipment_id"])
    waiting = KeyedTable(output, "waiting", ["deadline", "shipment_id"])
    is_due = col("deadline") < _advance_watermark(batch, output)
    is_open_at_deadline = isnull("closed_at") | (col("closed_at") > col("deadline"))

    shipment_events = batch.where(isnotnull("shipment_id")).drop("clock")
    candidates = progress.accumulate(shipment_events, _get_earliest_events)
    tombstones = []
    if waiting.exists:
        due = waiting.read().where(is_due)
        tombstones.append(due.withColumn(IS_REMOVED, lit(True)))
        due_progress = progress.read(for_keys_of=due).join(
            due, "shipment_id", "left_semi"
        )
        candidates = materialize(
            union_all([candidates, due_progress]).distinct(), "reviewed"
        )
    candidates = candidates.select(
        "shipment_id", "dispatch.warehouse_id", "dispatch.deadline", "closed_at"
    )
    pending = candidates.where(is_open_at_deadline & ~is_due).select(
        "deadline", "shipment_id"
    )
    alert_updates = candidates.withColumn(
        IS_REMOVED, ~(is_due & is_open_at_deadline).eqNullSafe(True)
    )
    run_in_parallel(
        output.spark,
        lambda: KeyedTable(output, "alerts", ["shipment_id"]).upsert(alert_updates),
        lambda: waiting.upsert(
            union_all([pending.withColumn(IS_REMOVED, lit(False)), *tombstones])
        ),
    )


def _advance_watermark(events: DataFrame, output: Output) -> Column:
    def get_watermark() -> Column:
        return lit(output.notes.get("clock")).cast("timestamp_ntz")

    new_watermark = greatest(F.max("clock"), get_watermark()).cast("string")
    output.notes["clock"] = events.agg(new_watermark).first()[0]
    return get_watermark()


def run_stream_latest_status(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Maintain a table of the latest status of every shipment in the feed."""
    output_dir = output_dir or create_scratch_folder(spark, "latest-status")
    return track_latest_status(stream_feed(spark, data_dir), output_dir, interval)


def run_stream_dispatch_to_delivery(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Compute transit times incrementally by joining dispatch and arrival messages."""
    output_dir = output_dir or create_scratch_folder(spark, "transits")
    return match_arrivals(stream_feed(spark, data_dir), output_dir, interval)


def run_stream_overdue_alerts(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Maintain a table of dispatched shipments that missed their deadline."""
    output_dir = output_dir or create_scratch_folder(spark, "alerts")
    return raise_overdue_alerts(stream_feed(spark, data_dir), output_dir, interval)
