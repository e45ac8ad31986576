"""Replay shipment messages quarantined because of late-arriving customer records."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, lit, when

from freightloom.operators.lookup import lookup
from freightloom.operators.rules import (
    is_valid,
    validate_customer_feed,
    validate_shipment_feed,
)
from freightloom.operators.versions import deduplicate_by_key
from freightloom.schemas import SHIPMENT_FEED
from freightloom.sources.keyed import IS_REMOVED, KeyedTable
from freightloom.sources.outputs import Output
from freightloom.sources.parallel import run_in_parallel
from freightloom.sources.scratch import (
    materialize,
    create_scratch_folder,
    short_lived_scratch,
)
from freightloom.sources.tables import has_table, read_dimensions, read_table

_ID_COLUMNS = ("feed_id", "shipment_id", "customer_id")


def ingest_messages(
    output: Output, feed: DataFrame, dimensions: Mapping[str, DataFrame]
) -> None:
    """Publish messages to ``accepted`` or ``quarantine``, skipping any already in either table."""
    accepted, quarantine, _ = _get_message_tables(output)
    validated_df = deduplicate_by_key(
        validate_shipment_feed(feed, dimensions), "feed_id"
    )
    for table in (accepted, quarantine):
        validated_df = table.unknown(validated_df, keys_from=feed)
    new_messages = materialize(validated_df, "messages")
    run_in_parallel(
        output.spark,
        lambda: accepted.upsert(new_messages.where(is_valid()).drop("failed_rules")),
        lambda: quarantine.upsert(new_messages.where(~is_valid())),
    )
    output.publish()


def release_messages(output: Output, customer_feed: DataFrame) -> None:
    """Record customer arrivals and move messages blocked only on those customers to ``accepted``.

    A customer's arrival time is that of their first valid message. Arrivals are persisted, so they
    also release later shipment messages. All tables are published atomically, so every message is
    always in exactly one of ``accepted`` and ``quarantine``.
    """
    accepted, quarantine, released = _get_message_tables(output)
    valid_customers = validate_customer_feed(customer_feed).where(is_valid())
    _get_arrivals_table(output).accumulate(
        valid_customers.select("customer_id", col("received_at").alias("arrived_at")),
        lambda df: df.groupBy("customer_id").agg(
            F.min("arrived_at").alias("arrived_at")
        ),
    )
    released_df = _join_arrivals(quarantine.read().where(_is_waiting()), output)
    released_df = materialize(released_df.select(SHIPMENT_FEED.names), "released")
    run_in_parallel(
        output.spark,
        lambda: accepted.upsert(released_df),
        lambda: released.upsert(released_df.select(*_ID_COLUMNS, "received_at")),
        lambda: quarantine.upsert(
            released_df.withColumns(
                {"failed_rules": _only_unknown_customer(), IS_REMOVED: lit(True)}
            )
        ),
    )
    output.publish()


def get_replay_outcomes(output: Output) -> DataFrame:
    """Return every message ever quarantined, labelled ``released``, ``waiting`` or ``rejected``."""
    _, quarantine, released = _get_message_tables(output)
    released_at = greatest("received_at", "arrived_at").alias("released_at")
    released_df = _join_arrivals(released.read(), output)
    outcome = when(_is_waiting(), "waiting").otherwise("rejected")
    quarantined_df = quarantine.read().select(*_ID_COLUMNS, outcome, lit(None))
    return released_df.select(
        *_ID_COLUMNS, lit("released").alias("outcome"), released_at
    ).union(quarantined_df)


def _get_message_tables(output: Output) -> list[KeyedTable]:
    names = ("accepted", "quarantine", "released")
    return [KeyedTable(output, name, ["feed_id"]) for name in names]


def _get_arrivals_table(output: Output) -> KeyedTable:
    return KeyedTable(output, "arrivals", ["customer_id"])


def _join_arrivals(messages: DataFrame, output: Output) -> DataFrame:
    return lookup(
        messages, _get_arrivals_table(output).read(), ["customer_id"], row_id="feed_id"
    )


def _only_unknown_customer() -> Column:
    return lit(["unknown_customer"])


def _is_waiting() -> Column:
    return col("failed_rules") == _only_unknown_customer()


def run_quarantine_replay(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Replay quarantined shipment messages whose customers have arrived and return all outcomes.

    Once the output directory has a quarantine table, the only required input is the customer feed.
    """
    output = Output(spark, output_dir or create_scratch_folder(spark, "replay"))
    with short_lived_scratch(spark):
        if "quarantine" not in output or has_table(spark, data_dir, "shipment_feed"):
            feed = read_table(spark, data_dir, "shipment_feed")
            ingest_messages(output, feed, read_dimensions(spark, data_dir))
        release_messages(output, read_table(spark, data_dir, "customer_feed"))
    return get_replay_outcomes(output)
