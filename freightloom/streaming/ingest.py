"""Streaming ingestion that routes each incoming row to its target table or to quarantine."""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if, isnull, lit, when

from freightloom.functions.status import STATUSES, has_status
from freightloom.functions.tallies import tallies
from freightloom.operators.csv_typing import BAD_VALUE, MALFORMED, OK, parse_lines
from freightloom.operators.lookup import lookup
from freightloom.operators.views import select_warehouse_attributes
from freightloom.schemas import SHIPMENT_FEED, SHIPMENTS
from freightloom.sources.csv_lines import with_line_numbers, stream_lines
from freightloom.sources.outputs import Output
from freightloom.sources.scratch import create_scratch_folder
from freightloom.sources.tables import read_table
from freightloom.streaming.feed import deduplicate_messages, stream_feed
from freightloom.streaming.runner import run_micro_batches

_DETAIL_COLUMNS = (
    "feed_id",
    "changed_at",
    "shipment_id",
    "delivery_status",
    "warehouse_name",
    "warehouse_region",
    "customer_name",
    "customer_segment",
    "freight_revenue_inr",
    "profit_inr",
)


def load_csv_folder(
    files: DataFrame, output_dir: str, interval: str | None = None
) -> DataFrame:
    """Parse incoming shipment CSV files and return the ``ledger`` table, with one row per file.

    Parsed rows are appended to ``staging`` and rejected lines to ``quarantine``. Only the format
    is validated here; star schema rules apply when ``star_append_load`` loads the staged rows.
    """
    lineage_columns = ["file_name", "line_no"]
    tables = {
        "staging": [*lineage_columns, *SHIPMENTS.columns],
        "quarantine": [*lineage_columns, "outcome", "line"],
    }

    def process_batch(batch: DataFrame, output: Output) -> None:
        lines = with_line_numbers(batch)
        is_valid = col("outcome") == OK
        parsed = parse_lines(lines, SHIPMENTS).withColumn(
            "line", when(~is_valid, col("line"))
        )
        appended = output.append_split(
            parsed, when(is_valid, "staging").otherwise("quarantine"), tables
        )
        output.append("ledger", _build_ledger(lines, **appended))

    return run_micro_batches(
        files, output_dir, process_batch, interval, appends_to=[*tables, "ledger"]
    ).read("ledger")


def _build_ledger(
    lines: DataFrame, staging: DataFrame, quarantine: DataFrame
) -> DataFrame:
    """Aggregate the written rows per file. Headers are included so header-only files appear too."""
    outcome = col("outcome")
    return (
        staging.select("file_name", lit(OK).alias("outcome"), "freight_revenue_inr")
        .unionByName(
            quarantine.select("file_name", "outcome"), allowMissingColumns=True
        )
        .unionByName(
            lines.where("line_no = 1").select("file_name"), allowMissingColumns=True
        )
        .groupBy("file_name")
        .agg(
            count(outcome).alias("data_lines"),
            count_if(outcome == MALFORMED).alias("malformed_lines"),
            count_if(outcome == BAD_VALUE).alias("bad_value_lines"),
            count_if(outcome == OK).alias("typed_lines"),
            *tallies("total_revenue"),
        )
    )


def ingest_detail(
    feed: DataFrame,
    read_dimension: Callable[[str], DataFrame],
    output_dir: str,
    interval: str | None = None,
) -> DataFrame:
    """Deduplicate and enrich messages, append them to ``detail`` and return that table.

    A message with a null shipment id, invalid status, unknown warehouse or unknown customer goes
    to ``quarantine`` with the first failed check as its ``reason``. Each batch reloads
    ``customers`` and ``warehouses`` through ``read_dimension`` to pick up new dimension rows.
    """
    tables = {
        "detail": _DETAIL_COLUMNS,
        "quarantine": [*SHIPMENT_FEED.fieldNames(), "reason"],
    }
    reason = (
        when(isnull("shipment_id"), "not_null")
        .when(isnull("delivery_status") | ~has_status(*STATUSES), "status_domain")
        .when(isnull("warehouse_name"), "unknown_warehouse")
        .when(isnull("customer_name"), "unknown_customer")
    )

    def process_batch(batch: DataFrame, output: Output) -> None:
        dimensions = {
            "customer_id": read_dimension("customers").drop("region"),
            "warehouse_id": select_warehouse_attributes(
                read_dimension("warehouses")
            ).drop("state"),
        }
        messages = deduplicate_messages(batch, output)
        for join_key, dimension in dimensions.items():
            messages = lookup(
                messages, dimension, [join_key], row_id="feed_id", how="left"
            )
        target_table = when(isnull("reason"), "detail").otherwise("quarantine")
        output.append_split(messages.withColumn("reason", reason), target_table, tables)

    return run_micro_batches(
        feed, output_dir, process_batch, interval, appends_to=tables
    ).read("detail")


def run_stream_csv_folder_load(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Stage shipment CSV files as they arrive and report each file's line counts by outcome."""
    files = stream_lines(spark, data_dir, SHIPMENTS.name)
    return load_csv_folder(
        files, output_dir or create_scratch_folder(spark, "staging"), interval
    )


def run_stream_detail_ingest(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Append deduplicated feed messages, enriched with dimension attributes, to a detail table."""
    return ingest_detail(
        stream_feed(spark, data_dir),
        partial(read_table, spark, data_dir),
        output_dir or create_scratch_folder(spark, "detail"),
        interval,
    )
