"""Stream and deduplicate the shipment feed."""

from pyspark.sql import DataFrame, SparkSession

from freightloom.operators.versions import deduplicate_by_key
from freightloom.sources.keyed import KeyedTable
from freightloom.sources.outputs import Output
from freightloom.sources.scratch import materialize
from freightloom.sources.tables import FILES_PER_BATCH, stream_table


def stream_feed(
    spark: SparkSession, data_dir: str, files_per_batch: int = FILES_PER_BATCH
) -> DataFrame:
    """Stream existing and newly arriving shipment messages from an input folder."""
    return stream_table(spark, data_dir, "shipment_feed", files_per_batch)


def deduplicate_messages(batch_df: DataFrame, output: Output) -> DataFrame:
    """Deduplicate messages within and across batches, and return the new ones, materialized.

    Seen ids are tracked in a table published with the job's results. Each batch reads only the
    partitions covering its own ids, so state never has to expire and arbitrarily late messages
    are still processed.
    """
    seen_ids = KeyedTable(output, "seen_messages", ["feed_id"])
    new_messages = seen_ids.unknown(
        deduplicate_by_key(batch_df, "feed_id"), keys_from=batch_df
    )
    new_messages = materialize(new_messages, "messages", read_by=output.spark)
    seen_ids.upsert(new_messages.select("feed_id"))
    return new_messages
