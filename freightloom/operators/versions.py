"""Deduplication and version resolution for change feed records."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import col, desc, isnotnull, lit, row_number, struct

from freightloom.functions.arithmetic import ColumnOrName
from freightloom.functions.tallies import tallies

# Versions are ordered by event time, never by arrival time.
VERSION_COLUMNS = ("changed_at", "feed_id")


def newest(
    df: DataFrame, keys: Sequence[str], order: Sequence[str] = VERSION_COLUMNS
) -> DataFrame:
    """Return the latest row for each key.

    Spark applies the row number limit both before and after the shuffle, so a key with many
    versions or duplicates is reduced to one row per task before being shuffled.
    """
    latest_first = Window.partitionBy(*keys).orderBy(*map(desc, order))
    return (
        df.withColumn("_age", row_number().over(latest_first))
        .where("_age = 1")
        .drop("_age")
    )


def deduplicate_by_key(df: DataFrame, key: str) -> DataFrame:
    """Keep one arbitrary row per key; cheaper than comparing every column of wide rows."""
    return newest(df, [key], order=[key])


def with_null_version(df: DataFrame) -> DataFrame:
    """Add null version columns to initial-load rows, so that any feed version supersedes them."""
    return df.withColumns(
        {
            "changed_at": lit(None).cast("timestamp_ntz"),
            "feed_id": lit(None).cast("long"),
        }
    )


def get_newer_versions(
    incoming_df: DataFrame, current_df: DataFrame, key: str
) -> DataFrame:
    """Return the latest incoming version of each key if it is newer than the current row.

    The struct column ``replaced`` holds that current row, and is null for a new key. Previously
    applied versions are not newer, so reapplying a feed is idempotent.
    """
    replaced = struct(*current_df.drop(key).columns).alias("replaced")
    current_version = struct(
        *(col(f"replaced.{column}").alias(column) for column in VERSION_COLUMNS)
    )
    return (
        newest(incoming_df, [key])
        .join(current_df.select(key, replaced), key, "left")
        .where(
            col("replaced.feed_id").isNull()
            | (struct(*VERSION_COLUMNS) > current_version)
        )
    )


def compute_aggregate_deltas(
    changes_df: DataFrame, by: Sequence[ColumnOrName], measures: Sequence[str]
) -> DataFrame:
    """Compute per-group measure deltas for the shipments returned by ``get_newer_versions``.

    New versions are added and replaced versions are subtracted. Adding these deltas to the stored
    aggregates matches a full recomputation, even when a shipment moves between groups.
    """
    additions_df = changes_df.groupBy(*by).agg(*tallies(*measures))
    replaced_df = changes_df.where(isnotnull("replaced")).select("replaced.*")
    retractions_df = replaced_df.groupBy(*by).agg(*tallies(*measures))
    return additions_df.unionByName(
        retractions_df.withColumns({name: -col(name) for name in measures})
    )
