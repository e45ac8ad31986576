"""Skew-aware joins between a large table and a smaller lookup table."""

from collections import defaultdict
from collections.abc import Sequence
from itertools import chain

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    col,
    desc,
    explode,
    expr,
    isnotnull,
    isnull,
    lit,
    pmod,
    sequence,
    unix_date,
    xxhash64,
)
from pyspark.sql.types import DateType

from freightloom.sources.scratch import materialize

# Tables up to this size, such as the date dimension, are broadcast at any session threshold.
TINY_TABLE_BYTES = 64 * 1024

# Maximum lookup table size per task for a shuffle hash join, which avoids sorting the large side.
HASHED_BYTES_PER_TASK = 8 * 1024 * 1024

# Sample 1 in N rows to detect hot keys. The sample only affects salting, never the result.
SAMPLE_ONE_IN = 100

# Salt buckets are assigned to tasks at random, so each is limited to 1/N of an average task's rows.
SALTS_PER_TASK = 8

# Sample 1 in N rows to rank keys by frequency. This only affects which join strategy a row gets.
HOT_KEY_SAMPLE_ONE_IN = 10


def estimated_bytes(rows: DataFrame) -> int:
    """Return Spark's size estimate for the DataFrame, as shown by ``explain("cost")``.

    A stored table's estimate is based on its files. Joins and aggregates are heavily
    overestimated, so ``materialize`` such a DataFrame first if it is likely to be small.
    """
    return int(rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def fits_broadcast(rows: DataFrame) -> bool:
    """Whether the estimated size is within ``spark.sql.autoBroadcastJoinThreshold``."""
    return estimated_bytes(rows) <= _broadcast_threshold_bytes(rows)


def shuffle_partitions(rows: DataFrame) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def lookup(
    rows: DataFrame,
    table: DataFrame,
    on: Sequence[str],
    *,
    row_id: str,
    how: str = "inner",
) -> DataFrame:
    """Perform a skew-aware ``rows.join(table, on, how)`` for an inner, left, semi or anti join.

    The table is broadcast if it is small enough. Otherwise both sides are shuffled, and hot keys
    are salted with a hash of ``row_id``, a column that varies within a key. Only the table's rows
    for hot keys are replicated, and the salt is deterministic across task retries.
    """
    on = list(on)
    if [table.schema[key].dataType for key in on] == [DateType()]:
        # Spark probes a hash table three times as fast with integer keys as with date keys.
        rows, table = (df.withColumn("_day", unix_date(*on)) for df in (rows, table))
        return lookup(rows, table.drop(*on), ["_day"], row_id=row_id, how=how).drop(
            "_day"
        )
    if fits_broadcast(table):
        return rows.join(broadcast(table), on, how)

    salted_df, replicated_df = _salt_join_sides(
        rows, table, _lanes(rows, on), row_id, "_salt"
    )
    if estimated_bytes(table) <= HASHED_BYTES_PER_TASK * shuffle_partitions(rows):
        replicated_df = replicated_df.hint("shuffle_hash")
    return salted_df.join(replicated_df, [*on, "_salt"], how).drop("_salt")


def split_by_hot_keys(
    rows: DataFrame, table: DataFrame, key: str
) -> list[tuple[DataFrame, DataFrame]]:
    """Split an inner join into ``(rows, table)`` pairs whose joins union to the same result.

    If the table is too large to broadcast, its most frequently referenced keys form a broadcastable
    subset, so only rows with the remaining keys are shuffled. ``rows`` is scanned multiple times.
    """
    unsplit = [(rows, table)]
    threshold = _broadcast_threshold_bytes(table)
    table_bytes = estimated_bytes(table)
    if table_bytes <= threshold or threshold <= 0:
        return unsplit
    max_broadcast_rows = table.count() * threshold // table_bytes
    key_counts_df = (
        rows.select(key).sample(1 / HOT_KEY_SAMPLE_ONE_IN, seed=0).groupBy(key).count()
    )
    # A scattered subset compresses worse than the full table; its size is only known once written.
    for num_keys in (max_broadcast_rows // 2, max_broadcast_rows // 5):
        hot_keys_df = (
            key_counts_df.orderBy(desc("count"), key).limit(num_keys).select(key)
        )
        hot_lookup_df = materialize(
            table.join(broadcast(hot_keys_df), key, "left_semi"), "popular"
        )
        if fits_broadcast(hot_lookup_df):
            remaining_df = rows.join(
                broadcast(hot_lookup_df.select(key)), key, "left_anti"
            )
            return [(rows, hot_lookup_df), (remaining_df.select(rows.columns), table)]
    return unsplit


def grid_join(
    left: DataFrame, right: DataFrame, on: Sequence[str], row_ids: tuple[str, str]
) -> DataFrame:
    """Perform an inner join that handles key skew on either or both sides.

    Each side salts its own hot keys as in ``lookup``, so the matching row pairs for a key are
    distributed over a grid of tasks.
    """
    on = list(on)
    left_num_salts = _lanes(left, on)
    right_num_salts = _lanes(right, on)
    left, right = _salt_join_sides(left, right, left_num_salts, row_ids[0], "_row")
    right, left = _salt_join_sides(right, left, right_num_salts, row_ids[1], "_column")
    return left.join(right, [*on, "_row", "_column"]).drop("_row", "_column")


def flag_unknown(
    rows: DataFrame, column: str, reference_df: DataFrame, *, row_id: str
) -> DataFrame:
    """Add ``unknown_<column>``, flagging non-null values missing from a table of unique values.

    If that table is too large to broadcast, the missing values are computed first. This shuffles
    only distinct values, and the result is usually small enough to avoid shuffling ``rows``.
    """
    values_df = reference_df.toDF(column)
    can_broadcast = fits_broadcast(reference_df)
    if not can_broadcast:
        missing_df = rows.select(column).distinct().join(values_df, column, "left_anti")
        values_df = materialize(missing_df, "unknown-values")
    lookup_df = values_df.withColumn("_hit", lit(True))
    joined_df = lookup(rows, lookup_df, [column], row_id=row_id, how="left")
    is_unknown = (
        isnotnull(column) & isnull("_hit") if can_broadcast else isnotnull("_hit")
    )
    return joined_df.select(*rows.columns, is_unknown.alias(f"unknown_{column}"))


def prefilter_by_keys(rows: DataFrame, filter_df: DataFrame, *on: str) -> DataFrame:
    """Filter to the keys in ``filter_df`` if they can be broadcast; otherwise return all rows.

    An outer join cannot broadcast its preserved side. Prefiltering the other side avoids shuffling
    an entire table to compare it with a small batch of changes.
    """
    keys_df = filter_df.select(*on)
    return (
        rows.join(broadcast(keys_df), list(on), "left_semi")
        if fits_broadcast(keys_df)
        else rows
    )


def _broadcast_threshold_bytes(rows: DataFrame) -> int:
    threshold = (
        rows.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return max(threshold, TINY_TABLE_BYTES)


def _salt_join_sides(
    rows: DataFrame, table: DataFrame, num_salts: Column, row_id: str, salt_column: str
) -> tuple[DataFrame, DataFrame]:
    """Assign one salt to each of ``rows`` and replicate ``table`` rows for all their key's salts."""
    salted_df = rows.withColumn(salt_column, pmod(xxhash64(row_id), num_salts))
    return salted_df, table.withColumn(
        salt_column, explode(sequence(lit(0), num_salts - 1))
    )


def _lanes(rows: DataFrame, on: list[str]) -> Column:
    """Return an expression for the number of salt buckets per key: 1 unless the key is hot.

    Key shares sum to one, so there are fewer than ``SALTS_PER_TASK`` hot keys per shuffle
    partition, few enough to inline in the plan. Matching on the hash also handles a hot null key.
    """
    hash_sql = "xxhash64({})".format(", ".join(f"`{name}`" for name in on))
    sample_df = rows.select(on).sample(1 / SAMPLE_ONE_IN, seed=0)
    counts_df = sample_df.groupBy(expr(hash_sql).alias("_key")).count()
    key_share = col("count") / counts_df.agg(F.sum("count")).scalar()
    num_salts = ceil(key_share * SALTS_PER_TASK * shuffle_partitions(rows)).alias(
        "_lanes"
    )
    hashes_by_salt_count = defaultdict(list)
    for key_hash, salt_count in sorted(
        counts_df.select("_key", num_salts).where("_lanes > 1").collect()
    ):
        hashes_by_salt_count[salt_count].append(f"{key_hash}L")
    if not hashes_by_salt_count:
        return lit(1).cast("long")
    is_cold_key = (
        f"{hash_sql} NOT IN ({', '.join(chain(*hashes_by_salt_count.values()))})"
    )
    when_clauses = (
        f"WHEN {hash_sql} IN ({', '.join(hashes)}) THEN {salt_count}L"
        for salt_count, hashes in hashes_by_salt_count.items()
    )
    return expr(f"CASE WHEN {is_cold_key} THEN 1L {' '.join(when_clauses)} ELSE 1L END")
