"""DataFrame steps that several operators share."""

from collections.abc import Callable
from contextvars import copy_context
from functools import wraps

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    crc32,
    isnotnull,
    lit,
    max_by,
    pmod,
    shiftrightunsigned,
    struct,
    to_json,
    xxhash64,
)

from freightloom.operators.lookup import estimated_bytes
from freightloom.session import set_defaults
from freightloom.sources.scratch import materialize, short_lived_scratch

# A stored table up to this size is broadcast where that spares shuffling the texts.
BROADCAST_BYTES = 8 * 1024 * 1024

_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}
_SMALL_ARROW_BATCH_CONF = {"spark.sql.execution.arrow.maxBytesPerBatch": "4m"}


def use_small_arrow_batches(rows: DataFrame) -> DataFrame:
    """The rows, once their session sends Python small batches, unless it has a setting of its own.

    Batches of whole texts are large by default, and both the JVM and every Python worker keep the
    buffers of their largest batch.
    """
    set_defaults(rows.sparkSession, _SMALL_ARROW_BATCH_CONF)
    return rows


def store(rows: DataFrame, label: str) -> DataFrame:
    """Write the rows to the shared scratch folder, and free the shuffle files that led to them."""
    spark = rows.sparkSession
    borrowed = set_defaults(spark, _SHUFFLE_CLEANUP_CONF)
    try:
        return materialize(use_small_arrow_batches(rows), label)
    finally:
        for name in borrowed:
            spark.conf.unset(name)


def stores_only_result(operator: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Store what an operator on a DataFrame returns, and remove the tables it stored on the way."""

    @wraps(operator)
    def run(rows: DataFrame, *arguments: object, **options: object) -> DataFrame:
        outside = copy_context()
        with short_lived_scratch(rows.sparkSession):
            return outside.run(
                store, operator(rows, *arguments, **options), operator.__name__
            )

    return run


def broadcast_if_small(stored: DataFrame) -> DataFrame:
    """A stored table as a join side: broadcast up to ``BROADCAST_BYTES``, shuffled beyond."""
    return broadcast(stored) if estimated_bytes(stored) <= BROADCAST_BYTES else stored


def deduplicate_by_id(rows: DataFrame, id_column: str, by: str) -> DataFrame:
    """The rows that have an id. Of rows that share one, that with the greatest ``by`` stays.

    The ids alone are checked first, so that a table with a proper key is not shuffled.
    """
    rows = rows.where(isnotnull(id_column))
    if (
        rows.groupBy(id_column)
        .agg(count(lit(1)).alias("_rows"))
        .where("_rows > 1")
        .isEmpty()
    ):
        return rows
    chosen = max_by(struct("*"), struct(by, to_json(struct("*"))))
    return rows.groupBy(id_column).agg(chosen.alias("_row")).select("_row.*")


def is_in_fold(fold: int, folds: int) -> Column:
    """Whether the CRC-32 of ``doc_id`` as text leaves this remainder. A null id is in no fold."""
    return (crc32(col("doc_id").cast("string")) % folds).eqNullSafe(fold)


def hash_uniform(*columns: Column | str) -> Column:
    """A number from 0 up to 1 that looks random but depends on the columns alone."""
    return shiftrightunsigned(xxhash64(*columns), 11) / float(2**53)


def hash_bucket(buckets: Column | int, *columns: Column | str) -> Column:
    """One of the numbers below ``buckets``, by a hash of the columns."""
    return pmod(xxhash64(*columns), lit(buckets))


def get_num_partitions(rows: int, rows_per_part: int) -> int:
    """The number of parts, at least one, that hold so many rows."""
    return max(1, -(-rows // rows_per_part))
