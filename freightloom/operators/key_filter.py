"""Bloom filters for identifying rows that may match a set of keys, without shuffling the rows."""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    bit_or,
    broadcast,
    call_function,
    col,
    lit,
    shiftrightunsigned,
    xxhash64,
)

from freightloom.sources.scratch import materialize

# Maximum number of 64-bit words that a filter broadcasts, regardless of the number of keys.
WORDS = 2**19
BITS_PER_KEY = 4

# At this many keys per word, the false positive rate is about 3%.
KEYS_PER_WORD = 8


class KeyBloomFilter:
    """A Bloom filter on all columns of ``keys``, stored as a small table of its non-zero words.

    There are no false negatives. False positives are deterministic, and their rate increases
    beyond a few million keys.
    """

    def __init__(self, keys: DataFrame) -> None:
        # Equal numbers only have the same hash if they have the same data type.
        key_hash = xxhash64(
            *(col(field.name).try_cast(field.dataType) for field in keys.schema)
        )
        self._word = shiftrightunsigned(key_hash, 32) % WORDS
        masks = (_bit_mask(key_hash, i) for i in range(BITS_PER_KEY))
        self._bits = reduce(lambda acc, mask: acc.bitwiseOR(mask), masks)
        words_df = keys.groupBy(self._word.alias("_word")).agg(
            bit_or(self._bits).alias("_bits")
        )
        self._words = materialize(words_df, "key-filter")

    def flag(self, rows: DataFrame, flag_column: str) -> DataFrame:
        """Add a boolean column that is false only if the key is definitely not in the filter."""
        joined_df = rows.join(
            broadcast(self._words), self._word == col("_word"), "left"
        )
        has_all_bits = col("_bits").bitwiseAND(self._bits).eqNullSafe(self._bits)
        return joined_df.select(*rows.columns, has_all_bits.alias(flag_column))


def build_shared_key_filter(table: DataFrame, keys: DataFrame) -> KeyBloomFilter:
    """Build a Bloom filter containing at least the ``keys`` that also exist in ``table``.

    New keys would only raise the false positive rate. Most fall outside the table's key range, so
    a semi join is used only if too many keys remain after a range filter.
    """
    key_columns = keys.columns
    min_key, max_key = (
        table.agg(agg_fn(key_columns[0])).scalar() for agg_fn in (F.min, F.max)
    )
    keys = keys.where(col(key_columns[0]).between(min_key, max_key))
    if (
        keys.agg(approx_count_distinct(xxhash64(*key_columns))).first()[0]
        > KEYS_PER_WORD * WORDS
    ):
        keys = table.select(key_columns).join(keys.distinct(), key_columns, "left_semi")
    return KeyBloomFilter(keys)


def _bit_mask(key_hash: Column, number: int) -> Column:
    bit_position = shiftrightunsigned(key_hash, 6 * number).bitwiseAND(63).cast("int")
    return call_function("shiftleft", lit(1).cast("long"), bit_position)
