"""Exact counts of 64-bit keys, such as hashed words, over a whole corpus."""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, floor, log2

from freightloom.llm.arrays import is_run_start
from freightloom.llm.frames import store
from freightloom.llm.text import iter_chunks

# Maps an array of texts to a flat array of keys and per-text offsets.
KeyExtractor = Callable[[pa.Array], tuple[np.ndarray, np.ndarray]]

# Each task pre-aggregates its counts and flushes them to the shuffle above this many keys.
KEYS_PER_TASK = 2**20


def count_keys(docs: DataFrame, extract_keys: KeyExtractor) -> DataFrame:
    """Return a materialized DataFrame with the ``count`` of each ``key`` in the texts."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer = []
        for chunk in iter_chunks(batches):
            buffer.append(np.unique(extract_keys(chunk["text"])[0], return_counts=True))
            if sum(len(keys) for keys, _ in buffer) > 2 * KEYS_PER_TASK:
                buffer = [_merge_counts(buffer)]
                if len(buffer[0][0]) > KEYS_PER_TASK:
                    yield pa.record_batch(buffer.pop(), ["key", "count"])
        if buffer:
            yield pa.record_batch(_merge_counts(buffer), ["key", "count"])

    partial_counts = docs.select("text").mapInArrow(
        count_partition, "key long, count long"
    )
    return store(
        partial_counts.groupBy("key").agg(F.sum("count").alias("count")), "key-counts"
    )


def most_frequent(counts: DataFrame, limit: int) -> DataFrame:
    """Return at most ``limit`` top keys, using a count threshold to avoid a global sort."""
    count_bucket = floor(log2("count") * 8)
    histogram = counts.groupBy(count_bucket).agg(count("key")).collect()
    total_keys = 0
    for bucket, num_keys in sorted(histogram, reverse=True):
        total_keys += num_keys
        if total_keys > limit:
            return counts.where(count_bucket > bucket)
    return counts


def _merge_counts(partial_counts: list) -> list[np.ndarray]:
    keys, counts = map(np.concatenate, zip(*partial_counts))
    order = np.argsort(keys, kind="stable")
    run_starts = np.flatnonzero(is_run_start(keys[order]))
    return [keys[order[run_starts]], np.add.reduceat(counts[order], run_starts)]
