"""Word shingle sets for documents, and a near-duplicate prefilter with no false negatives."""

from collections.abc import Iterator
from hashlib import sha256
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, count, explode, lit

from freightloom.llm.arrays import is_run_start
from freightloom.llm.text import iter_chunks, split_words, window_hashes

# Extra prefix length beyond what a standard prefix filter needs, as a percentage of the set size.
SCREEN_PERCENT = 5

_HASH_LIST_TYPE = pa.list_(pa.int64())


def shingle_sets(docs: DataFrame, width: int) -> DataFrame:
    """Return each document's ``doc_id``, set ``size`` and ``shingles`` (sorted 64-bit hashes)."""

    def build_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in iter_chunks(batches):
            sets = _build_shingle_sets(chunk["text"], width)
            columns = [
                chunk["doc_id"],
                [*map(len, sets)],
                pa.array(sets, _HASH_LIST_TYPE),
            ]
            yield pa.record_batch(columns, ["doc_id", "size", "shingles"])

    return docs.mapInArrow(build_sets, "doc_id long, size long, shingles array<long>")


def shingle_sketches(docs: DataFrame, width: int, threshold_percent: int) -> DataFrame:
    """Return each set's ``doc_id``, ``size``, 128-bit ``fingerprint`` and ``lowest`` hashes."""

    def get_prefix(shingles: np.ndarray) -> np.ndarray:
        max_unmatched = len(shingles) * (100 - threshold_percent) // 100
        return shingles[: max_unmatched + -(-len(shingles) * SCREEN_PERCENT // 100)]

    def build_sketches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in iter_chunks(batches):
            sets = _build_shingle_sets(chunk["text"], width)
            yield pa.record_batch(
                {
                    "doc_id": chunk["doc_id"],
                    "size": [*map(len, sets)],
                    "fingerprint": [
                        sha256(shingles).digest()[:16] for shingles in sets
                    ],
                    "lowest": pa.array([*map(get_prefix, sets)], _HASH_LIST_TYPE),
                }
            )

    return docs.mapInArrow(
        build_sketches, "doc_id long, size long, fingerprint binary, lowest array<long>"
    )


def find_candidate_docs(sketches: DataFrame, threshold_percent: int) -> DataFrame:
    """Return the ``doc_id`` of each set that could meet the similarity threshold with another.

    Expects one sketch per distinct set. Similar sets differ in few hashes, so their lowest shared
    hashes (``SCREEN_PERCENT`` of the smaller set) appear in both sketches. A sketch with fewer
    shared hashes can therefore be pruned. Counting the hashes unique to each sketch takes one
    aggregation and avoids a join on the hash.
    """
    by_hash = sketches.select("doc_id", explode("lowest").alias("hash")).groupBy("hash")
    doc_freqs = by_hash.agg(
        F.min("doc_id").alias("doc_id"), count("doc_id").alias("holders")
    )
    penalties = doc_freqs.where("holders = 1").select("doc_id", lit(-1).alias("spare"))
    min_overlap = ceil_percent(
        ceil_percent(col("size"), threshold_percent), SCREEN_PERCENT
    )
    initial_slack = sketches.where("size > 0").select(
        "doc_id", F.size("lowest") - min_overlap
    )
    remaining_slack = (
        penalties.union(initial_slack)
        .groupBy("doc_id")
        .agg(F.sum("spare").alias("spare"))
    )
    return remaining_slack.where("spare >= 0").select("doc_id")


def ceil_percent(size: Column, percent: int) -> Column:
    """Return the given percentage of ``size``, rounded up."""
    return ceil(size * percent / 100)


def _build_shingle_sets(texts: pa.Array, width: int) -> list[np.ndarray]:
    words = split_words(texts)
    word_hashes = words.hashes()
    shingle_hashes = window_hashes(word_hashes, width)
    sets = []
    for start, end in pairwise(words.bounds.tolist()):
        if end - start >= width:
            shingles = np.sort(shingle_hashes[start : end - width + 1])
            sets.append(shingles[is_run_start(shingles)])
        else:
            sets.append(window_hashes(word_hashes[start:end], max(end - start, 1)))
    return sets
