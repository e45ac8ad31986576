"""Prefilter, with no false negatives, for seeds that two documents share by chance.

As a corpus grows, more of its seeds occur in multiple documents, but few belong to a duplicated
passage. An edit breaks at most two word bigrams, so a passage retains a known fraction of its
source's bigrams. A small sketch of the bigrams around a seed cluster can overestimate the overlap
but never underestimate it, so it prunes most sources without chaining their seeds or shuffling the
surrounding words.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, coalesce, collect_set, lit

from freightloom.llm.arrays import (
    to_binary_array,
    to_list_array,
    lengths_to_offsets,
    from_binary_array,
    from_list_array,
    concat_ranges,
    row_sums,
    offsets_to_row_indices,
    mix64,
    slice_rows_by_size,
    is_run_start,
)
from freightloom.llm.frames import broadcast_if_small, store, stores_only_result
from freightloom.llm.seeds import SEED_WORDS, slice_word_hashes, is_dense
from freightloom.llm.text import chunk_slices
from freightloom.operators.lookup import lookup

SKETCH_BITS = 256

# Approximate number of words to sketch per chunk.
SKETCHED_WORDS = 2**17

_SKETCH_SCHEMA = (
    "doc_id long, source_id long, source_start long, source_end long, sketch binary"
)
_SKETCH_COLUMNS = [column.split()[0] for column in _SKETCH_SCHEMA.split(", ")]
_ROUNDING_TOLERANCE = 0.01


@stores_only_result
def screened_seeds(
    seeds: DataFrame, words: DataFrame, min_words: int, identity: float
) -> DataFrame:
    """Filter ``shared_seeds`` to those in a dense span or whose source passes ``may_align``.

    If a source may align anywhere in a document, all of its seeds in that document are kept, so
    its chains stay intact.
    """
    df = seeds.drop("holders").join(words, "doc_id")
    sketches = store(
        df.mapInArrow(partial(_build_sketches, min_words), _SKETCH_SCHEMA),
        "pair-sketches",
    )
    df = lookup(
        sketches, words.toDF("source_id", "words"), ["source_id"], row_id="doc_id"
    )
    df = df.withColumn("words", slice_word_hashes("source_start", "source_end"))
    candidate_pairs = df.mapInArrow(
        partial(_filter_by_sketch, min_words, identity), "doc_id long, source_id long"
    )
    passed_sources = candidate_pairs.groupBy("doc_id").agg(
        collect_set("source_id").alias("passed")
    )
    df = seeds.join(
        broadcast_if_small(store(passed_sources, "passed-sources")), "doc_id", "left"
    )
    df = df.withColumn("passed", coalesce("passed", array()))
    schema = seeds.withColumn("may_align", array(lit(True))).schema.toNullable()
    return df.mapInArrow(partial(_filter_screened_seeds, min_words), schema)


def sketch(words: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Build a bitset of hashed bigrams for each row of word hashes."""
    bits = np.zeros((len(offsets) - 1) * SKETCH_BITS, bool)
    bits[_bigram_bit_indices(words, offsets)] = True
    return np.packbits(bits)


def may_align(
    sketches: np.ndarray,
    words: np.ndarray,
    offsets: np.ndarray,
    min_words: int,
    identity: float,
) -> np.ndarray:
    """Return a mask of rows where some span has enough bigrams in the sketch to form a passage.

    An alignment of ``n`` matches and edits retains at least ``(2 * identity - 1) * n - 1`` bigrams.
    """
    hits = np.unpackbits(sketches)[_bigram_bit_indices(words, offsets)]
    min_hit_rate = 2 * identity - 1
    rows = offsets_to_row_indices(offsets)
    min_span = min_words - 1
    # Shift each row's scores below those of earlier rows so the running minimum resets per row.
    scores = (
        lengths_to_offsets(hits)[:-1] - rows * 2 * len(words)
    ) - min_hit_rate * np.arange(len(words))
    span_scores = scores[min_span:] - np.minimum.accumulate(scores)[:-min_span]
    has_span = np.diff(offsets) < min_words
    has_span[
        rows[min_span:][
            (span_scores >= min_hit_rate - 1 - _ROUNDING_TOLERANCE)
            & (rows[min_span:] == rows[:-min_span])
        ]
    ] = True
    return has_span & (
        row_sums(hits, offsets) >= min_hit_rate * min_words - 1 - _ROUNDING_TOLERANCE
    )


def _bigram_bit_indices(words: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return each bigram's bit index into the concatenated sketches of all rows."""
    words = words.view(np.uint32)
    bigram_hashes = words * np.uint32(0x9E3779B1) + np.roll(words, -1) >> 16
    return offsets_to_row_indices(offsets) * SKETCH_BITS + (
        bigram_hashes & SKETCH_BITS - 1
    )


def _cluster_seeds(batch: pa.RecordBatch, min_words: int) -> tuple[np.ndarray, ...]:
    """Cluster nearby seeds into regions such that every chain's region is contained in one.

    Returns each region's row index, source ID, document start and end, and source start and end.
    """
    source_ids, offsets = from_list_array(batch["source_id"])
    rows = offsets_to_row_indices(offsets)
    max_gap = min_words + SEED_WORDS
    starts_by_side = [
        from_list_array(batch[name])[0] for name in ("start", "source_start")
    ]
    order = np.flatnonzero(source_ids != batch["doc_id"].to_numpy()[rows])
    order = order[np.lexsort((source_ids[order], rows[order]))]
    is_cluster_start = is_run_start(rows[order]) | is_run_start(source_ids[order])
    for positions in starts_by_side:
        order = order[np.argsort(np.cumsum(is_cluster_start) << 32 | positions[order])]
        is_cluster_start[1:] |= np.diff(positions[order]) > max_gap
    cluster_starts = np.flatnonzero(is_cluster_start)
    bounds = []
    for positions in starts_by_side:
        bounds.append(
            np.maximum(
                np.minimum.reduceat(positions[order], cluster_starts) - min_words, 0
            )
        )
        bounds.append(np.maximum.reduceat(positions[order], cluster_starts) + max_gap)
    return rows[order[cluster_starts]], source_ids[order[cluster_starts]], *bounds


def _build_sketches(
    min_words: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        words, offsets = from_binary_array(batch["words"], np.int32)
        rows, source_ids, starts, ends, *source_bounds = _cluster_seeds(
            batch, min_words
        )
        if not len(rows):
            continue
        flat_starts = offsets[rows] + starts
        lengths = np.minimum(ends, np.diff(offsets)[rows]) - starts
        columns = [batch["doc_id"].to_numpy()[rows], source_ids, *source_bounds]
        for row_slice in slice_rows_by_size(lengths, SKETCHED_WORDS):
            bits = sketch(
                words[concat_ranges(flat_starts[row_slice], lengths[row_slice])],
                lengths_to_offsets(lengths[row_slice]),
            )
            sketches = to_binary_array(
                bits, np.arange(0, len(bits) + 1, SKETCH_BITS // 8)
            )
            yield pa.record_batch(
                [*(column[row_slice] for column in columns), sketches], _SKETCH_COLUMNS
            )


def _filter_by_sketch(
    min_words: int, identity: float, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for chunk in (
        batch[row_slice]
        for batch in batches
        for row_slice in chunk_slices(batch["words"])
    ):
        sketches, _ = from_binary_array(chunk["sketch"], np.uint8)
        is_candidate = may_align(
            sketches, *from_binary_array(chunk["words"], np.int32), min_words, identity
        )
        yield chunk.select(["doc_id", "source_id"]).filter(pa.array(is_candidate))


def _filter_screened_seeds(
    min_words: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        seeds = {
            name: from_list_array(batch[name])[0] for name in batch.schema.names[1:-1]
        }
        offsets, (passed_ids, passed_offsets) = from_list_array(batch["start"])[
            1
        ], from_list_array(batch["passed"])
        rows = offsets_to_row_indices(offsets)
        passed_keys = mix64(passed_ids) + offsets_to_row_indices(passed_offsets)
        seeds["may_align"] = np.isin(mix64(seeds["source_id"]) + rows, passed_keys)
        order = np.argsort(positions := rows << 32 | seeds["start"])
        keep_mask = seeds["may_align"][order] | is_dense(positions[order], min_words)
        counts, order = row_sums(keep_mask, offsets), order[keep_mask]
        filtered_columns = {
            name: to_list_array(values[order], lengths_to_offsets(counts))
            for name, values in seeds.items()
        }
        yield pa.record_batch({"doc_id": batch["doc_id"], **filtered_columns}).filter(
            pa.array(counts > 0)
        )
