"""Match seeds (hashed word n-grams) to their first occurrence in the corpus.

Every word 4-gram is a seed. Editing a fifth of a passage may leave no longer n-gram intact, so
longer or fewer seeds would miss passages. Matching against the first occurrence keeps the number
of matches linear, rather than quadratic, in the number of documents that share a passage. If that
leaves a shared span unresolved, some of its seeds (the probes) are also matched against the other
documents that contain them.

With one seed per word, a row per seed would be too expensive. Seeds are instead packed into binary
columns ("packs") and shuffled twice: first by hash, to co-locate equal seeds, and then, for shared
seeds only, by document.
"""

from collections.abc import Callable, Iterator, Mapping, Sequence
from functools import partial, reduce
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    expr,
    isnotnull,
    isnull,
    length,
    struct,
    substring,
)

from freightloom.llm.arrays import (
    to_binary_array,
    to_list_array,
    from_binary_array,
    from_list_array,
    concat_ranges,
    row_sums,
    offsets_to_row_indices,
    run_offsets,
    mix64,
    is_run_start,
)
from freightloom.llm.chaining import MAX_CONSECUTIVE_EDITS
from freightloom.llm.frames import get_num_partitions, store, stores_only_result
from freightloom.llm.text import chunk_slices, window_hashes
from freightloom.operators.lookup import estimated_bytes, lookup, shuffle_partitions

WORD_BYTES = 4
SEED_WORDS = 4

# Maximum distance between consecutive seed starts in a dense span: one seed, plus the longest run
# of edits an alignment can bridge, plus too few words to form a seed on each side of those edits.
MAX_DENSE_SEED_GAP = SEED_WORDS + MAX_CONSECUTIVE_EDITS + 2 * (SEED_WORDS - 1)

# Seeds take more space than the input text. Use one pass per PASS_BYTES of input, up to MAX_PASSES,
# so that only one pass's seeds are on disk at a time.
PASS_BYTES = 24 * 1024 * 1024
MAX_PASSES = 4

# Pack seeds from BLOCK_BYTES of word hashes at a time and match them in buckets of the size below.
BLOCK_BYTES = 4 * 1024 * 1024
SEEDS_PER_BUCKET = 2**19
BUCKETS_PER_TASK = 4

# A seed with more than HOT_SEED_THRESHOLD occurrences in a block could skew its bucket. These are
# salted into groups of up to SEEDS_PER_HOT_GROUP, and each group is matched as one row of a join.
HOT_SEED_THRESHOLD = 16
SEEDS_PER_HOT_GROUP = 1024

# Number of words to hash at a time, sized to fit in the CPU cache.
_STRIDE = 2**15

_OCCURRENCE_FIELDS = {"doc_id": np.int64, "start": np.int32, "seed": np.int64}
_SEED_FIELDS = _OCCURRENCE_FIELDS | {"is_first": bool, "is_crowded": bool}
_RUN_FIELDS = _OCCURRENCE_FIELDS | {"is_wanted": bool}
_MATCH_FIELDS = {
    "doc_id": np.int64,
    "start": np.int32,
    "source_id": np.int64,
    "source_start": np.int32,
    "holders": np.int64,
}
_PACKED_COLUMNS = [f"field_{i}" for i in range(5)]
_PACKED_SCHEMA = "bucket long, " + ", ".join(
    f"{name} binary" for name in _PACKED_COLUMNS
)
_PACKED_WITH_HOT_GROUPS_SCHEMA = (
    f"{_PACKED_SCHEMA}, seed long, first_id long, first_start long, lot_holders long"
)
_SHARED_SEEDS_SCHEMA = "doc_id long, " + ", ".join(
    f"{name} array<long>" for name in [*_MATCH_FIELDS][1:]
)


def get_num_passes(docs: DataFrame) -> int:
    """Return the number of passes to use, based on the estimated size of ``docs``."""
    return min(get_num_partitions(estimated_bytes(docs), PASS_BYTES), MAX_PASSES)


def slice_word_hashes(start: str, end: str) -> Column:
    """Slice the ``words`` column between the word positions in columns ``start`` and ``end``."""
    byte_pos = col(start) * WORD_BYTES + 1
    byte_length = (col(end) - col(start)) * WORD_BYTES
    return substring("words", byte_pos.cast("int"), byte_length.cast("int"))


@stores_only_result
def shared_seeds(words: DataFrame, passes: int) -> DataFrame:
    """Return the ``start``, first occurrence and document frequency of every shared seed.

    ``words`` contains the 32-bit word hashes for each ``doc_id``. The result has one row per
    document, in the same layout as ``group_matches_by_document``.
    """
    num_words = (words.agg(F.sum(length("words"))).first()[0] or 0) // WORD_BYTES
    num_tasks, buckets = _get_task_and_bucket_counts(words, num_words // passes)

    def run_pass(part: int) -> DataFrame:
        packs = words.mapInArrow(
            partial(_pack_seeds, part, passes, buckets), _PACKED_SCHEMA
        )
        matches = _apply_per_bucket(
            packs,
            num_tasks,
            lambda table: _match_bucket_seeds(table, buckets),
            _PACKED_WITH_HOT_GROUPS_SCHEMA,
        )
        return store(matches, "matched-seeds")

    def pack_hot_matches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in _iter_blocks(batches, _PACKED_COLUMNS[0]):
            doc_ids, offsets = from_binary_array(block[_PACKED_COLUMNS[0]], np.int64)
            starts, group_indices = from_binary_array(
                block[_PACKED_COLUMNS[1]], np.int32
            )[0], offsets_to_row_indices(offsets)
            source_dtypes = [*_MATCH_FIELDS.items()][2:]
            source_fields = (
                block[name].to_numpy().astype(dtype)[group_indices]
                for name, dtype in source_dtypes
            )
            yield _pack_by_bucket(
                [doc_ids, starts, *source_fields], mix64(doc_ids), buckets
            )

    packs = reduce(DataFrame.union, map(run_pass, range(passes)))
    hot_groups = packs.where(isnull("bucket"))
    occurrence = expr("struct(first_id AS source_id, first_start AS source_start)")
    agg_exprs = F.min(occurrence).alias("first"), F.sum("lot_holders").alias("holders")
    first_occurrences = hot_groups.groupBy("seed").agg(*agg_exprs).where("holders > 1")
    first_occurrences = store(
        first_occurrences.select("seed", "first.*", "holders"), "first-occurrences"
    )
    hot_groups = hot_groups.select("seed", "first_id", *_PACKED_COLUMNS[:2])
    hot_matches = lookup(
        hot_groups, first_occurrences, ["seed"], row_id="first_id"
    ).mapInArrow(pack_hot_matches, _PACKED_SCHEMA)
    packs = (
        packs.where(isnotnull("bucket")).select(hot_matches.columns).union(hot_matches)
    )
    return _apply_per_bucket(
        packs, num_tasks, _collect_document_matches, _SHARED_SEEDS_SCHEMA
    )


def find_matching_ngrams(
    queries: DataFrame, corpus: DataFrame, width: int, count: int
) -> DataFrame:
    """Return the query n-grams that appear in an earlier document, with their first occurrence.

    N-grams are ``width`` words long. Both inputs contain excerpts: the ``words`` of a ``doc_id``
    beginning at ``start``. ``corpus`` has about ``count`` words and must include every n-gram that
    two documents share. Only query n-grams are expanded into rows. The rest are deduplicated per
    block and shuffled in packs.
    """

    def explode_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in _iter_blocks(batches, "words"):
            yield pa.record_batch(_extract_ngrams(block, width), [*_OCCURRENCE_FIELDS])

    def pack_ngrams(
        is_query: bool, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        for block in _iter_blocks(batches, "words"):
            doc_ids, starts, seeds = _extract_ngrams(block, width)
            group_offsets = run_offsets(is_group_start := is_run_start(seeds))
            doc_ids, starts = _first_occurrences(doc_ids, starts, group_offsets)
            query_flags = np.full(len(starts), is_query)
            fields = [
                doc_ids,
                starts.astype(np.int32),
                seeds[is_group_start],
                query_flags,
            ]
            yield _pack_by_bucket(fields, seeds[is_group_start], buckets)

    num_tasks, buckets = _get_task_and_bucket_counts(corpus, count)
    packs = queries.mapInArrow(partial(pack_ngrams, True), _PACKED_SCHEMA)
    packs = packs.union(corpus.mapInArrow(partial(pack_ngrams, False), _PACKED_SCHEMA))
    schema = "seed long, source_id long, source_start long"
    first_occurrences = store(
        _apply_per_bucket(packs, num_tasks, _match_query_ngrams, schema), "first-runs"
    )
    query_ngrams = queries.mapInArrow(
        explode_ngrams, "doc_id long, start long, seed long"
    )
    return (
        lookup(query_ngrams, first_occurrences, ["seed"], row_id="doc_id")
        .where("source_id < doc_id")
        .drop("seed")
    )


def group_matches_by_document(matches: DataFrame, *extra_keys: str) -> DataFrame:
    """Group matches by ``doc_id`` and ``extra_keys``, collecting each match column as an array."""
    fields = matches.drop("doc_id").columns
    grouped = matches.groupBy("doc_id", *extra_keys).agg(
        collect_list(struct(*fields)).alias("match")
    )
    return grouped.select("doc_id", *(f"match.{field}" for field in fields))


def is_dense(starts: np.ndarray, min_words: int) -> np.ndarray:
    """Return a mask of seeds in a dense span long enough to be a passage.

    ``starts`` must be sorted. An edit near either end of a passage leaves the words beyond it
    without a seed, so the seeds may span fewer than ``min_words`` words.
    """
    span_offsets, counts = _find_seed_spans(starts)
    span_lengths = starts[span_offsets + counts - 1] - starts[span_offsets] + SEED_WORDS
    return np.repeat(span_lengths + 2 * SEED_WORDS >= min_words, counts)


def is_probe(starts: np.ndarray, holders: np.ndarray, min_words: int) -> np.ndarray:
    """Return a mask of seeds with the lowest document frequency (``holders``) in some dense span.

    ``starts`` must be sorted. Two documents that share a dense span always share a seed that is a
    probe in both. A frequent line is probed only if it is part of a dense span made up entirely of
    seeds that are at least as frequent.
    """
    probe_mask = np.zeros(len(starts), bool)
    remaining = np.arange(len(starts))
    while len(remaining := remaining[is_dense(starts[remaining], min_words)]):
        span_offsets, counts = _find_seed_spans(starts[remaining])
        min_doc_freqs = np.minimum.reduceat(holders[remaining], span_offsets)
        probe_mask[remaining] = holders[remaining] == np.repeat(min_doc_freqs, counts)
        remaining = remaining[~probe_mask[remaining]]
    return probe_mask


def iter_document_seeds(batches: Iterator[pa.RecordBatch]) -> Iterator[Iterator[tuple]]:
    """Yield an iterator of ``(doc_id, *arrays)`` per batch of ``group_matches_by_document``."""
    for batch in batches:
        columns = (from_list_array(column) for column in batch.columns[1:])
        arrays = (np.split(values, offsets[1:-1]) for values, offsets in columns)
        yield zip(batch["doc_id"].to_pylist(), *arrays)


def group_seeds_by_source(
    doc_id: int, starts: np.ndarray, source_ids: np.ndarray, source_starts: np.ndarray
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield ``(source_id, starts, source_starts)`` for each earlier document the seeds match."""
    order = np.argsort(source_ids)
    for group_start, group_end in pairwise(
        [*np.flatnonzero(is_run_start(source_ids[order])), len(order)]
    ):
        indices = order[group_start:group_end]
        if (source_id := int(source_ids[indices[0]])) != doc_id:
            yield source_id, starts[indices], source_starts[indices]


def _find_seed_spans(starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Split at gaps over ``MAX_DENSE_SEED_GAP``; return each span's first index and seed count."""
    span_offsets = np.flatnonzero(np.diff(starts, prepend=-np.inf) > MAX_DENSE_SEED_GAP)
    return span_offsets, np.diff(span_offsets, append=len(starts))


def _get_task_and_bucket_counts(rows: DataFrame, num_seeds: int) -> tuple[int, int]:
    """Return the task and bucket counts. Small tasks get a single bucket to avoid tiny packs."""
    num_tasks = max(
        shuffle_partitions(rows),
        get_num_partitions(num_seeds, SEEDS_PER_BUCKET * BUCKETS_PER_TASK),
    )
    buckets_per_task = get_num_partitions(
        num_seeds, num_tasks * SEEDS_PER_BUCKET // BUCKETS_PER_TASK
    )
    return num_tasks, num_tasks * min(buckets_per_task, BUCKETS_PER_TASK)


def _apply_per_bucket(
    packs: DataFrame, num_tasks: int, step: Callable, schema: str
) -> DataFrame:
    """Apply ``step`` to each bucket's packs, distributing buckets evenly across tasks."""
    packs = packs.withColumn("bucket", col("bucket").cast("int"))
    return (
        packs.repartitionById(num_tasks, "bucket")
        .groupBy("bucket")
        .applyInArrow(step, schema)
    )


def _iter_blocks(
    batches: Iterator[pa.RecordBatch], column: str
) -> Iterator[pa.RecordBatch]:
    return (
        batch[row_slice]
        for batch in batches
        for row_slice in chunk_slices(batch[column], BLOCK_BYTES)
    )


def _pack_by_bucket(
    fields: Sequence[np.ndarray], hashes: np.ndarray, buckets: int
) -> pa.RecordBatch:
    """Partition the field values by hash and pack them into one row per non-empty bucket."""
    bucket_ids = ((hashes >> 32) + 2**31) * buckets >> 32
    order = np.argsort(bucket_ids, kind="stable")
    offsets = run_offsets(is_run_start(bucket_ids[order]))
    packed = [to_binary_array(field[order], offsets) for field in fields]
    packed += [pa.nulls(len(offsets) - 1, pa.binary())] * (
        len(_PACKED_COLUMNS) - len(fields)
    )
    return pa.record_batch(
        [bucket_ids[order[offsets[:-1]]], *packed], ["bucket", *_PACKED_COLUMNS]
    )


def _unpack_fields(packs: pa.Table, dtypes: Mapping[str, type]) -> list[np.ndarray]:
    fields = (packs[name].combine_chunks() for name in _PACKED_COLUMNS)
    return [
        from_binary_array(field, dtype)[0]
        for field, dtype in zip(fields, dtypes.values())
    ]


def _argsort_hashes(hashes: np.ndarray) -> np.ndarray:
    """Return a stable argsort of the hashes. Presorting on the upper 32 bits does most of it."""
    order = np.sort(hashes >> 32 << 32 | np.arange(len(hashes))) & 0xFFFFFFFF
    return order[np.argsort(hashes[order], kind="stable")]


def _extract_seeds(
    block: pa.RecordBatch, width: int, part: int = 0, parts: int = 1
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the row, start and hash of each ``width``-word n-gram in one pass, sorted by hash."""
    words, offsets = from_binary_array(block["words"], np.int32)

    def hash_chunk(chunk_start: int) -> tuple[np.ndarray, np.ndarray]:
        hashes = window_hashes(
            words[chunk_start : chunk_start + _STRIDE + width - 1].astype(np.int64),
            width,
        )
        positions = np.flatnonzero((hashes & 0xFFFF) * parts >> 16 == part)
        return positions + chunk_start, hashes[positions]

    positions, seeds = map(
        np.concatenate, zip(*map(hash_chunk, range(0, len(words) + 1, _STRIDE)))
    )
    rows = offsets_to_row_indices(np.searchsorted(positions, offsets))
    order = np.flatnonzero(positions + width <= offsets[rows + 1])
    order = order[_argsort_hashes(seeds[order])]
    rows = rows[order]
    return rows, positions[order] - offsets[rows], seeds[order]


def _extract_ngrams(excerpts: pa.RecordBatch, width: int) -> list[np.ndarray]:
    """Return the document ID, start and hash of every ``width``-word n-gram, sorted by hash."""
    rows, starts, seeds = _extract_seeds(excerpts, width)
    return [
        excerpts["doc_id"].to_numpy()[rows],
        excerpts["start"].to_numpy()[rows] + starts,
        seeds,
    ]


def _first_occurrences(
    doc_ids: np.ndarray, starts: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each group's smallest document ID and the earliest start within that document."""
    first_ids = np.minimum.reduceat(doc_ids, offsets[:-1])
    is_later_doc = doc_ids != np.repeat(first_ids, np.diff(offsets))
    starts = np.where(is_later_doc, np.iinfo(starts.dtype).max, starts)
    return first_ids, np.minimum.reduceat(starts, offsets[:-1])


def _pack_seeds(
    part: int, parts: int, buckets: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Pack one pass's seeds into one row per block and bucket.

    One occurrence of each hot seed goes to its unsalted bucket to flag the seed as hot there. The
    rest are salted in groups and may land in any bucket.
    """
    for block in _iter_blocks(batches, "words"):
        rows, starts, seeds = _extract_seeds(block, SEED_WORDS, part, parts)
        if not len(seeds):
            continue
        counts = np.diff(run_offsets(is_group_start := is_run_start(seeds)))
        doc_ids = block["doc_id"].to_numpy()[rows]
        is_hot = np.repeat(counts > HOT_SEED_THRESHOLD, counts)
        fields = [
            doc_ids,
            starts.astype(np.int32),
            seeds,
            is_group_start | is_run_start(rows),
            is_hot,
        ]
        salted_indices = np.flatnonzero(is_hot & ~is_group_start)
        keys = seeds.copy()
        salts = (
            concat_ranges(0, counts[counts > HOT_SEED_THRESHOLD] - 1)
            // SEEDS_PER_HOT_GROUP
        )
        keys[salted_indices] = mix64(seeds[salted_indices] + mix64(doc_ids[:1]) + salts)
        yield _pack_by_bucket(fields, keys, buckets)


def _match_bucket_seeds(packs: pa.Table, buckets: int) -> pa.Table:
    """Return a bucket's seed matches, packed by document, plus its ``_group_hot_seeds`` rows."""
    fields = _unpack_fields(packs, _SEED_FIELDS)
    _, _, seeds, _, is_hot = fields
    order = _argsort_hashes(seeds)
    is_group_start = is_run_start(seeds[order])
    order = order[~(is_group_start & np.roll(is_group_start, -1)) | is_hot[order]]
    doc_ids, starts, seeds, is_first, is_hot = fields = [
        field[order] for field in fields
    ]

    group_offsets = run_offsets(is_run_start(seeds))
    group_indices = offsets_to_row_indices(group_offsets)
    doc_freqs, is_hot = (
        row_sums(is_first, group_offsets)[group_indices],
        row_sums(is_hot, group_offsets)[group_indices] > 0,
    )
    match_indices = np.flatnonzero((doc_freqs > 1) & ~is_hot)
    match_indices = match_indices[_argsort_hashes(mix64(doc_ids[match_indices]))]
    source_fields = (
        field[group_indices[match_indices]]
        for field in _first_occurrences(doc_ids, starts, group_offsets)
    )
    matches = [
        doc_ids[match_indices],
        starts[match_indices],
        *source_fields,
        doc_freqs[match_indices],
    ]
    packed = pa.table(_pack_by_bucket(matches, mix64(matches[0]), buckets))
    hot_groups = _group_hot_seeds(*(field[is_hot] for field in fields[:-1]))
    return pa.concat_tables([packed, hot_groups], promote_options="default")


def _group_hot_seeds(
    doc_ids: np.ndarray, starts: np.ndarray, seeds: np.ndarray, is_first: np.ndarray
) -> pa.Table:
    """Pack sorted seeds into one row per size-limited group of equal seeds.

    Each row includes the group's first occurrence and its partial document frequency.
    """
    is_group_start = is_run_start(seeds)
    is_group_start[::SEEDS_PER_HOT_GROUP] = True
    group_offsets = run_offsets(is_group_start)
    first_ids, first_starts = _first_occurrences(
        doc_ids, starts.astype(np.int64), group_offsets
    )
    packed = dict(
        zip(
            _PACKED_COLUMNS,
            (to_binary_array(field, group_offsets) for field in (doc_ids, starts)),
        )
    )
    first_occurrences = {
        "seed": seeds[is_group_start],
        "first_id": first_ids,
        "first_start": first_starts,
    }
    return pa.table(
        packed | first_occurrences | {"lot_holders": row_sums(is_first, group_offsets)}
    )


def _match_query_ngrams(packs: pa.Table) -> pa.Table:
    """Return the first occurrence of each query n-gram in a bucket."""
    fields = _unpack_fields(packs, _RUN_FIELDS)
    order = _argsort_hashes(fields[2])
    doc_ids, starts, seeds, is_query = (field[order] for field in fields)
    group_offsets = run_offsets(is_group_start := is_run_start(seeds))
    columns = [
        seeds[is_group_start],
        *_first_occurrences(doc_ids, starts.astype(np.int64), group_offsets),
    ]
    has_query = row_sums(is_query, group_offsets) > 0
    return pa.table(
        [column[has_query] for column in columns], ["seed", "source_id", "source_start"]
    )


def _collect_document_matches(packs: pa.Table) -> pa.Table:
    """Collect a bucket's matches into one row per document."""
    doc_ids, *fields = _unpack_fields(packs, _MATCH_FIELDS)
    order = np.argsort(mix64(doc_ids), kind="stable")
    offsets = run_offsets(is_run_start(doc_ids[order]))
    order = order[np.argsort(offsets_to_row_indices(offsets) << 32 | fields[0][order])]
    list_columns = (
        to_list_array(field[order].astype(np.int64), offsets) for field in fields
    )
    return pa.table([doc_ids[order[offsets[:-1]]], *list_columns], [*_MATCH_FIELDS])
