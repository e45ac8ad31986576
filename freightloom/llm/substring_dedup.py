"""Remove exact and near-duplicate passages across documents.

Seeds that a document shares with an earlier document are chained, and each chain is aligned word by
word. Matching uses seed and word hashes; the texts are only read again to remove the passages.
Sources that cannot align are filtered out first.

Chaining can miss a passage whose seeds first occur in several different documents, so the remaining
shared words are then checked for exact matches. Any dense spans still left are aligned against the
other earlier documents that contain their seeds, until they are covered or no candidates remain.
"""

from collections.abc import Callable, Iterator
from functools import cache
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    coalesce,
    col,
    collect_list,
    explode,
    expr,
    greatest,
    isnotnull,
    isnull,
    lit,
    size,
    sort_array,
    struct,
)

from freightloom.llm.arrays import (
    to_binary_array,
    from_list_array,
    offsets_to_row_indices,
    is_run_start,
)
from freightloom.llm.chaining import (
    Match,
    Passage,
    align,
    chains,
    select_covering_spans,
    merge_passages,
    merge_seeds,
)
from freightloom.llm.frames import (
    broadcast_if_small,
    deduplicate_by_id,
    store,
    stores_only_result,
    hash_uniform,
)
from freightloom.llm.seed_screen import screened_seeds
from freightloom.llm.seeds import (
    SEED_WORDS,
    WORD_BYTES,
    group_matches_by_document,
    group_seeds_by_source,
    slice_word_hashes,
    is_probe,
    find_matching_ngrams,
    get_num_passes,
    iter_document_seeds,
    shared_seeds,
)
from freightloom.llm.text import chunk_slices, iter_chunks, split_words
from freightloom.operators.lookup import lookup, prefilter_by_keys, shuffle_partitions

# The shortest passage guaranteed to contain a seed at an identity of 0.8.
MIN_PASSAGE_WORDS = 5 * (SEED_WORDS - 1) + 1

# A probe is matched against about this many documents in the first round, and the limit grows by
# this factor in each later round.
FAN_OUT_GROWTH = 64

_SPAN_COLUMNS = ["start", "end", "source_start", "source_end"]
_PASSAGE_SCHEMA = "doc_id long, start long, end long, source_id long, source_start long, identity double"
_PASSAGE_COLUMNS = [column.split()[0] for column in _PASSAGE_SCHEMA.split(", ")]


@stores_only_result
def repeated_passages(
    docs: DataFrame, min_words: int = 50, min_identity: float = 0.8
) -> DataFrame:
    """Find passages of at least ``min_words`` that also occur in a document with a smaller id.

    A passage covers the zero-based word range ``[start, end)`` of ``doc_id``. It aligns to the
    words of ``source_id`` from ``source_start`` with an ``identity`` of at least ``min_identity``.
    Word comparison ignores ASCII case, and passages may overlap. Together they cover every run of
    ``min_words`` words found in an earlier document. Repeats within a document are ignored.

    Null and short texts have no passages. Rows with a null id are skipped, and duplicate ids are
    resolved by keeping the row with the greatest text. Other columns are ignored.
    """
    if min_words < MIN_PASSAGE_WORDS or not 0 < min_identity < 1:
        raise ValueError(
            f"Passages have at least {MIN_PASSAGE_WORDS} words and an identity within (0, 1)."
        )
    docs = deduplicate_by_id(
        docs.select(col("doc_id").cast("long"), "text"), "doc_id", "text"
    )
    words = store(
        docs.mapInArrow(_hash_words, "doc_id long, words binary"), "word-hashes"
    )
    seeds = screened_seeds(
        shared_seeds(words, get_num_passes(docs)), words, min_words, min_identity
    )
    regions = store(
        _find_candidate_regions(seeds.drop("holders"), min_words), "shared-regions"
    )
    candidate_ids = seeds.select("doc_id").union(regions.select("source_id"))
    words = store(_filter_by_doc_ids(words, candidate_ids), "involved-words")

    chained_regions = regions.where(isnotnull("source_id"))
    aligned = store(
        _aligned(chained_regions, words, min_words, min_identity), "aligned-passages"
    )
    dense_spans = regions.where("NOT is_later").select("doc_id", "start", "end")
    exact = _find_exact_repeats(
        dense_spans,
        _find_uncovered_spans(regions.where("is_later"), aligned),
        words,
        min_words,
    )
    passages = store(_drop_nested_passages(aligned.union(exact)), "passages")
    return _drop_nested_passages(
        _add_passages_from_other_sources(
            passages, seeds, words, min_words, min_identity
        )
    )


def find_and_remove_passages(
    docs: DataFrame, min_words: int = 50, min_identity: float = 0.8
) -> DataFrame:
    """Return each row as a ``doc`` struct with ``passages``, ``removed_words`` and new ``text``.

    Words are removed along with their trailing whitespace; all other bytes are preserved, and a
    null text stays null. Rows with a null id pass through unchanged; the rest are deduplicated by
    id. Only the texts that change are shuffled.
    """
    unique_docs = deduplicate_by_id(docs, "doc_id", "text")
    passages = repeated_passages(unique_docs, min_words, min_identity)
    sorted_passages = sort_array(collect_list(struct(*_PASSAGE_COLUMNS[1:])))
    passages_by_doc = store(
        passages.groupBy("doc_id").agg(sorted_passages.alias("passages")), "cuts"
    )
    changed_ids = broadcast_if_small(store(passages_by_doc.select("doc_id"), "cut-ids"))
    rows = unique_docs.union(docs.where(isnull("doc_id"))).select(
        "doc_id", struct("*").alias("doc")
    )

    # Catalyst does not inline nondeterministic functions into later filters, so the UDF runs once.
    remove_spans_udf = arrow_udf(
        _remove_spans, "text string, words long"
    ).asNondeterministic()
    cleaned = remove_spans_udf("doc.text", "passages.start", "passages.end").alias(
        "cut"
    )
    changed = rows.join(changed_ids, "doc_id", "left_semi").join(
        passages_by_doc, "doc_id"
    )
    changed = changed.select("*", cleaned).select(
        "doc", "passages", "cut.words", "cut.text"
    )
    unchanged = rows.join(changed_ids, "doc_id", "left_anti")
    combined = changed.union(unchanged.select("doc", array(), lit(0), "doc.text"))
    return combined.toDF("doc", "passages", "removed_words", "text")


def drop_repeated_passages(
    docs: DataFrame, min_words: int = 50, min_identity: float = 0.8
) -> DataFrame:
    """Clean ``text`` with ``find_and_remove_passages`` and drop rows that lose all their words."""
    rows = find_and_remove_passages(docs, min_words, min_identity)
    rows = rows.where((size("passages") == 0) | col("text").rlike(r"[^\x20\x09-\x0D]"))
    return rows.select(col("doc").withField("text", col("text")).alias("doc")).select(
        "doc.*"
    )


def _remove_spans(texts: pa.Array, starts: pa.Array, ends: pa.Array) -> pa.Array:
    """Return each text with its word spans removed, and the number of words removed."""
    results = []
    for chunk in chunk_slices(texts):
        words = split_words(texts[chunk])
        spans = map(zip, starts[chunk].to_pylist(), ends[chunk].to_pylist())
        for row, (data, row_spans) in enumerate(
            zip(texts[chunk].cast(pa.binary()).to_pylist(), spans)
        ):
            word_start, word_end = words.bounds[row : row + 2]
            byte_offsets = words.starts[word_start:word_end] - words.text_bounds[row]
            results.append(_remove_spans_from_text(data, byte_offsets, row_spans))
    cleaned_texts, removed_counts = zip(*results)
    columns = [
        pa.array(cleaned_texts, pa.binary()).view(pa.string()),
        pa.array(removed_counts),
    ]
    return pa.StructArray.from_arrays(columns, ["text", "words"])


def _remove_spans_from_text(
    data: bytes, word_starts: np.ndarray, spans: Iterator[tuple]
) -> tuple[bytes, int]:
    keep_mask = np.ones(
        len(word_starts) + 1, bool
    )  # Leading whitespace is always preserved.
    for start, end in spans:
        keep_mask[start + 1 : end + 1] = False
    lengths = np.diff(word_starts, prepend=0, append=len(data))
    return (
        np.frombuffer(data, np.uint8)[np.repeat(keep_mask, lengths)].tobytes(),
        (~keep_mask).sum(),
    )


def _hash_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for chunk in iter_chunks(batches):
        words = split_words(chunk["text"])
        hashes = to_binary_array(words.hashes().astype(np.int32), words.bounds)
        yield pa.record_batch({"doc_id": chunk["doc_id"], "words": hashes})


def _filter_by_doc_ids(rows: DataFrame, doc_ids: DataFrame) -> DataFrame:
    """Keep the rows whose ``doc_id`` appears in ``doc_ids``, which may contain duplicates."""
    distinct_ids = store(doc_ids.select("doc_id").dropna().distinct(), "involved")
    return rows.join(broadcast_if_small(distinct_ids), "doc_id", "left_semi")


def _find_candidate_regions(seeds: DataFrame, min_words: int) -> DataFrame:
    """Find each document's seed chains, padded for extension, and its dense spans of shared seeds.

    Chains that overlap in both the document and the source share a region, so its words are fetched
    once. Each entry of ``chains`` holds its start and end on both sides, followed by the three
    fields of each match, with positions relative to those starts. A shared region extends as far in
    the source as in the document, so that ``merge_passages`` can merge passages of repetitive text.

    A dense span has no source; every run of ``min_words`` shared by two documents lies within one.
    In the later document, the run also lies within an ``is_later`` span, whose seeds all occur in
    an earlier document. Only seeds flagged ``may_align`` are chained.
    """
    long_columns = ["doc_id", "start", "end", "source_id", "source_start", "source_end"]
    other_fields = {"chains": pa.list_(pa.list_(pa.int64())), "is_later": pa.bool_()}
    schema = pa.schema(dict.fromkeys(long_columns, pa.int64()) | other_fields)

    def build_chain_regions(
        starts: np.ndarray, source_starts: np.ndarray
    ) -> list[dict]:
        # A run of one repeated word yields the same seed at every position. A few anchors are
        # enough, because their regions cover the rest.
        starts, source_starts = (
            side[np.argsort(starts)] for side in (starts, source_starts)
        )
        is_anchor = is_run_start(source_starts) | is_run_start(
            starts // MIN_PASSAGE_WORDS
        )
        matches = merge_seeds(
            starts[is_anchor], source_starts[is_anchor], SEED_WORDS, SEED_WORDS
        )
        regions, current = [], None
        for chain in sorted(chains(matches, min_words)):
            start, source_start = (
                max(position - min_words, 0) for position in chain[0][:2]
            )
            end = chain[-1].end + min_words
            source_end = chain[-1].source_end + min_words
            bounds = [start, end, source_start, source_end]
            overlaps = (
                current
                and start < current["end"]
                and source_start < current["source_end"]
            )
            if overlaps and source_end > current["source_start"]:
                current["end"] = max(current["end"], end)
                current["source_start"] = min(current["source_start"], source_start)
                min_source_end = source_start + current["end"] - current["start"]
                current["source_end"] = max(
                    current["source_end"], source_end, min_source_end
                )
            else:
                regions.append(current := dict(zip(_SPAN_COLUMNS, bounds), chains=[]))
            relative_matches = np.array(chain) - (start, source_start, 0)
            current["chains"].append(bounds + relative_matches.ravel().tolist())
        return regions

    def find_dense_spans(starts: np.ndarray, is_later: bool) -> Iterator[dict]:
        if len(starts) + SEED_WORDS > min_words:
            for run in merge_seeds(starts, starts, SEED_WORDS, 1):
                if run.length >= min_words:
                    yield {"start": run.start, "end": run.end, "is_later": is_later}

    def find_regions(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for documents in iter_document_seeds(batches):
            rows = []
            for doc_id, starts, *sources, may_align in documents:
                dense_spans = [
                    *find_dense_spans(starts, False),
                    *find_dense_spans(starts[sources[0] != doc_id], True),
                ]
                rows += ({"doc_id": doc_id, **region} for region in dense_spans)
                alignable_seeds = (column[may_align] for column in (starts, *sources))
                for source_id, *positions in group_seeds_by_source(
                    doc_id, *alignable_seeds
                ):
                    pair = {"doc_id": doc_id, "source_id": source_id}
                    rows += (
                        pair | region for region in build_chain_regions(*positions)
                    )
            yield pa.RecordBatch.from_pylist(rows, schema)

    columns_ddl = ", ".join(f"{name} long" for name in long_columns)
    return seeds.mapInArrow(
        find_regions, f"{columns_ddl}, chains array<array<long>>, is_later boolean"
    )


def _can_align(
    target: np.ndarray, source: np.ndarray, min_words: int, identity: float
) -> bool:
    """Check whether enough bigrams are shared for a passage; each edit breaks at most two."""
    source_bigrams = set(pairwise(source.tolist()))
    num_shared = sum(map(source_bigrams.__contains__, pairwise(target.tolist())))
    return num_shared >= int(min_words * (2 * identity - 1)) - 1


def _aligned(
    regions: DataFrame, words: DataFrame, min_words: int, identity: float
) -> DataFrame:
    def align_chain(target: bytes, source: bytes, *flat_matches: int) -> list[Passage]:
        sides = [np.frombuffer(side, np.int32) for side in (target, source)]
        if not _can_align(*sides, min_words, identity):
            return []
        chain = [*map(Match, *(flat_matches[field::3] for field in range(3)))]
        passages = align(*sides, chain, identity, min_words)
        return [
            passage for passage in passages if passage.end - passage.start >= min_words
        ]

    def slice_hashes(hashes: bytes, offset: int, start: int, end: int) -> bytes:
        return hashes[(start - offset) * WORD_BYTES : (end - offset) * WORD_BYTES]

    def align_region(
        row: dict, align_fn: Callable[..., list[Passage]]
    ) -> list[Passage]:
        passages, offset, source_offset = [], row["start"], row["source_start"]
        for start, end, source_start, source_end, *flat_matches in row["chains"]:
            target = slice_hashes(row["own"], offset, start, end)
            source = slice_hashes(
                row["source"], source_offset, source_start, source_end
            )
            shift = start - offset, source_start - source_offset
            passages += (
                passage.shifted(*shift)
                for passage in align_fn(target, source, *flat_matches)
            )
        sides = (np.frombuffer(row[side], np.int32) for side in ("own", "source"))
        return [
            passage.shifted(offset, source_offset)
            for passage in merge_passages(passages, *sides, SEED_WORDS)
        ]

    def align_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            # Duplicate sources have identical words, so cache the result to align them only once.
            cached_align_chain = cache(align_chain)
            passages = [
                (row["doc_id"], start, end, row["source_id"], *source_fields)
                for row in batch.to_pylist()
                for start, end, *source_fields in align_region(row, cached_align_chain)
            ]
            if passages:
                yield pa.record_batch([*zip(*passages)], _PASSAGE_COLUMNS)

    num_partitions = shuffle_partitions(regions)
    sources = prefilter_by_keys(words.toDF("source_id", "words"), regions, "source_id")
    excerpts = (
        lookup(regions, sources, ["source_id"], row_id="doc_id")
        .withColumn("source", slice_word_hashes("source_start", "source_end"))
        .drop("words")
        .repartition(num_partitions, "doc_id")
        .join(
            prefilter_by_keys(words, regions, "doc_id").repartition(
                num_partitions, "doc_id"
            ),
            "doc_id",
        )
        .withColumn("own", slice_word_hashes("start", "end"))
        .drop("words")
    )
    return excerpts.mapInArrow(align_batches, _PASSAGE_SCHEMA)


def _add_passages_from_other_sources(
    passages: DataFrame,
    seeds: DataFrame,
    words: DataFrame,
    min_words: int,
    identity: float,
) -> DataFrame:
    """Add the passages whose source is not the first document to contain their seeds.

    The documents containing a probe are searched in rounds of increasing size, so a large cluster
    of near-duplicates is resolved long before all its pairs are generated. A probe whose span stays
    uncovered is eventually matched against every earlier document that contains it.
    """
    # A seed is keyed by its first occurrence, which has already been checked. A seed found in only
    # two documents therefore has no other source.
    seed_key = ["first_id", "first_start"]
    initial_checked = 2
    probes = store(
        _select_probes(seeds, passages, min_words, initial_checked), "probes"
    )
    if probes.isEmpty():
        return passages
    sources = _select_probes(
        seeds, None, min_words, initial_checked, with_firsts=True
    ).where("doc_id != first_id")
    sources = sources.join(
        broadcast_if_small(probes.select(seed_key)), seed_key, "left_semi"
    )
    sources = sources.withColumnsRenamed(
        {"doc_id": "source_id", "start": "source_start"}
    )
    sources = sources.withColumn(
        "turn", hash_uniform("source_id") * col("holders")
    ).drop("holders")
    sources = store(sources, "holders")
    num_checked = 0
    while not probes.isEmpty():
        round_limit = max(num_checked, 1) * FAN_OUT_GROWTH
        round_sources = sources.where(
            (col("turn") >= num_checked) & (col("turn") < round_limit)
        )
        matches = lookup(probes, round_sources, seed_key, row_id="doc_id").where(
            "source_id < doc_id"
        )
        matches = matches.select("doc_id", "start", "source_id", "source_start")
        matches = matches.withColumn("may_align", lit(True))
        regions = _find_candidate_regions(
            group_matches_by_document(matches, "source_id"), min_words
        ).dropna(subset="source_id")
        regions = store(regions, "wave-regions")
        round_doc_ids = regions.select(
            explode(array("doc_id", "source_id")).alias("doc_id")
        )
        round_words = store(_filter_by_doc_ids(words, round_doc_ids), "wave-words")
        new_passages = _aligned(regions, round_words, min_words, identity)
        passages = passages.union(
            store(_drop_nested_passages(new_passages), "wave-passages")
        )
        num_checked = round_limit
        pending_probes = probes.where(col("holders") > num_checked)
        if pending_probes.isEmpty():
            break
        pending_seeds = _filter_by_doc_ids(seeds, pending_probes)
        probes = store(
            _select_probes(pending_seeds, passages, min_words, num_checked), "probes"
        )
    return passages


def _select_probes(
    seeds: DataFrame,
    passages: DataFrame | None,
    min_words: int,
    num_checked: int,
    with_firsts: bool = False,
) -> DataFrame:
    """Select probes from seeds outside any passage that occur in over ``num_checked`` documents.

    Seeds that first occur in the document itself are included only if ``with_firsts`` is set.
    """
    input_columns = ["start", "source_id", "source_start", "holders"]
    output_columns = ["doc_id", "start", "first_id", "first_start", "holders"]

    def find_probes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            positions = _encode_positions(batch["start"])
            doc_ids = batch["doc_id"].to_numpy()[positions >> 32]
            _, first_ids, _, doc_counts = columns = [
                from_list_array(batch[name])[0] for name in input_columns
            ]
            indices = np.flatnonzero(
                (doc_counts > num_checked) & ((first_ids != doc_ids) | with_firsts)
            )
            indices = indices[np.argsort(positions[indices], kind="stable")]
            covered_ends = _encode_positions(batch["high"]) - SEED_WORDS + 1
            indices = indices[
                ~_is_in_spans(
                    positions[indices], _encode_positions(batch["low"]), covered_ends
                )
            ]
            indices = indices[
                is_probe(positions[indices], doc_counts[indices], min_words)
            ]
            probes = np.column_stack(
                [column[indices] for column in (doc_ids, *columns)]
            )
            # In a run of one repeated word, keep only the first seed.
            is_repeat = (np.diff(probes, axis=0, prepend=-1) == (0, 1, 0, 0, 0)).all(
                axis=1
            )
            yield pa.record_batch([*probes[~is_repeat].T], output_columns)

    rows = seeds.drop("may_align")
    empty_array = array().cast("array<long>")
    span_bounds = dict.fromkeys(["low", "high"], empty_array)
    if passages is not None:
        covered_spans = group_matches_by_document(
            passages.select("doc_id", "start", "end")
        ).toDF("doc_id", *span_bounds)
        rows = rows.join(
            broadcast_if_small(store(covered_spans, "cut-spans")), "doc_id", "left"
        )
        span_bounds = {bound: coalesce(bound, empty_array) for bound in span_bounds}
    return rows.withColumns(span_bounds).mapInArrow(
        find_probes, ", ".join(f"{name} long" for name in output_columns)
    )


def _encode_positions(position_lists: pa.Array) -> np.ndarray:
    """Encode word positions as batch-wide integers, with the row index in the upper 32 bits."""
    positions, offsets = from_list_array(position_lists)
    return offsets_to_row_indices(offsets) << 32 | positions


def _is_in_spans(
    places: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> np.ndarray:
    """Return a mask of the positions that fall within any span."""
    num_opened, num_closed = (
        np.searchsorted(np.sort(bounds), places, "right") for bounds in (starts, ends)
    )
    return num_opened > num_closed


def _drop_nested_passages(passages: DataFrame) -> DataFrame:
    """Drop passages contained in another. For identical spans, keep the highest identity."""
    order_by = "start, end DESC, identity DESC, source_id, source_start"
    window_frame = "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
    max_previous_end = expr(
        f"max(end) OVER (PARTITION BY doc_id ORDER BY {order_by} {window_frame})"
    )
    return (
        passages.withColumn("reached", max_previous_end)
        .where("end > nvl(reached, 0)")
        .drop("reached")
    )


def _find_uncovered_spans(dense_spans: DataFrame, passages: DataFrame) -> DataFrame:
    """Return the parts of the dense spans that no passage covers."""

    def subtract_passages(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            spans = np.stack(
                [_encode_positions(batch["start"]), _encode_positions(batch["end"])]
            )
            bounds = np.sort(spans, axis=None)
            is_passage = from_list_array(batch["is_cut"])[0]
            is_uncovered = _is_in_spans(bounds, *spans[:, ~is_passage]) & ~_is_in_spans(
                bounds, *spans[:, is_passage]
            )
            rows, uncovered = np.divmod(
                bounds[np.diff(is_uncovered, prepend=False)].reshape(-1, 2).T, 2**32
            )
            yield pa.record_batch([batch["doc_id"].take(rows[0]), *uncovered], columns)

    columns = ["doc_id", "start", "end"]
    all_spans = dense_spans.select(*columns, lit(False).alias("is_cut"))
    all_spans = all_spans.union(passages.select(*columns, lit(True)))
    return group_matches_by_document(all_spans).mapInArrow(
        subtract_passages, "doc_id long, start long, end long"
    )


def _find_exact_repeats(
    dense_spans: DataFrame, uncovered_spans: DataFrame, words: DataFrame, min_words: int
) -> DataFrame:
    """Find runs of ``min_words`` with an uncovered word that an earlier document's dense spans share.

    A source span counts even if it is itself removed as a duplicate.
    """

    def merge_matches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for documents in iter_document_seeds(batches):
            passages = [
                (doc_id, run.start, run.end, source_id, run.source_start, 1.0)
                for doc_id, *seeds in documents
                for source_id, *positions in group_seeds_by_source(doc_id, *seeds)
                for run in select_covering_spans(
                    merge_seeds(*positions, min_words, min_words)
                )
            ]
            if passages:
                yield pa.record_batch([*zip(*passages)], _PASSAGE_COLUMNS)

    def get_span_words(spans: DataFrame) -> DataFrame:
        rows = words.join(broadcast_if_small(spans), "doc_id")
        return rows.select(
            "doc_id", "start", slice_word_hashes("start", "end").alias("words")
        )

    start = greatest(col("start") - min_words + 1, lit(0))
    end = col("end") + min_words - 1
    padded_spans = store(
        uncovered_spans.withColumns({"start": start, "end": end}), "standing-stretches"
    )
    query_words = store(get_span_words(padded_spans), "standing-words")
    num_words = dense_spans.agg(F.sum(col("end") - col("start"))).first()[0] or 0
    matches = find_matching_ngrams(
        query_words, get_span_words(dense_spans), min_words, num_words
    )
    return group_matches_by_document(matches).mapInArrow(merge_matches, _PASSAGE_SCHEMA)
