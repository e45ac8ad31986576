"""Tests for chaining against a quadratic reference and for removal of injected duplicate passages."""

from random import Random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from freightloom.llm import frames, seeds, substring_dedup
from freightloom.llm.chaining import (
    GAP_COST,
    Match,
    align,
    chain_scores,
    chains,
    select_covering_spans,
)
from freightloom.llm.substring_dedup import (
    drop_repeated_passages,
    find_and_remove_passages,
    repeated_passages,
)
from tests.builders import collect_tuples
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_words,
    with_conflicting_columns,
)

MATCHES = st.lists(
    st.builds(Match, st.integers(0, 200), st.integers(0, 200), st.integers(1, 30))
)


@settings(deadline=None, database=None)
@given(MATCHES.map(sorted))
def test_fenwick_chain_scores_match_quadratic_recurrence(matches):
    expected = []
    for match in matches:
        candidate_scores = [
            score
            - GAP_COST
            * (match.start - previous.end + match.source_start - previous.source_end)
            for previous, score in zip(matches, expected)
            if previous.end <= match.start and previous.source_end <= match.source_start
        ]
        expected.append(match.length + max([0, *candidate_scores]))
    assert chain_scores(matches)[0] == pytest.approx(expected)
    assert sorted(match for chain in chains(matches, 20) for match in chain) == matches


@settings(deadline=None, database=None)
@given(MATCHES.map(sorted))
def test_select_covering_spans_preserves_coverage(matches):
    def get_covered_positions(spans):
        return {position for span in spans for position in range(span.start, span.end)}

    assert get_covered_positions(
        select_covering_spans(matches)
    ) == get_covered_positions(matches)


@pytest.mark.parametrize(
    "changed, expected",
    [
        ([3, 51], (0, 55, 0, 53 / 55)),
        ([2, 5, 49, 50], (0, 55, 0, 51 / 55)),
        ([1, 52, 53], (2, 52, 2, 1)),
        ([5, 6, 7, 8], (9, 55, 9, 1)),
    ],
    ids=[
        "one edit at each end",
        "several edits",
        "a lone word is chance",
        "too wide a gap",
    ],
)
def test_alignment_extends_across_small_edits_near_ends(changed, expected):
    source, words = np.arange(55), np.arange(55)
    words[changed] = -1
    alignments = align(words, source, [Match(20, 20, 12)], 0.8)
    assert [span for span in alignments if span.end - span.start > 20] == [expected]


def test_alignment_accepts_lower_score_to_reach_min_length():
    source, words = np.arange(55), np.arange(55)
    words[[5, 6, 7, 8]] = -1
    assert (0, 55, 0, 51 / 55) in align(words, source, [Match(20, 20, 12)], 0.8, 50)


def passages(spark, texts):
    passages_df = repeated_passages(documents(spark, enumerate(map(" ".join, texts))))
    return sorted(collect_tuples(passages_df))


def test_finds_word_offsets_of_exact_and_edited_passages(spark):
    shared = generate_words("shared", 120)
    edited = [
        *shared[:25],
        "changed",
        *shared[26:55],
        "one",
        "more",
        *shared[55:85],
        *shared[88:],
    ]
    texts = [
        generate_words(0, 30) + shared + generate_words(1, 30),
        generate_words(2, 7) + [word.upper() for word in shared] + generate_words(3, 9),
        generate_words(4, 5) + edited + generate_words(5, 5),
        shared[10:60],
        generate_words(6, 20) + shared[10:59],
        shared[:55] + generate_words(7, 30) + shared[55:],
        generate_words(8, 80) * 3,
    ]
    assert passages(spark, texts) == [
        (1, 7, 127, 0, 30, 1),
        (2, 5, 124, 0, 30, pytest.approx(116 / 122)),
        (3, 0, 50, 0, 40, 1),
        (5, 0, 55, 0, 30, 1),
        (5, 85, 150, 0, 85, 1),
    ]


def with_changes(words, places):
    """Return a copy of the words with synthetic edits at the given positions."""
    return [
        f"changed-{word}" if position in places else word
        for position, word in enumerate(words)
    ]


@pytest.mark.parametrize("in_passes", [False, True])
def test_finds_passages_down_to_min_identity(spark, monkeypatch, in_passes):
    if in_passes:
        monkeypatch.setattr(seeds, "PASS_BYTES", 1)
    strides = [5, 6, 7, 8, 10] * 4
    originals = [generate_words(n, 59) for n in range(len(strides))]
    edits = [range(stride - 1, 57, stride) for stride in strides]
    assert passages(spark, originals + [*map(with_changes, originals, edits)]) == [
        (len(originals) + n, 0, 59, n, 0, pytest.approx(1 - len(positions) / 59))
        for n, positions in enumerate(edits)
    ]


def test_finds_passage_from_single_seed(spark):
    original = generate_words("original", 55)
    texts = [original[:28], original[26:], original, with_changes(original, [10, 45])]
    assert passages(spark, texts) == [(3, 0, 55, 2, 0, pytest.approx(53 / 55))]


def test_no_long_duplicate_ngram_remains_when_seeds_span_many_documents(spark):
    rng = Random(0)
    composite = generate_words("mosaic", 90)
    lines = [generate_words(f"line {n}", 9) for n in range(3)]
    texts = [composite[n : n + 17] for n in range(74)] + [
        composite,
        composite,
        ["ha"] * 70,
        ["ha"] * 300,
    ]
    texts += [
        [word for line in rng.choices(lines, k=12) for word in line] for _ in range(60)
    ]
    remaining = [list(words) for words in texts]
    for doc_id, start, end, *_ in passages(spark, texts):
        remaining[doc_id][start:end] = [None] * (end - start)

    first_doc_by_ngram = {}
    for doc_id, words in enumerate(remaining):
        for ngram in (tuple(words[n : n + 50]) for n in range(len(words) - 49)):
            assert (
                None in ngram or first_doc_by_ngram.setdefault(ngram, doc_id) == doc_id
            )
    assert remaining[:75] == texts[:75] and remaining[76] == texts[76]
    assert set(remaining[75] + remaining[77]) == {None}


def test_finds_edited_copy_when_earlier_short_and_long_documents_contain_fragments(
    either_spark,
):
    composite = generate_words("mosaic", 90)
    lines = [generate_words(f"line {n}", 15) for n in range(6)]
    page = sum(lines, [])
    filler = [generate_words(f"filler {n}", 45) for n in range(5)]
    texts = [composite[n : n + 17] for n in range(74)] + filler
    texts += [lines[n] + lines[n + 1] + filler[n] for n in range(5)]
    texts += [
        composite,
        with_changes(composite, [45]),
        page,
        with_changes(page, range(5, 85, 6)),
    ]
    assert passages(either_spark, texts) == [
        (85, 0, 90, 84, 0, pytest.approx(89 / 90)),
        (87, 0, 90, 86, 0, pytest.approx(76 / 90)),
    ]


def test_finds_source_when_every_seed_has_high_document_frequency(spark):
    originals = [generate_words(n, 60) for n in range(6)]
    texts = [words[n : n + 33] for words in originals for n in (0, 27)] * 200
    texts += originals + [with_changes(words, [30]) for words in originals]
    expected = [
        (2406 + n, 0, 60, 2400 + n, 0, pytest.approx(59 / 60)) for n in range(6)
    ]
    assert passages(spark, texts) == expected


def test_finds_exact_duplicate_when_most_of_its_source_is_removed(spark):
    licence = generate_words("licence", 60)
    suffix = generate_words("ending", 10)
    texts = [licence[-20:] + suffix, licence, licence + suffix, licence[15:] + suffix]
    assert passages(spark, texts) == [(2, 0, 60, 1, 0, 1), (3, 0, 55, 2, 15, 1)]


def test_long_ngrams_seen_in_earlier_documents_are_fully_removed(spark):
    rng = Random(1)
    lines = [generate_words(f"line {n}", 11) for n in range(3)]
    texts = [sum(rng.choices(lines, k=10), []) for _ in range(60)]
    duplicates = passages(spark, texts)
    removed_positions = {
        (doc_id, n) for doc_id, start, end, *_ in duplicates for n in range(start, end)
    }
    first_doc_by_ngram = {}
    for doc_id, words in enumerate(texts):
        for start in range(len(words) - 49):
            if (
                first_doc_by_ngram.setdefault(tuple(words[start : start + 50]), doc_id)
                != doc_id
            ):
                assert all(
                    (doc_id, n) in removed_positions for n in range(start, start + 50)
                )


def test_passage_removal_preserves_other_bytes_and_edge_case_rows(spark):
    shared = "\n".join(generate_words("shared", 60))
    long_text = " ".join(generate_words("long", 150_000))
    rows = [
        (-2, shared),
        (-1, f" É📦\t{shared} \r\nEnd  {shared}"),
        *enumerate(EDGE_CASE_TEXTS),
    ]
    rows += [
        (20, long_text),
        (21, f"{long_text} Tail"),
        (22, shared),
        (22, shared),
        (None, shared),
    ]
    docs = with_conflicting_columns(documents(spark, rows))
    expected = dict(rows) | {-1: " É📦\tEnd  ", 21: "Tail"}
    del expected[22]
    deduplicated_df = drop_repeated_passages(docs)
    assert deduplicated_df.columns == docs.columns
    assert sorted(collect_tuples(deduplicated_df, "doc_id", "text"), key=str) == sorted(
        expected.items(), key=str
    )


def test_common_passage_is_kept_only_in_first_document(either_spark):
    texts = (
        " ".join(generate_words(n, 10) + generate_words("licence", 55))
        for n in range(1500)
    )
    deduplicated_df = find_and_remove_passages(
        documents(either_spark, enumerate(texts))
    )
    assert sorted(collect_tuples(deduplicated_df.groupBy("removed_words").count())) == [
        (0, 1),
        (55, 1499),
    ]


@pytest.fixture
def stored_rows(monkeypatch):
    """Record the row count of every intermediate DataFrame that an operator materializes."""
    row_counts = []
    original_materialize = frames.materialize

    def spy_materialize(df, label):
        materialized_df = original_materialize(df, label)
        row_counts.append(materialized_df.count())
        return materialized_df

    monkeypatch.setattr(frames, "materialize", spy_materialize)
    return row_counts


def test_does_not_materialize_one_row_per_word(spark, stored_rows):
    texts = [generate_words(n, 2000) + generate_words("licence", 60) for n in range(2)]
    assert passages(spark, texts) == [(1, 2000, 2060, 0, 2000, 1)]
    assert max(stored_rows) < 200


def test_spurious_seed_matches_are_not_aligned(spark, monkeypatch):
    region_counts = []
    original_aligned = substring_dedup._aligned

    def spy_aligned(regions, *args):
        region_counts.append(regions.count())
        return original_aligned(regions, *args)

    monkeypatch.setattr(substring_dedup, "_aligned", spy_aligned)
    texts = [
        generate_words(n, 60)
        + generate_words(f"phrase {n % 200}", 4)
        + generate_words(-n - 1, 60)
        for n in range(400)
    ]
    texts.append(with_changes(texts[0][:59], range(4, 57, 5)))
    assert passages(spark, texts) == [(400, 0, 59, 0, 0, pytest.approx(48 / 59))]
    assert sum(region_counts) < 20


def test_chains_in_periodic_text_fetch_words_once(spark, monkeypatch):
    region_counts = []
    original_aligned = substring_dedup._aligned

    def spy_aligned(regions, *args):
        region_counts.append(regions.count())
        return original_aligned(regions, *args)

    monkeypatch.setattr(substring_dedup, "_aligned", spy_aligned)
    duplicates = passages(
        spark,
        [generate_words(n, 5) + generate_words("refrain", 2) * 60 for n in range(2)],
    )
    removed_positions = {
        (doc_id, n) for doc_id, start, end, *_ in duplicates for n in range(start, end)
    }
    assert removed_positions == {(1, n) for n in range(5, 125)}
    assert region_counts == [1]


@pytest.mark.parametrize("period", [1, 2, 7])
def test_periodic_text_is_one_passage_regardless_of_repeat_count(
    spark, stored_rows, period
):
    texts = [
        generate_words(n, 5) + generate_words("refrain", period) * (700 // period)
        for n in range(20)
    ]
    assert passages(spark, texts) == [(n, 5, 705, 0, 5, 1) for n in range(1, 20)]
    assert max(stored_rows) < 200


def test_periodic_text_longer_than_source_is_fully_covered_by_few_exact_matches(spark):
    texts = [
        generate_words(n, 5) + generate_words("refrain", 2) * repeats
        for n, repeats in enumerate([27, 300])
    ]
    duplicates = passages(spark, texts)
    assert {n for _, start, end, *_ in duplicates for n in range(start, end)} == set(
        range(5, 605)
    )
    assert len(duplicates) == 12
    for doc_id, start, end, source_id, source_start, _ in duplicates:
        assert (
            texts[doc_id][start:end] == texts[source_id][source_start:][: end - start]
        )


def test_removing_periodic_text_does_not_materialize_one_row_per_repeat(
    spark, stored_rows
):
    prefixes = [" ".join(generate_words(n, 5)) for n in range(20)]
    periodic_text = " ".join(generate_words("hum", 2) * 300)
    docs = documents(
        spark, enumerate(f"{prefix} {periodic_text}" for prefix in prefixes)
    )
    expected = [(0, f"{prefixes[0]} {periodic_text}")] + [
        (n, f"{prefixes[n]} ") for n in range(1, 20)
    ]
    assert (
        sorted(collect_tuples(drop_repeated_passages(docs), "doc_id", "text"))
        == expected
    )
    assert max(stored_rows) < 200
