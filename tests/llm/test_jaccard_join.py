"""Tests that the Jaccard join finds the same components as a brute-force all-pairs comparison."""

from itertools import combinations
from random import Random

import pytest

from freightloom.llm import frames, jaccard_join
from freightloom.llm.jaccard_join import (
    drop_near_duplicates,
    jaccard_components,
    size_boundary,
)
from tests.builders import collect_tuples
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_words,
    find_connected_components,
    table,
    with_conflicting_columns,
    words_of,
)


def cluster_by_brute_force(texts, shingle_size=5, threshold_percent=80):
    def get_shingles(words):
        return {
            tuple(words[n : n + shingle_size])
            for n in range(max(len(words) - shingle_size, 0) + 1)
        } - {()}

    shingles = dict(enumerate(get_shingles(words_of(text)) for text in texts))
    edges = [
        (left, right)
        for left, right in combinations(shingles, 2)
        if 100 * len(shingles[left] & shingles[right])
        >= threshold_percent * len(shingles[left] | shingles[right])
        > 0
    ]
    return [
        (n, len(shingles[n]), root)
        for n, root in find_connected_components(shingles, edges).items()
    ]


def generate_near_duplicates():
    """Generate clusters of slightly edited texts, so many pairs are near the similarity threshold."""
    rng = Random(0)
    texts = [*EDGE_CASE_TEXTS, *EDGE_CASE_TEXTS, "a b", "A\tb ", "a b c"]
    for length in (6, 8, 9, 12, 14, 20, 30, 45, 60, 90, 150, 400):
        variants = [generate_words(length, length)]
        for _ in range(25):
            words = list(rng.choice(variants))
            position = rng.choice([0, len(words), rng.randrange(len(words) + 1)])
            inserted = rng.choices("abc", k=rng.randrange(3))
            words[position : position + rng.randrange(3)] = inserted
            variants.append(words)
        texts += map(" ".join, variants)
    texts += [
        " ".join(generate_words(f"own {n}", n % 17) + generate_words("passage", 60))
        for n in range(60)
    ]
    return rng.sample(texts, len(texts))


@pytest.mark.parametrize(
    "boundary, width, percent",
    [(None, 5, 80), (0, 5, 80), (1000, 5, 80), (20, 2, 51), (9, 1, 100)],
)
def test_components_match_brute_force_for_any_size_boundary(
    spark, monkeypatch, boundary, width, percent
):
    if boundary is not None:
        monkeypatch.setattr(jaccard_join, "size_boundary", lambda prefixes: boundary)
        monkeypatch.setattr(frames, "BROADCAST_BYTES", -1)
    texts = generate_near_duplicates()
    components_df = jaccard_components(
        documents(spark, enumerate(texts)), width, percent
    )
    assert sorted(collect_tuples(components_df)) == cluster_by_brute_force(
        texts, width, percent
    )


def test_salting_skewed_duplicates_and_shingles_does_not_change_components(
    spark_at_scale,
):
    texts = generate_near_duplicates() + [" ".join(generate_words("passage", 60))] * 200
    components_df = jaccard_components(documents(spark_at_scale, enumerate(texts)))
    assert sorted(collect_tuples(components_df)) == cluster_by_brute_force(texts)


def test_large_near_duplicate_cluster_avoids_all_pairs_comparison(spark, monkeypatch):
    def spy_verified(candidates, *args):
        candidate_counts.append(candidates.count())
        return original_verified(candidates, *args)

    candidate_counts = []
    original_verified = jaccard_join._verified
    monkeypatch.setattr(jaccard_join, "_verified", spy_verified)
    base = generate_words("crowd", 120)
    texts = [
        " ".join([*base[: n % 120], f"own{n}", *base[n % 120 + 1 :]])
        for n in range(2000)
    ]
    components_df = jaccard_components(documents(spark, enumerate(texts)))
    assert collect_tuples(components_df.groupBy("component_id").count()) == [(0, 2000)]
    assert sum(candidate_counts) < 2000 * 50


def test_size_boundary_includes_sizes_where_subset_enumeration_is_cheaper(spark):
    rows = [(8, [(9, 1)] * 2), (20, [(9, 1)] * 4), (500, [(9, 1)] * 100)]
    schema = "size long, prefix array<struct<holders: long, key: long>>"
    assert size_boundary(table(spark, schema, rows)) == 20
    assert size_boundary(table(spark, schema, rows[2:])) == 0


def test_drop_near_duplicates_keeps_one_row_per_cluster_and_compares_full_text(spark):
    prefix = generate_words(1, 60_000)
    suffix = generate_words(2, 60_000)
    texts = [
        prefix + suffix,
        prefix + suffix[:50_000],
        prefix + generate_words(3, 60_000),
    ]
    rows = [
        *enumerate(map(" ".join, texts)),
        (3, None),
        (4, None),
        (5, "a"),
        (5, "a"),
        (6, "A"),
    ]
    docs = with_conflicting_columns(documents(spark, [*rows, (None, "a"), (None, "a")]))
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    assert [row.doc_id for row in deduplicated_df.orderBy("doc_id").collect()] == [
        None,
        None,
        0,
        2,
        3,
        4,
        5,
    ]
