"""Tests for embedding deduplication and nearest-neighbour search against brute-force results."""

import numpy as np
import pytest

from freightloom.llm import embedding_dedup, queries
from freightloom.llm.embedding_dedup import embedding_components
from freightloom.llm.hnsw import build_graph
from freightloom.llm.permutation_index import (
    build_permutation_index,
    footrule_distances,
)
from freightloom.llm.vectors import to_unit_vectors
from tests.builders import collect_tuples
from tests.llm.corpus import find_connected_components, table, with_conflicting_columns

INVALID_VECTORS = [
    None,
    [],
    [0.0, 0.0],
    [1.0, None],
    [1.0, float("nan")],
    [float("inf"), 1.0],
]


def embeddings(spark, rows):
    return table(spark, "vec_id long, embedding array<float>, label int", rows)


def test_hnsw_search_finds_nearby_points_with_narrow_beam():
    rng = np.random.default_rng(0)
    points = to_unit_vectors(rng.normal(size=(3000, 32)))
    graph = build_graph(points, follow_cosine=0.95)
    nodes, _ = graph.search(
        to_unit_vectors(points[::10] + 0.03 * rng.normal(size=(300, 32))), 16
    )
    assert [len(layer) for layer in graph.layers] == [1, 11, 187, 3000]
    assert (nodes == np.arange(0, 3000, 10)[:, None]).any(axis=1).mean() > 0.98


@pytest.mark.parametrize("shard_size, widest_beam", [(8192, 128), (300, 128), (300, 0)])
def test_near_duplicate_components_match_brute_force(
    spark, monkeypatch, shard_size, widest_beam
):
    monkeypatch.setattr(embedding_dedup, "WIDEST_BEAM", widest_beam)
    rng = np.random.default_rng(1)
    base = rng.normal(size=(900, 24))
    near_duplicates = base[:500] + 0.2 * rng.normal(size=(500, 24))
    cluster = base[0] + 0.1 * rng.normal(size=(600, 24))
    chain = base[1] + np.cumsum(0.1 * rng.normal(size=(80, 24)), axis=0)
    vectors = np.vstack([base, near_duplicates, cluster, chain, base[:40]]).astype(
        np.float32
    )
    labels = np.arange(len(vectors)) % 2
    unit_vectors = vectors / np.linalg.norm(
        vectors.astype(float), axis=1, keepdims=True
    )
    adjacency = (unit_vectors @ unit_vectors.T >= 0.98) & (labels == labels[:, None])
    roots = find_connected_components(
        range(len(vectors)), np.argwhere(adjacency).tolist()
    )

    df = embeddings(spark, zip(range(len(vectors)), vectors, labels))
    result = (
        embedding_components(df, shard_size=shard_size).orderBy("vec_id").toPandas()
    )
    assert (result.n_links <= adjacency.sum(axis=1) - 1).all()
    assert (result.n_links == adjacency.sum(axis=1) - 1).mean() >= (
        0.99 if widest_beam else 1
    )
    assert (result.component_id == list(roots.values())).mean() >= (
        0.99 if widest_beam else 1
    )
    assert result.kept.equals(result.vec_id == result.component_id)


def test_salting_preserves_link_counts_for_many_exact_duplicates(spark_at_scale):
    rows = [
        (0, [1.0, 0.1], 1),
        (1, [0.0, 1.0], 1),
        *((n, [1.0, 0.0], 1) for n in range(2, 500)),
    ]
    components = embedding_components(embeddings(spark_at_scale, rows))
    groups = components.groupBy("component_id", "n_links").count()
    assert sorted(collect_tuples(groups)) == [(0, 498, 499), (1, 0, 1)]


def test_invalid_or_mismatched_vectors_and_labels_have_no_links(spark):
    isolated = [(vector, 1) for vector in INVALID_VECTORS * 2] + [
        ([1.0, 2.0], None)
    ] * 2
    isolated += [([1.0, 2.0], 2), ([1.0, 2.0, 0.0], 1), ([-1.0, -2.0], 1)]
    linked = [(-3, [1.0, 2.0], 1), (-2, [1e30, 2e30], 1), (-1, [1.0, 2.0], 1)]
    rows = [
        *((n, *row) for n, row in enumerate(isolated)),
        *linked,
        linked[0],
        (None, [1.0, 2.0], 1),
    ]
    result = sorted(
        collect_tuples(
            embedding_components(with_conflicting_columns(embeddings(spark, rows)))
        )
    )
    assert result[:3] == [(-3, 2, -3, True), (-2, 2, -3, False), (-1, 2, -3, False)]
    assert result[3:] == [(n, 0, n, True) for n in range(len(isolated))]


def test_inverted_index_footrule_distances_match_brute_force():
    rng = np.random.default_rng(2)
    prefixes = np.array([rng.permutation(30)[:8] for _ in range(40)])
    ranks = np.full((40, 30), 8)
    np.put_along_axis(ranks, prefixes, np.arange(8), axis=1)
    expected = np.abs(ranks[:5, None] - ranks[3:]).sum(axis=2)
    assert np.array_equal(
        list(footrule_distances(prefixes[:5], prefixes[3:])), expected
    )


def assert_high_recall(neighbours, vectors, k):
    recalls = []
    for query_id, rows in neighbours.orderBy("rank").toPandas().groupby("query_id"):
        scores = vectors.astype(float) @ vectors[query_id].astype(float)
        assert (
            list(rows["rank"]) == list(range(1, k + 1))
            and rows.score.is_monotonic_decreasing
        )
        assert np.allclose(rows.score, scores[rows.vec_id], rtol=1e-12, atol=0)
        scores[query_id] = -np.inf
        recalls.append(np.isin(rows.vec_id, np.argsort(-scores)[:k]).mean())
    assert len(recalls) == len(vectors) // 20 and np.mean(recalls) > 0.93


def test_recall_is_high_across_shards_and_blocks_with_varying_norms(spark):
    rng = np.random.default_rng(3)
    vectors = (rng.normal(size=(6000, 16)) * rng.lognormal(size=(6000, 1))).astype(
        np.float32
    )
    df = embeddings(spark, enumerate(vectors))
    index = build_permutation_index(df, pivots=256, prefix_length=32, shard_size=2000)
    assert_high_recall(
        index.search(df.where("vec_id % 20 = 0"), 10, 0.97, 100), vectors, 10
    )


def test_recall_is_high_on_generated_embeddings(spark, data_sets):
    data_dir = str(data_sets / "sf0.1")
    rows = (
        queries.read_corpus_table(spark, data_dir, "embeddings")
        .orderBy("vec_id")
        .collect()
    )
    vectors = np.array([row.embedding for row in rows])
    assert_high_recall(queries.run_nearest_neighbours(spark, data_dir), vectors, 20)


def test_search_returns_all_candidates_when_fewer_than_k_and_breaks_ties_by_id(spark):
    valid = [
        (0, [1.0, 0.0]),
        (3, [2.0, 1.0]),
        (2, [2.0, -5.0]),
        (1, [-1.0, 0.0]),
        (0, [1.0, 0.0]),
    ]
    invalid = [
        *enumerate([*INVALID_VECTORS, [9.0, 9.0, 9.0]], start=10),
        (None, [9.0, 9.0]),
    ]
    df = with_conflicting_columns(embeddings(spark, valid + invalid))
    result = build_permutation_index(df).search(
        df.where("vec_id = 0 OR vec_id >= 10"), 20
    )
    assert sorted(collect_tuples(result)) == [
        (0, 1, 2, 2.0),
        (0, 2, 3, 2.0),
        (0, 3, 1, -1.0),
    ]


def test_search_matches_only_vectors_of_same_dimension(spark):
    vectors = [
        [1.0, 0.0],
        [2.0, 1.0],
        [3.0, 0.0],
        [1.0, 1.0, 1.0],
        [0.0, 2.0, 3.0],
        [7.0],
    ]
    df = embeddings(spark, enumerate(vectors))
    result = build_permutation_index(df).search(
        df.where("vec_id = 0 OR vec_id > 2"), 20
    )
    assert sorted(collect_tuples(result)) == [
        (0, 1, 2, 3.0),
        (0, 2, 1, 2.0),
        (3, 1, 4, 5.0),
        (4, 1, 3, 5.0),
    ]
