"""Maximum inner product search with a permutation index (Amato and Savino, 2008).

Each vector is represented by its nearest pivots, ordered by cosine similarity, and is added to their
posting lists. A query reads only the posting lists of its own nearest pivots, ranks the vectors by
Spearman's footrule, and reranks the top candidates exactly. The number to rerank is calibrated on a
sample of the queries against a brute-force search of the whole index.

A separate index is built for each vector dimension. Each index is partitioned into shards and the
queries into blocks, both of bounded size.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    arrow_udf,
    col,
    desc,
    explode,
    lit,
    percentile,
    row_number,
    sequence,
    size,
    xxhash64,
)

from freightloom.llm.arrays import list_array_to_matrix, matrix_to_list_array
from freightloom.llm.frames import hash_bucket, get_num_partitions, store
from freightloom.llm.vectors import (
    to_unit_vectors,
    is_valid_vector,
    select_vectors_by_id,
)

SHARD_SIZE = 8192
BLOCK_SIZE = 2048
RECALL_SAMPLE_SIZE = 128

# The number of vectors sampled per pivot during pivot selection.
SAMPLE_PER_PIVOT = 4

# Each shard reranks at least this many candidates per neighbour, regardless of recall calibration.
MIN_RERANKED_PER_NEIGHBOUR = 4

_SEARCH_RESULT_SCHEMA = "query_id long, vec_id long, score double, depth double"


@dataclass(frozen=True)
class PermutationIndex:
    """A permutation index with one sub-index per vector dimension."""

    spaces: tuple["_Space", ...]

    def search(
        self,
        queries: DataFrame,
        k: int,
        min_recall: float = 0.97,
        block_size: int = BLOCK_SIZE,
    ) -> DataFrame:
        """Return each query's approximate top ``k``: ``query_id``, ``rank``, ``vec_id``, ``score``.

        The score is the double-precision inner product of the original vectors, and ties go to the
        smaller id. A query matches only other ids of the same dimension, and returns all of them if
        there are fewer than ``k``. Queries are deduplicated and validated like the indexed rows;
        invalid queries return no results.
        """
        valid_queries = _filter_valid_vectors(queries)
        results = (
            space.search(valid_queries, k, min_recall, block_size)
            for space in self.spaces
        )
        return reduce(DataFrame.union, results)


@dataclass(frozen=True)
class _Space:
    """The pivots for one dimension and the stored vectors with ``permutation`` and ``shard``."""

    pivots: np.ndarray
    prefix_length: int
    vectors: DataFrame
    shards: int

    def search(
        self, valid_queries: DataFrame, k: int, min_recall: float, block_size: int
    ) -> DataFrame:
        valid_queries = valid_queries.where(size("embedding") == self.pivots.shape[1])
        queries = store(
            _with_permutation(valid_queries, self.pivots, self.prefix_length), "queries"
        )
        recall_sample = queries.orderBy(xxhash64("vec_id")).limit(RECALL_SAMPLE_SIZE)
        ground_truth = self._nearest(recall_sample, k, share=1.0, blocks=1)
        (share,) = ground_truth.agg(percentile("depth", min_recall)).first()
        results = self._nearest(
            queries, k, share or 0.0, get_num_partitions(queries.count(), block_size)
        )
        return results.select("query_id", "rank", "vec_id", "score")

    def _nearest(
        self, queries: DataFrame, k: int, share: float, blocks: int
    ) -> DataFrame:
        """Rerank the fraction ``share`` of each shard, chosen by footrule, and keep the top ``k``."""
        block_ids = explode(sequence(lit(0), lit(blocks - 1).cast("long")))
        shard_ids = explode(sequence(lit(0), lit(self.shards - 1).cast("long")))
        vectors = self.vectors.withColumn("block", block_ids)
        queries = queries.withColumn("block", hash_bucket(blocks, "vec_id"))
        queries = queries.withColumn("shard", shard_ids)
        cogrouped = queries.groupBy("shard", "block").cogroup(
            vectors.groupBy("shard", "block")
        )
        candidates = cogrouped.applyInArrow(
            _make_shard_searcher(k, share), _SEARCH_RESULT_SCHEMA
        )
        rank_window = Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
        ranked = candidates.withColumn("rank", row_number().over(rank_window))
        return ranked.where(col("rank") <= k)


def build_permutation_index(
    embeddings: DataFrame,
    pivots: int = 2048,
    prefix_length: int = 96,
    shard_size: int = SHARD_SIZE,
) -> PermutationIndex:
    """Index the ``embedding`` of every ``vec_id`` by its ``prefix_length`` nearest pivots.

    Well-separated pivots are selected from a sample of at most ``SAMPLE_PER_PIVOT * pivots``
    vectors. Rows are skipped if the id is null, or if the vector is null, zero, or contains a null
    or non-finite value. Rows are deduplicated by id, keeping the greatest vector. Other columns are
    ignored.
    """
    valid_vectors = _filter_valid_vectors(embeddings)
    dim_col = size("embedding")
    counts = sorted(valid_vectors.groupBy(dim_col).count().collect()) or [(0, 0)]
    spaces = (
        _build_space(
            valid_vectors.where(dim_col == dim),
            count,
            pivots,
            prefix_length,
            shard_size,
        )
        for dim, count in counts
    )
    return PermutationIndex(tuple(spaces))


def footrule_distances(
    queries: np.ndarray, permutations: np.ndarray
) -> Iterator[np.ndarray]:
    """Yield each query prefix's distance to every permutation prefix, using an inverted index.

    A pivot missing from a prefix is ranked just past its end, so disjoint prefixes have the maximum
    distance. Each shared pivot reduces the distance by twice the smaller of its two weights, where
    a weight is the prefix length minus the pivot's zero-based position.
    """
    num_vectors, length = permutations.shape
    postings = np.argsort(permutations.ravel(), kind="stable")
    posting_counts = np.bincount(permutations.ravel(), minlength=int(queries.max()) + 1)
    posting_lists = np.split(postings // length, np.cumsum(posting_counts))
    posting_weights = np.split(
        (length - postings % length).astype(float), np.cumsum(posting_counts)
    )
    query_weights = np.arange(length, 0, -1.0)
    for pivots in queries.tolist():
        vector_indices = np.concatenate([posting_lists[pivot] for pivot in pivots])
        vector_weights = np.concatenate([posting_weights[pivot] for pivot in pivots])
        overlap = np.minimum(
            vector_weights, np.repeat(query_weights, posting_counts[pivots])
        )
        yield length * (length + 1) - 2 * np.bincount(
            vector_indices, overlap, num_vectors
        )


def _filter_valid_vectors(embeddings: DataFrame) -> DataFrame:
    return select_vectors_by_id(embeddings).where(is_valid_vector(col("embedding")))


def _build_space(
    valid_vectors: DataFrame,
    num_vectors: int,
    pivots: int,
    prefix_length: int,
    shard_size: int,
) -> _Space:
    sample = (
        valid_vectors.orderBy(xxhash64("vec_id"))
        .limit(SAMPLE_PER_PIVOT * pivots)
        .toArrow()
    )
    pivot_vectors = (
        _select_pivots(list_array_to_matrix(sample["embedding"]), pivots)
        if num_vectors
        else np.empty((0, 0))
    )
    prefix_length = min(prefix_length, (len(pivot_vectors) + 1) // 2)
    num_shards = get_num_partitions(num_vectors, shard_size)
    vectors = _with_permutation(valid_vectors, pivot_vectors, prefix_length)
    vectors = store(
        vectors.withColumn("shard", hash_bucket(num_shards, "vec_id")), "permutations"
    )
    return _Space(pivot_vectors, prefix_length, vectors, num_shards)


def _select_pivots(sample: np.ndarray, num_pivots: int) -> np.ndarray:
    """Select unit vectors by farthest-first traversal, so that near-duplicates yield one pivot."""
    sample = to_unit_vectors(sample)
    selected = []
    max_similarity = np.full(len(sample), -np.inf)
    for _ in range(min(num_pivots, len(sample))):
        selected.append(max_similarity.argmin())
        max_similarity = np.maximum(max_similarity, sample @ sample[selected[-1]])
    return sample[selected]


def _with_permutation(
    vectors: DataFrame, pivots: np.ndarray, prefix_length: int
) -> DataFrame:
    def find_nearest_pivots(points: np.ndarray) -> np.ndarray:
        distances = -points @ pivots.T
        nearest = np.argpartition(distances, prefix_length - 1)[:, :prefix_length]
        order = np.argsort(np.take_along_axis(distances, nearest, 1), kind="stable")
        return np.take_along_axis(nearest, order, 1).astype(np.int32)

    @arrow_udf("array<int>")
    def compute_permutation(embeddings: pa.Array) -> pa.Array:
        chunks = np.split(
            to_unit_vectors(list_array_to_matrix(embeddings)),
            range(512, len(embeddings), 512),
        )
        return matrix_to_list_array(
            np.vstack([find_nearest_pivots(points) for points in chunks])
        )

    return vectors.withColumn("permutation", compute_permutation("embedding"))


def _make_shard_searcher(
    k: int, share: float
) -> Callable[[pa.Table, pa.Table], pa.Table]:
    """Build a function that searches one shard for a block of queries.

    ``depth`` is the fraction of the shard that must be reranked to retrieve a result.
    """

    def search(queries: pa.Table, shard: pa.Table) -> pa.Table:
        results = [
            (np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0), np.empty(0))
        ]
        if len(queries) and len(shard):
            results += _search_shard(queries, shard.sort_by("vec_id"), k, share)
        columns = [np.concatenate(column) for column in zip(*results)]
        return pa.table(columns, ["query_id", "vec_id", "score", "depth"])

    return search


def _search_shard(
    queries: pa.Table, shard: pa.Table, k: int, share: float
) -> Iterator[tuple]:
    ids = shard["vec_id"].to_numpy()
    vectors = list_array_to_matrix(shard["embedding"]).astype(np.float64)
    norms = np.hypot.reduce(vectors, axis=1, initial=0)
    rerank_count = min(
        max(round(share * len(ids)), MIN_RERANKED_PER_NEIGHBOUR * k), len(ids)
    )
    for query_id, query, distances in zip(
        queries["vec_id"].to_pylist(),
        list_array_to_matrix(queries["embedding"]).astype(np.float64),
        footrule_distances(
            list_array_to_matrix(queries["permutation"]),
            list_array_to_matrix(shard["permutation"]),
        ),
    ):
        # The footrule only compares directions, so scale by the norm as the inner product does.
        approx_scores = (distances.mean() - distances) * norms
        candidates = np.flatnonzero(
            approx_scores >= np.partition(approx_scores, -rerank_count)[-rerank_count]
        )
        candidates = candidates[ids[candidates] != query_id]
        # Unlike a matrix product, this sums identical vectors the same way, so they tie exactly.
        scores = (vectors.take(candidates, axis=0) * query).sum(axis=1)
        top_k = np.argsort(-scores, kind="stable")[:k]
        approx_ranks = (
            approx_scores[candidates] > approx_scores[candidates[top_k], None]
        ).sum(axis=1)
        yield np.full(len(top_k), query_id), ids[candidates[top_k]], scores[top_k], (
            approx_ranks + 2
        ) / len(ids)
