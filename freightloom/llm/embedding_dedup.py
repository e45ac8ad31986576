"""Near-duplicate detection for embeddings, using one HNSW graph per shard.

Identical vectors are deduplicated, and each label's distinct vectors are hash-partitioned into
shards of bounded size. Every shard is queried with its own vectors and those of all later shards,
so each shard pair is processed once. For each shard pair, the beam width grows until a recall check
against brute force passes, and candidates are verified in double precision. The search emits link
counts and a spanning forest, never the matching pairs themselves.
"""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    explode,
    first,
    isnotnull,
    lit,
    md5,
    sequence,
    size,
    struct,
    to_json,
    unhex,
)
from pyspark.sql.types import ArrayType, IntegerType, StructType

from freightloom.llm.arrays import (
    to_list_array,
    list_array_to_matrix,
    lengths_to_offsets,
    from_list_array,
    mix64,
)
from freightloom.llm.components import (
    connected_components,
    union_edges,
    with_component_id,
)
from freightloom.llm.frames import hash_bucket, store, stores_only_result
from freightloom.llm.hnsw import INSERT_BATCH_SIZE, DEGREE, HnswGraph, build_graph
from freightloom.llm.vectors import (
    to_unit_vectors,
    is_valid_vector,
    select_vectors_by_id,
    rescale_vectors,
)
from freightloom.operators.lookup import lookup

SHARD_SIZE = 8192

INITIAL_BEAM_WIDTH = 8
# If recall is still too low at this beam width, fall back to brute force, which is then cheaper.
WIDEST_BEAM = 128
RECALL_SAMPLE_SIZE = 128

# A vector becomes a follower of a graph node within this multiple of the link threshold angle.
FOLLOWER_ANGLE_FACTOR = 2


@stores_only_result
def embedding_components(
    embeddings: DataFrame,
    min_cosine: float = 0.98,
    min_recall: float = 0.99,
    shard_size: int = SHARD_SIZE,
) -> DataFrame:
    """Group near-duplicate embeddings into connected components.

    Returns ``vec_id``, ``n_links``, ``component_id`` (the smallest id in the component) and
    ``kept`` (true for the row with that id).

    Two rows are linked if they have the same non-null ``label`` and their ``embedding`` values have
    the same dimension and a cosine similarity of at least ``min_cosine``. There are no false
    positives, and the search is tuned on samples to reach ``min_recall``.

    Null vectors, zero vectors and vectors with null or non-finite elements are never linked. Rows
    with a null id are dropped, and duplicate ids are resolved by keeping the greatest vector. Other
    columns are ignored.
    """
    vectors = select_vectors_by_id(embeddings, "label")
    is_valid = isnotnull("label") & is_valid_vector(col("embedding"))
    fingerprint = unhex(md5(to_json(struct("label", "embedding")))).alias("fingerprint")
    valid_vectors = vectors.where(is_valid).select("*", fingerprint)
    distinct_vectors = valid_vectors.groupBy("fingerprint").agg(
        F.min("vec_id").alias("first"),
        count("vec_id").alias("copies"),
        first("embedding").alias("embedding"),
        first(to_json(struct("label", size("embedding")))).alias("space"),
    )
    distinct_vectors = store(distinct_vectors, "distinct-vectors")
    graphs = store(
        _build_shard_graphs(distinct_vectors, min_cosine, shard_size), "graphs"
    )
    matches = store(_search_shard_pairs(graphs, min_cosine, min_recall), "vector-links")
    components = connected_components(matches.select("first", "root"))
    link_counts = matches.groupBy("first").agg(F.sum("links").alias("links"))

    n_links = (coalesce("links", lit(0)) + col("copies") - 1).alias("n_links")
    groups = with_component_id(
        distinct_vectors.join(link_counts, "first", "left"), "first", components
    )
    groups = store(
        groups.select("fingerprint", n_links, "component_id"), "vector-classes"
    )
    clustered = lookup(valid_vectors, groups, ["fingerprint"], row_id="vec_id")
    clustered = clustered.select("vec_id", "n_links", "component_id")
    result = clustered.union(
        vectors.where(~is_valid).select("vec_id", lit(0), "vec_id")
    )
    return result.withColumn("kept", col("vec_id") == col("component_id"))


def _build_shard_graphs(
    distinct_vectors: DataFrame, min_cosine: float, shard_size: int
) -> DataFrame:
    """Build an HNSW graph per shard, adding ``shard``, ``node``, ``leader`` and ``links`` columns.

    ``links`` has ``DEGREE`` slots for each layer that contains the node, bottom layer first.
    """

    def index_shard(rows: pa.Table) -> pa.Table:
        rows = rows.take(np.argsort(mix64(rows["first"].to_numpy())))
        points = to_unit_vectors(list_array_to_matrix(rows["embedding"]))
        graph = build_graph(
            points, _scale_cosine_angle(min_cosine, FOLLOWER_ANGLE_FACTOR)
        )
        layers = graph.layers[::-1]
        node_ids = np.concatenate([np.arange(len(layer)) for layer in layers])
        links = np.concatenate(layers)[np.argsort(node_ids, kind="stable")].ravel()
        return (
            rows.append_column("node", pa.array(np.arange(len(rows))))
            .append_column("leader", pa.array(graph.leaders))
            .append_column(
                "links",
                to_list_array(
                    links, lengths_to_offsets(np.bincount(node_ids) * DEGREE)
                ),
            )
        )

    shard_counts = distinct_vectors.groupBy("space").agg(
        ceil(count("first") / shard_size).alias("shards")
    )
    vectors = lookup(
        distinct_vectors.drop("fingerprint"),
        store(shard_counts, "spaces"),
        ["space"],
        row_id="first",
    )
    vectors = vectors.withColumn("shard", hash_bucket(col("shards"), "first"))
    schema = StructType([*vectors.schema]).add("node", "long").add("leader", "long")
    schema.add("links", ArrayType(IntegerType()))
    return vectors.groupBy("space", "shard").applyInArrow(index_shard, schema)


def _search_shard_pairs(
    graphs: DataFrame, min_cosine: float, min_recall: float
) -> DataFrame:
    """Return each linked vector's ``links`` count and union-find ``root`` for each shard pair."""

    def search_pair(
        key: tuple[pa.Scalar, ...], index_rows: pa.Table, query_rows: pa.Table
    ) -> pa.Table:
        if not len(index_rows) or not len(query_rows):
            return pa.table(
                dict.fromkeys(["first", "root", "links"], np.empty(0, np.int64))
            )
        shard = _Shard(index_rows.sort_by("node"), min_cosine)
        return shard.links_with(
            query_rows.sort_by("node"), min_recall, is_own=key[1] == key[2]
        )

    query_shard = explode(sequence("host", col("shards") - 1))
    index_shard = explode(sequence(lit(0), "guest"))
    index_side = graphs.withColumnRenamed("shard", "host").withColumn(
        "guest", query_shard
    )
    query_side = graphs.drop("leader", "links").withColumnRenamed("shard", "guest")
    query_side = query_side.toDF(*query_side.columns).withColumn("host", index_shard)
    group_keys = ["space", "host", "guest"]
    shard_pairs = index_side.groupBy(group_keys).cogroup(query_side.groupBy(group_keys))
    return shard_pairs.applyInArrow(search_pair, "first long, root long, links long")


def _scale_cosine_angle(cosine: float, factor: int) -> float:
    """Return the cosine after scaling the angle by ``factor``, capping the angle at pi."""
    return math.cos(min(factor * math.acos(cosine), math.pi))


class _Shard:
    """The rows of one shard, sorted by node, and their HNSW graph."""

    def __init__(self, rows: pa.Table, min_cosine: float) -> None:
        self._rows, self._min_cosine = rows, min_cosine
        self._vectors = rescale_vectors(list_array_to_matrix(rows["embedding"]))
        self._norms = np.linalg.norm(self._vectors, axis=1)
        links, offsets = from_list_array(rows["links"])
        adjacency = links.reshape(-1, DEGREE)
        layer_counts = np.diff(offsets) // DEGREE
        starts = offsets[:-1] // DEGREE
        layers = [
            adjacency[starts[layer_counts > level] + level]
            for level in range(layer_counts.max())
        ]
        self._graph = HnswGraph(
            to_unit_vectors(self._vectors), layers[::-1], rows["leader"].to_numpy()
        )

    def links_with(
        self, query_rows: pa.Table, min_recall: float, is_own: bool
    ) -> pa.Table:
        """Search this shard for matches to ``query_rows``, counting each link at both endpoints."""
        queries = rescale_vectors(list_array_to_matrix(query_rows["embedding"]))
        beam_width = self._audited_beam(queries, min_recall)
        ids, copy_counts = (
            np.concatenate([self._rows[name].to_numpy(), query_rows[name].to_numpy()])
            for name in ("first", "copies")
        )
        roots = np.arange(len(ids))
        link_counts = np.zeros(len(ids), np.int64)
        for batch in np.split(
            np.arange(len(queries)),
            range(INSERT_BATCH_SIZE, len(queries), INSERT_BATCH_SIZE),
        ):
            is_candidate = self._candidates(queries[batch], beam_width)
            if is_own:
                is_candidate |= self._graph.leaders == self._graph.leaders[batch, None]
                is_candidate &= np.arange(len(self._rows)) < batch[:, None]
            candidates = np.flatnonzero(is_candidate.any(axis=0))
            rows, columns = np.nonzero(
                is_candidate[:, candidates]
                & self._are_linked(queries[batch], candidates)
            )
            query_nodes = batch[rows] + len(self._rows)
            index_nodes = candidates[columns]
            np.add.at(link_counts, query_nodes, copy_counts[index_nodes])
            np.add.at(link_counts, index_nodes, copy_counts[query_nodes])
            union_edges(roots, query_nodes, index_nodes)
        return pa.table(
            {"first": ids, "root": ids[roots], "links": link_counts}
        ).filter(link_counts > 0)

    def _candidates(self, queries: np.ndarray, beam_width: int | None) -> np.ndarray:
        """Return a query-by-row mask of rows whose leader was found close enough to allow a link.

        If ``beam_width`` is None, every row is a candidate.
        """
        is_candidate = np.full((len(queries), len(self._rows)), beam_width is None)
        if beam_width:
            nodes, cosines = self._graph.search(to_unit_vectors(queries), beam_width)
            in_range = (
                cosines
                >= _scale_cosine_angle(self._min_cosine, FOLLOWER_ANGLE_FACTOR + 1)
                - 1e-4
            )
            is_candidate[np.nonzero(in_range)[0], nodes[in_range]] = True
        return is_candidate.take(self._graph.leaders, axis=1)

    def _are_linked(self, queries: np.ndarray, rows: np.ndarray | slice) -> np.ndarray:
        norm_products = np.outer(np.linalg.norm(queries, axis=1), self._norms[rows])
        return queries @ self._vectors[rows].T / norm_products >= self._min_cosine

    def _audited_beam(self, queries: np.ndarray, min_recall: float) -> int | None:
        """Return the smallest beam width that reaches ``min_recall`` on a sample, or None.

        Few real queries have any links, so the sample also includes shard vectors perturbed to just
        within the similarity threshold. These are the hardest links to find.
        """
        rng = np.random.default_rng(0)
        points = rng.choice(self._graph.points, RECALL_SAMPLE_SIZE)
        noise = to_unit_vectors(rng.normal(size=points.shape))
        perturbed = points + 0.99 * math.sin(math.acos(self._min_cosine)) * noise
        sample = np.vstack([rng.choice(queries, RECALL_SAMPLE_SIZE), perturbed])
        ground_truth = self._are_linked(sample, slice(None))
        sample = sample[ground_truth.any(axis=1)]
        ground_truth = ground_truth[ground_truth.any(axis=1)]
        beam_width = INITIAL_BEAM_WIDTH
        while beam_width <= WIDEST_BEAM and len(sample):
            recalls = (self._candidates(sample, beam_width) & ground_truth).sum(
                axis=1
            ) / ground_truth.sum(axis=1)
            if recalls.mean() >= min_recall:
                return beam_width
            beam_width *= 2
        return None
