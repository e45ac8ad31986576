"""Distributed connected components using star contraction."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, count, greatest, least, posexplode

from freightloom.llm.frames import store

EDGES_PER_CONTRACTION = 500_000

_EDGE_SCHEMA = "node long, component_id long"


def connected_components(links: DataFrame) -> DataFrame:
    """Map each ``node`` in a two-column edge list to ``component_id``, its smallest reachable node.

    The smallest node of each component is omitted. Each iteration replaces every edge's smaller
    endpoint with that endpoint's smallest neighbour, then contracts bounded batches of edges into
    stars. Path lengths at least halve per iteration, and no task ever holds all the edges of a
    high-degree node.
    """
    id_cols = links.columns
    edges = links.select(
        greatest(*id_cols).alias("node"), least(*id_cols).alias("component_id")
    )
    while True:
        # Sort so that the batches, and therefore the stars, are deterministic across task retries.
        contracted = edges.sortWithinPartitions(edges.columns).mapInArrow(
            _contract_edges, _EDGE_SCHEMA
        )
        repartitioned = contracted.repartition("node").sortWithinPartitions("node")
        edges = store(
            repartitioned.mapInArrow(_contract_edges, _EDGE_SCHEMA), "components"
        )
        if _is_star_forest(edges):
            return edges
        min_neighbours = (
            edges.groupBy("node")
            .agg(F.min("component_id"))
            .toDF("component_id", "lowest")
        )
        # Spark splits skewed join partitions only if both sides come directly from a shuffle.
        edges = edges.join(
            min_neighbours.hint("rebalance"), "component_id", "left"
        ).select("node", coalesce("lowest", "component_id").alias("component_id"))


def with_component_id(rows: DataFrame, node: str, components: DataFrame) -> DataFrame:
    """Add ``component_id`` using ``node`` as the join key; isolated nodes get their own id."""
    joined = rows.join(components.withColumnRenamed("node", node), node, "left")
    return joined.withColumn("component_id", coalesce("component_id", node))


def union_edges(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    """Add edges to a union-find array in place; each node points to its set's smallest node."""
    while len(left):
        left, right = roots[left], roots[right]
        is_disjoint = left != right
        left = left[is_disjoint]
        right = right[is_disjoint]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots[:] = grandparents


def _contract_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    pending = []
    for batch in batches:
        pending.append(batch)
        if sum(map(len, pending)) >= EDGES_PER_CONTRACTION:
            yield _to_star_edges(pa.concat_batches(pending))
            pending = []
    if pending:
        yield _to_star_edges(pa.concat_batches(pending))


def _to_star_edges(edges: pa.RecordBatch) -> pa.RecordBatch:
    endpoints = np.concatenate(
        [column.to_numpy() for column in edges.columns], dtype=np.int64
    )
    ids, indices = np.unique(endpoints, return_inverse=True)
    roots = np.arange(len(ids))
    union_edges(roots, *indices.reshape(2, -1))
    is_leaf = ids[roots] != ids
    return pa.record_batch({"node": ids[is_leaf], "component_id": ids[roots[is_leaf]]})


def _is_star_forest(edges: DataFrame) -> bool:
    """Check whether every node with an edge to a smaller node has degree 1."""
    endpoints = edges.select(
        posexplode(array("node", "component_id")).alias("side", "end")
    )
    degrees = endpoints.groupBy("end").agg(
        F.min("side").alias("side"), count("side").alias("degree")
    )
    return degrees.where("side = 0 AND degree > 1").isEmpty()
