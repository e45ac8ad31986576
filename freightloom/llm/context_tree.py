"""Context-tree weighting over binary-decomposed bytes (Willems, Shtarkov and Tjalkens, 1995).

A byte is decomposed into eight binary decisions. Each decision, conditioned on the preceding bits,
has a context tree over the preceding bytes. Each node mixes its own Krichevsky-Trofimov (KT)
estimate with the product of its children's probabilities. The model depends only on how often each
byte follows each context, so it is a table of n-gram counts that Spark can aggregate in any order.

An n-gram is encoded as an integer of ``depth + 1`` bytes: the predicted byte is most significant,
followed by the context from newest to oldest. The subtrees below the two most recent bytes are
independent and are rebuilt on executors; their size is bounded by the alphabet, not the corpus.
The top levels above them (``crown``) have fewer than 2**16 nodes.
"""

import math
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql.functions import shiftright

from freightloom.llm.frames import hash_bucket, get_num_partitions

SUBTREE_DEPTH = 2
MAX_DEPTH = 6
GRAMS_PER_TASK = 100_000


class _Sums(NamedTuple):
    """Nodes at one depth, with their bit counts and their children's weighted log probability."""

    node: np.ndarray
    zeros: np.ndarray
    ones: np.ndarray
    log_children: np.ndarray

    def merged(self) -> "_Sums":
        nodes, indices = np.unique(self.node, return_inverse=True)
        return _Sums(nodes, *(np.bincount(indices, column) for column in self[1:]))


class _Level(NamedTuple):
    """Sorted nodes at one depth, with the posterior weight of each node's KT estimate."""

    sums: _Sums
    log_weighted: np.ndarray
    own_weight: np.ndarray

    def parents(self) -> _Sums:
        return self.sums._replace(
            node=self.sums.node >> 8, log_children=self.log_weighted
        ).merged()

    def mix(
        self, nodes: np.ndarray, bits: np.ndarray, child_probs: np.ndarray
    ) -> np.ndarray:
        """Return each bit's probability by mixing its node's KT estimate with ``child_probs``."""
        known_nodes, zeros, ones, _ = self.sums
        if not len(known_nodes):
            return child_probs
        idx = np.minimum(np.searchsorted(known_nodes, nodes), len(known_nodes) - 1)
        estimate = (np.where(bits, ones[idx], zeros[idx]) + 0.5) / (
            ones[idx] + zeros[idx] + 1
        )
        weight = self.own_weight[idx] * (known_nodes[idx] == nodes)
        return weight * estimate + (1 - weight) * child_probs


@dataclass(frozen=True)
class ContextTree:
    """A materialised n-gram table (``key``, ``count``) and the top tree levels derived from it."""

    counts: DataFrame
    depth: int
    crown: tuple[_Level, _Level]

    @staticmethod
    def from_counts(counts: DataFrame, depth: int) -> "ContextTree":
        """Compute subtree weights on executors, then build the top levels from their sums."""

        def aggregate_subtrees(grams: pa.Table) -> pa.Table:
            parent_sums = [
                _build_subtree_levels(grams, depth, bit)[-1].parents()
                for bit in range(8)
            ]
            return pa.concat_tables(pa.table(sums._asdict()) for sums in parent_sums)

        num_buckets = get_num_partitions(counts.count(), GRAMS_PER_TASK)
        partial_sums = _group_by_subtree(counts, depth, num_buckets).applyInArrow(
            aggregate_subtrees,
            "node long, zeros double, ones double, log_children double",
        )
        totals = (
            partial_sums.groupBy("node")
            .sum(*_Sums._fields[1:])
            .toArrow()
            .sort_by("node")
        )
        below_root = _build_weighted_level(
            _Sums(*(column.to_numpy() for column in totals.columns))
        )
        return ContextTree(
            counts, depth, (below_root, _build_weighted_level(below_root.parents()))
        )

    def log_chances(self, grams: DataFrame) -> DataFrame:
        """Return the predicted byte's log10 probability as ``value`` for each distinct ``key``.

        N-grams that were not seen in training are scored too.
        """
        depth, top_levels = self.depth, self.crown

        def predict(queries: pa.Table, counts: pa.Table) -> pa.Table:
            keys = np.sort(queries["key"].to_numpy())
            log_probs = np.zeros(len(keys))
            for bit in range(8 if len(keys) else 0):
                nodes, bits = _get_leaves_and_bits(keys, depth, bit)
                probs = np.full(len(keys), 0.5)
                for height, level in enumerate(
                    [*_build_subtree_levels(counts, depth, bit), *top_levels]
                ):
                    probs = level.mix(nodes >> 8 * height, bits, probs)
                log_probs += np.log10(probs)
            return pa.table({"key": keys, "value": log_probs})

        num_buckets = get_num_partitions(
            self.counts.count() + grams.count(), GRAMS_PER_TASK
        )
        queries, counts = (
            _group_by_subtree(df, depth, num_buckets) for df in (grams, self.counts)
        )
        return queries.cogroup(counts).applyInArrow(predict, "key long, value double")


def _group_by_subtree(grams: DataFrame, depth: int, num_buckets: int) -> GroupedData:
    subtree_key = shiftright("key", 8 * (depth - SUBTREE_DEPTH)) % 256**SUBTREE_DEPTH
    # Create new column references so that a DataFrame can be cogrouped with a subset of itself.
    grams = grams.toDF(*grams.columns)
    return grams.withColumn("task", hash_bucket(num_buckets, subtree_key)).groupBy(
        "task"
    )


def _get_leaves_and_bits(
    grams: np.ndarray, depth: int, bit: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each n-gram's leaf node and bit value for position ``bit`` of the predicted byte."""
    with_sentinel = 256 | grams >> 8 * depth
    leaves = (with_sentinel >> 8 - bit) << 8 * depth | grams % 256**depth
    return leaves, (with_sentinel >> 7 - bit) & 1


def _build_subtree_levels(grams: pa.Table, depth: int, bit: int) -> list[_Level]:
    """Build the tree levels for one bit position, from the leaves up to ``SUBTREE_DEPTH``."""
    counts = grams["count"].to_numpy()
    nodes, bits = _get_leaves_and_bits(grams["key"].to_numpy(), depth, bit)
    leaves = _Sums(
        nodes, counts * (1 - bits), counts * bits, np.zeros(len(nodes))
    ).merged()
    levels = [_Level(leaves, _kt_log_probability(leaves), np.ones(len(leaves.node)))]
    for _ in range(depth - SUBTREE_DEPTH):
        levels.append(_build_weighted_level(levels[-1].parents()))
    return levels


def _build_weighted_level(sums: _Sums) -> _Level:
    log_kt = _kt_log_probability(sums)
    log_total = np.logaddexp(log_kt, sums.log_children)
    return _Level(sums, log_total - math.log(2), np.exp(log_kt - log_total))


def _kt_log_probability(sums: _Sums) -> np.ndarray:
    """Return the Krichevsky-Trofimov log probability of the bits observed at each node."""
    log_numerator = _log_gamma(sums.zeros + 0.5) + _log_gamma(sums.ones + 0.5)
    return log_numerator - _log_gamma(sums.zeros + sums.ones + 1) - math.log(math.pi)


def _log_gamma(values: np.ndarray) -> np.ndarray:
    distinct = np.unique(values)
    return np.array([*map(math.lgamma, distinct.tolist())])[
        np.searchsorted(distinct, values)
    ]
