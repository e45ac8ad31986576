"""Pack document pieces into as few fixed-length training sequences as possible.

Pieces are hash-partitioned into shards of bounded size, so every shard has the length distribution
of the whole corpus. Each shard is packed with best-fit decreasing. A local search then swaps pieces
between underfull bins whenever that increases the sum of squared bin loads, which concentrates the
load in the fuller bins so that others can be emptied.
"""

from collections import defaultdict
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    concat,
    isnotnull,
    lit,
    sort_array,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.types import StructType

from freightloom.llm.frames import hash_bucket, get_num_partitions, store
from freightloom.operators.lookup import lookup

PIECES_PER_SHARD = 8192
MAX_SWEEPS = 30

# Up to this many duplicates of a piece share a shard. Larger groups are salted by file position.
COPIES_PER_SHARD = 16

_PIECE_KEY_COLUMNS = ["doc_id", "piece", "length"]

# The indices of the pieces in each bin.
Bins = list[list[int]]


def pack_pieces(
    pieces: DataFrame, capacity: int, pieces_per_shard: int = PIECES_PER_SHARD
) -> DataFrame:
    """Assign every piece a ``sequence_id`` and an ``offset``, packing contiguously from 0.

    Pieces have a ``doc_id``, a ``piece`` number and a ``length`` from 1 to ``capacity``, as returned
    by ``tokenize_into_pieces``. Other columns pass through, but the two output columns are replaced
    if present. Duplicate rows are each packed. Sharding costs less than one sequence per shard.
    """
    pieces = pieces.drop("sequence_id", "offset")
    piece_hash = xxhash64(*_PIECE_KEY_COLUMNS).alias("identity")
    stored = store(pieces.select(piece_hash, struct("*").alias("row")), "pieces")
    num_shards = get_num_partitions(stored.count(), pieces_per_shard)
    hot_keys = stored.groupBy("identity").count().where(col("count") > COPIES_PER_SHARD)
    salted = stored.withColumn(
        "place", xxhash64("_metadata.file_name", "_metadata.row_index")
    )
    salted = lookup(
        salted, store(hot_keys, "crowds"), ["identity"], row_id="place", how="left"
    )
    shard = hash_bucket(num_shards, "identity", when(isnotnull("count"), col("place")))

    def pack_group(key: tuple[pa.Scalar, ...], group: pa.Table) -> pa.Table:
        rows = pa.Table.from_struct_array(group["row"])
        rows = rows.sort_by([(name, "ascending") for name in _PIECE_KEY_COLUMNS])
        lengths = rows["length"].to_pylist()
        sequence_ids, offsets = np.empty((2, len(lengths)), np.int64)
        for bin_id, bin_pieces in enumerate(pack_shard(lengths, capacity)):
            offset = 0
            for piece in bin_pieces:
                sequence_ids[piece], offsets[piece] = bin_id, offset
                offset += lengths[piece]
        rows = rows.append_column(
            "sequence_id", pa.array(sequence_ids * num_shards + key[0].as_py())
        )
        return rows.append_column("offset", pa.array(offsets))

    schema = StructType([*pieces.schema.toNullable()]).add("sequence_id", "long")
    sharded = salted.select(shard.alias("shard"), "row").groupBy("shard")
    return sharded.applyInArrow(pack_group, schema.add("offset", "long"))


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Build one row per sequence: concatenated ``ids``, per-piece ``doc_ids`` and ``offsets``."""
    parts = sort_array(collect_list(struct("offset", "doc_id", "ids")))
    token_ids = aggregate("parts.ids", lit(b""), lambda acc, ids: concat(acc, ids))
    return (
        packed.groupBy("sequence_id")
        .agg(parts.alias("parts"))
        .select(
            "sequence_id",
            token_ids.alias("ids"),
            col("parts.doc_id").alias("doc_ids"),
            col("parts.offset").alias("offsets"),
        )
    )


def pack_shard(lengths: list[int], capacity: int) -> Bins:
    """Pack one shard, stopping at the bin count lower bound, a local optimum or ``MAX_SWEEPS``."""
    if not all(length and 0 < length <= capacity for length in lengths):
        raise ValueError(f"Every piece must have a length from 1 to {capacity}.")
    bins = best_fit_decreasing(lengths, capacity)
    min_bins = -(-sum(lengths) // capacity)
    for _ in range(MAX_SWEEPS):
        if len(bins) == min_bins or not _run_swap_sweep(bins, lengths, capacity):
            break
        bins = [bin_pieces for bin_pieces in bins if bin_pieces]
    return bins


def best_fit_decreasing(lengths: list[int], capacity: int) -> Bins:
    """Assign each piece, longest first, to the bin with the least free space that can hold it."""
    bins, bins_by_gap = [], defaultdict(list)
    gap_mask = 0  # Bit g is set while some bin has exactly g free capacity.
    for piece in sorted(range(len(lengths)), key=lengths.__getitem__, reverse=True):
        length = lengths[piece]
        if fit_mask := gap_mask >> length:
            gap = length + (fit_mask & -fit_mask).bit_length() - 1
            bin_pieces = bins_by_gap[gap].pop()
            if not bins_by_gap[gap]:
                gap_mask ^= 1 << gap
        else:
            gap, bin_pieces = capacity, []
            bins.append(bin_pieces)
        bin_pieces.append(piece)
        bins_by_gap[gap - length].append(bin_pieces)
        gap_mask |= 1 << (gap - length)
    return bins


def _get_swap_candidates(
    bin_pieces: list[int], lengths: list[int]
) -> dict[int, tuple[int, ...]]:
    """Return subsets of zero, one or two pieces that a bin can swap out, keyed by total length."""
    pieces_by_length = defaultdict(list)
    for piece in bin_pieces:
        pieces_by_length[lengths[piece]].append(piece)
    candidates = [piece for group in pieces_by_length.values() for piece in group[:2]]
    pairs = {lengths[i] + lengths[j]: (i, j) for i, j in combinations(candidates, 2)}
    return {0: ()} | pairs | {lengths[piece]: (piece,) for piece in candidates}


def _run_swap_sweep(bins: Bins, lengths: list[int], capacity: int) -> bool:
    """Apply the best swaps for each underfull bin, emptiest first. Return whether any were made."""
    loads = np.array(
        [sum(lengths[piece] for piece in bin_pieces) for bin_pieces in bins]
    )
    underfull = [
        bin_id
        for bin_id in np.argsort(loads, kind="stable")
        if loads[bin_id] < capacity
    ]
    candidates = [
        (bin_id, size, subset)
        for bin_id in underfull
        for size, subset in _get_swap_candidates(bins[bin_id], lengths).items()
    ]
    candidate_bins, candidate_sizes = np.array(
        [candidate[:2] for candidate in candidates]
    ).T
    receiver_loads = loads[candidate_bins]
    free_space = capacity - receiver_loads
    exhausted_states = set()
    for donor in underfull:
        while 0 < loads[donor] < capacity:
            donor_candidates = _get_swap_candidates(bins[donor], lengths)
            if (state := (loads[donor], *donor_candidates)) in exhausted_states:
                break
            deltas = np.array(list(donor_candidates))[:, None] - candidate_sizes
            send_idx, receive_idx = np.nonzero((deltas > 0) & (deltas <= free_space))
            deltas = deltas[send_idx, receive_idx]
            gains = (
                deltas
                * (receiver_loads[receive_idx] + deltas - loads[donor])
                * (candidate_bins[receive_idx] != donor)
            )
            if gains.max(initial=0) <= 0:
                exhausted_states.add(state)
                break
            best = gains.argmax()
            sent, (receiver, _, received) = (
                list(donor_candidates.values())[send_idx[best]],
                candidates[receive_idx[best]],
            )
            for bin_id, removed, added in (
                (donor, sent, received),
                (receiver, received, sent),
            ):
                bins[bin_id] = [
                    piece for piece in bins[bin_id] if piece not in removed
                ] + list(added)
                loads[bin_id] = sum(lengths[piece] for piece in bins[bin_id])
                free_space[candidate_bins == bin_id] = (
                    0  # This bin's candidates are stale until the next sweep.
                )
    return not free_space.all()
