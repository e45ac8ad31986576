"""Collinear chaining and alignment of the seed matches between two sequences of words."""

from bisect import bisect_right
from collections.abc import Iterator, Sequence
from difflib import SequenceMatcher
from itertools import compress, count, pairwise, product, starmap
from operator import ne
from typing import NamedTuple, TypeVar

import numpy as np

# Gap penalty per word that a chain skips in either sequence. A matched word scores 1.
GAP_COST = 0.125

# X-drop threshold: an alignment stops once it falls this many edit penalties below its best score.
MAX_CONSECUTIVE_EDITS = 10

# Largest gap, in edits, that an alignment can be extended across at either end. The matched words
# on each side of the gap must outnumber its edits.
MAX_EDITS_AT_EDGE = 3


class Match(NamedTuple):
    """A match of ``length`` words at ``start`` in a document and ``source_start`` in its source."""

    start: int
    source_start: int
    length: int

    @property
    def end(self) -> int:
        return self.start + self.length

    @property
    def source_end(self) -> int:
        return self.source_start + self.length


class Passage(NamedTuple):
    """An aligned span of a document. ``identity`` is ``matches / (matches + edits)``."""

    start: int
    end: int
    source_start: int
    identity: float

    def shifted(self, offset: int, source_offset: int) -> "Passage":
        """Return a copy shifted by the given word offsets in the document and its source."""
        start, end, source_start, identity = self
        return Passage(
            start + offset, end + offset, source_start + source_offset, identity
        )


Span = TypeVar("Span", Match, Passage)


class _MaxFenwickTree:
    """A 1-indexed Fenwick tree for prefix-maximum queries over ``(score, match index)`` entries."""

    def __init__(self, places: int) -> None:
        self._nodes = [(-np.inf, -1)] * (places + 1)

    def offer(self, idx: int, entry: tuple[float, int]) -> None:
        while idx < len(self._nodes):
            self._nodes[idx] = max(self._nodes[idx], entry)
            idx += idx & -idx

    def up_to(self, idx: int) -> tuple[float, int]:
        best = self._nodes[0]
        while idx:
            best = max(best, self._nodes[idx])
            idx -= idx & -idx
        return best


def merge_seeds(
    starts: np.ndarray, source_starts: np.ndarray, k: int, step: int
) -> list[Match]:
    """Merge ``k``-word seeds at most ``step`` apart on a diagonal into matches sorted by start."""
    diagonals = source_starts - starts
    order = np.lexsort((starts, diagonals))
    starts = starts[order]
    diagonals = diagonals[order]
    (breaks,) = (
        (diagonals[1:] != diagonals[:-1]) | (starts[1:] - starts[:-1] > step)
    ).nonzero()
    matches = []
    for prev_last, last in pairwise([-1, *breaks.tolist(), len(starts) - 1]):
        start = starts.item(prev_last + 1)
        matches.append(
            Match(start, start + diagonals.item(last), starts.item(last) - start + k)
        )
    return sorted(matches)


def select_covering_spans(spans: Sequence[Span], k: int = 1) -> list[Span]:
    """Select a minimal subset of spans covering the same k-grams. Input must be sorted by start."""
    selected = []
    for span in spans:
        if not selected or span.end > selected[-1].end:
            if len(selected) > 1 and span.start + k - 1 <= selected[-2].end:
                selected.pop()
            selected.append(span)
    return selected


def merge_passages(
    passages: Sequence[Passage], words: np.ndarray, source: np.ndarray, k: int
) -> list[Passage]:
    """Merge passages from one source into fewer, longer ones that cover the same k-grams.

    Every occurrence of a repeated phrase aligns with its first occurrence in the source. An exact
    passage is therefore extended over overlapping ones while the source still matches exactly.
    """
    merged = []
    for passage in sorted(passages, key=lambda p: (p.start, -p.end, -p.identity, p)):
        if merged and (last := merged[-1]).end >= passage.end:
            continue
        if merged and last.identity == 1 and passage.start + k - 1 <= last.end:
            source_suffix = source[last.source_start + last.end - last.start :]
            if (
                end := last.end
                + _common_prefix_length(words[last.end :], source_suffix)
            ) >= passage.end:
                passage = merged.pop()._replace(end=end)
        merged.append(passage)
    return select_covering_spans(merged, k)


def chain_scores(matches: Sequence[Match]) -> tuple[list[float], list[int]]:
    """Return the best score of a chain ending at each match, and each match's predecessor index.

    ``matches`` must be sorted by start. The gap cost separates into one term per match, so a sweep
    over the document can index finished matches in a Fenwick tree by their end in the source.
    This takes O(n log n) overall.
    """
    source_ends = sorted({match.source_end for match in matches})
    tree = _MaxFenwickTree(len(source_ends))
    pending = sorted(range(len(matches)), key=lambda idx: -matches[idx].end)
    scores, predecessors = [], []
    for match in matches:
        while (finished := matches[pending[-1]]).end <= match.start:
            idx = pending.pop()
            adjusted_score = scores[idx] + GAP_COST * (
                finished.end + finished.source_end
            )
            tree.offer(
                bisect_right(source_ends, finished.source_end), (adjusted_score, idx)
            )
        adjusted_score, idx = tree.up_to(bisect_right(source_ends, match.source_start))
        prefix_score = adjusted_score - GAP_COST * (match.start + match.source_start)
        scores.append(match.length + max(prefix_score, 0))
        predecessors.append(idx if prefix_score > 0 else -1)
    return scores, predecessors


def chains(matches: Sequence[Match], max_gap: int) -> Iterator[list[Match]]:
    """Partition matches into chains, highest score first, splitting at gaps above ``max_gap``."""
    scores, predecessors = chain_scores(matches)
    unused = set(range(len(matches)))
    for idx in sorted(unused, key=lambda idx: -scores[idx]):
        chain = []
        while idx in unused and (
            not chain or _gap_edits(matches[idx], chain[-1]) <= max_gap
        ):
            unused.remove(idx)
            chain.append(matches[idx])
            idx = predecessors[idx]
        if chain:
            yield chain[::-1]


def align(
    words: np.ndarray,
    source: np.ndarray,
    chain: Sequence[Match],
    min_identity: float,
    min_words: int = 0,
) -> Iterator[Passage]:
    """Yield the best local alignments along a chain, extended into the surrounding words.

    The edit penalty is chosen so that any passage with a positive score meets ``min_identity``.
    A passage shorter than ``min_words`` is extended at the expense of its score, provided that it
    still meets ``min_identity``.
    """
    penalty = min_identity / (1 - min_identity)
    blocks = list(_find_matching_blocks(words.tolist(), source.tolist(), chain))
    first, emitted_head, emitted_tail = 0, 0, -1
    while first < len(blocks):
        matched, edits = blocks[first].length, 0
        best_score, last = matched, first
        for idx in range(first + 1, len(blocks)):
            edits += _gap_edits(blocks[idx - 1], blocks[idx])
            if matched - penalty * edits < max(
                0, best_score - penalty * MAX_CONSECUTIVE_EDITS
            ):
                break
            matched += blocks[idx].length
            if (score := matched - penalty * edits) > best_score:
                best_score, last = score, idx
        head, tail, identity = _extend_alignment(blocks, first, last, min_identity)
        if blocks[tail].end - blocks[head].start < min_words and best_score > 1:
            candidates = _extend_to_min_length(
                blocks, first, last, min_identity, min_words
            )
            identity, head, tail = max(candidates, default=(identity, head, tail))
        if tail > emitted_tail or head < emitted_head:
            yield Passage(
                blocks[head].start,
                blocks[tail].end,
                blocks[head].source_start,
                identity,
            )
            emitted_head, emitted_tail = head, tail
        first = last + 1


def _extend_alignment(
    blocks: Sequence[Match], first: int, last: int, min_identity: float
) -> tuple[int, int, float]:
    """Extend an alignment at both ends and return its first and last block indices and identity.

    An edit near the edge of a passage has too few matches beyond it to offset its penalty. Leaving
    them out would miss a fragment of the passage or put the rest below the minimum length.
    """
    core = blocks[first : last + 1]
    matched = sum(block.length for block in core)
    edits = sum(starmap(_gap_edits, pairwise(core)))
    ends = {-1: first, 1: last}
    for step in ends:
        while 0 <= (idx := ends[step] + step) < len(blocks):
            gap = _gap_edits(*sorted([blocks[ends[step]], blocks[idx]]))
            length = blocks[idx].length
            identity = (matched + length) / (matched + length + edits + gap)
            if (
                gap > MAX_EDITS_AT_EDGE
                or gap >= min(length, matched)
                or identity < min_identity
            ):
                break
            ends[step], matched, edits = idx, matched + length, edits + gap
    return ends[-1], ends[1], matched / (matched + edits)


def _extend_to_min_length(
    blocks: Sequence[Match], first: int, last: int, min_identity: float, min_words: int
) -> Iterator[tuple[float, int, int]]:
    """Yield the extensions of an alignment that meet ``min_words`` and ``min_identity``.

    Each is a tuple of identity, first block index and last block index.
    """

    def extend(end: int, step: int) -> Iterator[tuple[int, int, int]]:
        matched = edits = 0
        yield end, matched, edits
        while 0 <= end + step < len(blocks) and matched + edits < min_words:
            if (
                gap := _gap_edits(*sorted([blocks[end], blocks[end + step]]))
            ) > MAX_CONSECUTIVE_EDITS:
                return
            end, matched, edits = (
                end + step,
                matched + blocks[end + step].length,
                edits + gap,
            )
            if (
                blocks[end].length > 1
            ):  # Treat a single-word match at an edge as spurious.
                yield end, matched, edits

    core = blocks[first : last + 1]
    core_counts = sum(block.length for block in core), sum(
        starmap(_gap_edits, pairwise(core))
    )
    for (head, *left_counts), (tail, *right_counts) in product(
        extend(first, -1), extend(last, 1)
    ):
        if blocks[tail].end - blocks[head].start >= min_words:
            matched, edits = map(sum, zip(left_counts, core_counts, right_counts))
            if (identity := matched / (matched + edits)) >= min_identity:
                yield identity, head, tail


def _gap_edits(earlier: Match, later: Match) -> int:
    """Return the number of edits in the gap between two matches."""
    return max(later.start - earlier.end, later.source_start - earlier.source_end)


def _find_matching_blocks(
    words: list[int], source: list[int], chain: Sequence[Match]
) -> Iterator[Match]:
    """Yield the chain's verified exact matches and the matching blocks between and around them."""
    previous = Match(0, 0, 0)
    for match in [*chain, Match(len(words), len(source), 0)]:
        doc_span = words[match.start : match.end]
        source_span = source[match.source_start : match.source_end]
        if doc_span != source_span:
            continue
        doc_gap = words[previous.end : match.start]
        source_gap = source[previous.source_end : match.source_start]
        for start, source_start, length in _common_runs(doc_gap, source_gap):
            if length:
                yield Match(
                    previous.end + start, previous.source_end + source_start, length
                )
        if match.length:
            yield match
        previous = match


def _common_runs(left: list[int], right: list[int]) -> Iterator[tuple[int, int, int]]:
    """Yield the common prefix, the longest matching blocks after it, then the common suffix."""
    prefix_len = _common_prefix_length(left, right)
    suffix_len = _common_prefix_length(
        left[prefix_len:][::-1], right[prefix_len:][::-1]
    )
    yield 0, 0, prefix_len
    middles = (
        left[prefix_len : len(left) - suffix_len],
        right[prefix_len : len(right) - suffix_len],
    )
    if not set(middles[0]).isdisjoint(middles[1]):
        for block in SequenceMatcher(
            None, *middles, autojunk=False
        ).get_matching_blocks():
            yield prefix_len + block.a, prefix_len + block.b, block.size
    yield len(left) - suffix_len, len(right) - suffix_len, suffix_len


def _common_prefix_length(left: Sequence[int], right: Sequence[int]) -> int:
    return next(compress(count(), map(ne, left, right)), min(len(left), len(right)))
