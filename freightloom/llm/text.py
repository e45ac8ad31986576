"""Splitting and hashing Arrow columns of texts inside a task.

A word is a run of characters other than the space and U+0009 to U+000D. A null text is empty.
Texts are worked on in small chunks, so a task's memory follows its longest text, not its input.
"""

from collections.abc import Callable, Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

from freightloom.llm.arrays import (
    lengths_to_offsets,
    concat_ranges,
    row_sums,
    mix64,
    slice_rows_by_size,
)

CHUNK_BYTES = 2**19

# A row counts for this many bytes more than its text, which bounds the rows of a chunk as well.
ROW_BYTES = 256

SPACE = ord(" ")


class Words(NamedTuple):
    """The words of some texts: word ``i`` is ``data[starts[i]:ends[i]]``, with A-Z lower-cased."""

    data: np.ndarray
    text_bounds: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    def hashes(self) -> np.ndarray:
        """A 64-bit hash of each word, summed over its pieces of eight bytes."""
        lengths = self.ends - self.starts
        pieces = (lengths + 7) >> 3
        remaining = np.repeat(lengths, pieces) - (concat_ranges(0, pieces) << 3)
        values = sliding_64bit_windows(self.data)[
            np.repeat(self.ends, pieces) - remaining
        ]
        values <<= np.maximum(8 - remaining, 0) << 3
        return row_sums(mix64(values ^ mix64(remaining)), lengths_to_offsets(pieces))


def chunk_slices(texts: pa.Array, size: int = CHUNK_BYTES) -> list[slice]:
    """Consecutive runs of whole texts, each of about ``size`` bytes."""
    return slice_rows_by_size(
        pc.binary_length(texts).fill_null(0).to_numpy() + ROW_BYTES, size
    )


def iter_chunks(
    batches: Iterable[pa.RecordBatch], size: int = CHUNK_BYTES
) -> Iterator[pa.RecordBatch]:
    """The rows of the batches, in batches of about ``size`` bytes of ``text``."""
    for batch in batches:
        for part in chunk_slices(batch["text"], size):
            yield batch[part]


def apply_text_udf(
    compute: Callable[[pa.Array], pa.Array], returns: str, text: Column
) -> Column:
    """A column of the SQL type ``returns`` that ``compute`` derives from chunks of the texts."""

    @arrow_udf(returns)
    def in_chunks(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays([compute(texts[part]) for part in chunk_slices(texts)])

    return in_chunks(text)


def to_space_terminated_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of the texts with a space after each text, and their bounds."""
    spaced = pc.binary_join_element_wise(texts.cast(pa.string()).fill_null(""), "", " ")
    bounds = lengths_to_offsets(pc.binary_length(spaced).to_numpy())
    return np.frombuffer(spaced.buffers()[2], np.uint8, bounds[-1]), bounds


def is_whitespace(data: np.ndarray) -> np.ndarray:
    """Whether each byte separates words."""
    return (data == SPACE) | ((data >= 0x09) & (data <= 0x0D))


def split_words(texts: pa.Array) -> Words:
    """Find the words of the texts."""
    data, text_bounds = to_space_terminated_bytes(pc.ascii_lower(texts))
    edges = np.flatnonzero(np.diff(is_whitespace(data), prepend=True))
    starts, ends = edges.reshape(-1, 2).T.copy()
    return Words(data, text_bounds, starts, ends, np.searchsorted(starts, text_bounds))


def sliding_64bit_windows(data: np.ndarray) -> np.ndarray:
    """For every byte, the little-endian 64-bit integer that starts there."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    return np.ndarray(len(data), "<i8", padded, strides=1)


def window_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    """A 64-bit hash of every run of ``width`` consecutive values."""
    count = max(len(hashes) - width + 1, 0)
    state = np.zeros(count, np.int64)
    for offset, factor in enumerate(mix64(np.arange(width)) | 1):
        state += hashes[offset : offset + count] * factor
    return mix64(state)


def ngram_hashes(
    hashes: np.ndarray, bounds: np.ndarray, width: int
) -> tuple[np.ndarray, ...]:
    """The ``window_hashes`` of each row by itself, and their bounds."""
    counts = np.maximum(np.diff(bounds) - width + 1, 0)
    return window_hashes(hashes, width)[
        concat_ranges(bounds[:-1], counts)
    ], lengths_to_offsets(counts)
