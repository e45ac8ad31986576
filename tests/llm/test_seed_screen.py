"""Tests for the alignment prefilter against full alignment. All words are synthetic."""

from random import Random

import numpy as np
import pytest

from freightloom.llm.arrays import lengths_to_offsets
from freightloom.llm.chaining import align
from freightloom.llm.seed_screen import may_align, sketch


def to_ragged_array(rows):
    return np.concatenate(rows), lengths_to_offsets([*map(len, rows)])


@pytest.mark.parametrize(
    "min_words, identity", [(50, 0.8), (16, 0.8), (30, 0.95), (40, 0.4)]
)
def test_prefilter_has_no_false_negatives(min_words, identity):
    rng = Random(0)

    def sample_words(max_count):
        return [rng.getrandbits(31) for _ in range(rng.randint(0, max_count))]

    targets, sources = [], []
    for trial in range(400):
        shared = [1, *sample_words(2 * min_words)]
        edited = [1]
        for word in shared[1:]:
            is_edit = rng.random() > identity
            edited += (
                rng.choice([sample_words(1), [word, *sample_words(2)]])
                if is_edit
                else [word]
            )
        max_padding = trial % 2 * min_words
        targets.append(
            np.array(
                sample_words(max_padding) + edited + sample_words(max_padding), np.int32
            )
        )
        sources.append(
            np.array(
                sample_words(max_padding) + shared + sample_words(max_padding), np.int32
            )
        )
    has_alignment = [
        any(
            span.end - span.start >= min_words
            for span in align(*pair, [], identity, min_words)
        )
        for pair in zip(targets, sources)
    ]
    passes_prefilter = may_align(
        sketch(*to_ragged_array(targets)),
        *to_ragged_array(sources),
        min_words,
        identity
    )
    assert sum(has_alignment) > 50 and passes_prefilter[has_alignment].all()
