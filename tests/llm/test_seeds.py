"""Tests for shared seeds against a reference inverted index of all word 4-grams."""

from collections import defaultdict
from random import Random

import numpy as np
import pytest

from freightloom.llm import seeds
from freightloom.llm.seeds import shared_seeds
from tests.llm.corpus import table


@pytest.mark.parametrize("passes", [1, 3])
def test_rare_and_frequent_seeds_map_to_first_occurrence(spark_at_scale, passes):
    rng = Random(0)
    texts = {n * 2**40: rng.choices(range(7), k=n % 60) for n in range(-100, 100)}
    texts |= {1: [0] * 300, 2: [9] * 40, 3: [1, 2] * 50, 4: [8] * 6}
    ngram_index = defaultdict(list)
    for doc_id, words in texts.items():
        for start in range(len(words) - 3):
            ngram_index[tuple(words[start : start + 4])].append((doc_id, start))
    expected = [
        (*occurrence, *min(occurrences), doc_frequency)
        for occurrences in ngram_index.values()
        if (doc_frequency := len(dict(occurrences))) > 1
        for occurrence in occurrences
    ]
    rows = (
        (doc_id, np.array(words, np.int32).tobytes()) for doc_id, words in texts.items()
    )
    words = table(spark_at_scale, "doc_id long, words binary", rows).repartition(3)
    actual = shared_seeds(words, passes).collect()
    assert sorted(
        (row[0], *seed) for row in actual for seed in zip(*row[1:])
    ) == sorted(expected)


def test_heavily_duplicated_documents_avoid_per_word_join(spark, monkeypatch):
    join_row_counts = []
    original_lookup = seeds.lookup

    def spy_lookup(*args, **kwargs):
        joined_df = original_lookup(*args, **kwargs)
        join_row_counts.append(joined_df.count())
        return joined_df

    monkeypatch.setattr(seeds, "lookup", spy_lookup)
    rows = (
        (doc_id, np.arange(23, dtype=np.int32).tobytes())
        for doc_id in range(3000, 0, -1)
    )
    words = table(spark, "doc_id long, words binary", rows).repartition(2)
    actual = shared_seeds(words, 1).collect()
    expected = ([*range(20)], [1] * 20, [*range(20)], [3000] * 20)
    assert sorted(map(tuple, actual)) == [
        (doc_id, *expected) for doc_id in range(1, 3001)
    ]
    assert sum(join_row_counts) < 300


def test_query_ngrams_map_to_first_occurrence(spark_at_scale):
    def make_excerpts(doc_ids):
        rows = (
            (doc_id, 7, np.array(texts[doc_id], np.int32).tobytes())
            for doc_id in doc_ids
        )
        return table(
            spark_at_scale, "doc_id long, start long, words binary", rows
        ).repartition(3)

    rng = Random(0)
    first_occurrences = {}
    expected = []
    texts = {n: rng.choices(range(2), k=n % 40) for n in range(-60, 60)}
    query_doc_ids = [*texts][::3]
    for doc_id, words in texts.items():
        for start in range(len(words) - 8):
            first = first_occurrences.setdefault(
                tuple(words[start : start + 9]), (doc_id, start + 7)
            )
            if doc_id in query_doc_ids and first[0] != doc_id:
                expected.append((doc_id, start + 7, *first))
    matches_df = seeds.find_matching_ngrams(
        make_excerpts(query_doc_ids), make_excerpts(texts), 9, 2400
    )
    assert sorted(map(tuple, matches_df.collect())) == expected
