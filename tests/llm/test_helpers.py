"""Tests for word splitting, counting and connected components against reference implementations."""

from collections import Counter
from itertools import pairwise
from random import Random

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from freightloom.llm import components, counting
from freightloom.llm.frames import deduplicate_by_id
from freightloom.llm.text import chunk_slices, split_words
from tests.builders import collect_tuples
from tests.llm.corpus import documents, find_connected_components, table, words_of

TEXTS = st.lists(
    st.none() | st.text("aAbé📦\0 \t\n\x0b\x1c\xa0", max_size=40), min_size=1
)


@settings(deadline=None, database=None)
@given(TEXTS)
def test_word_hashes_are_equal_iff_words_are_equal(texts):
    words = split_words(pa.array(["not part of the slice", *texts], pa.string())[1:])
    expected = [word for text in texts for word in words_of(text)]
    assert list(np.diff(words.bounds)) == [len(words_of(text)) for text in texts]
    assert (
        len(set(zip(expected, words.hashes())))
        == len(set(expected))
        == len(set(words.hashes()))
    )


@settings(deadline=None, database=None)
@given(TEXTS)
def test_chunk_slices_cover_each_text_exactly_once(texts):
    chunks = chunk_slices(pa.array(texts, pa.string()), size=600)
    assert [text for chunk in chunks for text in texts[chunk]] == texts
    assert all(1 <= len(texts[chunk]) <= 3 for chunk in chunks)


def test_counts_are_exact_when_tasks_flush_early(spark, monkeypatch):
    def get_word_lengths(texts):
        words = split_words(texts)
        return words.ends - words.starts, words.bounds

    monkeypatch.setattr(counting, "KEYS_PER_TASK", 4)
    texts = [
        " ".join("x" * (1 + (n * m) % 23) for m in range(2000)) for n in range(100)
    ]
    counts = counting.count_keys(
        documents(spark, enumerate(texts)).coalesce(1), get_word_lengths
    )
    expected = Counter(len(word) for text in texts for word in text.split())
    assert dict(collect_tuples(counts)) == expected
    assert collect_tuples(counting.most_frequent(counts, 3)) == expected.most_common(1)


def test_connected_components_handles_path_and_star_graphs_in_small_batches(
    spark, monkeypatch
):
    monkeypatch.setattr(components, "EDGES_PER_CONTRACTION", 20)
    session = spark.newSession()
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "20")
    path = Random(0).sample(range(-150, 150), 300)
    edges = [
        *pairwise(path),
        *((2**62, leaf) for leaf in range(1000, 1200)),
        (500, 500),
    ]
    expected = find_connected_components(
        {node for edge in edges for node in edge}, edges
    )
    components_df = components.connected_components(
        table(session, "a long, b long", edges * 2)
    )
    assert sorted(collect_tuples(components_df)) == sorted(
        pair for pair in expected.items() if len(set(pair)) > 1
    )


def test_deduplicate_by_id_keeps_row_with_max_value(spark):
    docs = documents(
        spark, [(1, "a"), (1, "b"), (1, None), (2, None), (2, None), (None, "c")]
    )
    deduplicated_df = deduplicate_by_id(docs, "doc_id", "text")
    assert sorted(collect_tuples(deduplicated_df, "doc_id", "text")) == [
        (1, "b"),
        (2, None),
    ]
