"""Tests that sequence packing includes every token exactly once and uses few bins."""

import os
from collections import Counter
from itertools import pairwise, product
from pathlib import Path
from random import Random
from zlib import crc32

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from freightloom.llm import queries, tokens
from freightloom.llm.packing import (
    assemble_sequences,
    best_fit_decreasing,
    pack_shard,
    pack_pieces,
)
from tests.builders import collect_tuples
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_words,
    table,
    with_conflicting_columns,
)


def get_tokenizer_path(filename):
    return os.path.join(os.environ["TOKENIZER_DIR"], filename)


def iter_reference_chunks(tokenizer_file, rows, chunk_size):
    tokenizer = Tokenizer.from_file(get_tokenizer_path(tokenizer_file))
    tokenizer.encode_special_tokens = True
    for doc_id, text in rows:
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        for start in range(0, len(ids), chunk_size):
            yield doc_id, start, np.array(
                ids[start : start + chunk_size], "<u4"
            ).tobytes()


@settings(deadline=None, database=None)
@given(st.lists(st.integers(1, 100), max_size=80))
def test_pack_shard_keeps_all_chunks_and_uses_no_more_bins_than_best_fit(lengths):
    bins = pack_shard(lengths, 100)
    assert sorted(index for indices in bins for index in indices) == list(
        range(len(lengths))
    )
    assert all(0 < sum(lengths[index] for index in indices) <= 100 for indices in bins)
    assert len(bins) <= len(best_fit_decreasing(lengths, 100))


def test_swaps_reduce_bin_count_below_best_fit():
    assert len(best_fit_decreasing([5, 4, 4, 3, 2, 2], 10)) == 3
    assert len(pack_shard([5, 4, 4, 3, 2, 2], 10)) == 2
    lengths = Random(0).choices(range(250, 500), k=900)
    lower_bound = sum(lengths) / 1000
    best_fit_waste = len(best_fit_decreasing(lengths, 1000)) - lower_bound
    assert len(pack_shard(lengths, 1000)) - lower_bound < best_fit_waste * 0.9


@pytest.mark.parametrize(
    "name, by_word", [("word_bpe_49k.json", True), ("byte_bpe_50k.json", False)]
)
def test_packed_sequences_preserve_token_ids_of_every_row(
    spark, monkeypatch, name, by_word
):
    monkeypatch.setattr(tokens, "WORD_CHUNK_BYTES", 2000)
    monkeypatch.setattr(tokens, "REMEMBERED_WORDS", 30)
    texts = [
        *EDGE_CASE_TEXTS,
        "It's <|endoftext|> ΟΔΟΣ \u0301a\u2003b\x85c",
        "a " * 63,
        "a " * 64,
    ]
    texts += [" ".join(generate_words(n % 5, n)) for n in range(40)]
    rows = [*enumerate(texts), (None, "no id"), *[(7, "again")] * 50]
    docs = with_conflicting_columns(documents(spark, rows)).coalesce(2)
    chunks_df = tokens.tokenize_into_pieces(
        docs, get_tokenizer_path(name), 64, 0, by_word
    )
    actual = Counter()
    for row in assemble_sequences(
        pack_pieces(with_conflicting_columns(chunks_df), 64, 100)
    ).collect():
        assert len(row.ids) <= 64 * 4 and row.offsets[0] == 0
        byte_ranges = pairwise([*(4 * offset for offset in row.offsets), len(row.ids)])
        actual.update(
            zip(row.doc_ids, (row.ids[start:end] for start, end in byte_ranges))
        )
    assert actual == Counter(
        (doc_id, ids) for doc_id, _, ids in iter_reference_chunks(name, rows, 64)
    )


def make_word_encoder():
    tokenizer_json = Path(get_tokenizer_path("word_bpe_49k.json")).read_text(
        encoding="utf-8"
    )
    return tokens._get_encoder_factory(tokenizer_json, by_word=True)()


def test_word_is_encoded_once_regardless_of_case_and_punctuation():
    encoder = make_word_encoder()
    encoder.encode(pa.array(["Größe größe, GRÖßE. größe", "Größe, größe."]))
    assert sorted(encoder._words.to_pylist()) == [",", ".", "größe"]


def test_word_encoder_matches_tokenizer_on_arbitrary_characters():
    # Synthetic words mixing letters with characters that normalization or splitting treats specially.
    rng = Random(0)
    alphabet = [*"aJsßÉÿµЁйİΣǅ中7.,!'<= \u0301\u030c\u0338\xa0", "'s", "'LL"]
    texts = ["".join(rng.choices(alphabet, k=rng.randrange(9))) for _ in range(5000)]
    templates = ["{0}", "A{0}", "{0}b.", "{0}{0}!?"]
    texts += [
        template.format(chr(code_point))
        for code_point, template in product(range(0x500), templates)
    ]
    ids, offsets = make_word_encoder().encode(pa.array(texts))
    tokenizer = Tokenizer.from_file(get_tokenizer_path("word_bpe_49k.json"))
    expected = [
        encoding.ids
        for encoding in tokenizer.encode_batch(texts, add_special_tokens=False)
    ]
    assert [ids[start:end].tolist() for start, end in pairwise(offsets)] == expected


def test_duplicate_chunks_are_distributed_across_shards(spark):
    chunks_df = table(spark, "doc_id long, piece int, length long", [(1, 0, 1)] * 1000)
    sizes = (
        pack_pieces(chunks_df, 1000, pieces_per_shard=100)
        .groupBy("sequence_id")
        .count()
    )
    assert max(collect_tuples(sizes, "count")) < (200,)


def test_generated_documents_pack_with_high_utilization(spark, data_sets):
    data_dir = str(data_sets / "sf0.01")
    rows = collect_tuples(
        queries.read_corpus_table(spark, data_dir, "documents"), "doc_id", "text"
    )
    expected_chunks = iter_reference_chunks(queries.TOKENIZER_FILE, rows, 2048)
    layout = queries.run_packed_sequences(spark, data_dir).collect()
    assert sorted(row[:5] for row in layout) == sorted(
        (doc_id, start // 2048, start, len(ids) // 4, crc32(ids))
        for doc_id, start, ids in expected_chunks
    )
    assert sum(row.length for row in layout) > 0.995 * 2048 * len(
        {row[5] for row in layout}
    )
