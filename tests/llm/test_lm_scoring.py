"""Tests for count-based context tree weighting (CTW) against the textbook recursion in exact fractions."""

import math
from collections import defaultdict
from fractions import Fraction

import pytest

from freightloom.llm import context_tree, queries
from freightloom.llm.lm_scoring import fit_text_model
from tests.builders import collect_tuples
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    with_conflicting_columns,
    words_of,
)

TRAINING_TEXTS = [
    "the cat sat on the mat",
    " The  rat\nsat ",
    "ta ta ta ta é",
    "",
    None,
]


def iter_bit_contexts(text, depth):
    """Yield (prefix within the byte, (context, bit)) for each bit, with context bytes most recent first."""
    data = b"\xff" * depth + " ".join(words_of(text)).encode() + b"\xff"
    for position in range(depth, len(data)):
        bits = f"{data[position]:08b}"
        yield from (
            (bits[:n], (data[position - depth : position][::-1], bits[n]))
            for n in range(8)
        )


def weighted_probability(events):
    kt_estimate = Fraction(1)
    seen = []
    children = defaultdict(list)
    for context, bit in events:
        kt_estimate *= Fraction(2 * seen.count(bit) + 1, 2 * len(seen) + 2)
        seen.append(bit)
        if context:
            children[context[0]].append((context[1:], bit))
    split_probability = math.prod(map(weighted_probability, children.values()))
    return (kt_estimate + split_probability) / 2 if children else kt_estimate


def log_probability(text, depth):
    trees = defaultdict(list)
    for prefix, event in (
        decision
        for sample in TRAINING_TEXTS
        for decision in iter_bit_contexts(sample, depth)
    ):
        trees[prefix].append(event)
    return sum(
        math.log10(
            weighted_probability([*trees[prefix], event])
            / weighted_probability(trees[prefix])
        )
        for prefix, event in iter_bit_contexts(text, depth)
    )


@pytest.mark.parametrize("depth, frequent_keys", [(2, 1000), (4, 12), (6, 0)])
def test_scores_match_reference_ctw_recursion(spark, monkeypatch, depth, frequent_keys):
    monkeypatch.setattr(context_tree, "GRAMS_PER_TASK", 10)
    model = fit_text_model(
        with_conflicting_columns(documents(spark, enumerate(TRAINING_TEXTS))), depth
    )
    texts = [*TRAINING_TEXTS, "the mat sat", "zq 📦"]
    scored_df = model.score(documents(spark, enumerate(texts)), frequent_keys).orderBy(
        "doc_id"
    )
    rows = scored_df.collect()
    assert [row.score for row in rows] == pytest.approx(
        [log_probability(t, depth) for t in texts]
    )
    assert rows[-1][1:5] == pytest.approx((3, 1, 19, math.log10(6 / 29**3)))


def test_untrained_model_scores_all_edge_case_rows_at_eight_bits_per_byte(spark):
    rows = [(doc_id, text) for text in EDGE_CASE_TEXTS for doc_id in (None, 1, 1)]
    docs = with_conflicting_columns(documents(spark, rows))
    scores = fit_text_model(docs.limit(0)).score(docs)
    assert collect_tuples(scores, "n_known", "base_score") == [(0, 0)] * 3 * len(
        EDGE_CASE_TEXTS
    )
    assert all(row.bits_per_byte == pytest.approx(8) for row in scores.collect())


def test_held_out_text_has_much_lower_bits_per_byte_than_reversed_text(
    spark, data_sets
):
    docs = queries.read_corpus_table(spark, str(data_sets / "sf0.01"), "documents")
    held_out_df = docs.where("doc_id % 10 = 0")
    eval_df = held_out_df.selectExpr(
        "stack(2, 0, text, 1, reverse(text)) AS (doc_id, text)"
    )
    scores = fit_text_model(docs.where("doc_id % 10 != 0")).score(eval_df)
    avg_bits_per_byte = dict(
        collect_tuples(scores.groupBy("doc_id").avg("bits_per_byte"))
    )
    assert avg_bits_per_byte[0] < 3 and avg_bits_per_byte[1] > 6
