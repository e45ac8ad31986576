"""Tests for source mixing targets and sampled sizes against hand-computed values."""

from collections import Counter

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from freightloom.llm.mixing import mix_sources, plan_mix
from freightloom.operators import sliced_window
from tests.builders import collect_tuples
from tests.llm.corpus import documents, with_conflicting_columns


@pytest.fixture
def docs(spark):
    """Return 5- and 15-word documents from sources of 100, 1,000, 4,900 and 4,000 words."""
    sources = ["B"] * 10 + ["a"] * 100 + ["é"] * 490 + [None] * 400
    return documents(
        spark, [(n, "w " * (5 + n % 2 * 10), "en", s) for n, s in enumerate(sources)]
    )


def test_excess_is_redistributed_until_no_source_exceeds_its_cap(docs, monkeypatch):
    monkeypatch.setattr(sliced_window, "ROWS_PER_SLICE", 20)
    aggregations = (
        F.max("target"),
        expr("sum(size * repeats)"),
        expr("max(repeats) - min(repeats)"),
    )
    source_stats = (
        plan_mix(docs, (6, 5, 1)).groupBy("source").agg(*aggregations).collect()
    )
    expected = {"B": 300, "a": 3000, "é": 6700 / 7, None: 6700 * 6 / 7}
    assert {source: target for source, target, *_ in source_stats} == pytest.approx(
        expected
    )
    assert all(
        abs(sampled_size - target) <= 7.5 and spread <= 1
        for _, target, sampled_size, spread in source_stats
    )


def test_sampling_depends_on_seed_but_not_on_partitioning(docs):
    def sample_doc_ids(df, seed):
        return sorted(collect_tuples(mix_sources(df, [1], seed=seed), "doc_id"))

    assert (
        sample_doc_ids(docs, 1)
        == sample_doc_ids(docs.repartition(5), 1)
        != sample_doc_ids(docs, 2)
    )


def test_mixing_handles_edge_case_rows_and_leaves_budget_above_caps_unused(spark):
    rows = [(1, "a b", None, "x")] * 2 + [
        (None, "w " * 200_000, None, None),
        (2, None, None, "x"),
    ]
    rows += [(3, "", None, "wordless"), (4, "c", None, "unnamed")]
    docs = with_conflicting_columns(documents(spark, rows))
    weights = {"x": 1, None: 2, "wordless": 3}
    mixed_df = mix_sources(docs, weights, budget=10, max_epochs=2)
    assert mixed_df.columns == docs.columns
    assert Counter(row.doc_id for row in mixed_df.collect()) == {1: 4, None: 2, 2: 2}
    plan = plan_mix(docs, weights).where("doc_id > 1").orderBy("doc_id")
    assert collect_tuples(plan, "size", "source_size", "target") == [
        (0, 4, 12),
        (0, 0, 0),
        (1, 1, 0),
    ]
