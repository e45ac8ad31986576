"""Tests for the jobs against reference SQL and on empty tables, plus end-to-end pipeline tests."""

from collections import Counter

import pytest

import corpus_pipeline
from freightloom.catalog import discover_jobs, load_reference_sql
from freightloom.llm import queries
from freightloom.llm.frames import store
from tests.builders import collect_tuples
from tests.comparison import assert_matches_sql
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, table, with_conflicting_columns

JOBS = discover_jobs(queries)


@pytest.fixture(scope="module")
def empty_dir(spark, tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("empty-corpus")
    documents(spark, []).write.parquet(f"{data_dir}/documents.parquet")
    table(spark, "doc_id long, quality int", []).write.parquet(
        f"{data_dir}/labels.parquet"
    )
    vectors = table(spark, "vec_id long, embedding array<float>, label int", [])
    vectors.write.parquet(f"{data_dir}/embeddings.parquet")
    return str(data_dir)


@pytest.mark.parametrize("name", [name for name in JOBS if load_reference_sql(name)])
def test_job_matches_reference_sql(spark, data_sets, name):
    data_dir = str(data_sets / "sf0.01")
    assert_matches_sql(JOBS[name](spark, data_dir), name, data_dir)


@pytest.mark.parametrize("name", sorted(JOBS.keys() - {"url_verdicts"}))
def test_job_returns_no_rows_for_empty_tables(spark, empty_dir, name):
    assert JOBS[name](spark, empty_dir).collect() == []


def test_pipeline_handles_empty_corpus(spark, empty_dir):
    assert corpus_pipeline.run(spark, empty_dir).collect() == []


def test_each_stage_processes_previous_stage_output(spark, data_sets):
    data_dir = str(data_sets / "sf0.001")
    generated_df = queries.read_corpus_table(spark, data_dir, "documents")
    english_df = generated_df.where(
        "lang = 'en' AND n_chars > 3000 AND text NOT RLIKE '[#!|]'"
    )
    base_doc = english_df.orderBy("doc_id").first()
    words = base_doc.text.split()
    unique_text = " ".join(reversed(words))
    injected_rows = [
        (-1, "12 34"),
        (9001, f"{base_doc.text} the"),
        (9002, f"{unique_text} {' '.join(words[:80])}"),
    ]
    edge_case_rows = [
        *enumerate(EDGE_CASE_TEXTS, start=9100),
        injected_rows[2],
        (None, base_doc.text),
    ]
    docs = with_conflicting_columns(
        generated_df.union(documents(spark, injected_rows + edge_case_rows))
    )

    results = [docs]
    for name, stage in corpus_pipeline.STAGES:
        assert results[-1].dtypes == docs.dtypes
        results.append(store(stage(spark, results[-1], data_dir), name))
    _, identified, deduplicated, trimmed = (
        dict(collect_tuples(df, "doc_id", "text")) for df in results[:4]
    )
    assert not identified.keys() & {-1, 9100, 9101, 9102} and len(identified) > 198
    assert (
        9001 in identified.keys() - deduplicated.keys()
        and base_doc.doc_id in deduplicated
    )
    assert trimmed[9002] == f"{unique_text} " and trimmed[None] == base_doc.text
    assert results[3].where("n_chars != length(text)").isEmpty()
    mixed_counts = Counter(collect_tuples(results[4], "doc_id"))
    assert set(mixed_counts.values()) == {1, 2, 3} and len(mixed_counts) < len(trimmed)
    assert (
        Counter(collect_tuples(results[5].where("piece = 0"), "doc_id")) == mixed_counts
    )
