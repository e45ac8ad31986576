"""Tests for the language, quality and URL classifiers on held-out data and edge cases."""

import subprocess
import sys
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from pyspark import cloudpickle

from freightloom.llm import language_id, queries
from freightloom.llm.quality import fit_quality_model, text_statistics
from freightloom.llm.url_filter import ALLOW, BLOCK, Rule, fit_url_model, classify_urls
from tests.builders import collect_tuples
from tests.comparison import get_physical_plan
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_words,
    table,
    with_conflicting_columns,
)

# Synthetic languages, each with its own syllable set.
SYLLABLES = {
    "ka": ["ka", "ki", "ko", "ta"],
    "mu": ["mü", "na", "lo", "ta"],
    "zh": ["ж", "да", "ю"],
}


def generate_sentence(language, seed):
    rng = Random(seed)
    return " ".join("".join(rng.choices(SYLLABLES[language], k=3)) for _ in range(12))


@pytest.fixture(scope="module")
def identifier(spark):
    sample_sizes = {"ka": 900, "mu": 90, "zh": 8}
    rows = [
        (n, generate_sentence(lang, n), lang)
        for lang, size in sample_sizes.items()
        for n in range(size)
    ]
    rows += [(None, None, "ka"), (1, "123", "none"), (2, "unlabelled", None)]
    docs = with_conflicting_columns(documents(spark, rows))
    return language_id.fit_language_model(docs, max_examples=150)


def test_fetching_sample_in_batches_does_not_change_model(spark, monkeypatch):
    rows = [
        (n, generate_sentence(lang, n), lang) for lang in SYLLABLES for n in range(200)
    ]
    docs, batch_bytes = documents(spark, rows), []
    original_to_arrow = type(docs).toArrow

    def spy_to_arrow(df):
        result = original_to_arrow(df)
        batch_bytes.append(result.nbytes)
        return result

    monkeypatch.setattr(type(docs), "toArrow", spy_to_arrow)
    batched_model = language_id.fit_language_model(docs)
    assert max(batch_bytes) < 50_000
    monkeypatch.setattr(language_id, "EXAMPLES_PER_FETCH", 10**6)
    unbatched_model = language_id.fit_language_model(docs)
    assert np.array_equal(batched_model.weights, unbatched_model.weights)
    assert batched_model.temperature == unbatched_model.temperature


def test_language_model_learns_rare_language_and_uses_full_text(spark, identifier):
    rows = [(0, generate_sentence(lang, -1).upper(), lang) for lang in SYLLABLES]
    rows.append((2, "1 " * 400_000 + generate_sentence("zh", -2), "zh"))
    predictions = identifier.predict(documents(spark, rows)).collect()
    assert all(row.lang_pred == row.lang and row.score > 0.5 for row in predictions)
    assert identifier.weights.any(axis=0).all()


def test_texts_without_letters_are_undetermined(spark, identifier):
    docs = with_conflicting_columns(
        documents(spark, [(None, text) for text in [*EDGE_CASE_TEXTS, "4 ²!"]])
    )
    predictions = collect_tuples(
        identifier.predict(docs.union(docs)), "lang_pred", "score"
    )
    assert [prediction == ("und", 0) for prediction in predictions] == [
        1,
        1,
        1,
        0,
        0,
        0,
        0,
        1,
    ] * 2
    assert all(0 <= score <= 1 for _, score in predictions)


def test_model_unpickles_on_worker_without_library(identifier, tmp_path):
    command = [
        sys.executable,
        "-E",
        "-c",
        "import pickle, sys; pickle.load(sys.stdin.buffer)",
    ]
    subprocess.run(
        command, input=cloudpickle.dumps(identifier), cwd=tmp_path, check=True
    )


def test_l1_penalty_produces_sparse_weights(spark):
    docs = documents(
        spark,
        [
            (n, generate_sentence(lang, n), lang)
            for lang in SYLLABLES
            for n in range(40)
        ],
    )
    dense, sparse = (language_id.fit_language_model(docs, l1=l1) for l1 in (0, 2))
    assert 0 < len(sparse.features) < len(dense.features) / 2


def test_untrained_language_model_predicts_undetermined_and_keeps_texts_with_letters(
    spark,
):
    model = language_id.fit_language_model(documents(spark, []))
    docs = documents(spark, [(1, "word"), (2, "42")])
    assert collect_tuples(model.predict(docs), "lang_pred", "score") == [("und", 0)] * 2
    assert collect_tuples(model.keep_identified(docs), "doc_id") == [(1,)]


def test_held_out_language_predictions_are_accurate_and_calibrated(spark, data_sets):
    data_dir = str(data_sets / "sf0.01")
    docs = queries.read_corpus_table(spark, data_dir, "documents")
    held_out_df = (
        queries.run_document_languages(spark, data_dir)
        .where("held_out")
        .join(docs, "doc_id")
    )
    accuracy, confidence = held_out_df.selectExpr(
        "avg(int(lang = lang_pred))", "avg(score)"
    ).first()
    assert accuracy > 0.98 and confidence == pytest.approx(accuracy, abs=0.02)


def test_quality_scores_match_regularized_gaussian_posterior(spark):
    def log_density(samples):
        blended = 0.7 * np.cov(samples.T, bias=True) + 0.3 * pooled
        covariance = 0.6 * blended + 0.4 * np.diag(
            np.maximum(features.var(axis=0), 1e-4)
        )
        centered = features - samples.mean(axis=0)
        distances = (centered @ np.linalg.inv(covariance) * centered).sum(axis=1)
        return np.log(len(samples)) - (np.linalg.slogdet(covariance)[1] + distances) / 2

    texts = [
        " ".join(generate_words(n, 5 + n) + ["the", "End."] * (n % 4))
        for n in range(60)
    ]
    is_high_quality = np.arange(60) % 3 > 0
    features = text_statistics(pa.array(texts))
    low = features[~is_high_quality]
    high = features[is_high_quality]
    pooled = (
        sum(len(samples) * np.cov(samples.T, bias=True) for samples in (low, high)) / 60
    )
    ignored_labels = [(0, 0), (None, 1), (1, None), (2, 7), (60, 0), (60, 1), (99, 1)]
    labels = table(
        spark,
        "doc_id long, quality int",
        [*enumerate(map(int, is_high_quality)), *ignored_labels],
    )
    docs = with_conflicting_columns(documents(spark, enumerate([*texts, "contested"])))
    scores = fit_quality_model(docs, labels, pooling=0.3, shrinkage=0.4).score(docs)
    expected = 1 / (1 + np.exp(log_density(low) - log_density(high)))
    assert [row.score for row in scores.collect()][:60] == pytest.approx(
        expected, abs=1e-6
    )


@pytest.mark.parametrize(
    "marks, expected", [([], 0.5), ([1], 1), ([0, 0], 0), ([0, 1], None)]
)
def test_quality_model_scores_all_texts_with_few_or_no_labels(spark, marks, expected):
    docs = documents(
        spark, [*enumerate(["a b", "C!"]), *((None, text) for text in EDGE_CASE_TEXTS)]
    )
    model = fit_quality_model(
        docs, table(spark, "doc_id long, quality int", enumerate(marks))
    )
    scores = [row.score for row in model.score(docs).collect()]
    assert all(0 <= score <= 1 for score in scores) and scores[2] == scores[3]
    assert expected is None or set(scores) == {expected}


def test_held_out_quality_predictions_are_accurate_for_both_classes(spark, data_sets):
    data_dir = str(data_sets / "sf0.1")
    labels = queries.read_corpus_table(spark, data_dir, "labels")
    held_out_df = (
        queries.run_quality_scores(spark, data_dir)
        .where("held_out")
        .join(labels, "doc_id")
    )
    positive_rates = dict(
        collect_tuples(held_out_df.groupBy("quality").avg("predicted"))
    )
    assert positive_rates[0] < 0.05 and positive_rates[1] > 0.98


@pytest.fixture(scope="module")
def url_model(spark):
    # Synthetic URLs.
    rows = [
        (f"https://{name}.example.org/news/{n}", False)
        for n, name in enumerate(generate_words(0, 60))
    ]
    rows += [
        (f"http://casino-{name}.example.org/", True) for name in generate_words(1, 15)
    ]
    rows += [
        (f"http://{name}.example.org/cheap-pills", True)
        for name in generate_words(2, 15)
    ]
    rows += [(None, True), ("http://unsure.example.org/", None), rows[0]]
    return fit_url_model(table(spark, "url string, blocked boolean", rows))


def test_classify_urls_applies_longest_rule_and_falls_back_to_model(spark, url_model):
    expected = {
        "http://A.example.COM/en/x?q=/#f": (
            "a.example.com",
            "/en/x",
            "example.com/en/",
            BLOCK,
        ),
        "x://www.example.com/en/": (
            "www.example.com",
            "/en/",
            "www.example.com/en/",
            ALLOW,
        ),
        "http://casino-notexample.com/en/": (
            "casino-notexample.com",
            "/en/",
            "com/",
            ALLOW,
        ),
        "http://net/fr/a://b\nc": ("net", "/fr/a://b\nc", "net/fr/", BLOCK),
        "http://example.net/FR/": ("example.net", "/FR/", None, ALLOW),
        "http://É.example.com?/en/": ("É.example.com", "", None, ALLOW),
        "http://best-casino.example.org/": (
            "best-casino.example.org",
            "/",
            None,
            BLOCK,
        ),
        "http://a.example.org/cheap-pills": (
            "a.example.org",
            "/cheap-pills",
            None,
            BLOCK,
        ),
        "example.com/en/": ("", "", None, ALLOW),
        None: ("", "", None, ALLOW),
    }
    pages = with_conflicting_columns(
        table(spark, "url string", [(url,) for url in expected] * 2)
    )
    classified_df = classify_urls(pages, url_model, queries.URL_RULES)
    assert (
        collect_tuples(classified_df, "host", "path", "rule", "verdict")
        == [*expected.values()] * 2
    )


def test_classify_urls_handles_long_urls_without_python_udf_and_breaks_ties_by_host(
    spark, url_model
):
    pages = spark.range(1).selectExpr(
        "concat('http://a.org/b/', repeat('é', 100000 + id)) AS url"
    )
    classified_df = classify_urls(
        pages, url_model, [Rule(ALLOW, "org", "/b/"), Rule(BLOCK, "a.org", "/")]
    )
    assert "Python" not in get_physical_plan(classified_df)
    [(rule, verdict, score)] = collect_tuples(
        classified_df, "rule", "verdict", "block_score"
    )
    assert (rule, verdict) == ("a.org/", BLOCK) and 0 <= score <= 1


def test_untrained_url_model_blocks_nothing(spark):
    model = fit_url_model(table(spark, "url string, blocked boolean", []), steps=2)
    classified_df = classify_urls(
        table(spark, "url string", [("http://a.org/",)]), model
    )
    assert collect_tuples(classified_df, "block_score", "verdict") == [(0.5, ALLOW)]
    assert classify_urls(table(spark, "url string", []), model).isEmpty()
