"""URL filtering: explicit rules first, then logistic regression on hashed character n-grams.

Training and scoring use only built-in column expressions, so no Python runs on executors.
"""

import json
from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    coalesce,
    col,
    concat,
    exp,
    explode,
    from_json,
    get,
    greatest,
    lit,
    lower,
    pmod,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    size,
    sqrt,
    transform,
    translate,
    when,
    xxhash64,
)

from freightloom.llm.frames import store

ALLOW, BLOCK = "allow", "block"

NGRAM_LENGTHS = (3, 4, 5)
NUM_BUCKETS = 2**14
# The bias is stored after the bucket weights.
BIAS_INDEX = NUM_BUCKETS
WEIGHT_DIGITS = 5

_HOST_AND_PATH_PATTERN = "://([^/?#]*)([^?#]*)"
_ASCII_UPPERCASE = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


class Rule(NamedTuple):
    """An allow or block rule for a lowercase host and its subdomains, limited to a ``path`` prefix."""

    verdict: str
    host: str
    path: str


@dataclass(frozen=True)
class UrlModel:
    """A logistic regression model with one weight per hash bucket, followed by the bias."""

    weights: Sequence[float]

    def block_chance(self, buckets: Column) -> Column:
        """Return the probability that a URL with these n-gram buckets should be blocked."""
        # Constant-folding one JSON literal into an array is much faster than one literal per weight.
        weights_json = json.dumps(
            [round(weight, WEIGHT_DIGITS) for weight in self.weights]
        )
        weights = from_json(lit(weights_json), "array<double>")
        margin = aggregate(
            buckets,
            array(lit(0.0), lit(0.0)),
            lambda acc, bucket: array(acc[0] + get(weights, bucket), acc[1] + 1),
            lambda acc: acc[0] / sqrt(greatest(acc[1], lit(1.0)))
            + self.weights[BIAS_INDEX],
        )
        return 1 / (1 + exp(-margin))


def fit_url_model(
    labelled_urls: DataFrame,
    max_examples: int = 50_000,
    steps: int = 20,
    l2: float = 1e-4,
) -> UrlModel:
    """Train on a small table of ``url`` and boolean ``blocked`` using accelerated gradient descent.

    At most ``max_examples`` distinct rows are sampled by hash. Rows containing a null are dropped,
    and a model fitted on no rows predicts 0.5 for every URL.
    """
    distinct_rows = labelled_urls.select("url", "blocked").dropna().distinct()
    sample = distinct_rows.orderBy(xxhash64("url", "blocked")).limit(max_examples)
    buckets = _ngram_buckets(*extract_host_and_path(col("url"))).alias("buckets")
    examples = store(sample.select(buckets, "blocked"), "url-examples").coalesce(1)
    penalty = l2 * examples.count()

    # A per-weight curvature bound allows larger steps for rare n-grams without diverging.
    curvature = _feature_sums(examples, (sqrt(size("buckets")) + 1) / 4)
    weights = lookahead = [0.0] * (NUM_BUCKETS + 1)
    for step in range(steps):
        error = UrlModel(lookahead).block_chance(col("buckets")) - col("blocked").cast(
            "int"
        )
        new_weights = list(lookahead)
        for bucket, gradient in _feature_sums(examples, error).items():
            new_weights[bucket] -= (gradient + penalty * new_weights[bucket]) / (
                curvature[bucket] + penalty
            )
        lookahead = [
            new + step / (step + 3) * (new - old)
            for new, old in zip(new_weights, weights)
        ]
        weights = new_weights
    return UrlModel(weights)


def classify_urls(
    pages: DataFrame,
    model: UrlModel,
    rules: Sequence[Rule] = (),
    threshold: float = 0.5,
) -> DataFrame:
    """Classify each ``url``, adding ``host``, ``path``, ``rule``, ``block_score`` and ``verdict``.

    The longest matching rule applies, with ties broken by the longer host and then by rule order.
    If no rule matches, ``rule`` is null and the URL is blocked when its score exceeds ``threshold``.
    A URL that is null or has no ``://`` gets an empty host and path, and is scored by the model's
    bias alone. Duplicate rows are kept, and existing columns with these five names are overwritten.
    """
    if any(rule.verdict not in (ALLOW, BLOCK) for rule in rules):
        raise ValueError(f"A rule's verdict is {ALLOW} or {BLOCK}.")
    host, path = col("host"), col("path")
    sorted_rules = sorted(
        rules, key=lambda rule: (-len(rule.host + rule.path), -len(rule.host))
    )
    rule_matches = [
        when(
            ((host == rule.host) | host.endswith(f".{rule.host}"))
            & path.startswith(rule.path),
            lit([rule.host + rule.path, rule.verdict]),
        )
        for rule in sorted_rules
    ]
    matched_rule = coalesce(*rule_matches, lit(None).cast("array<string>"))
    model_verdict = when(col("block_score") > threshold, BLOCK).otherwise(ALLOW)
    return (
        pages.withColumns(
            dict(zip(("host", "path"), extract_host_and_path(col("url"))))
        )
        .withColumns(
            {
                "rule": matched_rule[0],
                "block_score": model.block_chance(_ngram_buckets(host, path)),
            }
        )
        .withColumn("verdict", coalesce(matched_rule[1], model_verdict))
    )


def extract_host_and_path(url: Column) -> tuple[Column, Column]:
    """Extract the ASCII-lowercased host after the first ``://``, and the path up to ``?`` or ``#``."""
    host, path = (
        regexp_extract(coalesce(url, lit("")), _HOST_AND_PATH_PATTERN, group)
        for group in (1, 2)
    )
    return translate(host, _ASCII_UPPERCASE, _ASCII_UPPERCASE.lower()), path


def _ngram_buckets(host: Column, path: Column) -> Column:
    """Return the hash bucket of every n-gram, hashing host and path n-grams separately."""

    def hash_ngrams(name: str, part: Column, length: int) -> Column:
        # A regex lookahead finds overlapping n-grams in one pass; each substring call would rescan.
        ngrams = regexp_extract_all(part, lit(f"(?s)(?=(.{{{length}}}))."), 1)
        return transform(
            ngrams, lambda ngram: pmod(F.hash(lit(name), ngram), lit(NUM_BUCKETS))
        )

    path = regexp_replace(lower(path), "[0-9]+", "0")  # Page numbers carry no signal.
    parts = {"host": concat(lit("."), host, lit(".")), "path": path}
    return concat(
        *(
            hash_ngrams(*part, length)
            for part in parts.items()
            for length in NGRAM_LENGTHS
        )
    )


def _feature_sums(examples: DataFrame, factor: Column) -> dict[int, float]:
    """Sum the feature value times ``factor`` for each observed bucket and for the bias."""
    weighted = examples.withColumn("factor", factor)
    bucket = explode(array_append("buckets", BIAS_INDEX)).alias("bucket")
    features = weighted.withColumn("grams", size("buckets")).select(
        bucket, "grams", "factor"
    )
    value = when(col("bucket") == BIAS_INDEX, 1.0).otherwise(1 / sqrt("grams"))
    return dict(features.groupBy("bucket").agg(F.sum(value * col("factor"))).collect())
