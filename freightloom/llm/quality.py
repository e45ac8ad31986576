"""Score text quality with regularised quadratic discriminant analysis (Friedman, 1989).

Each class is modelled as a Gaussian over transformed statistics of the full text. Its moments are
summed over all labelled documents, and only those sums are collected to the driver.
"""

import string
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, col, lit, posexplode

from freightloom.llm.arrays import (
    list_array_to_matrix,
    matrix_to_list_array,
    row_sums,
    offsets_to_row_indices,
    is_run_start,
)
from freightloom.llm.frames import use_small_arrow_batches
from freightloom.llm.text import (
    ngram_hashes,
    apply_text_udf,
    to_space_terminated_bytes,
    split_words,
)

# Byte categories whose ratios are used as features. All other bytes count as lower-case letters.
_BYTE_KINDS = {
    "upper": string.ascii_uppercase,
    "digit": string.digits,
    "symbol": string.punctuation,
    "stop": ".",
    "pause": ",;:",
    "blank": string.whitespace,
    "newline": "\n",
}

SHORT_WORD_BYTES = 3

# Smoothing term added to each ratio's denominator, since ratios from short texts are noisy.
SHARE_PADDING = 4


@dataclass(frozen=True)
class _Gaussian:
    """The Gaussian for one class. ``whitening`` is the inverse Cholesky factor of its covariance."""

    log_prior: float
    mean: np.ndarray
    whitening: np.ndarray

    def log_density(self, features: np.ndarray) -> np.ndarray:
        mahalanobis = (((features - self.mean) @ self.whitening.T) ** 2).sum(axis=1)
        return self.log_prior + np.log(np.diag(self.whitening)).sum() - mahalanobis / 2


@dataclass(frozen=True)
class QualityModel:
    """A quality classifier with one fitted Gaussian per label seen in training."""

    classes: dict[int, _Gaussian]

    def score(self, docs: DataFrame) -> DataFrame:
        """Add ``score``, the probability of label 1 given the full ``text``, to every row.

        A null text is scored as empty. A model trained on a single label returns that label for all
        rows, and an untrained model returns 0.5. Duplicate rows are preserved, and an existing
        ``score`` column is replaced.
        """
        if len(self.classes) < 2:
            return docs.withColumn("score", lit(float(next(iter(self.classes), 0.5))))
        probability = apply_text_udf(self._chances, "double", col("text"))
        return use_small_arrow_batches(docs).withColumn("score", probability)

    def _chances(self, texts: pa.Array) -> pa.Array:
        features = text_statistics(texts)
        log_negative, log_positive = (
            self.classes[label].log_density(features) for label in (0, 1)
        )
        return pa.array(np.exp(-np.logaddexp(0, log_negative - log_positive)))


def fit_quality_model(
    docs: DataFrame, labels: DataFrame, pooling: float = 0.1, shrinkage: float = 0.1
) -> QualityModel:
    """Fit a model on ``text`` from ``docs`` and ``quality`` from ``labels``, joined on ``doc_id``.

    Each class covariance is blended with the pooled covariance by ``pooling``, then shrunk towards
    the diagonal of overall variances by ``shrinkage`` (above 0). Null ids, labels other than 0 and
    1, and ids with conflicting labels are ignored. Duplicate labels count once.
    """
    if not (0 <= pooling <= 1 and 0 < shrinkage <= 1):
        raise ValueError("Pooling must lie in [0, 1] and shrinkage in (0, 1].")
    moments = _class_moments(use_small_arrow_batches(docs), labels)
    if not moments:
        return QualityModel({})

    total, _, overall_covariance = _summarise_moments(sum(moments.values()))
    variances = np.diag(np.maximum(np.diag(overall_covariance), 1e-4))
    summaries = {label: _summarise_moments(sums) for label, sums in moments.items()}
    pooled = (
        sum(count * covariance for count, _, covariance in summaries.values()) / total
    )
    classes = {}
    for label, (count, mean, covariance) in summaries.items():
        blended = (1 - pooling) * covariance + pooling * pooled
        cholesky_factor = np.linalg.cholesky(
            (1 - shrinkage) * blended + shrinkage * variances
        )
        classes[label] = _Gaussian(
            np.log(count / total), mean, np.linalg.inv(cholesky_factor)
        )
    return QualityModel(classes)


def text_statistics(texts: pa.Array) -> np.ndarray:
    """Compute one feature row per text: log-scaled word count and mean word length, then ratios.

    The ratios cover each byte category, short words, repeated words and trigrams, and the most
    frequent word. They use the variance-stabilising arcsine square root transform.
    """
    data, text_offsets = to_space_terminated_bytes(texts)
    byte_to_kind = np.zeros(256, np.uint8)
    num_kinds = len(_BYTE_KINDS) + 1
    for kind, characters in enumerate(_BYTE_KINDS.values(), 1):
        byte_to_kind[list(characters.encode())] = kind
    flat_indices = offsets_to_row_indices(text_offsets) * num_kinds + byte_to_kind[data]
    bytes_by_kind = np.bincount(flat_indices, minlength=len(texts) * num_kinds).reshape(
        -1, num_kinds
    )[:, 1:]

    words = split_words(texts)
    hashes = words.hashes()
    lengths = words.ends - words.starts
    word_counts = np.diff(words.bounds)
    repeated_trigrams, _ = _repetition_counts(*ngram_hashes(hashes, words.bounds, 3))
    short_word_counts = row_sums(lengths <= SHORT_WORD_BYTES, words.bounds)
    words_by_kind = np.column_stack(
        [
            short_word_counts,
            repeated_trigrams,
            *_repetition_counts(hashes, words.bounds),
        ]
    )

    sizes = np.column_stack(
        [word_counts, row_sums(lengths, words.bounds) / np.maximum(word_counts, 1)]
    )
    byte_ratios = bytes_by_kind / (np.diff(text_offsets)[:, None] + SHARE_PADDING)
    word_ratios = words_by_kind / (word_counts[:, None] + SHARE_PADDING)
    return np.hstack(
        [np.log1p(sizes), np.arcsin(np.sqrt(np.hstack([byte_ratios, word_ratios])))]
    )


def _repetition_counts(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Count each row's repeats of earlier values, in total and for its most frequent value."""
    repeats = np.zeros((2, len(offsets) - 1))
    for row, (start, end) in enumerate(pairwise(offsets)):
        run_starts = np.flatnonzero(is_run_start(np.sort(values[start:end])))
        duplicate_counts = np.diff(run_starts, append=end - start) - 1
        repeats[:, row] = duplicate_counts.sum(), duplicate_counts.max(initial=0)
    return repeats


def _class_moments(docs: DataFrame, labels: DataFrame) -> dict[int, np.ndarray]:
    """For each label, sum the outer products of the feature vectors, each prefixed with a 1."""

    def sum_outer_products(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = np.pad(
                list_array_to_matrix(batch["statistics"]),
                [(0, 0), (1, 0)],
                constant_values=1,
            )
            class_matrices = (
                rows[batch["label"].to_numpy() == label] for label in (0, 1)
            )
            sums = np.stack([(matrix.T @ matrix).ravel() for matrix in class_matrices])
            yield pa.record_batch({"label": [0, 1], "sums": matrix_to_list_array(sums)})

    consistent_labels = (
        labels.where(col("quality").isin(0, 1))
        .groupBy("doc_id")
        .agg(avg("quality").alias("label"))
        .where(col("label").isin(0, 1))
    )
    features = apply_text_udf(
        lambda texts: matrix_to_list_array(text_statistics(texts)),
        "array<double>",
        col("text"),
    )
    cells = (
        docs.select("doc_id", features.alias("statistics"))
        .join(consistent_labels, "doc_id")
        .mapInArrow(sum_outer_products, "label long, sums array<double>")
        .select("label", posexplode("sums").alias("cell", "value"))
        .groupBy("label", "cell")
        .sum("value")
        .collect()
    )
    dim = round((len(cells) / 2) ** 0.5)
    moments = np.array([value for *_, value in sorted(cells)]).reshape(2, dim, dim)
    return {label: sums for label, sums in enumerate(moments) if sums.any()}


def _summarise_moments(moments: np.ndarray) -> tuple[float, np.ndarray, np.ndarray]:
    """Compute the count, mean and covariance from summed outer products."""
    count = moments[0, 0]
    mean = moments[0, 1:] / count
    return count, mean, moments[1:, 1:] / count - np.outer(mean, mean)
