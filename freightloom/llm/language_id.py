"""Language identification by sparse multinomial logistic regression on TF-IDF character n-grams.

Document frequencies are computed over all labelled documents. The weights are fitted on a bounded
sample using FTRL-Proximal with an elastic-net penalty (McMahan et al., 2013), and the scores are
calibrated by temperature scaling on a held-out part of that sample.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    col,
    isnotnull,
    lit,
    make_valid_utf8,
    map_from_arrays,
    md5,
)

from freightloom.llm.arrays import (
    to_binary_array,
    lengths_to_offsets,
    concat_ranges,
    row_sums,
    offsets_to_row_indices,
)
from freightloom.llm.frames import (
    use_small_arrow_batches,
    get_num_partitions,
    hash_uniform,
)
from freightloom.llm.text import (
    SPACE,
    iter_chunks,
    apply_text_udf,
    to_space_terminated_bytes,
)

UNDETERMINED = "und"
MAX_LANGUAGES = 256

# Oversample each language by this factor before truncating to its quota.
OVERSAMPLING_FACTOR = 1.5

# Approximate number of sample vectors fetched to the driver at a time.
EXAMPLES_PER_FETCH = 128

MAX_NGRAM_LENGTH = 4
FEATURE_BITS = 18
NUM_FEATURES = 2**FEATURE_BITS

EPOCHS = 2
BATCH_SIZE = 32
LEARNING_RATE = 1.0
# FTRL beta: keeps a feature's updates small until it has accumulated some gradient.
RATE_DAMPING = 0.1
# Every nth example is held out for temperature scaling.
CALIBRATION_STRIDE = 5

_LETTER_PATTERN = r"\p{L}"


class _Vectors(NamedTuple):
    """Sparse vectors in CSR format, one row per text."""

    features: np.ndarray
    values: np.ndarray
    bounds: np.ndarray

    def take(self, rows: np.ndarray) -> "_Vectors":
        lengths = np.diff(self.bounds)[rows]
        indices = concat_ranges(self.bounds[rows], lengths)
        return _Vectors(
            self.features[indices], self.values[indices], lengths_to_offsets(lengths)
        )

    def dot(self, weights: np.ndarray) -> np.ndarray:
        """Multiply by one weight row per language, returning a (texts, languages) matrix."""
        dot_products = [
            row_sums(row[self.features] * self.values, self.bounds) for row in weights
        ]
        return np.stack(dot_products, axis=1)


@dataclass(frozen=True)
class LanguageModel:
    """A fitted language classifier. ``weights`` has a column per feature with a non-zero weight."""

    languages: list[str]
    idf: np.ndarray
    features: np.ndarray
    weights: np.ndarray
    temperature: float

    def predict(self, docs: DataFrame) -> DataFrame:
        """Add ``lang_pred`` and its probability ``score`` to every row, based on the full ``text``.

        Texts that are null or contain no letters get ``und`` with score 0, as do all texts if the
        model has no languages. Ties go to the first language in code point order. Duplicate rows
        are preserved, and existing ``lang_pred`` and ``score`` columns are overwritten.
        """
        prediction = self._verdict()
        output_columns = {"lang_pred": prediction["lang"], "score": prediction["score"]}
        return use_small_arrow_batches(docs).withColumns(output_columns)

    def keep_identified(self, docs: DataFrame, min_score: float = 0.5) -> DataFrame:
        """Return the rows, unchanged, whose text has a letter and scores at least ``min_score``.

        A model with no languages cannot score texts, so it keeps every text that has a letter.
        """
        valid_docs = use_small_arrow_batches(docs).where(
            col("text").rlike(_LETTER_PATTERN)
        )
        return (
            valid_docs.where(self._verdict()["score"] >= min_score)
            if self.languages
            else valid_docs
        )

    def _verdict(self) -> Column:
        return apply_text_udf(
            self._verdicts, "lang string, score double", make_valid_utf8("text")
        )

    def _verdicts(self, texts: pa.Array) -> pa.Array:
        labels = np.full(len(texts), len(self.languages))
        scores = np.zeros(len(texts))
        if self.languages:
            vectors = _tf_idf(texts, self.idf)
            feature_to_column = np.zeros(NUM_FEATURES, np.intp)
            feature_to_column[self.features] = np.arange(len(self.features)) + 1
            reindexed = vectors._replace(features=feature_to_column[vectors.features])
            logits = reindexed.dot(np.pad(self.weights, [(0, 0), (1, 0)]))
            probabilities = np.exp(_log_softmax(logits / self.temperature))
            has_letters = np.diff(vectors.bounds) > 0
            labels[has_letters] = probabilities.argmax(axis=1)[has_letters]
            scores[has_letters] = probabilities.max(axis=1)[has_letters]
        predicted_langs = pa.array([*self.languages, UNDETERMINED]).take(labels)
        return pa.StructArray.from_arrays(
            [predicted_langs, pa.array(scores)], ["lang", "score"]
        )


def fit_language_model(
    docs: DataFrame, max_examples: int = 4000, l1: float = 0.01, l2: float = 0.01
) -> LanguageModel:
    """Fit a classifier on the rows that have a non-null ``lang`` and a letter in their ``text``.

    The weights are fitted on at most ``max_examples`` full texts, sampled by text hash in roughly
    equal numbers per language so that rare languages are learned too. The sample is deduplicated.
    Raises ``ValueError`` if there are more than ``MAX_LANGUAGES`` languages.
    """
    labelled = use_small_arrow_batches(docs).select(
        "lang", make_valid_utf8("text").alias("text")
    )
    labelled = labelled.where(isnotnull("lang") & col("text").rlike(_LETTER_PATTERN))
    agg_exprs = F.count("text").alias("documents"), approx_count_distinct("text").alias(
        "texts"
    )
    lang_counts = (
        labelled.groupBy("lang").agg(*agg_exprs).limit(MAX_LANGUAGES + 1).collect()
    )
    if len(lang_counts) > MAX_LANGUAGES:
        raise ValueError(f"The column lang holds more than {MAX_LANGUAGES} values.")
    if not lang_counts:
        return LanguageModel([], np.empty(0), np.empty(0), np.empty(0), 1.0)

    idf = _inverse_document_frequencies(
        labelled, sum(row.documents for row in lang_counts)
    )
    sample = _stratified_sample(
        labelled, {row.lang: row.texts for row in lang_counts}, max_examples
    )
    num_partitions = get_num_partitions(max_examples, EXAMPLES_PER_FETCH)
    sample_langs, vectors, order = _collect_vectors(sample, idf, num_partitions)
    languages, labels = np.unique(sample_langs, return_inverse=True)
    is_seen = np.zeros(NUM_FEATURES, bool)
    is_seen[vectors.features] = True
    feature_to_column = np.cumsum(is_seen, dtype=np.int32) - 1
    vectors = vectors._replace(features=feature_to_column[vectors.features])

    is_holdout = np.zeros(len(labels), bool)
    for label in range(len(languages)):
        is_holdout[
            order[labels[order] == label][CALIBRATION_STRIDE::CALIBRATION_STRIDE]
        ] = True
    targets = np.eye(len(languages))[labels]
    weights = _fit_ftrl(vectors, targets, order[~is_holdout[order]], l1, l2)
    logits = vectors.take(np.flatnonzero(is_holdout)).dot(weights)
    temperature = _fit_temperature(logits, targets[is_holdout])
    is_nonzero = weights.any(axis=0)
    features = np.flatnonzero(is_seen)[is_nonzero]
    return LanguageModel(
        languages.tolist(), idf, features, weights[:, is_nonzero], temperature
    )


def _normalised_code_points(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return lower-cased code points and the row index of each.

    Each run of non-letters is collapsed to a single space.
    """
    data, offsets = to_space_terminated_bytes(texts)
    code_points = np.frombuffer(
        f" {data.tobytes().decode()}".encode("utf-32-le"), np.uint32
    )
    lengths = row_sums((data & 0xC0) != 0x80, offsets)
    lengths[0] += 1
    char_map = np.bincount(code_points).astype(np.uint32)
    for code_point in np.flatnonzero(char_map):
        char_map[code_point] = (
            ord(chr(code_point).lower()[0]) if chr(code_point).isalpha() else SPACE
        )
    chars = char_map[code_points]
    keep_mask = np.concatenate([[True], (chars[1:] != SPACE) | (chars[:-1] != SPACE)])
    return (
        chars[keep_mask],
        np.repeat(np.arange(len(texts), dtype=np.uint32), lengths)[keep_mask],
    )


def _term_counts(texts: pa.Array) -> _Vectors:
    """Count hashed n-grams per text. N-grams include word boundaries but never cross them."""
    chars, rows = _normalised_code_points(texts)
    rows <<= FEATURE_BITS
    is_letter = chars != SPACE
    multiplier = np.uint32(0x9E3779B1)
    hashes = chars * multiplier
    keys = [(rows | hashes >> (32 - FEATURE_BITS))[is_letter]]
    within_word = np.ones(len(chars) - 1, bool)
    for shift in range(1, min(MAX_NGRAM_LENGTH, len(chars))):
        hashes = (hashes[:-1] ^ chars[shift:]) * multiplier
        keys.append((rows[shift:] | hashes >> (32 - FEATURE_BITS))[within_word])
        within_word = (within_word & is_letter[shift:])[:-1]
    unique_keys, counts = np.unique(np.concatenate(keys), return_counts=True)
    offsets = np.searchsorted(
        unique_keys, np.arange(len(texts) + 1, dtype=np.uint32) << FEATURE_BITS
    )
    return _Vectors(
        (unique_keys & (NUM_FEATURES - 1)).astype(np.int32), counts, offsets
    )


def _tf_idf(texts: pa.Array, idf: np.ndarray) -> _Vectors:
    """Compute L2-normalised TF-IDF vectors with sublinear (logarithmic) term frequency."""
    features, counts, offsets = _term_counts(texts)
    values = (1 + np.log(counts, dtype=np.float32)) * idf[features]
    values /= np.repeat(np.sqrt(row_sums(values * values, offsets)), np.diff(offsets))
    return _Vectors(features, values, offsets)


def _inverse_document_frequencies(labelled: DataFrame, num_docs: int) -> np.ndarray:
    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(NUM_FEATURES, np.int64)
        for chunk in iter_chunks(batches):
            counts += np.bincount(
                _term_counts(chunk["text"]).features, minlength=NUM_FEATURES
            )
        yield pa.record_batch(
            {"feature": np.flatnonzero(counts), "count": counts[counts > 0]}
        )

    partial_counts = labelled.select("text").mapInArrow(
        count_partition, "feature long, count long"
    )
    features, counts = partial_counts.groupBy("feature").sum("count").toArrow().columns
    doc_freqs = np.zeros(NUM_FEATURES)
    doc_freqs[features.to_numpy()] = counts.to_numpy()
    return (1 + np.log((1 + num_docs) / (1 + doc_freqs))).astype(np.float32)


def _stratified_sample(
    labelled: DataFrame, distinct_counts: dict[str, int], limit: int
) -> DataFrame:
    """Sample an equal quota per language, prefiltering so little more than that is shuffled."""
    quota = max(limit // len(distinct_counts), 1)
    fractions = [
        OVERSAMPLING_FACTOR * (quota + 10) / count for count in distinct_counts.values()
    ]
    fraction = map_from_arrays(lit(list(distinct_counts)), lit(fractions))[col("lang")]
    oversampled = labelled.where(hash_uniform("text") < fraction).distinct()
    row_number = F.row_number().over(
        Window.partitionBy("lang").orderBy(hash_uniform("text"))
    )
    return oversampled.withColumn("place", row_number).where(col("place") <= quota)


def _collect_vectors(
    sample: DataFrame, idf: np.ndarray, parts: int
) -> tuple[list[str], _Vectors, np.ndarray]:
    """Collect the sample's languages and TF-IDF vectors, with a deterministic shuffled order."""

    def vectorise(texts: pa.Array) -> pa.Array:
        features, values, offsets = _tf_idf(texts, idf)
        columns = [to_binary_array(features, offsets), to_binary_array(values, offsets)]
        return pa.StructArray.from_arrays(columns, ["features", "values"])

    vector = apply_text_udf(vectorise, "features binary, values binary", col("text"))
    rows = sample.select("lang", md5("text").alias("order"), vector.alias("vector"))
    langs, sort_keys, features, values, lengths = [], [], bytearray(), bytearray(), []
    # Fetch one partition at a time: a single large result would keep its network and Arrow buffers
    # allocated for the rest of the session.
    for row in (
        rows.select("lang", "order", "vector.*").repartition(parts).toLocalIterator()
    ):
        langs.append(row.lang)
        sort_keys.append(row.order)
        features += row.features
        values += row.values
        lengths.append(len(row.features) // np.dtype(np.int32).itemsize)
    columns = np.frombuffer(features, np.int32), np.frombuffer(values, np.float32)
    return (
        langs,
        _Vectors(*columns, lengths_to_offsets(lengths)),
        np.lexsort((langs, sort_keys)),
    )


def _fit_ftrl(
    vectors: _Vectors, targets: np.ndarray, rows: np.ndarray, l1: float, l2: float
) -> np.ndarray:
    """Fit (languages, features) weights on ``rows`` using FTRL-Proximal with a softmax loss."""
    shape = (targets.shape[1], vectors.features.max() + 1)
    linear_acc = np.zeros(shape, np.float32)
    grad_sq_sum = np.zeros(shape, np.float32)

    def compute_weights(features: np.ndarray | slice) -> np.ndarray:
        thresholded = np.sign(linear_acc[:, features]) * np.maximum(
            np.abs(linear_acc[:, features]) - l1, 0
        )
        return -thresholded / (
            (RATE_DAMPING + np.sqrt(grad_sq_sum[:, features])) / LEARNING_RATE + l2
        )

    for batch_rows in EPOCHS * np.split(rows, range(BATCH_SIZE, len(rows), BATCH_SIZE)):
        batch = vectors.take(batch_rows)
        features, columns = np.unique(batch.features, return_inverse=True)
        weights = compute_weights(features)
        logits = batch._replace(features=columns).dot(weights)
        errors = (np.exp(_log_softmax(logits)) - targets[batch_rows])[
            offsets_to_row_indices(batch.bounds)
        ]
        gradient = np.stack(
            [np.bincount(columns, error * batch.values) for error in errors.T]
        )
        prev_grad_norm = np.sqrt(grad_sq_sum[:, features])
        grad_sq_sum[:, features] += gradient**2
        sigma = (np.sqrt(grad_sq_sum[:, features]) - prev_grad_norm) / LEARNING_RATE
        linear_acc[:, features] += gradient - sigma * weights
    return compute_weights(slice(None))


def _fit_temperature(logits: np.ndarray, targets: np.ndarray) -> float:
    """Return the temperature that minimises log loss, or 1 if there are no examples.

    Targets are smoothed as in Platt scaling; otherwise a perfectly classified sample would drive
    the temperature to zero.
    """
    num_examples, num_languages = targets.shape
    if not num_examples:
        return 1.0
    smoothed = (targets * num_examples + 1 / num_languages) / (num_examples + 1)
    candidates = np.geomspace(1e-2, 1e2, 185)
    losses = [
        -(smoothed * _log_softmax(logits / candidate)).sum() for candidate in candidates
    ]
    return float(candidates[np.argmin(losses)])


def _log_softmax(logits: np.ndarray) -> np.ndarray:
    shifted = logits - logits.max(axis=1, keepdims=True)
    return shifted - np.log(np.exp(shifted).sum(axis=1, keepdims=True))
