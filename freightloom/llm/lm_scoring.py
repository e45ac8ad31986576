"""Score texts with a byte-level context tree weighting model and an add-one unigram baseline.

Both models represent a text as its words, with A-Z lower-cased, followed by an end marker. Both
are stored in Spark as complete, unpruned count tables. For scoring, a bounded number of frequent
keys is sent to each task, and the remaining rare keys are joined with the count tables. This avoids
shuffling hot keys or text, and the result does not depend on the frequent/rare cutoff.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, explode, lit, log10, struct, xxhash64

from freightloom.llm.arrays import (
    to_list_array,
    lengths_to_offsets,
    concat_ranges,
    row_sums,
)
from freightloom.llm.context_tree import MAX_DEPTH, SUBTREE_DEPTH, ContextTree
from freightloom.llm.counting import KeyExtractor, count_keys, most_frequent
from freightloom.llm.frames import store
from freightloom.llm.text import (
    SPACE,
    iter_chunks,
    sliding_64bit_windows,
    is_whitespace,
    split_words,
)

MAX_FREQUENT_KEYS = 2**20

END_TOKEN = 0
# This byte never occurs in UTF-8. It marks the end of a text and pads the context before its start.
END_BYTE = 0xFF

_PARTIAL_SUM_SCHEMA = (
    "struct<keys: long, found: long, total: double, rare: array<long>>"
)


@dataclass(frozen=True)
class TextModel:
    """A byte model and a unigram table with the ``key`` and ``count`` of each training token."""

    tree: ContextTree
    tokens: DataFrame

    def score(
        self, docs: DataFrame, max_frequent_keys: int = MAX_FREQUENT_KEYS
    ) -> DataFrame:
        """Score each full ``text``. The model is not updated, so texts are scored independently.

        Returns ``doc_id``; ``n_tokens`` (words plus the end marker); ``n_known`` (tokens seen in
        training); ``train_tokens``; the log10 probabilities ``base_score`` (unigram model) and
        ``score`` (byte model); ``n_bytes``; and the code length ``bits_per_byte``.

        A null or empty text is scored as just the end marker. Every row is scored, even with a null
        or duplicate id, and other columns are ignored. An untrained model gives 8 bits per byte.
        """
        tree = self.tree
        train_tokens, vocab_size = self.tokens.agg(F.sum("count"), count("key")).first()
        train_tokens = train_tokens or 0
        frequent_tokens = _log_counts(most_frequent(self.tokens, max_frequent_keys))
        frequent_ngrams = tree.log_chances(
            most_frequent(tree.counts, max_frequent_keys)
        )
        partial_sums = _partial_sums(
            docs,
            tokens=(_token_keys, frequent_tokens.toArrow()),
            grams=(partial(_ngram_keys, depth=tree.depth), frequent_ngrams.toArrow()),
        )
        rare_ngrams = store(
            _explode_rare_keys(partial_sums, "grams").select("key").distinct(),
            "rare-grams",
        )
        token_sums = _add_rare_key_sums(
            partial_sums, "tokens", _log_counts(self.tokens)
        )
        ngram_sums = _add_rare_key_sums(
            partial_sums, "grams", store(tree.log_chances(rare_ngrams), "rare-chances")
        )

        n_tokens = col("tokens.keys")
        n_bytes = col("grams.keys")
        score = col("grams.total")
        base_score = col("tokens.total") - n_tokens * math.log10(
            train_tokens + vocab_size + 1
        )
        return (
            token_sums.alias("tokens")
            .join(ngram_sums.alias("grams"), "row")
            .select(
                "tokens.doc_id",
                n_tokens.alias("n_tokens"),
                col("tokens.found").alias("n_known"),
                lit(train_tokens).cast("long").alias("train_tokens"),
                base_score.alias("base_score"),
                score.alias("score"),
                n_bytes.alias("n_bytes"),
                (-score / math.log10(2) / n_bytes).alias("bits_per_byte"),
            )
        )


def fit_text_model(docs: DataFrame, depth: int = 4) -> TextModel:
    """Count the tokens and byte n-grams (``depth`` bytes of context) in each full ``text``."""
    if not SUBTREE_DEPTH <= depth <= MAX_DEPTH:
        raise ValueError(
            f"The depth must be from {SUBTREE_DEPTH} to {MAX_DEPTH} bytes."
        )
    ngram_counts = count_keys(docs, partial(_ngram_keys, depth=depth))
    return TextModel(
        ContextTree.from_counts(ngram_counts, depth), count_keys(docs, _token_keys)
    )


def _token_keys(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    words = split_words(texts)
    keys = np.insert(words.hashes(), words.bounds[1:], END_TOKEN)
    return keys, words.bounds + np.arange(len(words.bounds))


def _ngram_keys(texts: pa.Array, depth: int) -> tuple[np.ndarray, np.ndarray]:
    """Build an n-gram key for each byte of the space-joined words, plus one for the end marker."""
    words = split_words(texts)
    data = words.data.copy()
    keep_mask = ~is_whitespace(words.data)
    data[words.ends], keep_mask[words.ends] = SPACE, True
    last_words = words.bounds[1:][np.diff(words.bounds) > 0] - 1
    keep_mask[words.ends[last_words]] = False
    lengths = row_sums(keep_mask, words.text_bounds)

    # A run of end bytes terminates each text and serves as the initial context of the next.
    offsets = lengths_to_offsets(lengths)
    stream = np.insert(data[keep_mask], np.repeat(offsets, depth), END_BYTE)
    positions = concat_ranges(offsets[:-1] + depth * np.arange(len(texts)), lengths + 1)
    return sliding_64bit_windows(stream)[positions] & (
        256 ** (depth + 1) - 1
    ), lengths_to_offsets(lengths + 1)


def _log_counts(token_counts: DataFrame) -> DataFrame:
    return token_counts.select("key", log10(col("count") + 1).alias("value"))


def _partial_sums(
    docs: DataFrame, **models: tuple[KeyExtractor, pa.Table]
) -> DataFrame:
    """For each text and model, sum the values of the frequent keys and list the ``rare`` keys."""

    def sum_frequent_keys(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        lookups = {
            name: (
                extract_keys,
                pd.Index(table["key"].to_numpy()),
                np.append(table["value"], 0.0),
            )
            for name, (extract_keys, table) in models.items()
        }
        for chunk in iter_chunks(batches):
            columns = {"doc_id": chunk["doc_id"]}
            for name, (extract_keys, index, values) in lookups.items():
                keys, offsets = extract_keys(chunk["text"])
                positions = index.get_indexer(keys)
                rare_indices = np.flatnonzero(positions < 0)
                rare_offsets = np.searchsorted(rare_indices, offsets)
                sums = {
                    "keys": np.diff(offsets),
                    "found": np.diff(offsets - rare_offsets),
                    "total": row_sums(values[positions], offsets),
                    "rare": to_list_array(keys[rare_indices], rare_offsets),
                }
                columns[name] = pa.record_batch(sums).to_struct_array()
            yield pa.record_batch(columns)

    schema = ", ".join(
        ["doc_id long", *(f"{name} {_PARTIAL_SUM_SCHEMA}" for name in models)]
    )
    sums = docs.select(col("doc_id").cast("long"), "text").mapInArrow(
        sum_frequent_keys, schema
    )
    stored_sums = store(sums, "partial-scores")
    # File name and row index distinguish rows with duplicate ids and are stable across task retries.
    row_id = struct(xxhash64("_metadata.file_name"), "_metadata.row_index")
    return stored_sums.withColumn("row", row_id)


def _explode_rare_keys(partial_sums: DataFrame, model_name: str) -> DataFrame:
    return partial_sums.select("row", explode(f"{model_name}.rare").alias("key"))


def _add_rare_key_sums(
    partial_sums: DataFrame, model_name: str, key_values: DataFrame
) -> DataFrame:
    """Add the values of the rare keys to one model's per-row partial sums."""
    rare_values = _explode_rare_keys(partial_sums, model_name).join(key_values, "key")
    terms = (
        partial_sums.select("row", "doc_id", f"{model_name}.*")
        .drop("rare")
        .unionByName(
            rare_values.select(
                "row", lit(1).alias("found"), col("value").alias("total")
            ),
            allowMissingColumns=True,
        )
    )
    sums = (F.sum(name).alias(name) for name in ("keys", "found", "total"))
    return terms.groupBy("row").agg(F.max("doc_id").alias("doc_id"), *sums)
