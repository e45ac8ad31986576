"""Tokenize documents and split them into pieces that fit a training sequence."""

import json
import string
from collections.abc import Callable, Iterator
from functools import partial
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, make_valid_utf8
from tokenizers import AddedToken, Tokenizer, pre_tokenizers

from freightloom.llm.arrays import (
    to_binary_array,
    to_list_array,
    lengths_to_offsets,
    from_list_array,
    concat_ranges,
)
from freightloom.llm.text import CHUNK_BYTES, iter_chunks

# Each task caches the token ids of about this many words, and looks words up in chunks of this size.
REMEMBERED_WORDS = 1_000_000
WORD_CHUNK_BYTES = 2**22
WORDS_PER_CALL = 256

_PIECE_SCHEMA = "doc_id long, piece int, start long, length long, ids binary"

# Config of a tokenizer that lowercases the text and encodes each run of letters independently.
_LETTER_RUN_TOKENIZER_CONFIG = {
    "normalizer": {
        "type": "Sequence",
        "normalizers": [
            {"type": "NFC"},
            {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
            {"type": "Lowercase"},
        ],
    },
    "pre_tokenizer": {
        "type": "Sequence",
        "pretokenizers": [
            {
                "type": "Split",
                "pattern": {
                    "Regex": r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
                },
                "behavior": "Removed",
                "invert": True,
            },
            {
                "type": "ByteLevel",
                "add_prefix_space": False,
                "trim_offsets": True,
                "use_regex": False,
            },
        ],
    },
}

# Latin-1 and basic Cyrillic letters: NFC leaves them unchanged, and lowercasing is one-to-one.
_PLAIN_LETTERS = "".join(
    filter(str.isalpha, map(chr, [*range(0x100), *range(0x400, 0x460)]))
)


def tokenize_into_pieces(
    docs: DataFrame,
    tokenizer_file: str,
    max_length: int,
    eos_id: int,
    by_word: bool = False,
) -> DataFrame:
    """Tokenize each full ``text``, append ``eos_id`` and split into pieces of up to ``max_length``.

    Each piece has a ``doc_id``, a zero-based ``piece`` index, a ``start`` token offset, a
    ``length`` and its ``ids`` as little-endian unsigned 32-bit integers. Only the last piece of a
    document may be shorter. A null or empty text yields just ``eos_id``, and special tokens that
    appear in a text are encoded as ordinary text. Every row is treated as a document, even if its
    id is null or duplicated. Other columns are ignored.

    ``tokenizer_file`` is a ``tokenizers`` JSON file on the submitting machine. Set ``by_word`` if
    the tokenizer drops whitespace: each distinct word is then encoded once per task.
    """
    encoder_factory = _get_encoder_factory(
        Path(tokenizer_file).read_text(encoding="utf-8"), by_word
    )

    def tokenize_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = None
        for chunk in iter_chunks(batches, WORD_CHUNK_BYTES if by_word else CHUNK_BYTES):
            encoder = encoder or encoder_factory()
            ids, offsets = encoder.encode(chunk["text"].cast(pa.string()).fill_null(""))
            ids = np.insert(ids, offsets[1:], eos_id).astype("<u4", copy=False)
            yield _split_into_pieces(
                chunk["doc_id"], ids, np.diff(offsets) + 1, max_length
            )
        # The worker is reused after the task, and Arrow would otherwise retain the word cache memory.
        del encoder
        pa.default_memory_pool().release_unused()

    texts = docs.select(
        col("doc_id").cast("long"), make_valid_utf8("text").alias("text")
    )
    return texts.mapInArrow(tokenize_batches, _PIECE_SCHEMA)


class _TextEncoder:
    def __init__(self, tokenizer_json: str) -> None:
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._tokenizer.encode_special_tokens = True

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the flattened token ids of the texts and their row offsets."""
        ids = [self._ids(text) for text in texts.to_pylist()]
        return from_list_array(pa.array(ids, pa.list_(pa.uint32())))

    def _ids(self, text: str) -> np.ndarray:
        (encoding,) = self._tokenizer.encode_batch_fast(
            [text], add_special_tokens=False
        )
        return np.array(encoding.ids, np.uint32)


class _WordEncoder(_TextEncoder):
    def __init__(self, tokenizer_json: str) -> None:
        super().__init__(tokenizer_json)
        # Words never contain a newline, so it can serve as a separator token within one call.
        self._tokenizer.add_tokens([AddedToken("\n", normalized=False)])
        self._words = pa.array([], pa.string())
        self._word_ids = pa.array([], pa.list_(pa.uint32()))

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        words = pc.ascii_split_whitespace(texts)
        num_cached = len(self._words)
        dict_array = pa.concat_arrays(
            [self._words, words.flatten()]
        ).dictionary_encode()
        word_ids = pa.concat_arrays(
            [self._word_ids, self._encode_words(dict_array.dictionary[num_cached:])]
        )
        self._words = dict_array.dictionary[:REMEMBERED_WORDS]
        self._word_ids = word_ids[:REMEMBERED_WORDS]
        ids, word_offsets = from_list_array(
            word_ids.take(dict_array.indices[num_cached:])
        )
        return ids, word_offsets[words.offsets.to_numpy()]

    def _encode_words(self, words: pa.Array) -> pa.Array:
        batch_offsets = np.append(np.arange(0, len(words), WORDS_PER_CALL), len(words))
        lines = to_list_array(
            pc.binary_join_element_wise(words, "", "\n"), batch_offsets
        )
        ids, _ = super().encode(pc.binary_join(lines, ""))
        is_separator = ids == self._tokenizer.token_to_id("\n")
        ends = np.flatnonzero(is_separator) - np.arange(len(words))
        return to_list_array(ids[~is_separator], np.append(0, ends))


class _LetterRunEncoder(_WordEncoder):
    """Encodes each word of plain letters once, regardless of case and trailing punctuation.

    Such words are already normalised and split, so they are passed directly to the tokenizer's
    model. All other words go through the full tokenizer pipeline. ``end_of_word_ids`` are the ids
    of the tokens that end a word.
    """

    def __init__(self, tokenizer_json: str, end_of_word_ids: np.ndarray) -> None:
        super().__init__(tokenizer_json)
        self._last_ids, self._model = end_of_word_ids, Tokenizer(self._tokenizer.model)
        self._model.pre_tokenizer = pre_tokenizers.Sequence(
            [
                pre_tokenizers.CharDelimiterSplit(" "),
                pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False),
            ]
        )

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        words = pc.ascii_split_whitespace(texts)
        dict_array = words.flatten().dictionary_encode()
        word_ids = to_list_array(
            *super().encode(_normalise_plain_words(dict_array.dictionary))
        )
        ids, word_offsets = from_list_array(word_ids.take(dict_array.indices))
        return ids, word_offsets[words.offsets.to_numpy()]

    def _encode_words(self, words: pa.Array) -> pa.Array:
        is_plain = pc.equal(pc.utf8_ltrim(words, _PLAIN_LETTERS.lower()), "")
        needs_fallback = pc.or_(pc.invert(is_plain), pc.equal(words, ""))
        plain_ids = self._encode_plain(words.filter(pc.invert(needs_fallback)))
        word_ids = pa.concat_arrays(
            [plain_ids, super()._encode_words(words.filter(needs_fallback))]
        )
        return word_ids.take(pc.rank(needs_fallback, tiebreaker="first").to_numpy() - 1)

    def _encode_plain(self, words: pa.Array) -> pa.Array:
        batch_offsets = np.append(np.arange(0, len(words), WORDS_PER_CALL), len(words))
        token_ids = []
        for text in pc.binary_join(
            to_list_array(words, batch_offsets), " "
        ).to_pylist():
            token_ids += self._model.encode_batch_fast(
                [text], add_special_tokens=False
            )[0].ids
        ids = np.array(token_ids, np.uint32)
        return to_list_array(
            ids, np.append(0, np.flatnonzero(np.isin(ids, self._last_ids)) + 1)
        )


def _normalise_plain_words(words: pa.Array) -> pa.Array:
    """Lowercase plain words and split off trailing punctuation (``"word ,"``); leave others as is."""
    suffixes = pc.utf8_ltrim(words, _PLAIN_LETTERS)
    is_plain = pc.equal(pc.ascii_rtrim(suffixes, string.punctuation), "")
    letters = pc.utf8_lower(pc.ascii_rtrim(words, string.punctuation))
    normalised = pc.ascii_rtrim_whitespace(
        pc.binary_join_element_wise(letters, suffixes, " ")
    )
    return pc.if_else(is_plain, normalised, words)


def _get_encoder_factory(
    tokenizer_json: str, by_word: bool
) -> Callable[[], _TextEncoder]:
    """Return a factory for the fastest encoder that produces the same ids as this tokenizer."""
    if not by_word:
        return partial(_TextEncoder, tokenizer_json)
    config = json.loads(tokenizer_json)
    vocabulary = config["model"]["vocab"]
    suffix = config["model"].get("end_of_word_suffix")
    if (
        suffix == "</w>"
        and all(
            config.get(name) == expected
            for name, expected in _LETTER_RUN_TOKENIZER_CONFIG.items()
        )
        and all(token["special"] for token in config.get("added_tokens", []))
        and all(
            byte + suffix in vocabulary for byte in pre_tokenizers.ByteLevel.alphabet()
        )
    ):
        end_of_word_ids = [
            token_id for token, token_id in vocabulary.items() if token.endswith(suffix)
        ]
        return partial(
            _LetterRunEncoder, tokenizer_json, np.array(end_of_word_ids, np.uint32)
        )
    return partial(_WordEncoder, tokenizer_json)


def _split_into_pieces(
    doc_ids: pa.Array, ids: np.ndarray, doc_lengths: np.ndarray, max_length: int
) -> pa.RecordBatch:
    piece_counts = -(-doc_lengths // max_length)
    row_indices = np.repeat(np.arange(len(doc_lengths)), piece_counts)
    piece_indices = concat_ranges(0, piece_counts)
    lengths = np.minimum(
        doc_lengths[row_indices] - piece_indices * max_length, max_length
    )
    return pa.record_batch(
        {
            "doc_id": doc_ids.take(row_indices),
            "piece": piece_indices.astype(np.int32),
            "start": piece_indices * max_length,
            "length": lengths,
            "ids": to_binary_array(ids, lengths_to_offsets(lengths)),
        }
    )
