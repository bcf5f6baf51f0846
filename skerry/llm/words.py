"""Vectorized tokenization of texts into lower-case words, without allocating a Python object per word."""

from __future__ import annotations

from collections.abc import Callable
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from skerry.llm.arrays import (
    to_binary_array,
    lengths_to_offsets,
    iter_byte_slices,
    flatten_bytes,
    sliding_window_view,
    concat_ranges,
    splitmix64,
    find_true_runs,
)
from skerry.llm.columns import add_arrow_columns

WHITE_SPACE = b" \t\n\v\f\r"
NOT_ALPHANUMERIC = bytes(byte for byte in range(128) if not chr(byte).isalnum())

# Readers look up each distinct word once per slice, so larger slices amortize the lookup cost.
WORD_SLICE_BYTES = 18 << 20

_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)
_GOLDEN_RATIO = np.uint64(0x9E3779B97F4A7C15)


class EncodedWords(NamedTuple):
    """Dictionary-encoded words: the ``distinct`` vocabulary, each word's index in it, and per-text offsets."""

    distinct: pa.Array
    codes: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> EncodedWords:
        """Split on whitespace, in chunks that fit the CPU cache, and dictionary-encode the words."""
        chunks, chunk_offsets = zip(
            *(split_words(texts[rows]) for rows in iter_byte_slices(texts))
        )
        encoded = pa.concat_arrays(chunks).dictionary_encode()
        lengths = np.concatenate(list(map(np.diff, chunk_offsets)))
        return cls(
            encoded.dictionary, encoded.indices.to_numpy(), lengths_to_offsets(lengths)
        )


class WordReader(NamedTuple):
    """A function applied to a slice's ``EncodedWords``, and the DDL schema of the columns it returns per text."""

    read: Callable[[EncodedWords], list]
    columns: str


def read_words(documents: DataFrame, text_col: str, *readers: WordReader) -> DataFrame:
    """Replace ``text_col`` with the output columns of all ``readers``, which share a single tokenization pass."""
    schema = ", ".join(reader.columns for reader in readers)
    return add_arrow_columns(
        documents,
        partial(_apply_readers, readers),
        [text_col],
        schema,
        [text_col],
        WORD_SLICE_BYTES,
    )


def _apply_readers(readers: tuple[WordReader, ...], texts: pa.Array) -> list:
    words = EncodedWords.of(texts)
    return [column for reader in readers for column in reader.read(words)]


def find_word_spans(
    data: np.ndarray, offsets: np.ndarray, separators: bytes
) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and end offsets of each run of bytes between ``separators``."""
    word_mask = data.tobytes().translate(
        bytes(byte not in separators for byte in range(256))
    )
    return find_true_runs(np.frombuffer(word_mask, bool), offsets)


def split_words(
    texts: pa.Array, separators: bytes = WHITE_SPACE
) -> tuple[pa.Array, np.ndarray]:
    """Return all words, with A-Z lower-cased, and each text's offsets into them. Null texts yield no words."""
    data, offsets = flatten_bytes(texts)
    starts, ends = find_word_spans(data, offsets, separators)
    word_bytes = np.frombuffer(
        data.tobytes().translate(bytes(range(256)).lower(), separators), np.uint8
    )
    return to_binary_array(
        word_bytes, lengths_to_offsets(ends - starts)
    ), np.searchsorted(starts, offsets)


def hash_strings(strings: pa.Array) -> np.ndarray:
    """Return a 64-bit hash of each non-empty string, deterministic across processes."""
    data, offsets = flatten_bytes(strings)
    chunk_counts = (np.diff(offsets) + 7) >> 3
    starts = np.repeat(offsets[:-1], chunk_counts) + 8 * concat_ranges(
        np.zeros_like(chunk_counts), chunk_counts
    )
    remaining = np.repeat(offsets[1:], chunk_counts) - starts
    values = (
        sliding_window_view(np.pad(data, (0, 8)), "<u8")[starts]
        & _LOW_BYTE_MASKS[np.minimum(remaining, 8)]
    )
    hashes = splitmix64(splitmix64(values) + remaining.view(np.uint64) * _GOLDEN_RATIO)
    return np.add.reduceat(hashes, lengths_to_offsets(chunk_counts)[:-1])
