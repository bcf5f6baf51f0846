"""Byte-level BPE encoding and decoding, with merges vectorised across words.

The symbols of all distinct words in a slice are stored in one flat array. In each iteration, every word merges
its lowest-ranked pairs; ranks are looked up by binary search over the sorted pair keys. Finished words are removed
from the array. There is no shuffle, and only the fixed-size vocabulary is sent to tasks.

A word needs one iteration per distinct merge, so words are first split between any two bytes that are never adjacent
in a token. This leaves the token IDs unchanged and avoids thousands of iterations on long texts without spaces.
"""

from __future__ import annotations

import json
import os
import re
from dataclasses import dataclass
from functools import partial
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from skerry.llm.arrays import (
    to_binary_array,
    lengths_to_offsets,
    flatten_bytes,
    flatten_values,
    to_list_array,
    sliding_window_view,
    segment_ids,
    concat_ranges,
)
from skerry.llm.columns import add_arrow_columns
from skerry.llm.pretokenizer import mark_word_boundaries

DEFAULT_VOCABULARY = "byte_bpe_50k.json"
TOKEN_ID_DTYPE = np.dtype("<u4")

# Words are deduplicated per slice before merging, so larger slices are faster but use more memory.
_SLICE_BYTES = 2 << 20

_NO_MERGE = np.iinfo(np.int32).max
_WORDS_PER_BATCH = 16_384

# Vocabulary files store these bytes as is and map all others to code points starting at 256.
_PRINTABLE_BYTES = (*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100))


def encode(
    df: DataFrame, tokenizer: Tokenizer, text: str = "text", *, decoded: bool = False
) -> DataFrame:
    """Tokenize the ``text`` column, replacing it with ``n_tokens`` and ``token_ids`` (little-endian 32-bit integers).

    If ``decoded`` is true, also add a ``decoded`` column with the text decoded from the IDs. A null or empty text
    has no tokens. Texts are never truncated, and each row is encoded independently, including duplicates.
    Special token strings in the text map to their IDs, but no special tokens are added. Other columns pass
    through unless their names collide with an output column. An empty input gives an empty result.
    """
    added_schema = "n_tokens bigint, token_ids binary" + (
        ", decoded string" if decoded else ""
    )
    return add_arrow_columns(
        df,
        partial(_encode_slice, tokenizer, decoded),
        [text],
        added_schema,
        [text],
        _SLICE_BYTES,
    )


def decode(
    df: DataFrame, tokenizer: Tokenizer, token_ids: str = "token_ids"
) -> DataFrame:
    """Decode the ``token_ids`` column produced by ``encode``, replacing it with ``text``.

    Nulls decode to an empty string, unknown IDs are skipped, and invalid UTF-8 is replaced with U+FFFD.
    """
    return add_arrow_columns(
        df, partial(_decode_slice, tokenizer), [token_ids], "text string", [token_ids]
    )


def _encode_slice(tokenizer: Tokenizer, decoded: bool, texts: pa.Array) -> list:
    ids, offsets = tokenizer.encode(texts)
    columns = [np.diff(offsets), to_binary_array(ids.astype(TOKEN_ID_DTYPE), offsets)]
    return [*columns, tokenizer.decode(ids, offsets)] if decoded else columns


def _decode_slice(tokenizer: Tokenizer, token_ids: pa.Array) -> list:
    data, offsets = flatten_bytes(token_ids)
    return [
        tokenizer.decode(data.view(TOKEN_ID_DTYPE), offsets // TOKEN_ID_DTYPE.itemsize)
    ]


@dataclass(frozen=True)
class Tokenizer:
    """A byte-level BPE tokenizer whose vocabulary and merges are stored as arrays.

    Attributes:
        tokens: The bytes of each token, indexed by ID, plus a trailing empty entry for unknown IDs.
        byte_ids: The token ID of each single byte.
        pair_keys: The sorted merge keys, ``left_id << 32 | right_id``, followed by a max-value sentinel.
        pair_ranks: The merge rank of each entry of ``pair_keys``.
        merged_ids: The token ID produced by each merge, indexed by rank.
        special_ids: The IDs of the special tokens, which are never split.
        never_joined: True for each byte pair, read as a little-endian integer, that does not occur in any token.
    """

    tokens: pa.Array
    byte_ids: np.ndarray
    pair_keys: np.ndarray
    pair_ranks: np.ndarray
    merged_ids: np.ndarray
    special_ids: dict[bytes, int]
    never_joined: np.ndarray

    @classmethod
    def load(cls, path: str | Path | None = None) -> Tokenizer:
        """Load a ``tokenizers`` library JSON file. Defaults to ``DEFAULT_VOCABULARY`` in ``$TOKENIZER_DIR``."""
        path = Path(path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_VOCABULARY))
        config = json.loads(path.read_bytes())
        model = config["model"]
        pre_tokenizer = config["pre_tokenizer"] or {}
        is_byte_level = (
            model["type"] == "BPE" and pre_tokenizer.get("type") == "ByteLevel"
        )
        if (
            not is_byte_level
            or pre_tokenizer["add_prefix_space"]
            or config["normalizer"]
        ):
            raise ValueError(f"{path} is not a plain byte-level BPE tokenizer")

        unprintable = sorted(set(range(256)).difference(_PRINTABLE_BYTES))
        char_to_byte = {chr(byte): byte for byte in _PRINTABLE_BYTES}
        char_to_byte |= {
            chr(256 + index): byte for index, byte in enumerate(unprintable)
        }
        vocab = model["vocab"]
        special_ids = {
            token["content"].encode(): token["id"] for token in config["added_tokens"]
        }
        tokens = {token_id: token for token, token_id in special_ids.items()}
        tokens |= {
            token_id: bytes(map(char_to_byte.get, token))
            for token, token_id in vocab.items()
            if token_id not in tokens
        }
        merges = [
            merge.split(" ") if isinstance(merge, str) else merge
            for merge in model["merges"]
        ]
        keys = np.array(
            [vocab[left] << 32 | vocab[right] for left, right in merges], np.int64
        )
        ranks = np.argsort(keys, kind="stable")
        token_array = pa.array(
            [tokens.get(token_id, b"") for token_id in range(max(tokens) + 2)],
            pa.binary(),
        )
        return cls(
            tokens=token_array,
            byte_ids=np.array(
                [vocab[char] for char in sorted(char_to_byte, key=char_to_byte.get)],
                np.int32,
            ),
            pair_keys=np.append(keys[ranks], np.iinfo(np.int64).max),
            pair_ranks=np.append(ranks, _NO_MERGE).astype(np.int32),
            merged_ids=np.array(
                [vocab[left + right] for left, right in merges], np.int32
            ),
            special_ids=special_ids,
            never_joined=_find_unmergeable_byte_pairs(token_array),
        )

    @property
    def size(self) -> int:
        """The vocabulary size."""
        return len(self.tokens) - 1

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token IDs of all texts and the offsets that delimit each text."""
        data, offsets = flatten_bytes(texts)
        special_starts, special_ends = self._special_spans(data, offsets)
        is_start = mark_word_boundaries(
            data, np.concatenate([offsets, special_starts, special_ends])
        )
        is_start[1:-1] |= self.never_joined[sliding_window_view(data, "<u2")]
        is_start[
            concat_ranges(special_starts + 1, special_ends - special_starts - 1)
        ] = False
        starts = np.flatnonzero(is_start)
        words = to_binary_array(data, starts).dictionary_encode()
        batch_starts = range(0, len(words.dictionary) + 1, _WORDS_PER_BATCH)
        encoded = pa.concat_arrays(
            [
                self._merge(words.dictionary.slice(start, _WORDS_PER_BATCH))
                for start in batch_starts
            ]
        )
        ids, word_offsets = flatten_values(encoded.take(words.indices))
        return ids, word_offsets[np.searchsorted(starts, offsets)]

    def decode(self, ids: np.ndarray, offsets: np.ndarray) -> pa.Array:
        """Decode each sequence of token IDs to text."""
        data, token_offsets = flatten_bytes(
            self.tokens.take(np.minimum(ids, self.size))
        )
        texts = to_binary_array(data, token_offsets[offsets])
        try:
            return texts.cast(pa.large_string())
        except pa.ArrowInvalid:
            return pa.array(
                [text.decode(errors="replace") for text in texts.to_pylist()]
            )

    def _special_spans(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        raw_bytes = data.tobytes()
        present_tokens = sorted(
            (token for token in self.special_ids if token in raw_bytes),
            key=len,
            reverse=True,
        )
        spans = []
        if present_tokens:
            pattern = re.compile(b"|".join(map(re.escape, present_tokens)))
            spans = [
                match.span()
                for text_span in zip(offsets, offsets[1:])
                for match in pattern.finditer(raw_bytes, *text_span)
            ]
        return np.array(spans, np.int64).reshape(-1, 2).T

    def _merge(self, words: pa.Array) -> pa.Array:
        """Apply the BPE merges and return the list of token IDs for each word."""
        data, offsets = flatten_bytes(words)
        # A symbol's position is the offset of its first byte; its final ID is written to that index of the output.
        output_ids = np.full(len(data), -1, np.int32)
        symbols = self.byte_ids[data]
        positions = np.arange(len(data), dtype=np.int32)
        lengths = np.diff(offsets)
        ranks = self._ranks(symbols, np.roll(symbols, -1))
        for token, token_id in self.special_ids.items():
            if (word_index := words.index(token).as_py()) >= 0:
                span = slice(offsets[word_index], offsets[word_index + 1])
                symbols[span], ranks[span] = -1, _NO_MERGE
                symbols[span.start] = token_id

        while len(lengths):
            word_offsets = lengths_to_offsets(lengths)
            ranks[word_offsets[1:] - 1] = _NO_MERGE
            min_ranks = np.minimum.reduceat(ranks, word_offsets[:-1])
            target_ranks = np.repeat(min_ranks, lengths)
            is_active = target_ranks != _NO_MERGE
            finished = np.flatnonzero(~is_active)
            output_ids[positions[finished]] = symbols[finished]

            merge_indices = _drop_overlapping_merges(
                np.flatnonzero(is_active & (ranks == target_ranks))
            )
            symbols[merge_indices] = self.merged_ids[ranks[merge_indices]]
            ranks[merge_indices] = ranks[merge_indices - 1] = -1
            is_active[merge_indices + 1] = False
            lengths = np.add.reduceat(is_active, word_offsets[:-1], dtype=np.int32)[
                min_ranks != _NO_MERGE
            ]
            active = np.flatnonzero(is_active)
            symbols = symbols[active]
            positions = positions[active]
            ranks = ranks[active]
            stale = np.flatnonzero(ranks[:-1] < 0)
            ranks[stale] = self._ranks(symbols[stale], symbols[stale + 1])

        token_starts = np.flatnonzero(output_ids >= 0)
        return to_list_array(
            output_ids[token_starts], np.searchsorted(token_starts, offsets)
        )

    def _ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        pairs = pa.array(left.astype(np.int64) << 32 | right).dictionary_encode()
        keys = pairs.dictionary.to_numpy()
        indices = np.searchsorted(self.pair_keys, keys)
        return np.where(
            self.pair_keys[indices] == keys, self.pair_ranks[indices], _NO_MERGE
        )[pairs.indices.to_numpy()]


def _find_unmergeable_byte_pairs(tokens: pa.Array) -> np.ndarray:
    data, offsets = flatten_bytes(tokens)
    pairs_in_tokens = sliding_window_view(data, "<u2")[
        np.diff(segment_ids(offsets)) == 0
    ]
    return np.bincount(pairs_in_tokens, minlength=1 << 16) == 0


def _drop_overlapping_merges(positions: np.ndarray) -> np.ndarray:
    """Keep every other position in each consecutive run, so that ``aaa`` merges only its first pair."""
    is_run_start = np.diff(positions, prepend=-2) > 1
    if is_run_start.all():
        return positions
    return positions[
        (positions - np.maximum.accumulate(np.where(is_run_start, positions, 0))) % 2
        == 0
    ]
