"""Tests for the BPE tokenizer, using the ``tokenizers`` library as the reference."""

from __future__ import annotations

import os
import random
import struct
from itertools import pairwise
from pathlib import Path
from string import ascii_lowercase
from unittest.mock import patch

import pyarrow as pa
import pytest
import tokenizers
from hypothesis import given, settings
from hypothesis import strategies as st

from skerry.llm.bpe import DEFAULT_VOCABULARY, Tokenizer, decode, encode
from tests.helpers import rows_by_key
from tests.llm.samples import EDGE_CASE_TEXTS, generate_text

FRAGMENTS = [
    "'",
    "s",
    "t",
    "re",
    "ll",
    "'d",
    " ",
    "  ",
    "\n",
    "\u00a0",
    "\u3000",
    "\x1c",
    "\x85",
    "7",
    "½",
    "é",
    "!",
]
FRAGMENTS += ["aaa", "😀", "<|endoftext|>", "<|endof", "text|>"]


@pytest.fixture(scope="module")
def library():
    return tokenizers.Tokenizer.from_file(
        str(Path(os.environ["TOKENIZER_DIR"], DEFAULT_VOCABULARY))
    )


def assert_same_ids(tokenizer, library, texts):
    ids, offsets = tokenizer.encode(pa.array(texts, pa.string()))
    expected = [
        encoding.ids
        for encoding in library.encode_batch(texts, add_special_tokens=False)
    ]
    assert [ids[start:end].tolist() for start, end in pairwise(offsets)] == expected
    assert tokenizer.decode(ids, offsets).to_pylist() == texts


@settings(max_examples=400, deadline=None)
@given(
    st.lists(
        st.lists(st.sampled_from(FRAGMENTS) | st.text(max_size=3), max_size=12).map(
            "".join
        ),
        max_size=6,
    )
)
def test_token_ids_match_reference_for_arbitrary_texts(tokenizer, library, texts):
    assert_same_ids(tokenizer, library, texts)


def test_character_classes_match_reference_across_unicode_planes(tokenizer, library):
    code_points = [
        code_point
        for code_point in range(0, 0x33000, 7)
        if not 0xD800 <= code_point < 0xE000
    ]
    assert_same_ids(
        tokenizer, library, [f"{chr(code_point)}'s" for code_point in code_points]
    )


def test_long_texts_and_long_words(tokenizer, library):
    texts = [
        generate_text(100_000, 1),
        "=" * 50_001,
        " " * 9000 + "x",
        generate_text(3000, 2).replace(" ", ""),
    ]
    assert_same_ids(tokenizer, library, texts)


def test_long_random_word_needs_few_merge_rounds(tokenizer, library):
    word = "".join(random.Random(0).choices(ascii_lowercase, k=100_000))
    with patch.object(
        Tokenizer, "_ranks", autospec=True, side_effect=Tokenizer._ranks
    ) as ranks_spy:
        assert_same_ids(tokenizer, library, [word])
    assert ranks_spy.call_count < 200


def test_dataframe_encode_decode_round_trip(corpus, tokenizer):
    texts = [*EDGE_CASE_TEXTS, generate_text(50, 1), generate_text(50, 1)]
    decoded = decode(encode(corpus(texts), tokenizer), tokenizer)
    assert rows_by_key(decoded.select("doc_id", "text")) == {
        doc_id: text or "" for doc_id, text in enumerate(texts)
    }


def test_decoding_invalid_id_sequences_matches_reference(table, tokenizer, library):
    sequences = [[127], [158, 224, 40], [99_999, 40, 50_256]]
    rows = [
        (doc_id, struct.pack(f"<{len(ids)}I", *ids))
        for doc_id, ids in enumerate(sequences)
    ]
    decoded = rows_by_key(
        decode(table([*rows, (9, None)], "doc_id int, token_ids binary"), tokenizer)
    )
    assert decoded == dict(
        enumerate(library.decode_batch(sequences, skip_special_tokens=False))
    ) | {9: ""}


def test_rejects_non_byte_level_tokenizer():
    with pytest.raises(ValueError, match="byte-level"):
        Tokenizer.load(Path(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


def test_extra_columns_and_empty_tables(corpus, tokenizer, check_columns):
    check_columns(lambda df: encode(df, tokenizer), corpus(EDGE_CASE_TEXTS), "n_tokens")
