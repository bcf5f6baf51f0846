"""Tests for the suffix automaton and the decontamination operator, using a brute-force reference."""

from __future__ import annotations

from pathlib import Path
from urllib.parse import urlparse

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from skerry.llm.automaton import SuffixAutomaton
from skerry.llm.decontamination import decontaminate
from skerry.llm.words import split_words
from tests.helpers import rows_by_key
from tests.llm.samples import EDGE_CASE_TEXTS, generate_text, words_of

WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
ITEM_SCHEMA = "item_id bigint, text string"


def find_occurrences(words, items, window_size):
    """Yield ``(start, length, item_id)`` for every occurrence in ``words`` of an item's n-gram."""
    for item_id, item_words in items:
        size = min(window_size, len(item_words))
        ngrams = {
            tuple(item_words[start : start + size])
            for start in range(len(item_words) - size + 1)
            if size
        }
        yield from (
            (pos, size, item_id)
            for pos in range(len(words))
            if tuple(words[pos : pos + size]) in ngrams
        )


def texts_strategy(alphabet, max_words):
    return st.lists(st.lists(st.sampled_from(alphabet), max_size=max_words), max_size=5)


@settings(max_examples=300, deadline=None)
@given(texts_strategy("abc", 12), texts_strategy("aaabbbcd", 70), st.integers(1, 5))
def test_automaton_finds_all_matching_ngrams_and_their_items(items, texts, window_size):
    automaton = SuffixAutomaton.build(
        *split_words(pa.array(map(" ".join, items), pa.string())), window_size
    )
    words, offsets = split_words(pa.array(map(" ".join, texts), pa.string()))
    matches = set()
    for ends, lengths, window_ids in automaton.find_windows(words, offsets):
        counts, item_ids = automaton.items_of(window_ids)
        matches.update(
            zip((ends - lengths + 1).repeat(counts), lengths.repeat(counts), item_ids)
        )
    assert matches == {
        (offset + start, size, item_id)
        for offset, text in zip(offsets, texts)
        for start, size, item_id in find_occurrences(
            text, enumerate(items), window_size
        )
    }


@pytest.mark.parametrize("shard_bytes", [1 << 20, 700])
def test_decontaminate_matches_brute_force(corpus, table, shard_bytes):
    long_item = generate_text(200, 1)
    short_item = "Short, ITEM 7"
    items = [
        (2, long_item),
        (10, long_item[:150]),
        (3, short_item),
        (3, short_item),
        (None, "no id here"),
        (4, None),
        (5, "?!"),
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        long_item,
        long_item,
        f"{generate_text(30_000, 2)} {long_item[100:400]}",
    ]
    texts += ["a short_item-7.", "short item", "No id here"]
    result = decontaminate(
        corpus(texts), table(items, ITEM_SCHEMA), shard_bytes=shard_bytes
    )
    expected = {}
    for doc_id, words in enumerate(words_of(text, WORD_PATTERN) for text in texts):
        hits = list(
            find_occurrences(
                words,
                [(item_id, words_of(text, WORD_PATTERN)) for item_id, text in items],
                10,
            )
        )
        positions = sorted(
            {start + offset for start, size, _ in hits for offset in range(size)}
        )
        item_ids = sorted(
            {str(item_id) for _, _, item_id in hits if item_id is not None}
        )
        expected[doc_id] = (
            len(words),
            len(positions),
            tuple(positions),
            tuple(item_ids),
        )
    assert (
        rows_by_key(
            result.select("doc_id", "n_words", "n_hit", "hit_words", "item_ids")
        )
        == expected
    )


def test_removes_matched_spans_and_rejects_mostly_contaminated_documents(corpus, table):
    texts = [
        "Keep é this: One, two; THREE! and this.",
        "one two three four",
        "one two three x y z",
        "clean",
        None,
    ]
    result = decontaminate(corpus(texts), table([(1, "one two three")], ITEM_SCHEMA))
    assert rows_by_key(result.select("doc_id", "rejected", "clean_text")) == {
        0: (False, "Keep é this: ! and this."),
        1: (True, None),
        2: (False, " x y z"),
        3: (False, "clean"),
        4: (False, None),
    }


def test_extra_columns_and_empty_tables(corpus, table, check_columns):
    check_columns(
        lambda df: decontaminate(df, table([], ITEM_SCHEMA)),
        corpus(EDGE_CASE_TEXTS),
        "item_ids",
    )


def test_multiple_shards_with_extra_columns_and_duplicate_documents(
    corpus, table, check_columns, as_if_large
):
    items = table([(item_id, f"item {item_id}") for item_id in range(8)], ITEM_SCHEMA)
    contaminated_text = " ".join(f"item {item_id} and" for item_id in range(8))
    result = decontaminate(
        corpus([contaminated_text] * 100 + [None] * 100), items, shard_bytes=600
    )
    assert rows_by_key(result.select("doc_id", "n_hit")) == {
        doc_id: 16 * (doc_id < 100) for doc_id in range(200)
    }
    check_columns(
        lambda df: decontaminate(df, items, shard_bytes=600),
        corpus([contaminated_text, None]),
        "item_ids",
    )


def test_multiple_shards_do_not_materialize_corpus(corpus, table):
    texts = [generate_text(10_000, seed) for seed in range(10)]
    result = decontaminate(
        corpus(texts),
        table([(n, texts[n][:200]) for n in range(4)], ITEM_SCHEMA),
        shard_bytes=700,
    )
    assert (
        0
        < sum(Path(urlparse(file).path).stat().st_size for file in result.inputFiles())
        < len(texts[0])
    )
