"""Tests for exact substring deduplication and its building blocks against a brute-force reference."""

from __future__ import annotations

import math
import random
import re

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from skerry.llm import suffix_levels
from skerry.llm.anchors import find_fingerprint_runs
from skerry.llm.arrays import flatten_bytes
from skerry.llm.repeats import remove_repeats
from tests.helpers import rows_by_key, rows, shuffled
from tests.llm.samples import EDGE_CASE_TEXTS, mutate_text, generate_text


def windows(text: bytes, length: int) -> list[bytes]:
    return [text[start : start + length] for start in range(len(text) - length + 1)]


def brute_force_deduplicate(texts, length):
    seen = set()
    for text in ((text or "").encode() for text in texts):
        removed_mask = bytearray(len(text))
        for start, window in enumerate(windows(text, length)):
            if window in seen:
                removed_mask[start : start + length] = b"\1" * length
            seen.add(window)
        span_starts = tuple(span.start() for span in re.finditer(b"\1+", removed_mask))
        yield len(text), sum(removed_mask), span_starts, bytes(
            byte for byte, is_removed in zip(text, removed_mask) if not is_removed
        )


PERIODIC_TEXTS = st.lists(
    st.sampled_from([b"a", b"ab" * 5, b"abc" * 9, b"\0" * 7, b"x"]), max_size=12
).map(b"".join)


@settings(max_examples=300, deadline=None)
@given(st.lists(PERIODIC_TEXTS), st.integers(8, 50))
def test_runs_cover_all_windows_and_equal_windows_share_a_fingerprint(texts, length):
    runs = find_fingerprint_runs(*flatten_bytes(pa.array(texts, pa.binary())), length)
    data = b"".join(texts)
    covered_windows, fingerprints = [], {}
    for start, count, fingerprint, may_repeat in zip(*runs[:4], strict=True):
        run_windows = windows(data[start : start + count + length - 1], length)
        assert may_repeat or len(set(run_windows)) == count
        assert all(
            fingerprints.setdefault(window, fingerprint) == fingerprint
            for window in run_windows
        )
        covered_windows += run_windows
    assert covered_windows == [
        window for text in texts for window in windows(text, length)
    ]


def test_suffix_index_detects_all_repeats_with_logarithmic_level_count(monkeypatch):
    monkeypatch.setattr(suffix_levels, "_PAGE", 16)
    index = suffix_levels.SuffixLevels(8)
    seen = set()
    rng = random.Random(0)
    for batch_number in range(1, 80):
        chunks, expected = [
            bytes(rng.choices(b"\0a\xff", k=rng.randint(8, 30))) for _ in range(5)
        ], []
        for window in (window for chunk in chunks for window in windows(chunk, 8)):
            expected.append(window in seen)
            seen.add(window)
        assert index.add(pa.array(chunks)).tolist() == expected
        assert len(index.levels) <= 3 + math.log(batch_number, 1.5)
    assert sum(len(level.suffixes) for level in index.levels) == len(seen)


@settings(max_examples=200, deadline=None)
@given(
    st.lists(st.lists(PERIODIC_TEXTS, min_size=1, max_size=4), max_size=8),
    st.integers(8, 30),
)
def test_suffix_levels_stay_sorted_when_most_prefixes_are_equal(batches, depth):
    index = suffix_levels.SuffixLevels(depth)
    seen = set()
    for batch in batches:
        chunks, expected = [text.ljust(depth, b"\xff") for text in batch], []
        for window in (window for chunk in chunks for window in windows(chunk, depth)):
            expected.append(window in seen)
            seen.add(window)
        assert index.add(pa.array(chunks)).tolist() == expected
    for text, suffixes, _ in index.levels:
        substrings = [text[start : start + depth].tobytes() for start in suffixes]
        assert substrings == sorted(set(substrings))


def assert_matches_brute_force(corpus, texts, length, **options):
    result_df = remove_repeats(corpus(texts).repartition(3, "text"), length, **options)
    expected = dict(enumerate(brute_force_deduplicate(texts, length)))
    assert (
        rows_by_key(
            result_df.select("doc_id", "n_bytes", "n_removed", "spans.start", "kept")
        )
        == expected
    )


def test_deduplicates_copies_shared_passages_and_periodic_texts(corpus):
    passage = generate_text(40, 1, "fr")
    min_length_text = generate_text(40, 2)[:100]
    texts = [
        f"{generate_text(30, seed)} {passage} {generate_text(9, -seed)}"
        for seed in range(10, 40)
    ]
    texts += [
        mutate_text(generate_text(300, 3), num_edits, num_edits)
        for num_edits in (0, 0, 1, 5, 20)
    ]
    texts += [
        min_length_text,
        min_length_text,
        min_length_text[:99],
        min_length_text[:50],
        min_length_text[50:],
        f"<{min_length_text}{passage}>",
    ]
    texts += ["a" * 101, "b" * 100, "xyz" * 5000]
    assert_matches_brute_force(
        corpus, shuffled([*texts, *EDGE_CASE_TEXTS, generate_text(30_000, 4) * 2]), 100
    )


def test_handles_many_small_shards_and_skewed_passage(corpus, as_if_large):
    texts = [
        f"{generate_text(6, seed)} {generate_text(8, 1)} {generate_text(6, -seed)}"
        for seed in range(2, 150)
    ] + [generate_text(20, 2)] * 70
    assert_matches_brute_force(corpus, shuffled(texts), 16, shard_runs=8)


def test_handles_duplicate_and_null_ids(table):
    text_a = generate_text(50, 1)
    text_b = generate_text(50, 2)
    documents_df = table(
        [(None, text_a), (5, text_a), (5, text_a), (5, text_b), (6, text_b)],
        "doc_id bigint, text string",
    )
    result_df = remove_repeats(documents_df).selectExpr(
        "coalesce(doc_id, -1)", "n_removed = n_bytes", "n_removed = 0"
    )
    assert sorted(rows(result_df)) == [
        (-1, True, False),
        *[(5, False, True)] * 3,
        (6, True, False),
    ]


def test_handles_extra_columns_and_empty_tables(corpus, check_columns):
    check_columns(remove_repeats, corpus(EDGE_CASE_TEXTS), "spans")


def test_rejects_length_below_minimum(corpus):
    with pytest.raises(ValueError, match="at least 8"):
        remove_repeats(corpus([]), 7)
