"""Tests for the Jaccard similarity join and its candidate filters against a brute-force reference."""

from __future__ import annotations

from collections import Counter
from fractions import Fraction
from itertools import combinations, pairwise

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from skerry.llm.count_tree import CountTree
from skerry.llm.jaccard import (
    Similarity,
    drop_near_duplicates,
    find_similar_pairs,
    label_similarity_components,
)
from skerry.llm.jaccard_tiles import verified_links
from skerry.llm.shingles import ShingleSets
from tests import brute
from tests.helpers import row_counts, rows_by_key, rows, shuffled
from tests.llm.samples import EDGE_CASE_TEXTS, mutate_text, generate_text, words_of


def shingles(text, width):
    words = words_of(text)
    return frozenset(
        tuple(words[start : start + width])
        for start in range(max(len(words) - width + 1, bool(words)))
    )


def links(texts, width, threshold):
    sets = [shingles(text, width) for text in texts]
    pairs = combinations(range(len(texts)), 2)
    return {
        (a, b)
        for a, b in pairs
        if sets[a] and len(sets[a] & sets[b]) >= threshold * len(sets[a] | sets[b])
    }


def families():
    """Return a shuffled corpus of exact and near duplicates.

    Includes pairs above and below the thresholds, a chain of near duplicates, a shared passage and edge cases.
    """
    texts = [mutate_text(generate_text(60, 1), seed % 3, seed) for seed in range(70)]
    texts += [
        mutate_text(generate_text(size, size), num_edits, num_edits)
        for size in (12, 33, 66, 130, 700)
        for num_edits in range(6)
    ]
    chain = [generate_text(100, 2)]
    for step in range(25):
        chain.append(mutate_text(chain[-1], 1, step))
    texts += chain + [
        f"{generate_text(40, 3)} {generate_text(suffix_words, suffix_words)}"
        for suffix_words in range(1, 25)
    ]
    return shuffled(
        [
            *texts,
            *EDGE_CASE_TEXTS,
            *EDGE_CASE_TEXTS,
            "a  B",
            generate_text(20_000, 4),
            mutate_text(generate_text(20_000, 4), 90, 5),
        ]
    )


@settings(max_examples=150, deadline=None)
@given(
    st.lists(
        st.lists(st.sampled_from("abcdefghijkl"), max_size=40).map(" ".join),
        min_size=1,
        max_size=12,
    ),
    st.integers(1, 3),
    st.sampled_from(
        [Fraction(1, 5), Fraction(1, 2), Fraction(4, 5), Fraction(9, 10), Fraction(1)]
    ),
)
def test_similar_sets_always_share_a_routing_key(texts, width, threshold):
    sets = ShingleSets.of(pa.array(texts), width)
    keys, offsets = sets.routing_keys(threshold)
    keys_by_doc = [set(keys[start:end]) for start, end in pairwise(offsets)]
    assert sets.sizes.tolist() == [len(shingles(text, width)) for text in texts]
    assert all(
        keys_by_doc[a] & keys_by_doc[b] for a, b in links(texts, width, threshold)
    )


def test_count_tree_returns_exactly_the_pairs_passing_the_overlap_bound():
    rng = np.random.default_rng(0)
    points = rng.poisson(3, (700, 6)) + 1
    tiles = np.sort(rng.integers(0, 3, 700))
    indices = np.arange(700)
    batches = CountTree(points, tiles, indices).search(indices, Fraction(4, 5), np.less)
    overlaps = np.minimum(points[:, None], points).sum(axis=2)
    sizes = points.sum(axis=1)
    is_candidate = (5 * overlaps >= 4 * (sizes[:, None] + sizes - overlaps)) & (
        tiles[:, None] == tiles
    )
    assert sorted(pair for batch in batches for pair in zip(*batch)) == list(
        zip(*np.nonzero(np.triu(is_candidate, 1)))
    )


def test_spanning_mode_links_near_duplicates_with_a_spanning_tree():
    texts = [f"{generate_text(200, 1)} end{i}" for i in range(500)]
    block = pa.table(
        {"tile": [0] * 500, "node": range(500), "label": range(500), "text": texts}
    )
    assert len(verified_links(block, 3, Fraction(9, 10), spanning=True)) == 499


@pytest.mark.parametrize(
    "similarity", [Similarity(), Similarity(3, 0.9, part_shingles=200)]
)
def test_components_match_brute_force(corpus, similarity):
    texts = families()
    labels = {doc_id: doc_id for doc_id in range(len(texts))}
    labels |= brute.components(
        links(texts, similarity.shingle_words, similarity.fraction)
    )
    sizes = Counter(labels.values())
    assert rows_by_key(label_similarity_components(corpus(texts), similarity)) == {
        doc_id: (
            len(shingles(texts[doc_id], similarity.shingle_words)),
            label,
            sizes[label],
        )
        for doc_id, label in labels.items()
    }


def test_components_with_hot_keys_and_no_broadcast(corpus, as_if_large):
    texts = (
        [f"{generate_text(80, 1)} end{i}" for i in range(90)]
        + [generate_text(30, 2)] * 90
        + [generate_text(30, 3)]
    )
    actual = rows_by_key(
        label_similarity_components(
            corpus(texts), Similarity(part_shingles=500)
        ).select("doc_id", "component_id")
    )
    assert actual == {doc_id: doc_id - doc_id % 90 for doc_id in range(181)}


def test_finds_all_similar_pairs_between_distinct_shingle_sets(corpus):
    texts, first_id_by_set = families(), {}
    canonical_ids = {
        doc_id: first_id_by_set.setdefault(shingles(text, 5) or doc_id, doc_id)
        for doc_id, text in enumerate(texts)
    }
    result = find_similar_pairs(corpus(texts), Similarity(part_shingles=200))
    assert rows_by_key(result.members) == canonical_ids
    expected = {
        (a, b)
        for a, b in links(texts, 5, Fraction(4, 5))
        if canonical_ids[a] == a and canonical_ids[b] == b
    }
    assert sorted(rows(result.links.drop("similarity"))) == sorted(expected)


def test_similarity_threshold_is_inclusive(corpus):
    texts = ["a b c d e f g h i j", "a b c d e f g h i", "a b c d e f g h"]
    result_df = label_similarity_components(corpus(texts), Similarity(1, 0.9))
    assert rows_by_key(result_df.select("doc_id", "component_id")) == {0: 0, 1: 0, 2: 2}


def test_keeps_one_row_per_component_with_duplicate_and_null_ids(table):
    text_a = generate_text(100, 1)
    text_b = generate_text(100, 2)
    expected = [
        (1, text_a),
        (1, text_b),
        (None, generate_text(9, 3)),
        (7, None),
        (7, None),
        (8, ""),
    ]
    duplicates = [
        (1, text_a),
        (2, f"{text_a} more"),
        (None, text_b),
        (None, generate_text(9, 3)),
    ]
    assert row_counts(
        drop_near_duplicates(table(duplicates + expected, "doc_id bigint, text string"))
    ) == Counter(expected)


def test_handles_extra_columns_and_empty_tables(corpus, check_columns):
    check_columns(
        lambda df: drop_near_duplicates(df).withColumn("seen", lit(1)),
        corpus(EDGE_CASE_TEXTS),
        "seen",
    )
