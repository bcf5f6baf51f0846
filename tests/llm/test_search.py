"""Tests for top-k inner product search against a brute-force reference."""

from __future__ import annotations

import math
from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import col, lit

from skerry.llm.impact_index import ImpactIndex
from skerry.llm.search import quantise, top_inner_products
from tests.helpers import row_counts, rows_by_key

VECTOR_SCHEMA = "vec_id bigint, vector array<bigint>"


def brute_force_top_k(queries, candidates, k):
    queries, candidates = (
        [row for row in rows if None not in row] for rows in (queries, candidates)
    )
    for query_id, query in queries:
        scored = [
            (-sum(x * y for x, y in zip(query, vector)), vec_id)
            for vec_id, vector in candidates
            if vec_id != query_id
        ]
        yield from (
            (query_id, rank, vec_id, -neg_score)
            for rank, (neg_score, vec_id) in enumerate(sorted(scored)[:k], 1)
        )


@pytest.mark.parametrize("scale", [1, 8, 300, 10**8])
def test_index_search_is_exact_at_any_value_scale(scale):
    vectors = np.floor(
        np.random.default_rng(scale).standard_t(4, (600, 12)) * scale
    ).astype(np.int64)
    result = ImpactIndex(np.arange(600), vectors).search(np.arange(25), vectors[:25], 5)
    rows = list(enumerate(vectors.tolist()))
    assert list(zip(*result[:3])) == [
        (query_id, vec_id, score)
        for query_id, _, vec_id, score in brute_force_top_k(rows[:25], rows, 5)
    ]


def test_search_terminates_early_once_top_k_is_guaranteed():
    vectors = np.random.default_rng(0).integers(-2, 3, (500, 16))
    vectors[:40, 0] += 100
    index = ImpactIndex(np.arange(500), vectors)
    result = index.search(np.arange(3), vectors[:3], 10)
    assert result.segments_read < sum(len(tier.segments) for tier in index.tiers) / 4
    assert result.candidates.max() < 40


@pytest.mark.parametrize("block_rows", [8192, 16])
def test_handles_ties_duplicates_and_edge_case_rows(table, block_rows):
    rows = list(enumerate(np.random.default_rng(1).integers(-2, 3, (90, 4)).tolist()))
    rows += [(100 + i, [2, 2, 2, 2]) for i in range(30)] + rows[:3]
    rows += [
        (3, [1, 0, 0, 0]),
        (200, None),
        (None, [9, 9, 9, 9]),
        (201, []),
        (202, [1] * 5000),
        (203, [0, 0]),
    ]
    queries = rows[:10] + rows[-20:]
    candidates_df = table(rows, VECTOR_SCHEMA).withColumns(
        {"serial": lit("x"), "tile": lit("x"), "score": lit("x")}
    )
    result_df = top_inner_products(
        table(queries, VECTOR_SCHEMA), candidates_df, 7, block_rows=block_rows
    )
    assert row_counts(result_df) == Counter(brute_force_top_k(queries, rows, 7))


def test_handles_fewer_than_k_candidates_and_empty_tables(table):
    two_row_df = table([(1, [1]), (2, [-3])], VECTOR_SCHEMA)
    empty_df = table([], VECTOR_SCHEMA)
    assert row_counts(top_inner_products(two_row_df, two_row_df, 20)) == Counter(
        [(1, 1, 2, -3), (2, 1, 1, -3)]
    )
    assert (
        not top_inner_products(two_row_df, empty_df, 20).count()
        and not top_inner_products(empty_df, two_row_df, 20).count()
    )


def test_quantise_floors_values_and_returns_null_for_non_finite_input(table):
    embeddings = [[0.5, -0.001], [], None, [1.0, None], [math.nan], [-math.inf]]
    df = table(list(enumerate(embeddings)), "id int, embedding array<float>")
    vectors = rows_by_key(df.select("id", quantise(col("embedding"), 64)))
    assert vectors == {0: (32, -1), 1: ()} | dict.fromkeys(range(2, 6))
