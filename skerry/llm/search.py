"""Exact top-k search by integer inner product, over impact-ordered indexes.

Candidates and queries are each partitioned into bounded blocks. A task indexes one candidate block and
searches it with one query block, and the partial results are then merged per query.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, floor, forall, lit, transform, when

from skerry.llm.arrays import flatten_values, concat_ranges
from skerry.llm.impact_index import ImpactIndex
from skerry.plans.blocks import register_pickle_by_value
from skerry.plans.limits import SessionLimits
from skerry.plans.scratch import store

_QUERIES_PER_BATCH = 128


def quantise(embedding: Column, scale: int) -> Column:
    """Return ``floor(scale * x)`` per component, or null if the vector is null or has a null or non-finite one."""
    is_finite = forall(
        embedding, lambda x: coalesce(F.abs(x) < float("inf"), lit(False))
    )
    return when(
        is_finite, transform(embedding, lambda x: floor(x.cast("double") * scale))
    )


def top_inner_products(
    queries: DataFrame, candidates: DataFrame, count: int, *, block_rows: int = 8192
) -> DataFrame:
    """Return up to ``count`` top-scoring candidates per query as ``(query_id, rank, vec_id, score)``.

    Both inputs need an integer ``vec_id`` and an integer array ``vector``; other columns are ignored. Rows
    with a null id or vector are dropped. A query never matches its own id, and ties go to the smaller id.
    Inputs are not deduplicated: a duplicate candidate can match twice, and a duplicate query gets two sets
    of results. Shorter vectors, including empty ones, are zero-padded. Scores must fit in 64 bits. If either
    input is empty, so is the result. ``block_rows`` affects memory use only, not results.
    """
    if count < 1:
        raise ValueError("count must be at least 1")
    register_pickle_by_value()

    def search_tile(query_block: pa.Table, candidate_block: pa.Table) -> pa.Table:
        return _search_block(query_block, candidate_block, count)

    stored_queries = store(_filter_valid_vectors(queries))
    stored_candidates = store(_filter_valid_vectors(candidates))
    num_query_blocks, num_candidate_blocks = (
        -(-table.rows // block_rows) or 1
        for table in (stored_queries, stored_candidates)
    )
    # Tiles are numbered in row-major order over a grid of query blocks by candidate blocks.
    query_tiles_expr = f"transform(sequence(0, {num_candidate_blocks - 1}), at -> pmod(hash(serial), {num_query_blocks}) * {num_candidate_blocks} + at)"
    candidate_tiles_expr = f"transform(sequence(0, {num_query_blocks - 1}), at -> at * {num_candidate_blocks} + pmod(hash(serial), {num_candidate_blocks}))"
    num_partitions = min(
        num_query_blocks * num_candidate_blocks,
        SessionLimits.of(queries.sparkSession).shuffle_partitions,
    )
    left, right = (
        table.frame.selectExpr("*", f"explode({tiles_expr}) AS tile")
        .repartitionById(num_partitions, "tile")
        .groupBy("tile")
        for table, tiles_expr in (
            (stored_queries, query_tiles_expr),
            (stored_candidates, candidate_tiles_expr),
        )
    )
    matches_df = left.cogroup(right).applyInArrow(
        search_tile, "serial bigint, query_id bigint, vec_id bigint, score bigint"
    )
    rank_expr = (
        "row_number() OVER (PARTITION BY serial ORDER BY score DESC, vec_id) AS rank"
    )
    return matches_df.selectExpr("query_id", rank_expr, "vec_id", "score").where(
        col("rank") <= count
    )


def _filter_valid_vectors(df: DataFrame) -> DataFrame:
    valid_df = df.where("vec_id IS NOT NULL AND forall(vector, x -> x IS NOT NULL)")
    return valid_df.selectExpr(
        "monotonically_increasing_id() AS serial",
        "bigint(vec_id) AS vec_id",
        "CAST(vector AS array<bigint>) AS vector",
    )


def _search_block(queries: pa.Table, candidates: pa.Table, count: int) -> pa.Table:
    results = [np.zeros((4, 0), np.int64)]
    if len(queries) and len(candidates):
        candidates = candidates.sort_by("vec_id")
        # Components beyond either side's longest vector would only be multiplied by zero, so drop them.
        width = min(
            pc.max(pc.list_value_length(table["vector"])).as_py()
            for table in (queries, candidates)
        )
        index = ImpactIndex(
            candidates["vec_id"].to_numpy(), _to_matrix(candidates["vector"], width)
        )
        row_ids = queries["serial"].to_numpy()
        query_ids = queries["vec_id"].to_numpy()
        query_vectors = _to_matrix(queries["vector"], width)
        for batch in np.array_split(
            np.arange(len(queries)), -(-len(queries) // _QUERIES_PER_BATCH)
        ):
            matches = index.search(query_ids[batch], query_vectors[batch], count)
            query_idx = batch[matches.queries]
            results.append(
                [
                    row_ids[query_idx],
                    query_ids[query_idx],
                    index.ids[matches.candidates],
                    matches.scores,
                ]
            )
    return pa.table(
        list(np.concatenate(results, axis=1)), ["serial", "query_id", "vec_id", "score"]
    )


def _to_matrix(vectors: pa.ChunkedArray, width: int) -> np.ndarray:
    values, offsets = flatten_values(vectors.combine_chunks())
    lengths = np.minimum(np.diff(offsets), width)
    matrix = np.zeros((len(lengths), width), np.int64)
    matrix[np.arange(width) < lengths[:, None]] = values[
        concat_ranges(offsets[:-1], lengths)
    ]
    return matrix
