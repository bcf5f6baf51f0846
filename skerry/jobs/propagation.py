"""Jobs that run the individual steps of minimum-label propagation on ``web_links``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from skerry.jobs.adjacency import (
    ADJACENCY_MIN_JOIN_SQL,
    MIN_NEIGHBOR_LINKS_SQL,
    adjacency_min_join,
)
from skerry.jobs.common import ADJACENCY_CTE, trace_cte
from skerry.operators.propagation import emit_pairs, propagate, propagate_min_neighbor
from skerry.sources.tables import read_table


def _run_propagation_step(spark: SparkSession, data_dir: str, method: str) -> DataFrame:
    emitted_pairs = emit_pairs(read_table(spark, data_dir, "web_links"), method)
    return emitted_pairs.selectExpr(
        "src", "dst", "IF(is_propagated, 'propagated', 'link') AS kind"
    )


def min_label_propagate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Propagate each page's minimum neighbour id to its other neighbours."""
    return propagate_min_neighbor(adjacency_min_join(spark, data_dir))


MIN_LABEL_PROPAGATE_SQL = f"SELECT nbr AS src, min_nbr AS dst FROM ({ADJACENCY_MIN_JOIN_SQL}) WHERE nbr <> min_nbr"


def new_pair_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the pairs that one step would propagate; zero means the links have already converged to labels."""
    return min_label_propagate(spark, data_dir).selectExpr("count(1) AS new_pairs")


NEW_PAIR_COUNT_SQL = f"SELECT count(*) AS new_pairs FROM ({MIN_LABEL_PROPAGATE_SQL})"


def propagation_step(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one step's links and propagated pairs, computed by joining on each node's minimum neighbour."""
    return _run_propagation_step(spark, data_dir, "join")


PROPAGATION_STEP_SQL = f"""
    SELECT node AS src, min_nbr AS dst, 'link' AS kind FROM ({MIN_NEIGHBOR_LINKS_SQL})
    UNION ALL
    SELECT src, dst, 'propagated' FROM ({MIN_LABEL_PROPAGATE_SQL})"""


def grouped_step(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run one propagation step using adjacency lists."""
    return _run_propagation_step(spark, data_dir, "vanilla")


def sorted_step(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run one propagation step using sorted adjacency lists."""
    return _run_propagation_step(spark, data_dir, "sec_sort_naive")


def window_step(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run one propagation step using a window function over sorted adjacency rows."""
    return _run_propagation_step(spark, data_dir, "optimised")


GROUPED_STEP_SQL = SORTED_STEP_SQL = WINDOW_STEP_SQL = PROPAGATION_STEP_SQL


def pairs_union(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one step's links and propagated pairs as a plain edge table, without deduplication."""
    return propagation_step(spark, data_dir).drop("kind")


PAIRS_UNION_SQL = f"SELECT src, dst FROM ({PROPAGATION_STEP_SQL})"


def convergence_trace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run propagation to convergence and report the new and distinct pair counts for each iteration."""
    return propagate(read_table(spark, data_dir, "web_links")).trace_frame()


CONVERGENCE_TRACE_SQL = f"""
    WITH RECURSIVE {ADJACENCY_CTE}, {trace_cte("complete")}
    SELECT iteration, new_pairs, distinct_pairs FROM trace
    UNION ALL
    SELECT 1, 0, 0 WHERE NOT EXISTS (FROM complete)"""
