"""Low-cost approximations of a graph's size and structure."""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Sequence
from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from skerry.operators import contraction
from skerry.operators.components import with_component_size
from skerry.operators.edges import (
    compute_degrees,
    filter_valid_edges,
    simple_edges,
    symmetrize,
)
from skerry.plans.frames import create_local_df
from skerry.plans.scratch import Scratch, StoredFrame, observe_metrics
from skerry.plans.skew import RepeatedJoin

# 2**14 HyperLogLog registers give a standard error of 0.8%.
_LOG_REGISTERS = 14
_SKETCHES_PER_MERGE = 1000
_WORD_BITS = 63
_WALK_LENGTHS = (2, 3)


def estimate_sizes(edges: DataFrame, by: Sequence[str]) -> DataFrame:
    """Compute ``(*by, edge_rows, approx_nodes, approx_edges)`` in one pass that shuffles only sketches."""

    def sketch_expr(value: str) -> str:
        return f"hll_sketch_agg({value}, {_LOG_REGISTERS})"

    return edges.groupBy(*by).agg(
        expr("count(1) AS edge_rows"),
        expr(
            f"hll_sketch_estimate(hll_union({sketch_expr('src')}, {sketch_expr('dst')})) AS approx_nodes"
        ),
        expr(
            f"hll_sketch_estimate({sketch_expr('xxhash64(least(src, dst), greatest(src, dst))')}) AS approx_edges"
        ),
    )


def estimate_hubs(edges: DataFrame, share: float) -> DataFrame:
    """Return ``(node, approx_ends)`` for every node with at least ``share`` of all edge endpoints.

    Nodes below half of ``share`` are never returned. Each task builds a frequent-items sketch, and the
    sketches are merged in two stages. They are sized so that the error of a count is less than a quarter
    of ``share`` for any input.
    """
    top_k = math.ceil(2 / share)
    max_items_tracked = math.ceil(20 / share)
    return (
        symmetrize(edges)
        .selectExpr("node", f"spark_partition_id() DIV {_SKETCHES_PER_MERGE} AS tier")
        .groupBy("tier")
        .agg(
            expr(f"approx_top_k_accumulate(node, {max_items_tracked}) AS sketch"),
            expr("count(1) AS ends"),
        )
        .groupBy(expr("true AS has_edges"))
        .agg(
            expr(f"approx_top_k_combine(sketch, {max_items_tracked}) AS sketch"),
            expr("sum(ends) AS ends"),
        )
        .selectExpr(
            f"inline(approx_top_k_estimate(sketch, {top_k})) AS (node, approx_ends)",
            "ends",
        )
        .where(f"approx_ends >= {0.75 * share}D * ends")
        .drop("ends")
    )


def estimate_component_count(edges: DataFrame, relative_error: float) -> DataFrame:
    """Return a single row ``(nodes, approx_components)``, guaranteed to be within ``relative_error``.

    This runs the same contraction as labelling, but keeps no labels and skips the joins that resolve them.
    Each level gives lower and upper bounds on the count, and the job stops once they are tight enough.
    """
    spark = edges.sparkSession
    metric_exprs = {
        **contraction.LEVEL_METRICS,
        "clusters": "count_if(is_member AND (is_merged OR node = component))",
        "named": "count_if(is_member AND node = component)",
    }
    with Scratch(spark) as scratch:
        memberships = scratch.store(
            contraction.build_initial_clusters(filter_valid_edges(edges))
        )
        for level_num in count(1):
            observed, observation = observe_metrics(
                contraction.merge_level(memberships, level_num), metric_exprs
            )
            memberships = scratch.advance(
                memberships, observed.where("is_merged").selectExpr("node", "component")
            )
            metrics = observation.get
            if level_num == 1:
                node_count = upper = metrics["members"]
            # Every component has at least one cluster, and each merge removes at most one cluster.
            is_last = metrics["blocks"] == 1
            upper -= metrics["members"] - metrics["named" if is_last else "clusters"]
            lower = upper if is_last else max(upper - metrics["merged"], 0)
            if upper - lower <= 2 * math.floor(relative_error * lower):
                return create_local_df(
                    spark,
                    [(node_count, (lower + upper) // 2)],
                    "nodes bigint, approx_components bigint",
                )


def estimate_hop_plot(
    edges: DataFrame, max_hops: int, num_sources: int = 500
) -> DataFrame:
    """Return ``(hops, approx_pairs)``: the number of ordered node pairs within each of 1 to ``max_hops`` hops.

    Runs a multi-source BFS from ``num_sources`` sampled nodes, using one bit per source. The sample favours
    nodes that are likely to reach many others, and each is weighted by its inverse inclusion probability.
    This keeps the error at a few percent even when hubs account for most pairs. The one-hop count is exact.
    """
    spark = edges.sparkSession
    with Scratch(spark) as scratch:
        unique_edges = scratch.store(simple_edges(edges))
        with RepeatedJoin(symmetrize(unique_edges.frame), "nbr") as adjacency:
            reach_bounds = _estimate_reach_bounds(edges, unique_edges, adjacency)
            estimates = [float(reach_bounds.rows + 2 * unique_edges.rows)]
            if reach_bounds.rows:
                for pair_count in _compute_weighted_reach(
                    unique_edges,
                    adjacency,
                    _sample_sources(reach_bounds, num_sources),
                    max_hops,
                )[1:]:
                    estimates.append(max(pair_count, estimates[-1]))
    estimates += estimates[-1:] * (max_hops - len(estimates))
    return create_local_df(
        spark, enumerate(estimates, start=1), "hops int, approx_pairs double"
    )


def _estimate_reach_bounds(
    edges: DataFrame, unique_edges: StoredFrame, adjacency: RepeatedJoin
) -> StoredFrame:
    """Compute upper bounds on each node's reach, by short walks and overall. The metrics hold their sums."""
    with Scratch(unique_edges.frame.sparkSession) as scratch:
        labels = contraction.label_nodes(filter_valid_edges(edges), like=unique_edges)
        bounds = with_component_size(labels).selectExpr(
            "node", "double(component_size) AS size"
        )
        walks = scratch.store(
            compute_degrees(unique_edges.frame).selectExpr(
                "node", "double(degree) AS walks"
            ),
            labels,
        )
        for length in _WALK_LENGTHS:
            neighbour_walks = adjacency.join(walks.select("node AS nbr", "walks"))
            walks = scratch.store(
                neighbour_walks.groupBy("node").agg(expr("sum(walks) AS walks")), labels
            )
            bounds = bounds.join(walks.lookup(), "node").selectExpr(
                *bounds.columns, f"least(walks, size) AS walks{length}"
            )
        return scratch.keep(
            scratch.store(
                bounds, **{name: f"sum({name})" for name in bounds.columns[1:]}
            )
        )


def _sample_sources(
    reach_bounds: StoredFrame, num_sources: int
) -> list[tuple[object, float]]:
    """Draw ``num_sources`` ``(node, weight)`` pairs by priority sampling (Duffield, Lund and Thorup, 2007).

    A node's rank (the ``ticket`` column) is a random number divided by its importance, and the lowest ranks
    are sampled. Its inclusion probability is its importance times the threshold (the lowest unsampled rank),
    capped at 1. If every node is sampled, the probability is 1.
    """
    importance_expr = " + ".join(
        f"{name} / {total}D" for name, total in reach_bounds.metrics.items()
    )
    # Rounding to powers of two leaves few distinct weights, and bits with the same weight are counted together.
    nodes = reach_bounds.frame.selectExpr(
        "node", f"pow(2, rint(log2({importance_expr}))) AS importance"
    )
    ranked = nodes.selectExpr(
        "*", "(xxhash64(node) / pow(2, 64) + 0.5) / importance AS ticket"
    )
    candidates = ranked.orderBy("ticket", "node").limit(num_sources + 1).collect()
    threshold = min((row.ticket for row in candidates[num_sources:]), default=math.inf)
    certain_rows = [
        row for row in candidates[:num_sources] if row.importance * threshold >= 1
    ]
    random_rows = [
        row for row in candidates[:num_sources] if row.importance * threshold < 1
    ]
    # Scale the inverse probabilities to match the known total importance, which removes most of the variance.
    remaining_importance = nodes.selectExpr("sum(importance)").first()[0] - sum(
        row.importance for row in certain_rows
    )
    return [(row.node, 1.0) for row in certain_rows] + [
        (row.node, remaining_importance / len(random_rows) / row.importance)
        for row in random_rows
    ]


def _compute_weighted_reach(
    unique_edges: StoredFrame,
    adjacency: RepeatedJoin,
    sample: Sequence[tuple[object, float]],
    max_hops: int,
) -> list[float]:
    """Return the weighted number of (source, node) pairs within 1, 2, ... hops."""
    spark = unique_edges.frame.sparkSession
    word_cols = [f"word{index}" for index in range(math.ceil(len(sample) / _WORD_BITS))]
    seeds, masks = [], defaultdict(int)
    for position, (node, weight) in enumerate(sample):
        index, bit = divmod(position, _WORD_BITS)
        seeds.append(
            (node, *(1 << bit if word == word_cols[index] else 0 for word in word_cols))
        )
        masks[word_cols[index], weight] |= 1 << bit
    weighted_count_expr = " + ".join(
        f"{weight}D * bit_count({word} & {mask}L)"
        for (word, weight), mask in masks.items()
    )
    bit_count_expr = " + ".join(f"bit_count({word})" for word in word_cols)

    with Scratch(spark) as scratch:
        schema = ", ".join(
            [
                f"node {dict(unique_edges.frame.dtypes)['src']}",
                *(f"{word} bigint" for word in word_cols),
            ]
        )
        state = scratch.store(
            create_local_df(spark, seeds, schema).selectExpr("*", "true AS grew"),
            grew="count(1)",
        )
        totals = []
        while state.metrics["grew"] and len(totals) < max_hops:
            frontier = state.where("grew", state.metrics["grew"]).select(
                "node AS nbr", *word_cols
            )
            merged = (
                adjacency.join(frontier)
                .selectExpr("node", *word_cols, "0 AS old_bits")
                .unionByName(
                    state.frame.selectExpr(
                        "node", *word_cols, f"{bit_count_expr} AS old_bits"
                    )
                )
                .groupBy("node")
                .agg(
                    *(expr(f"bit_or({word}) AS {word}") for word in word_cols),
                    expr("max(old_bits) AS old_bits"),
                )
                .selectExpr("node", *word_cols, f"{bit_count_expr} > old_bits AS grew")
            )
            state = scratch.advance(
                state,
                merged,
                grew="count_if(grew)",
                pairs=f"sum({weighted_count_expr})",
            )
            totals.append(state.metrics["pairs"])
        return totals
