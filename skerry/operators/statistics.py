"""Exact graph statistics: data quality checks, degrees, triangles and components.

Cumulative histogram values are computed in a single window. Its size is bounded: ``k`` distinct positive counts
sum to at least ``k * (k + 1) / 2``, so a trillion edges produce at most two million histogram rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from skerry.operators.components import compute_component_sizes
from skerry.operators.contraction import label_nodes
from skerry.operators.edges import (
    join_node_attributes,
    compute_degrees,
    compute_directed_degrees,
    deduplicate_edges,
    merge_by_min_endpoint,
    filter_valid_edges,
    simple_edges,
    symmetrize,
)
from skerry.plans.scratch import Scratch, store
from skerry.plans.sizing import sized_for, sized_for_both_ends
from skerry.plans.skew import join_skewed


def audit_edges(edges: DataFrame, nodes: DataFrame) -> DataFrame:
    """Return one row of data quality counts for an edge table, including mismatches with the known ``node`` ids."""
    row_counts = edges.selectExpr(
        "count(1)", "count_if(src IS NULL OR dst IS NULL)", "count_if(src = dst)"
    )
    total_rows, null_rows, self_loop_rows = row_counts.first()
    with sized_for(edges.sparkSession, total_rows):
        distinct_edge_count = deduplicate_edges(edges).count()
    # Read endpoints directly from the scan. Shuffling by pair would scatter a node's rows before partial aggregation.
    endpoints = symmetrize(edges.select("src", "dst")).selectExpr(
        "node", "node = nbr AS is_loop", "false AS listed"
    )
    known_nodes = nodes.selectExpr("node", "boolean(NULL) AS is_loop", "true AS listed")
    node_flags = (
        endpoints.unionByName(known_nodes)
        .groupBy("node")
        .agg(expr("bool_and(is_loop) AS only_loops"), expr("bool_or(listed) AS listed"))
        .selectExpr("*", "only_loops IS NOT NULL AS linked")
    )
    totals = node_flags.selectExpr(
        f"{total_rows}L AS total_rows",
        f"{null_rows}L AS null_rows",
        f"{distinct_edge_count}L AS distinct_links",
        f"{total_rows - null_rows - distinct_edge_count}L AS repeated_rows",
        f"{self_loop_rows}L AS self_loop_rows",
        "count_if(linked) AS nodes",
        "count_if(only_loops) AS loop_only_nodes",
        "count_if(linked AND NOT listed) AS unlisted_nodes",
        "count_if(listed AND NOT linked) AS unlinked_nodes",
    )
    with sized_for_both_ends(edges.sparkSession, 2 * total_rows + nodes.count()):
        return store(totals).frame


def compute_degree_histogram(edges: DataFrame) -> DataFrame:
    """Return ``(direction, degree, nodes, share_at_least)`` for the directions ``in``, ``out`` and ``any``."""
    cumulative_count_expr = (
        "sum(nodes) OVER (PARTITION BY direction ORDER BY degree DESC)"
    )
    return (
        compute_directed_degrees(edges)
        .selectExpr(
            "stack(3, 'in', in_degree, 'out', out_degree, 'any', degree) AS (direction, degree)"
        )
        .groupBy("direction", "degree")
        .agg(expr("count(1) AS nodes"))
        .selectExpr(
            "*",
            f"{cumulative_count_expr} / sum(nodes) OVER (PARTITION BY direction) AS share_at_least",
        )
    )


def fit_power_law(edges: DataFrame, min_degrees: Sequence[int]) -> DataFrame:
    """Fit a power law to each tail of the degree distribution and return ``(min_degree, tail_nodes, alpha, std_error)``.

    Uses the approximate maximum-likelihood estimate for discrete data (Clauset, Shalizi and Newman, 2009).
    """
    tail_exprs = ", ".join(
        f"struct({min_degree} AS min_degree, count_if(degree >= {min_degree}) AS tail_nodes,"
        f" sum(ln(degree / ({min_degree} - 0.5D))) FILTER (WHERE degree >= {min_degree}) AS log_sum)"
        for min_degree in min_degrees
    )
    # Direction is irrelevant here, and a shuffle on the smaller endpoint compresses better with it in one column.
    canonical_edges = edges.selectExpr(
        "least(src, dst) AS src", "greatest(src, dst) AS dst"
    )
    return (
        compute_degrees(merge_by_min_endpoint(canonical_edges, simple_edges))
        .selectExpr(f"array({tail_exprs}) AS tails")
        .selectExpr("inline(tails)")
        .selectExpr("min_degree", "tail_nodes", "1 + tail_nodes / log_sum AS alpha")
        .selectExpr("*", "try_divide(alpha - 1, sqrt(tail_nodes)) AS std_error")
    )


def compute_clustering_coefficients(edges: DataFrame) -> DataFrame:
    """Return ``(node, degree, triangles, clustering)`` for every node.

    Each edge is oriented towards its higher-degree endpoint, so no node has more than ``sqrt(2 * edges)``
    successors and a hub has almost none. Each successor common to both endpoints of an edge is one triangle.
    """
    with Scratch(edges.sparkSession) as scratch:
        simple_graph = scratch.store(simple_edges(edges))
        degrees = scratch.keep(
            scratch.store(compute_degrees(simple_graph.frame), simple_graph)
        )
        adjacency_lists = (
            join_node_attributes(simple_graph.frame, degrees, "degree")
            .selectExpr("src", "dst", "src_degree <= dst_degree AS rises")
            .selectExpr("IF(rises, src, dst) AS node", "IF(rises, dst, src) AS nbr")
            .repartition("node")
            .groupBy("node")
            .agg(expr("collect_list(nbr) AS successors"))
        )
        successors = scratch.keep(scratch.store(adjacency_lists, simple_graph))
    triangle_nodes = (
        successors.frame.where("size(successors) > 1")
        .selectExpr("node", "successors", "explode(successors) AS nbr")
        .transform(
            join_skewed, successors.select("node AS nbr", "successors AS onward"), "nbr"
        )
        .selectExpr(
            "node", "nbr", "explode(array_intersect(successors, onward)) AS third"
        )
        .selectExpr(
            "explode(array(node, nbr, third)) AS node",
            "0L AS degree",
            "1L AS triangles",
        )
    )
    return (
        triangle_nodes.unionByName(degrees.frame.selectExpr("*", "0L AS triangles"))
        .groupBy("node")
        .agg(expr("sum(degree) AS degree"), expr("sum(triangles) AS triangles"))
        .selectExpr(
            "*",
            "IF(degree > 1, 2D * triangles / (double(degree) * (degree - 1)), 0D) AS clustering",
        )
    )


def describe_components(edges: DataFrame) -> DataFrame:
    """Return ``(component, nodes, edges, cycles, density, max_degree, top_node)`` for each component."""
    labels = label_nodes(filter_valid_edges(edges))
    return (
        compute_degrees(simple_edges(edges))
        .join(labels.lookup(), "node")
        .groupBy("component")
        .agg(
            expr("count(1) AS nodes"),
            expr("sum(degree) DIV 2 AS edges"),
            expr("min(struct(-degree AS negated, node)) AS top"),
        )
        .selectExpr(
            "component",
            "nodes",
            "edges",
            "edges - nodes + 1 AS cycles",
            "2D * edges / (double(nodes) * (nodes - 1)) AS density",
            "-top.negated AS max_degree",
            "top.node AS top_node",
        )
    )


def compute_size_histogram(labels: DataFrame) -> DataFrame:
    """Return ``(component_size, components, node_share, cumulative_share)``. ``labels`` must include the roots."""
    node_count_expr = "component_size * components"
    return (
        compute_component_sizes(labels)
        .groupBy("component_size")
        .agg(expr("count(1) AS components"))
        .selectExpr(
            "*",
            f"{node_count_expr} / sum({node_count_expr}) OVER () AS node_share",
            f"sum({node_count_expr}) OVER (ORDER BY component_size) / sum({node_count_expr}) OVER () AS cumulative_share",
        )
    )


def summarize_graphs(edges: DataFrame, graphs: DataFrame) -> DataFrame:
    """Return one summary row per row of ``graphs``, whose columns are the keys that identify a graph in ``edges``.

    The summary has ``nodes``, ``edges`` and ``components``, plus ``largest_nodes``, ``largest_edges`` and
    ``largest_share`` for the component with the most nodes.
    """
    graph_keys = graphs.columns
    labels = label_nodes(filter_valid_edges(edges), graph_keys)
    edge_counts = (
        simple_edges(edges, graph_keys)
        .groupBy(*graph_keys, expr("src AS node"))
        .agg(expr("count(1) AS edges"))
    )
    totals = (
        labels.frame.join(edge_counts, [*graph_keys, "node"], "left")
        .groupBy(*graph_keys, "component")
        .agg(expr("count(1) AS nodes"), expr("sum(edges) AS edges"))
        .groupBy(*graph_keys)
        .agg(
            expr("sum(nodes) AS nodes"),
            expr("sum(edges) AS edges"),
            expr("count(1) AS components"),
            expr("max(nodes) AS largest_nodes"),
            expr("min_by(edges, struct(-nodes, component)) AS largest_edges"),
        )
    )
    summaries = graphs.join(
        totals.selectExpr("*", "largest_nodes / nodes AS largest_share"),
        graph_keys,
        "left",
    )
    return summaries.fillna(0, totals.columns[len(graph_keys) :])
