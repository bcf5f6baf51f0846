"""Compute the k-core of a graph."""

from __future__ import annotations

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from skerry.functions.block_walks import peeled_edges
from skerry.operators.contraction import label_nodes
from skerry.operators.edges import (
    join_node_attributes,
    compute_degrees,
    simple_edges,
    symmetrize,
)
from skerry.operators.regions import (
    cut_into_regions,
    map_regions,
    filter_regions_by_nodes,
)
from skerry.plans.scratch import Scratch, StoredFrame
from skerry.plans.skew import RepeatedJoin, join_skewed

# Peeling that needs more rounds than this is working through long low-degree chains, a node or two per round.
_PEEL_ROUNDS_PER_PHASE = 12

# Chains are searched for among nodes with degree up to this multiple of min_degree. The limit grows each phase.
_LOW_DEGREE_FACTOR = 3


def label_k_core_components(edges: DataFrame, min_degree: int) -> DataFrame:
    """Return ``(node, core_degree, component)`` for the k-core, the maximal subgraph with degrees >= ``min_degree``."""
    with Scratch(edges.sparkSession) as scratch:
        unique_edges = scratch.store(simple_edges(edges))
        core = scratch.keep(_peel_to_k_core(unique_edges, min_degree))
        labels = scratch.keep(
            label_nodes(join_node_attributes(unique_edges.frame, core), like=core)
        )
    return core.frame.join(labels.lookup(), "node").selectExpr(
        "node", "degree AS core_degree", "component"
    )


def _peel_to_k_core(edges: StoredFrame, min_degree: int) -> StoredFrame:
    """Remove nodes below ``min_degree`` until none remain, alternating single-layer rounds with region peeling."""
    is_below_min = f"degree < {min_degree}"
    with Scratch(edges.frame.sparkSession) as scratch:
        nodes = scratch.store(
            compute_degrees(edges.frame), edges, loose=f"count_if({is_below_min})"
        )
        for phase in count(1):
            with RepeatedJoin(symmetrize(edges.frame), "node") as adjacency:
                for _ in range(_PEEL_ROUNDS_PER_PHASE):
                    if not nodes.metrics["loose"]:
                        return scratch.keep(nodes)
                    removed_edges = adjacency.join(
                        nodes.where(is_below_min, nodes.metrics["loose"]).select(
                            "node"
                        ),
                        "left_semi",
                    )
                    updated = _decrement_degrees(
                        nodes.frame.where(f"NOT {is_below_min}"), removed_edges
                    )
                    nodes = scratch.advance(
                        nodes, updated, loose=f"count_if({is_below_min})"
                    )
            edges = scratch.advance(edges, join_node_attributes(edges.frame, nodes))
            candidates = nodes.where(
                f"degree <= {min_degree * _LOW_DEGREE_FACTOR**phase}"
            )
            peeled = _peel_regions(
                scratch.store(join_node_attributes(edges.frame, candidates), edges),
                candidates,
                min_degree,
            )
            updated_degrees = (
                nodes.frame.unionByName(peeled.frame)
                .groupBy("node")
                .agg(expr("min(degree) AS degree"))
            )
            nodes = scratch.advance(
                nodes, updated_degrees, loose=f"count_if({is_below_min})"
            )


def _peel_regions(
    edges: StoredFrame, nodes: StoredFrame, min_degree: int
) -> StoredFrame:
    """Peel ``edges``, whole regions per step, and return the removed nodes as ``(node, degree)`` with degree 0."""
    is_peelable = f"degree BETWEEN 1 AND {min_degree - 1}"
    with Scratch(edges.frame.sparkSession) as scratch:
        regions = cut_into_regions(edges)
        active, remaining = regions.edges, regions.cut
        while active.rows:
            with_degrees = join_node_attributes(active.frame, nodes, "degree")
            schema = edges.frame.select("src", "dst").schema
            removed_edges = scratch.store(
                map_regions(with_degrees, peeled_edges, schema, min_degree=min_degree),
                edges,
            )
            updated = _decrement_degrees(nodes.frame, symmetrize(removed_edges.frame))
            nodes = scratch.advance(nodes, updated, loose=f"count_if({is_peelable})")
            if not remaining:
                break
            remaining = scratch.advance(
                remaining,
                join_skewed(
                    remaining.frame, removed_edges, ["src", "dst"], "left_anti"
                ),
            )
            active = filter_regions_by_nodes(
                remaining, nodes.where(is_peelable, nodes.metrics["loose"])
            )
        return (
            scratch.keep(nodes)
            .where(f"degree < {min_degree}")
            .select("node", "0L AS degree")
        )


def _decrement_degrees(nodes: DataFrame, removed_edges: DataFrame) -> DataFrame:
    """Decrement each degree in ``nodes`` by the number of ``removed_edges`` rows that have the node as ``nbr``."""
    return (
        nodes.selectExpr("node", "degree", "true AS stays")
        .unionByName(
            removed_edges.selectExpr("nbr AS node", "-1L AS degree", "false AS stays")
        )
        .groupBy("node")
        .agg(expr("IF(bool_or(stays), sum(degree), NULL) AS degree"))
        .where("degree IS NOT NULL")
    )
