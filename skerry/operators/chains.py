"""Compute node positions in path components using pointer doubling.

Each node holds two pointers, ``low`` and ``high``, to the nodes ``span`` edges away in each direction,
or to the path's endpoint if that is closer. ``low_hops`` and ``high_hops`` are the distances. Pointers at
the full span are mutual, so sending each target the opposite pointer doubles that target's span.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from skerry.operators.edges import simple_edges, symmetrize
from skerry.plans.frames import union_all
from skerry.plans.scratch import Scratch

_DOUBLINGS_PER_PASS = 3
_BOTH_ENDS_REACHED = "greatest(low_hops, high_hops) < span"

# A path longer than the span has a node exactly span - 1 hops from an endpoint. A cycle never does.
_END_AT_SPAN_LIMIT = "span - 1 IN (low_hops, high_hops)"


def compute_path_positions(edges: DataFrame) -> DataFrame:
    """Return ``(node, head, pos, path_nodes)`` for the nodes of components that are simple paths.

    ``head`` is the smaller of a path's two endpoints and ``pos`` is the distance from it. A path of ``n``
    nodes takes about ``log2(n)`` shuffles, and no task ever holds an entire path.
    """
    with Scratch(edges.sparkSession) as scratch:
        pointers, stored, finished = _init_pointers(edges), None, []
        while stored is None or stored.metrics["unfinished"]:
            for _ in range(_DOUBLINGS_PER_PASS):
                pointers = _double_pointers(pointers)
            stored = scratch.keep(
                scratch.store(
                    pointers, stored, unfinished=f"bool_or({_END_AT_SPAN_LIMIT})"
                )
            )
            finished.append(stored.frame.where(_BOTH_ENDS_REACHED))
            pointers = stored.frame.where(f"NOT {_BOTH_ENDS_REACHED}")
    positions = union_all(finished)
    return positions.selectExpr(
        "node",
        "low AS head",
        "low_hops AS pos",
        "low_hops + high_hops + 1 AS path_nodes",
    )


def _init_pointers(edges: DataFrame) -> DataFrame:
    """Build the pointers for span 1. An endpoint points to itself on one side; branch nodes are excluded."""
    return (
        symmetrize(simple_edges(edges))
        .groupBy("node")
        .agg(
            expr("count(1) AS degree"),
            expr("min(nbr) AS one"),
            expr("IF(count(1) = 1, node, max(nbr)) AS other"),
        )
        .where("degree <= 2")
        .selectExpr(
            "node",
            "1L AS span",
            "least(one, other) AS low",
            "greatest(one, other) AS high",
        )
        .selectExpr(
            "*", "bigint(low <> node) AS low_hops", "bigint(high <> node) AS high_hops"
        )
    )


def _double_pointers(pointers: DataFrame) -> DataFrame:
    """Double the span. A node that points to a branch node gets no update from that side and is dropped."""
    # The all-null third row marks a node as still active, since a branch node can also receive two updates.
    stack_expr = """stack(3, low, low_hops, high, high_hops,
                        high, high_hops, low, low_hops,
                        NULL, NULL, NULL, NULL) AS (near, hops, far, far_hops)"""
    return (
        pointers.selectExpr("node", "span", stack_expr)
        .selectExpr(
            "IF(hops = span, near, node) AS node",
            "IF(hops = span, far, near) AS seen",
            "IF(hops = span, hops + far_hops, hops) AS hops",
            "2 * span AS span",
        )
        .groupBy("node", "span")
        .agg(
            expr("min(seen) AS low"),
            expr("max(seen) AS high"),
            expr("min_by(hops, seen) AS low_hops"),
            expr("max_by(hops, seen) AS high_hops"),
            expr("count(1) = 3 AND count(seen) = 2 AS is_whole"),
        )
        .where("is_whole")
        .drop("is_whole")
    )
