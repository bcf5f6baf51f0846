"""Balanced graph partitioning: split a graph into equal-sized partitions with a small edge cut.

Nodes are clustered hierarchically and ordered so that each cluster is contiguous, and this linear embedding is
split into equal ranges (Aydin, Bateni and Mirrokni, 2016). Partitions then swap nodes one for one for as long
as that reduces the cut, so their sizes never differ by more than one node.
"""

from __future__ import annotations

import logging
from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from skerry.operators.communities import run_label_propagation
from skerry.operators.contraction import label_nodes
from skerry.operators.edges import (
    join_node_attributes,
    contract_edges,
    compute_degrees,
    merge_parallel_edges,
    simple_edges,
    symmetrize,
)
from skerry.plans.ordering import add_row_index, add_group_offsets
from skerry.plans.scratch import Scratch, StoredFrame, store
from skerry.plans.sizing import sized_for
from skerry.plans.skew import RepeatedJoin, join_skewed

log = logging.getLogger(__name__)

# Nodes above this multiple of the mean degree link unrelated clusters, so they are excluded from clustering.
_HUB_FACTOR = 12

# Label propagation rounds, for the finest level only. Clusters are then merged until at most `pieces` remain.
_VOTES = 4


def balanced_cut(edges: DataFrame, pieces: int) -> DataFrame:
    """Return ``(node, piece, degree, cut_edges)``, where ``cut_edges`` counts neighbours in other partitions.

    Args:
        edges: ``(src, dst)``; direction, duplicates and self-loops are ignored.
        pieces: The number of graph partitions, which are numbered from 0.
    """
    with Scratch(edges.sparkSession) as scratch:
        graph = scratch.store(simple_edges(edges))
        with sized_for(edges.sparkSession, 2 * graph.rows):
            ordering = _order_by_cluster(graph, pieces)
            initial_cut = ordering.frame.selectExpr(
                "node", f"int(position * {pieces} DIV {max(ordering.rows, 1)}) AS piece"
            )
            best = _refine_partition(
                graph, scratch.store(initial_cut, ordering), pieces
            )
        log.info(
            "%d pieces cut %d of %d edges", pieces, best.metrics["cut"], graph.rows
        )
        return scratch.keep(best).frame.selectExpr(
            "node", "piece", "degree", "cut_edges"
        )


def _order_by_cluster(graph: StoredFrame, pieces: int) -> StoredFrame:
    """Return ``(node, position)``, ordered so that the members of each cluster are contiguous."""
    nodes = store(compute_degrees(graph.frame), graph)
    hubs = store(
        nodes.frame.where(
            f"degree > {_HUB_FACTOR * 2 * graph.rows // max(nodes.rows, 1)}"
        ),
        nodes,
    )
    with_hub_degrees = join_node_attributes(graph.frame, hubs, "degree", how="left")
    without_hubs = with_hub_degrees.where("src_degree IS NULL AND dst_degree IS NULL")
    weighted_edges = store(without_hubs.select("src", "dst"), graph).select(
        "*", "1L AS weight"
    )

    levels = [run_label_propagation(weighted_edges, _VOTES, has_hubs=False)]
    while True:
        contracted = contract_edges(weighted_edges.frame, levels[-1], "weight")
        weighted_edges = store(
            merge_parallel_edges(contracted, "sum(weight) AS weight"), levels[-1]
        )
        edges_by_node = symmetrize(weighted_edges.frame, "weight").groupBy(
            expr("node AS src")
        )
        heaviest_edges = store(
            edges_by_node.agg(expr("max(struct(weight, nbr)).nbr AS dst")),
            weighted_edges,
        )
        if heaviest_edges.rows <= pieces:
            break
        levels.append(label_nodes(heaviest_edges.frame, like=heaviest_edges))

    # Look up the coarser levels once per finest-level cluster rather than once per node.
    members = _add_cluster_level(nodes.select("node"), levels[0], "cluster0")
    hierarchy = store(members.frame.select("cluster0").distinct(), members)
    for level, clusters in enumerate(levels[1:], start=1):
        hierarchy = _add_cluster_level(hierarchy, clusters, f"cluster{level}")
    with_hierarchy = join_skewed(members.frame, hierarchy, "cluster0")
    return add_row_index(
        with_hierarchy, [*hierarchy.frame.columns, "node"], "position", nodes
    )


def _add_cluster_level(
    hierarchy: StoredFrame, clusters: StoredFrame, name: str
) -> StoredFrame:
    """Prepend a column with the cluster of each ID in the first column. Unmatched IDs become singleton clusters."""
    level_cols = hierarchy.frame.columns
    joined = join_skewed(
        hierarchy.frame,
        clusters.select(f"node AS {level_cols[0]}", "component"),
        level_cols[0],
        "left",
    )
    return store(
        joined.selectExpr(
            f"coalesce(component, {level_cols[0]}) AS {name}", *level_cols
        ),
        hierarchy,
    )


def _refine_partition(
    graph: StoredFrame, assignment: StoredFrame, pieces: int
) -> StoredFrame:
    """Swap nodes until the cut stops shrinking. After the first pass, only edges of moved nodes are recounted."""
    with Scratch(graph.frame.sparkSession) as scratch, RepeatedJoin(
        symmetrize(graph.frame), "nbr"
    ) as adjacency:
        best = _aggregate_move_deltas(
            _compute_move_deltas(
                adjacency, assignment.select("node", "piece AS target", "1L AS stay")
            ),
            assignment,
        )
        for iteration in count():
            moves = _swap_nodes(best, pieces, iteration)
            neighbor_counts = best.frame.selectExpr("node", "inline(pulls)")
            candidate = _aggregate_move_deltas(
                neighbor_counts.unionByName(_compute_move_deltas(adjacency, moves)),
                best,
            )
            log.info(
                "Trading changes the cut from %d to %d edges",
                best.metrics["cut"],
                candidate.metrics["cut"],
            )
            if candidate.metrics["cut"] >= best.metrics["cut"]:
                return scratch.keep(best)
            scratch.drop(best, moves)
            best = candidate


def _compute_move_deltas(adjacency: RepeatedJoin, moves: StoredFrame) -> DataFrame:
    """Return ``(node, target, pull, stay)``: deltas to a node's neighbour count and membership in ``target``."""
    neighbor_deltas = (
        adjacency.join(moves.select("node AS nbr", "target", "stay"))
        .groupBy("node", "target")
        .agg(expr("sum(stay) AS pull"), expr("0L AS stay"))
    )
    return neighbor_deltas.unionByName(moves.frame.selectExpr("*", "0L AS pull"))


def _aggregate_move_deltas(deltas: DataFrame, like: StoredFrame) -> StoredFrame:
    """Aggregate deltas into each node's ``piece``, ``degree``, ``cut_edges`` and preferred ``target`` partition."""
    node_stats = (
        deltas.repartition("node")
        .groupBy("node", "target")
        .agg(expr("sum(pull) AS pull"), expr("sum(stay) AS stay"))
        .where("pull > 0 OR stay > 0")
        .groupBy("node")
        .agg(
            expr("max(IF(stay > 0, target, NULL)) AS piece"),
            expr("sum(pull) AS degree"),
            expr("sum(IF(stay > 0, 0, pull)) AS cut_edges"),
            expr("max(struct(pull, stay, target)).target AS target"),
            expr("collect_list(struct(target, pull, stay)) AS pulls"),
        )
    )
    return store(node_stats, like, cut="coalesce(sum(cut_edges), 0) DIV 2")


def _swap_nodes(node_stats: StoredFrame, pieces: int, seed: int) -> StoredFrame:
    """Move candidate nodes between each pair of partitions, in equal numbers in both directions.

    Returns ``(node, target, stay)``, where ``stay`` is 1 for the destination partition and -1 for the source.
    """
    # Skip a random quarter of the nodes to prevent neighbours from oscillating between partitions.
    eligible = node_stats.frame.where(
        f"target <> piece AND pmod(xxhash64({seed}, node), 4) > 0"
    )
    candidates = store(
        eligible.selectExpr("node", "piece", "target", "1L AS one"), node_stats
    )
    quotas = candidates.frame.groupBy(
        expr("target AS piece"), expr("piece AS target")
    ).agg(expr("count(1) AS quota"))
    moves = (
        add_group_offsets(
            candidates, ["piece", "target"], key="node", weight="one", name="ahead"
        )
        .join(
            candidates.view(quotas, rows=pieces * pieces).lookup(), ["piece", "target"]
        )
        .where("ahead < quota")
    )
    return store(
        moves.selectExpr("node", "stack(2, target, 1L, piece, -1L) AS (target, stay)"),
        candidates,
    )
