"""Minimum spanning forests and bottleneck paths, using Boruvka's algorithm.

Each phase selects every node's minimum-weight edge and contracts the selected edges, which at least
halves the number of nodes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, lit

from skerry.operators.contraction import label_nodes
from skerry.operators.edges import (
    join_node_attributes,
    contract_edges,
    merge_parallel_edges,
    filter_valid_edges,
    symmetrize,
)
from skerry.plans.frames import union_all
from skerry.plans.scratch import Scratch, StoredFrame, store


def minimum_spanning_forest(edges: DataFrame) -> StoredFrame:
    """Return the ``weight`` of each forest edge, given ``(src, dst, weight)`` with unique weights.

    A struct of the actual weight and an edge id is a unique weight that also identifies the edge.
    """
    with Scratch(edges.sparkSession) as scratch:
        remaining_edges = scratch.store(_deduplicate_by_min_weight(edges))
        weight_dfs = [edges.selectExpr("weight").limit(0)]
        while remaining_edges.rows:
            min_edges, labels = select_min_weight_edges(
                remaining_edges.frame, remaining_edges
            )
            weight_dfs.append(min_edges.frame.selectExpr("weight"))
            remaining_edges = scratch.advance(
                remaining_edges, _contract_weighted_edges(remaining_edges.frame, labels)
            )
        return scratch.keep(scratch.store(union_all(weight_dfs).distinct()))


def find_bottleneck_weights(edges: DataFrame, pairs: DataFrame) -> DataFrame:
    """For each pair of different nodes, the least weight up to which edges are needed to connect it.

    That weight is the heaviest edge picked for either node before the two are contracted into one
    (King, 1997), so the pairs only have to be carried through the phases.

    Args:
        edges: ``(src, dst, weight)``; weights may tie.
        pairs: ``(pair_id, src, dst)``.

    Returns:
        ``(pair_id, weight)`` for the pairs that are connected.
    """
    with Scratch(edges.sparkSession) as scratch:
        remaining_edges = scratch.store(_deduplicate_by_min_weight(edges))
        pending_pairs = filter_valid_edges(pairs).withColumn(
            "weight", lit(None).cast(edges.schema["weight"].dataType)
        )
        resolved_dfs = [pending_pairs.limit(0)]
        while remaining_edges.rows:
            min_edges, labels = select_min_weight_edges(
                remaining_edges.frame, remaining_edges
            )
            node_updates = min_edges.frame.selectExpr("src AS node", "weight").join(
                labels.lookup(), "node"
            )
            relabelled_pairs = join_node_attributes(
                pending_pairs,
                scratch.store(node_updates, min_edges),
                "component",
                "weight",
            ).selectExpr(
                "pair_id",
                "src_component AS src",
                "dst_component AS dst",
                "greatest(weight, src_weight, dst_weight) AS weight",
            )
            stored_pairs = scratch.store(
                relabelled_pairs, waiting="count_if(src <> dst)"
            )
            resolved_dfs.append(scratch.keep(stored_pairs).frame.where("src = dst"))
            if not stored_pairs.metrics["waiting"]:
                break
            pending_pairs = filter_valid_edges(stored_pairs.frame)
            remaining_edges = scratch.store(
                _contract_weighted_edges(remaining_edges.frame, labels)
            )
    return union_all(resolved_dfs).selectExpr("pair_id", "weight")


def select_min_weight_edges(
    edges: DataFrame, like: StoredFrame | None = None
) -> tuple[StoredFrame, StoredFrame]:
    """Return each node's minimum-weight edge, with the node as ``src``, and the component labels of those edges."""
    min_per_node = (
        symmetrize(edges, "weight")
        .groupBy("node")
        .agg(expr("min(struct(weight, nbr)) AS edge"))
    )
    min_edges = store(
        min_per_node.selectExpr("node AS src", "edge.nbr AS dst", "edge.weight"), like
    )
    return min_edges, label_nodes(min_edges.frame, like=min_edges)


def _contract_weighted_edges(edges: DataFrame, labels: StoredFrame) -> DataFrame:
    return _deduplicate_by_min_weight(contract_edges(edges, labels, "weight"))


def _deduplicate_by_min_weight(edges: DataFrame) -> DataFrame:
    return merge_parallel_edges(edges, "min(weight) AS weight")
