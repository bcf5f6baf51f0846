"""Find the bridges and articulation points of a graph (Tarjan and Vishkin, 1985).

Both are derived from a spanning forest numbered in preorder. Every non-tree edge closes a cycle, so each
subtree only needs the lowest and highest preorder number reachable from it through such edges.

Redundant edges are pruned during the scan, and only internal nodes are numbered: a leaf belongs to
the same subtrees as its parent, so it shares the parent's number.
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, expr

from skerry.functions.block_walks import essential_edges
from skerry.operators.contraction import label_nodes
from skerry.operators.edges import join_node_attributes, select_valid_endpoints
from skerry.operators.traversal import shortest_path_forest
from skerry.operators.trees import Forest
from skerry.plans.blocks import map_blocks
from skerry.plans.frames import union_stored
from skerry.plans.scratch import Scratch, StoredFrame, store
from skerry.plans.sizing import sized_for
from skerry.plans.skew import join_skewed


def find_bridges(edges: DataFrame) -> DataFrame:
    """Return ``(low_node, high_node, component, smaller_side)`` for each edge whose removal splits its component."""
    with Scratch(edges.sparkSession) as scratch, sized_for(
        edges.sparkSession, edges.count()
    ):
        tree, _ = _build_spanning_forest(edges)
        component_sizes = tree.where("parent IS NULL", tree.metrics["roots"]).select(
            "component", "nodes AS total"
        )
        bridges = (
            tree.frame.where("parent IS NOT NULL")
            .where("lowest IS NULL OR (lowest >= pre AND highest < pre + size)")
            .transform(join_skewed, component_sizes, "component")
            .selectExpr(
                "least(node, parent) AS low_node",
                "greatest(node, parent) AS high_node",
                "component",
                "least(nodes, total - nodes) AS smaller_side",
            )
        )
        return scratch.keep(scratch.store(bridges, tree)).frame


def find_articulation_points(edges: DataFrame) -> DataFrame:
    """Return ``(node, component, pieces)`` for each node whose removal splits its component into ``pieces`` parts."""
    with Scratch(edges.sparkSession) as scratch, sized_for(
        edges.sparkSession, edges.count()
    ):
        tree, cross_edges = _build_spanning_forest(edges)
        children = tree.frame.where("parent IS NOT NULL")

        # Each node represents the tree edge to its parent. Two tree edges share a cycle if a cross edge joins
        # their nodes, or if one node is a child of the other and its subtree has an edge leaving the parent's.
        cycle_edges = children.where("lowest < first OR highest >= beyond").selectExpr(
            "node AS src", "parent AS dst"
        )
        blocks = label_nodes(cross_edges.unionByName(cycle_edges), like=tree)

        # Removing a node leaves one component per biconnected block containing it. A leaf is in only one block.
        endpoints = "explode(IF(size > 0, array(node, parent), array(parent))) AS node"
        articulation_points = (
            children.join(blocks.lookup("node", "component AS block"), "node", "left")
            .withColumn("block", coalesce("block", "node"))
            .selectExpr(endpoints, "component", "block")
            .groupBy("node", "component")
            .agg(expr("count(DISTINCT block) AS pieces"))
            .where("pieces > 1")
        )
        return scratch.keep(scratch.store(articulation_points, tree)).frame


def _build_spanning_forest(edges: DataFrame) -> tuple[StoredFrame, DataFrame]:
    """Return the numbered forest, with ``lowest``, ``highest`` and ``nodes`` per subtree, and the non-tree edges.

    This is a shortest-path forest, so no non-tree edge joins a node to one of its ancestors.
    The ``roots`` metric is the number of trees.
    """
    endpoints = select_valid_endpoints(edges)
    pruned_edges = store(
        map_blocks(endpoints, essential_edges, endpoints.schema.toNullable())
    )
    forest, tree = _assign_preorder_numbers(shortest_path_forest(pruned_edges.frame))
    non_tree_edges = join_node_attributes(
        pruned_edges.frame, tree, "parent", "pre"
    ).where("NOT (src_parent <=> dst OR dst_parent <=> src)")
    cross_edges = store(
        non_tree_edges.select("src", "dst", "src_pre", "dst_pre"), pruned_edges
    ).frame
    neighbor_bounds = (
        cross_edges.selectExpr("stack(2, src, dst_pre, dst, src_pre) AS (node, pre)")
        .groupBy("node")
        .agg(expr("min(pre) AS lowest"), expr("max(pre) AS highest"))
    )
    node_stats = store(
        tree.frame.join(neighbor_bounds, "node", "left"),
        tree,
        roots="count_if(parent IS NULL)",
    )
    with_leaves = node_stats.frame.groupBy(
        expr("IF(size > 0, node, parent) AS node")
    ).agg(
        expr("min(lowest) AS lowest"),
        expr("max(highest) AS highest"),
        expr("count(1) AS nodes"),
    )
    subtree_stats = forest.over_subtrees(
        with_leaves, lowest="min", highest="max", nodes="sum"
    )
    internal_nodes = store(
        node_stats.frame.where("size > 0")
        .drop("lowest", "highest")
        .join(subtree_stats, "node")
    )
    leaves = node_stats.where("size = 0", node_stats.rows - internal_nodes.rows).select(
        "*", "1L AS nodes"
    )
    return replace(
        union_stored([internal_nodes, leaves]), metrics=node_stats.metrics
    ), cross_edges.select("src", "dst")


def _assign_preorder_numbers(paths: StoredFrame) -> tuple[Forest, StoredFrame]:
    """Return the internal-node forest, and ``(node, component, parent, pre, size, first, beyond)`` for all nodes.

    A node's subtree spans ``[pre, pre + size)``, which is empty for a leaf. Its parent's spans ``[first, beyond)``.
    """
    parents = paths.frame.selectExpr("parent AS node").distinct()
    internal_nodes = store(
        paths.frame.select("node", "parent").join(parents, "node", "left_semi"), paths
    )
    forest = Forest(internal_nodes, paths.metrics["depth"] - 1)
    preorder = forest.preorder()
    parent_ranges = preorder.select(
        "node AS parent", "pre AS first", "pre + size AS beyond"
    )
    range_exprs = "coalesce(pre, first) AS pre", "coalesce(size, 0) AS size"
    numbered_nodes = (
        join_skewed(paths.frame.drop("hops"), parent_ranges, "parent", "left")
        .join(preorder.lookup("node", "pre", "size"), "node", "left")
        .selectExpr("node", "component", "parent", *range_exprs, "first", "beyond")
    )
    return forest, store(numbered_nodes)
