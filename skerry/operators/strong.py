"""Strongly connected components (SCCs) and bow-tie decomposition of a directed graph.

A cycle in a subset of the edges is also a cycle in the full graph, so the scan contracts the cycles within each
block. Later steps run on the contracted graph, where each node records how many original nodes it represents.

A forward-backward search from one high-degree pivot extracts the giant SCC that most real graphs
have. The rest is split by randomized colouring: given a random node order, each node is labelled with the first
node that reaches it and the first that it reaches. Nodes in the same SCC share both labels, and where the
two labels are the same node, that node's SCC is complete. A task repeats this locally for subgraphs that
fit within one region; a subgraph that spans several regions is coloured across them and split further.
"""

from __future__ import annotations

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, desc, expr, lit

from skerry.functions.block_walks import contract_cycles, strong_groups
from skerry.operators.components import label_with_nodes
from skerry.operators.contraction import label_cluster_members
from skerry.operators.edges import (
    join_node_attributes,
    contract_edges,
    deduplicate_edges,
    select_valid_endpoints,
    symmetrize,
)
from skerry.operators.regions import RegionEdges, cut_into_regions, map_regions, relax
from skerry.operators.traversal import search
from skerry.plans.blocks import map_blocks
from skerry.plans.frames import union_all
from skerry.plans.scratch import Scratch, StoredFrame, store
from skerry.plans.sizing import sized_for
from skerry.plans.skew import join_skewed


def strong_components(edges: DataFrame) -> DataFrame:
    """Return ``(node, component, component_size)``, labelling each SCC with its smallest node id."""
    with Scratch(edges.sparkSession) as scratch, sized_for(
        edges.sparkSession, edges.count()
    ):
        members, links = _contract_local_sccs(edges)
        nodes = _nodes(links, members)
        trimmed_links = _trim_sources_and_sinks(links, nodes)
        scc_labels = _label_sccs(
            trimmed_links,
            nodes,
            _classify_by_reachability(trimmed_links, _select_pivot(nodes), nodes),
        )
        return _expand_to_members(scratch.keep(members), scratch.keep(scc_labels))


def bow_tie(edges: DataFrame) -> DataFrame:
    """Return ``(node, region)``, classifying each node relative to the largest SCC.

    Regions are ``core``, ``in`` (reaches the core), ``out`` (reachable from the core), ``attached``
    (only weakly connected to the core) and ``disconnected``.
    """
    with Scratch(edges.sparkSession) as scratch, sized_for(
        edges.sparkSession, edges.count()
    ):
        members, links = _contract_local_sccs(edges)
        nodes = _nodes(links, members)
        reachability = _classify_by_reachability(links, _select_pivot(nodes), nodes)
        core_size, in_size, out_size = (
            reachability.metrics[side] for side in ("core", "in", "out")
        )
        # Every other SCC lies within one side, so the pivot's SCC is the core if it is larger than each side.
        if core_size <= max(
            in_size, out_size, nodes.metrics["total"] - core_size - in_size - out_size
        ):
            scc_labels = _label_sccs(
                _trim_sources_and_sinks(links, nodes), nodes, reachability
            )
            largest_scc = scc_labels.frame.orderBy(
                desc("component_size"), "component"
            ).limit(1)
            reachability = _classify_by_reachability(
                links, largest_scc.selectExpr("component AS node"), nodes
            )
        weak_labels = label_with_nodes(links, nodes.frame, nodes).frame
        core_weak_label = weak_labels.where(
            col("node") == reachability.metrics["leader"]
        ).limit(1)
        regions = (
            weak_labels.join(reachability.lookup(), "node", "left")
            .join(
                broadcast(
                    core_weak_label.selectExpr("component", "'attached' AS loose_side")
                ),
                "component",
                "left",
            )
            .selectExpr("node", "coalesce(side, loose_side, 'disconnected') AS region")
        )
        return _expand_to_members(
            scratch.keep(members), scratch.keep(scratch.store(regions, nodes))
        )


def _contract_local_sccs(edges: DataFrame) -> tuple[StoredFrame, DataFrame]:
    """Contract the cycles within each scan block. Return their ``(node, component)`` labels and the contracted edges.

    Any other node represents itself and gets no label, however many blocks reference it.
    """
    with Scratch(edges.sparkSession) as scratch:
        endpoints = select_valid_endpoints(edges)
        schema = endpoints.selectExpr("*", "true AS is_link").schema.toNullable()
        block_results = scratch.store(
            map_blocks(endpoints, contract_cycles, schema),
            members="count_if(NOT is_link)",
        )
        cycle_members = block_results.where(
            "NOT is_link", block_results.metrics["members"]
        )
        members = label_cluster_members(
            cycle_members.select("src AS node", "dst AS component")
        )
        links = scratch.store(
            deduplicate_edges(
                contract_edges(block_results.frame.where("is_link"), members)
            )
        )
        return scratch.keep(members), scratch.keep(links).frame


def _expand_to_members(members: StoredFrame, table: StoredFrame) -> DataFrame:
    """Copy the row of each contracted ``node`` to all of its other members."""
    non_root_members = members.frame.where("node <> component").selectExpr(
        "node AS member", "component AS node"
    )
    return (
        join_skewed(non_root_members, table, "node")
        .drop("node")
        .withColumnRenamed("member", "node")
        .unionByName(table.frame)
    )


def _nodes(links: DataFrame, members: StoredFrame) -> StoredFrame:
    """Return ``(node, throughput, size)``: the minimum of a node's in- and out-degree, and its member count."""
    endpoints = symmetrize(links, "backward").drop("nbr")
    node_rows = endpoints.unionByName(
        members.frame.selectExpr("component AS node", "boolean(NULL) AS backward")
    )
    throughput = expr("least(count_if(backward), count_if(NOT backward)) AS throughput")
    size = expr("greatest(count_if(backward IS NULL), 1) AS size")
    return store(
        node_rows.groupBy("node").agg(throughput, size), total="coalesce(sum(size), 0)"
    )


def _trim_sources_and_sinks(links: DataFrame, nodes: StoredFrame) -> DataFrame:
    """Keep the edges between nodes that have both incoming and outgoing edges. No other edge can lie on a cycle."""
    return store(join_node_attributes(links, nodes.where("throughput > 0"))).frame


def _select_pivot(nodes: StoredFrame) -> DataFrame:
    return nodes.frame.orderBy(expr("throughput + size").desc(), "node").limit(1)


def _with_reverse_edges(links: DataFrame, *extra_cols: str) -> DataFrame:
    return symmetrize(links, "backward", *extra_cols).toDF(
        "src", "dst", "backward", *extra_cols
    )


def _classify_by_reachability(
    links: DataFrame, pivot: DataFrame, nodes: StoredFrame
) -> StoredFrame:
    """Return ``(node, side)`` for nodes that reach the pivot (``in``), are reachable from it (``out``) or both (``core``).

    The metrics hold the total size of each side, and ``leader`` is the smallest node id in the core.
    """
    with Scratch(links.sparkSession) as scratch:
        seeds = pivot.selectExpr("explode(array(false, true)) AS backward", "node")
        reached = search(_with_reverse_edges(links), seeds, by=["backward"], like=nodes)
        side = expr(
            "CASE WHEN count(1) = 2 THEN 'core' WHEN bool_or(backward) THEN 'in' ELSE 'out' END AS side"
        )
        size_metrics = {
            name: f"coalesce(sum(IF(side = '{name}', size, 0)), 0)"
            for name in ("core", "in", "out")
        }
        reachability = (
            reached.frame.groupBy("node")
            .agg(side)
            .join(nodes.lookup("node", "size"), "node")
        )
        return scratch.keep(
            scratch.store(
                reachability,
                nodes,
                leader="min(IF(side = 'core', node, NULL))",
                **size_metrics,
            )
        )


def _label_sccs(
    links: DataFrame, nodes: StoredFrame, reachability: StoredFrame
) -> StoredFrame:
    """Return ``(node, component, component_size)`` for all nodes."""
    with Scratch(links.sparkSession) as scratch:
        leader = (
            lit(reachability.metrics["leader"])
            .cast(links.schema["src"].dataType)
            .alias("leader")
        )
        resolved_dfs = [
            reachability.frame.where("side = 'core'").select("node", leader)
        ]
        same_side_links = join_node_attributes(
            links, reachability, "side", how="left"
        ).where("src_side <=> dst_side")
        remaining_links = scratch.store(
            same_side_links.where("NOT src_side <=> 'core'").selectExpr("src", "dst")
        )
        for iteration in count():
            local_links, multi_region_links = cut_into_regions(remaining_links)
            resolved_dfs.append(
                map_regions(local_links.frame, strong_groups, resolved_dfs[0].schema)
            )
            if not multi_region_links:
                break
            colors = _color_nodes(multi_region_links, iteration)
            resolved_dfs.append(
                colors.frame.where("above = below").selectExpr(
                    "node", "above AS leader"
                )
            )
            unresolved_links = join_node_attributes(
                multi_region_links.frame, colors, "above", "below"
            ).where(
                "src_above = dst_above AND src_below = dst_below AND src_above <> src_below"
            )
            remaining_links = scratch.advance(
                remaining_links, unresolved_links.selectExpr("src", "dst")
            )

        # An unlabelled node whose edges were all filtered out lies on no cycle, so it is its own SCC.
        all_nodes = nodes.frame.join(union_all(resolved_dfs), "node", "left")
        assignments = scratch.store(
            all_nodes.selectExpr("node", "size", "coalesce(leader, node) AS leader"),
            nodes,
        )
        components = assignments.frame.groupBy("leader").agg(
            expr("min(node) AS component"), expr("sum(size) AS component_size")
        )
        scc_labels = join_skewed(
            assignments.frame, scratch.store(components, assignments), "leader"
        )
        return scratch.keep(
            scratch.store(
                scc_labels.select("node", "component", "component_size"), assignments
            )
        )


def _color_nodes(links: StoredFrame, seed: int) -> StoredFrame:
    """Return ``(node, above, below)``: in a random order, the first node that reaches it and the first it reaches."""
    with Scratch(links.frame.sparkSession) as scratch:
        arcs = links.view(_with_reverse_edges(links.frame, "region"), 2 * links.rows)
        initial_colors = (
            arcs.frame.selectExpr("src AS node")
            .distinct()
            .selectExpr("explode(array(false, true)) AS backward", "node")
            .selectExpr(
                "*",
                f"bigint(hash({seed}, node)) AS cost",
                "node AS origin",
                "node AS parent",
            )
        )
        regions = RegionEdges(arcs.where("false", 0), arcs)
        colors = relax(
            regions, scratch.store(initial_colors, arcs), step=0, by=["backward"]
        )
        color_pairs = colors.frame.groupBy("node").agg(
            expr("min(origin) FILTER (WHERE NOT backward) AS above"),
            expr("min(origin) FILTER (WHERE backward) AS below"),
        )
        return scratch.keep(scratch.store(color_pairs, colors))
