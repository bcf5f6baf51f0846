"""Partition a graph into connected regions of bounded size, so that one superstep can traverse a whole region.

A traversal that needs one superstep per hop is impractical on a high-diameter graph. Here a task iterates each
region to its fixpoint and Spark only exchanges labels across region boundaries, so the number of supersteps
scales with the number of regions on a path.
"""

from __future__ import annotations

import logging
from collections.abc import Callable, Sequence
from itertools import count
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr
from pyspark.sql.types import StructType

from skerry.functions.block_walks import relax_labels
from skerry.operators.contraction import label_nodes
from skerry.operators.edges import (
    join_node_attributes,
    contract_edges,
    compute_degrees,
    simple_edges,
)
from skerry.operators.spanning import select_min_weight_edges
from skerry.plans.blocks import map_blocks
from skerry.plans.frames import union_stored
from skerry.plans.limits import SessionLimits
from skerry.plans.scratch import Scratch, StoredFrame, store
from skerry.plans.skew import join_skewed

log = logging.getLogger(__name__)


class RegionEdges(NamedTuple):
    """Edges with their ``region``: ``whole`` for single-region components, ``cut`` for partitioned ones, if any."""

    whole: StoredFrame
    cut: StoredFrame | None

    @property
    def edges(self) -> StoredFrame:
        return union_stored([self.whole, self.cut]) if self.cut else self.whole


def cut_into_regions(edges: StoredFrame) -> RegionEdges:
    """Assign each ``(src, dst)`` to a region of at most about ``block_rows`` edges. Adjacent regions share nodes."""
    with Scratch(edges.frame.sparkSession) as scratch:
        capacity = scratch.limits.block_rows
        columns = edges.frame.columns
        components = label_nodes(edges.frame, like=edges).select(
            "node AS src", "xxhash64(component) AS region"
        )
        assigned = scratch.keep(
            scratch.store(join_skewed(edges.frame, components, "src"), edges)
        )
        sizes = assigned.frame.groupBy("region").count()
        oversized = scratch.store(
            sizes.where(f"2 * count > {capacity}").drop("count"), assigned
        )
        if not oversized.rows:
            return RegionEdges(assigned, None)

        oversized_edges = join_skewed(
            assigned.frame, oversized, "region", "left_semi"
        ).drop("region")
        node_loads = scratch.store(
            compute_degrees(oversized_edges.select("src", "dst")).toDF("node", "load"),
            assigned,
        )
        # Assign each edge to its lower-degree endpoint, which spreads a hub's edges over its neighbours' regions.
        region = f"""CASE WHEN least(src_load, dst_load) > {capacity} THEN xxhash64(src, dst)
                          WHEN src_load <= dst_load THEN src_region ELSE dst_region END AS region"""
        cut = join_node_attributes(
            oversized_edges,
            _grow_regions(oversized_edges, node_loads),
            "load",
            "region",
        ).selectExpr(*columns, region)
        whole = assigned.view(
            join_skewed(assigned.frame, scratch.keep(oversized), "region", "left_anti")
        )
        return RegionEdges(whole, scratch.keep(scratch.store(cut, assigned)))


def _grow_regions(edges: DataFrame, node_loads: StoredFrame) -> StoredFrame:
    """Add a ``region`` to each ``(node, load)`` by coarsening the graph, where ``load`` counts edge endpoints.

    Every node with a load below half a block merges with a low-load neighbour that is also below that limit,
    which at least halves their number. The merged nodes are coarsened recursively, and any that exceed the
    capacity are split again by hash.
    """
    with Scratch(edges.sparkSession) as scratch:
        capacity = scratch.limits.block_rows
        mergeable_edges = join_node_attributes(
            simple_edges(edges), node_loads.where(f"2 * load < {capacity}"), "load"
        )
        weight = "shiftleft(ceil(log2(src_load + dst_load)), 32) + hash(src, dst, src_load) AS weight"
        weighted_edges = scratch.store(
            mergeable_edges.selectExpr("src", "dst", weight), node_loads
        )
        if not weighted_edges.rows:
            return node_loads.select("node", "load", "xxhash64(node) AS region")

        members = node_loads.frame.join(
            select_min_weight_edges(weighted_edges.frame, weighted_edges)[1].lookup(),
            "node",
            "left",
        )
        totals = (
            members.where("component IS NOT NULL")
            .groupBy("component")
            .agg(expr("sum(load)"))
        )
        coarse_loads = scratch.store(totals.toDF("node", "load"), weighted_edges)
        coarse_regions = _grow_regions(
            contract_edges(weighted_edges.frame, node_loads.view(members)), coarse_loads
        )
        assigned = join_skewed(
            members,
            coarse_regions.select("node AS component", "load AS total", "region"),
            "component",
            "left",
        )
        bucket = f"pmod(hash(node), ceil(total / {capacity}))"
        region = (
            f"IF(region IS NULL, xxhash64(node), xxhash64(region, {bucket})) AS region"
        )
        return scratch.keep(
            scratch.store(assigned.selectExpr("node", "load", region), node_loads)
        )


def filter_regions_by_nodes(
    edges: StoredFrame,
    nodes: StoredFrame,
    endpoint_cols: Sequence[str] = ("src", "dst"),
) -> StoredFrame:
    """Return all edges of the regions in which a ``node`` of ``nodes`` appears in one of ``endpoint_cols``."""
    endpoints = edges.frame.selectExpr(
        "region", f"explode(array({', '.join(endpoint_cols)})) AS node"
    )
    matched = store(
        join_skewed(endpoints, nodes.select("node"), "node", "left_semi")
        .select("region")
        .distinct(),
        nodes,
    )
    return edges.view(
        join_skewed(edges.frame, matched, "region", "left_semi"),
        edges.rows if matched.rows else 0,
    )


def map_regions(
    edges: DataFrame, func: Callable[..., pa.Table], schema: StructType, **kwargs
) -> DataFrame:
    """Apply ``func(block, **kwargs)`` to blocks of whole regions."""
    task_rows = SessionLimits.of(edges.sparkSession).task_rows
    return map_blocks(
        edges.repartition("region"),
        func,
        schema.toNullable(),
        ["region"],
        task_rows,
        **kwargs,
    )


def relax(
    arcs: RegionEdges, labels: StoredFrame, step: int, by: Sequence[str] = ()
) -> StoredFrame:
    """Label every reachable node with its minimum ``(cost, origin)``, where each arc costs ``step`` (0 or 1).

    Args:
        arcs: Directed edges as ``(*by, src, dst, region)``.
        labels: ``(*by, node, cost, origin, parent)`` for the source nodes.
        step: 1 for distances, 0 for reachability only.
        by: Grouping columns that identify independent graphs.

    Returns:
        The columns of ``labels`` for every reached node, with its smallest predecessor on a shortest path as
        ``parent``. The ``highest`` metric is the maximum cost.
    """
    key_cols = [*by, "node"]
    schema = labels.frame.schema
    with Scratch(labels.frame.sparkSession) as scratch:
        active_arcs = arcs.edges
        for superstep in count(1):
            labelled_arcs = join_node_attributes(
                active_arcs.frame, labels, "cost", "origin", how="left", by=by
            )
            candidates = map_regions(
                labelled_arcs, relax_labels, schema, by=by, step=step
            ).selectExpr("*", "true AS is_new")
            best_labels = (
                candidates.unionByName(
                    labels.frame.selectExpr(*schema.names, "false AS is_new")
                )
                .groupBy(*key_cols)
                .agg(
                    expr("min(struct(cost, origin, is_new)) AS best"),
                    expr("min(struct(cost, parent)) AS way"),
                )
                .selectExpr(
                    *key_cols, "best.cost", "best.origin", "way.parent", "best.is_new"
                )
            )
            labels = scratch.advance(
                labels, best_labels, changed="count_if(is_new)", highest="max(cost)"
            )
            log.info(
                "Step %d over regions changed %d labels",
                superstep,
                labels.metrics["changed"],
            )
            if not arcs.cut or not labels.metrics["changed"]:
                return scratch.keep(labels).select(*schema.names)
            active_arcs = filter_regions_by_nodes(
                arcs.cut, labels.where("is_new", labels.metrics["changed"]), ["src"]
            )
