"""Connected components of a graph that grows in stages, such as days or decreasing score thresholds."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from skerry.operators.contraction import label_nodes
from skerry.operators.edges import (
    contract_edges,
    merge_parallel_edges,
    filter_valid_edges,
)
from skerry.plans.frames import union_stored
from skerry.plans.scratch import Scratch, StoredFrame
from skerry.plans.skew import join_skewed

# Each edge is replicated to every later stage of its pass. With few edges, extra copies cost less than extra passes.
_STAGES_PER_PASS = 4
_STAGES_PER_PASS_IF_FEW_EDGES = 16


def compute_label_history(edges: DataFrame, last_stage: int) -> StoredFrame:
    """Compute each node's label history as the edges ``(src, dst, stage)`` are added stage by stage.

    Stages range from 0 to ``last_stage``. Stage 0, usually most of the graph, is labelled once. Later
    edges are contracted by the current labels, leaving only cross-component edges, which are then
    labelled several stages per pass.

    Returns:
        ``(node, component, stage)``, where ``component`` is the smallest id in the node's component
        from that stage on.
    """
    valid_edges = filter_valid_edges(edges)
    with Scratch(edges.sparkSession) as scratch:
        labels = scratch.keep(label_nodes(valid_edges.where("stage = 0")))
        history = [labels.select("*", "0 AS stage")]
        later_edges = scratch.store(
            _find_cross_component_edges(
                valid_edges.where(f"stage BETWEEN 1 AND {last_stage}"), labels
            )
        )
        has_few_edges = later_edges.rows <= scratch.limits.block_rows
        stages_per_pass = (
            _STAGES_PER_PASS_IF_FEW_EDGES if has_few_edges else _STAGES_PER_PASS
        )
        for pass_start in range(1, last_stage + 1, stages_per_pass):
            pass_end = min(pass_start + stages_per_pass - 1, last_stage)
            pass_edges = later_edges.frame.where(
                f"stage BETWEEN {pass_start} AND {pass_end}"
            )
            if pass_start > 1:
                pass_edges = _find_cross_component_edges(pass_edges, labels)
            edges_by_stage = pass_edges.selectExpr(
                "src", "dst", f"explode(sequence(stage, {pass_end})) AS stage"
            )
            changes = _compute_label_changes(edges_by_stage, labels)
            history.append(scratch.keep(changes))
            if pass_end < last_stage:
                combined = labels.frame.unionByName(changes.frame.drop("stage"))
                labels = scratch.advance(
                    labels,
                    combined.groupBy("node").agg(expr("min(component) AS component")),
                )
    return union_stored(history)


def _find_cross_component_edges(edges: DataFrame, labels: StoredFrame) -> DataFrame:
    """Return the edges between different components, deduplicated to each pair's earliest stage."""
    return merge_parallel_edges(
        contract_edges(edges, labels, "stage"), "int(min(stage)) AS stage"
    )


def _compute_label_changes(
    edges_by_stage: DataFrame, labels: StoredFrame
) -> StoredFrame:
    with Scratch(edges_by_stage.sparkSession) as scratch:
        snapshots = label_nodes(edges_by_stage, by=["stage"])
        earliest_stages = snapshots.frame.groupBy("node", "component").agg(
            expr("min(stage) AS stage")
        )
        updates = scratch.store(earliest_stages, snapshots)

        # Each row of `updates` refers to a new node or to an existing component, and so to all of its nodes.
        merges = updates.where("node <> component").select(
            "node AS component", "component AS target", "stage"
        )
        relabelled = join_skewed(labels.frame, merges, "component")
        new_nodes = updates.frame.join(labels.lookup("node"), "node", "left_anti")
        changes = new_nodes.unionByName(
            relabelled.selectExpr("node", "target AS component", "stage")
        )
        return scratch.keep(scratch.store(changes))


def with_next_stage(history: DataFrame) -> DataFrame:
    """Add ``next_stage``, the stage of the node's next label change. A node has at most one row per stage."""
    return history.selectExpr(
        "*", "lead(stage) OVER (PARTITION BY node ORDER BY stage) AS next_stage"
    )


def compute_growth_stats(history: DataFrame, last_stage: int) -> DataFrame:
    """Return ``(stage, nodes, components, largest_size)`` after each stage of a ``compute_label_history`` result."""
    deltas = (
        with_next_stage(history)
        .selectExpr(
            "node = component AS is_root",
            "component",
            "stack(2, stage, 1, next_stage, -1) AS (stage, change)",
        )
        .where("stage IS NOT NULL")
        .groupBy("component", "stage")
        .agg(
            expr("sum(change) AS node_change"),
            expr("sum(IF(is_root, change, 0)) AS root_change"),
        )
    )
    # Window partitions stay small: at most one row per stage, first for each component and then globally.
    size_expr = "sum(node_change) OVER (PARTITION BY component ORDER BY stage) AS size"
    all_stages = history.sparkSession.range(
        0, last_stage + 1, numPartitions=1
    ).selectExpr(
        "int(id) AS stage", "0L AS node_change", "0L AS root_change", "0L AS size"
    )
    return (
        deltas.selectExpr("stage", "node_change", "root_change", size_expr)
        .unionByName(all_stages)
        .groupBy("stage")
        .agg(
            expr("sum(sum(node_change)) OVER (ORDER BY stage) AS nodes"),
            expr("sum(sum(root_change)) OVER (ORDER BY stage) AS components"),
            expr("max(max(size)) OVER (ORDER BY stage) AS largest_size"),
        )
    )


def find_first_connected_stage(history: StoredFrame, pairs: DataFrame) -> DataFrame:
    """Return ``(pair_id, stage)``: the first stage, if any, at which each ``(pair_id, src, dst)`` is connected."""
    labelled = join_skewed(
        pairs, history.select("node AS src", "component", "stage AS src_stage"), "src"
    )
    return (
        join_skewed(
            labelled,
            history.select("node AS dst", "component", "stage AS dst_stage"),
            ["dst", "component"],
        )
        .groupBy("pair_id")
        .agg(expr("min(greatest(src_stage, dst_stage)) AS stage"))
    )
