"""Graph robustness: how connectivity degrades as the highest-degree nodes are removed."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from skerry.operators.edges import join_node_attributes, compute_degrees, simple_edges
from skerry.operators.history import compute_growth_stats, compute_label_history
from skerry.plans.frames import create_local_df
from skerry.plans.ordering import add_row_index
from skerry.plans.scratch import Scratch


def compute_removal_curve(edges: DataFrame, permilles: Sequence[int]) -> DataFrame:
    """Return ``(removed_permille, removed_nodes, components, isolated_nodes, largest_size)`` for each permille.

    Nodes are ranked once, by descending degree and then by id. In reverse order, the removals form a growing
    graph, so all removal levels are labelled together instead of reprocessing the edges for each level.
    """
    spark = edges.sparkSession
    sorted_permilles = sorted(set(permilles), reverse=True)
    with Scratch(spark) as scratch:
        degrees = scratch.store(
            compute_degrees(simple_edges(edges)).selectExpr(
                "-degree AS negated", "node"
            )
        )
        ranked = add_row_index(degrees.frame, ["negated", "node"], "rank", degrees)
        removed_counts = [
            -(-ranked.rows * permille // 1000) for permille in sorted_permilles
        ]
        # A node is added at the first stage that does not remove it, and an edge at the later stage of its endpoints.
        stage_expr = " + ".join(f"int(rank < {count})" for count in removed_counts)
        node_stages = ranked.where(
            f"rank < {removed_counts[0]}", removed_counts[0]
        ).select("node", f"{stage_expr} AS stage")
        joined_edges = join_node_attributes(
            edges, scratch.store(node_stages.frame, node_stages), "stage", how="left"
        )
        staged_edges = joined_edges.selectExpr(
            "src", "dst", "greatest(src_stage, dst_stage, 0) AS stage"
        )
        history = scratch.keep(
            compute_label_history(staged_edges, len(sorted_permilles) - 1)
        )
    stages_df = create_local_df(
        spark,
        zip(
            range(len(sorted_permilles)), sorted_permilles, removed_counts, strict=True
        ),
        "stage int, removed_permille int, removed_nodes bigint",
    )
    return (
        compute_growth_stats(history.frame, len(sorted_permilles) - 1)
        .join(stages_df, "stage")
        .selectExpr(
            "removed_permille",
            "removed_nodes",
            "components",
            f"{ranked.rows} - removed_nodes - nodes AS isolated_nodes",
            "largest_size",
        )
    )
