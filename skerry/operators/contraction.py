"""Connected components by iterative graph contraction, the labelling that the other operators build on.

1. During the scan, each task reduces its edges to *clusters*: sets of nodes that are connected within
   one block of its input. This collapses duplicate rows and all of a hub's edges in the block.
2. Each *level* shuffles the ``(node, cluster)`` memberships by node and merges the clusters that share a
   node. A node has at most one membership per block, so no hub or component can skew that shuffle.
3. The labels of merged clusters become the nodes of the next level. Converged components are dropped, the
   number of memberships never grows, and the loop stops when nothing is left to merge.
4. The final labels are joined back through the levels to the original nodes.

The first levels label each cluster with its smallest id. Later levels choose the label at random, which
shrinks any graph geometrically, even a path with increasing ids. The expected number of levels is
therefore logarithmic in the number of nodes, regardless of the diameter.

The scan and each level count as one *iteration*, and each is materialized before it is shuffled. A retried
task may read its rows in a different order and split them into different blocks, and the output of two
attempts must not be mixed.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from skerry.functions.block_labels import cluster_edges, merge_clusters
from skerry.plans.blocks import map_blocks
from skerry.plans.limits import IterationLimitError, SessionLimits
from skerry.plans.scratch import Scratch, StoredFrame
from skerry.plans.skew import join_skewed

MAX_ITERATIONS = 200
LEVEL_METRICS = {
    "members": "count_if(is_member)",
    "merged": "count_if(is_merged)",
    "blocks": "count_if(starts_block)",
}
_LEVELS_NAMED_BY_SMALLEST = 2


def label_nodes(
    edges: DataFrame,
    by: Sequence[str] = (),
    *,
    like: StoredFrame | None = None,
    max_iterations: int = MAX_ITERATIONS,
) -> StoredFrame:
    """Label every edge endpoint with the smallest id in its connected component.

    Args:
        edges: ``(src, dst)`` of an integer or string type. Rows with a null endpoint are ignored.
        by: Grouping columns that identify independent graphs. Rows with a null in any of them are ignored.
        like: An optional stored table with about one row per node, used as a size hint.
        max_iterations: The number of iterations after which ``IterationLimitError`` is raised.

    Returns:
        ``(*by, node, component)``, with the metric ``iterations``.
    """
    with Scratch(edges.sparkSession) as scratch:
        return _merge_to_labels(
            scratch,
            scratch.store(build_initial_clusters(edges, by), like),
            by,
            max_iterations,
        )


def label_cluster_members(clusters: StoredFrame) -> StoredFrame:
    """Like ``label_nodes``, but start from ``(node, component)`` clusters, each labelled with its smallest member."""
    with Scratch(clusters.frame.sparkSession) as scratch:
        return _merge_to_labels(scratch, clusters, (), MAX_ITERATIONS)


def _merge_to_labels(
    scratch: Scratch, clusters: StoredFrame, by: Sequence[str], max_iterations: int
) -> StoredFrame:
    memberships, levels = clusters, []
    while not has_converged(levels):
        if 1 + len(levels) >= max_iterations:
            raise IterationLimitError(
                f"Components are still merging after {max_iterations} iterations"
            )
        levels.append(
            scratch.store(
                merge_level(memberships, len(levels) + 1, by),
                memberships,
                **LEVEL_METRICS,
            )
        )
        scratch.drop(clusters)
        memberships = get_merged_clusters(levels[-1])
    return scratch.keep(resolve_levels(levels, by))


def build_initial_clusters(edges: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Build the plan for the initial cluster memberships, ``(*by, node, component)``."""
    id_type = edges.selectExpr("coalesce(src, dst)").dtypes[0][1]
    keys = edges.where(
        " AND ".join(f"{name} IS NOT NULL" for name in (*by, "src", "dst"))
    ).selectExpr(
        *by, f"CAST(src AS {id_type}) AS src", f"CAST(dst AS {id_type}) AS dst"
    )
    return map_blocks(
        keys,
        cluster_edges,
        _to_ddl([*keys.dtypes[:-2], ("node", id_type), ("component", id_type)]),
        by=by,
    )


def merge_level(
    memberships: StoredFrame, level: int, by: Sequence[str] = ()
) -> DataFrame:
    """Build the plan for one level, numbered from 1. Store the result with ``LEVEL_METRICS``."""
    spark = memberships.frame.sparkSession
    num_tasks = SessionLimits.of(spark).tasks_for(memberships.rows)
    # Using fewer tasks merges more per level, as does range partitioning when nearby ids tend to be connected.
    # A level that saturates the Spark cluster uses the session's partition count.
    partition_args = (
        [num_tasks] if num_tasks <= spark.sparkContext.defaultParallelism else []
    )
    shuffled = memberships.frame.repartitionByRange(*partition_args, *by, "node")
    schema = (
        _to_ddl(shuffled.dtypes)
        + ", is_member boolean, is_merged boolean, starts_block boolean"
    )
    if level > _LEVELS_NAMED_BY_SMALLEST:
        shuffled = shuffled.selectExpr("*", f"xxhash64({level}, component) AS priority")
    return map_blocks(shuffled, merge_clusters, schema, together=["node", *by], by=by)


def get_merged_clusters(level: StoredFrame) -> StoredFrame:
    """Return the memberships that are the input to the next level."""
    return _filter_by_flag(level, "is_merged", level.metrics["merged"])


def has_converged(levels: Sequence[StoredFrame]) -> bool:
    """Return whether the last level merged nothing or processed all remaining memberships in one block."""
    return bool(levels) and (
        levels[-1].metrics["merged"] == 0 or levels[-1].metrics["blocks"] == 1
    )


def resolve_levels(
    levels: Sequence[StoredFrame], by: Sequence[str] = ()
) -> StoredFrame:
    """Join the labels of the last level back to the nodes of the first."""
    with Scratch(levels[0].frame.sparkSession) as scratch:
        labels = _get_members(levels[-1])
        for level_num in range(len(levels) - 1, 0, -1):
            if level_num == _LEVELS_NAMED_BY_SMALLEST:
                # Labels from later levels are random, but each component's smallest id is still among the nodes.
                min_ids = labels.frame.groupBy(*by, "component").agg(
                    expr("min(node) AS smallest")
                )
                mapping = scratch.store(
                    min_ids.selectExpr(
                        *by, "component AS node", "smallest AS component"
                    ),
                    labels,
                )
                labels = scratch.store(_remap_labels(labels, mapping, by), labels)
            members = _get_members(levels[level_num - 1])
            remapped = _remap_labels(members, labels, by)
            if (
                level_num == 1
                and labels.rows <= scratch.limits.task_rows
                and not members.extra_bytes
            ):
                # Remapping fixed-width ids from a small lookup table is cheaper than rewriting all labels.
                labels = replace(
                    members, frame=remapped, paths=members.paths + labels.paths
                )
            else:
                labels = scratch.store(remapped, members)
        return scratch.keep(replace(labels, metrics={"iterations": 1 + len(levels)}))


def _get_members(level: StoredFrame) -> StoredFrame:
    return _filter_by_flag(level, "is_member", level.metrics["members"])


def _filter_by_flag(level: StoredFrame, flag: str, rows: int) -> StoredFrame:
    return level.where(flag, rows).select(
        "* EXCEPT (is_member, is_merged, starts_block)"
    )


def _remap_labels(
    labels: StoredFrame, mapping: StoredFrame, by: Sequence[str]
) -> DataFrame:
    new_labels = mapping.select(*by, "node AS component", "component AS new_name")
    joined = join_skewed(labels.frame, new_labels, [*by, "component"], "left")
    return joined.selectExpr(*by, "node", "coalesce(new_name, component) AS component")


def _to_ddl(columns: Sequence[tuple[str, str]]) -> str:
    return ", ".join(f"{name} {dtype}" for name, dtype in columns)
