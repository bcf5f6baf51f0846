"""Multi-source breadth-first search (BFS) with no depth limit."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace
from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from skerry.operators.contraction import label_nodes
from skerry.operators.edges import select_valid_endpoints, symmetrize
from skerry.operators.regions import cut_into_regions, relax
from skerry.plans.frames import union_stored
from skerry.plans.scratch import Scratch, StoredFrame
from skerry.plans.sizing import sized_for
from skerry.plans.skew import RepeatedJoin, join_skewed

# Arcs are pruned every _SINGLE_HOPS hops. The first pruning comes earlier if the frontier shrinks by _SHRINK_FACTOR.
_SHRINK_FACTOR = 4
_SINGLE_HOPS = 8


def search(
    arcs: DataFrame,
    seeds: DataFrame,
    by: Sequence[str] = (),
    like: StoredFrame | None = None,
) -> StoredFrame:
    """Run a breadth-first search along the directed ``arcs`` from each ``node`` of ``seeds``.

    Each hop joins the frontier with the arcs. After each phase of hops, arcs that can no longer lead to an
    unvisited node are pruned. Partitioning arcs into regions costs far more per arc than a hop, so each doubling
    of the arc count allows one more phase, which is enough to finish a small-world graph. Any remaining graph
    is small or deep: it is partitioned into regions, and each further step traverses whole regions.

    Args:
        arcs: ``(*by, src, dst)`` without nulls. Duplicates are allowed.
        seeds: ``(*by, node)`` without duplicates.
        by: Key columns that identify independent searches.
        like: Optional size hint: a stored table at least roughly as large as ``seeds``.

    Returns:
        ``(*by, node, hops, origin, parent)`` for every reached node. ``origin`` is the smallest of its
        nearest seeds, and ``parent`` is its smallest predecessor one hop closer to a seed, or null for a
        seed. The ``depth`` metric is the maximum of ``hops``.
    """
    with Scratch(arcs.sparkSession) as scratch:
        initial_frontier = seeds.selectExpr(
            *by, "node", "0L AS hops", "node AS origin", "nullif(node, node) AS parent"
        )
        levels = [scratch.store(initial_frontier, like)]
        for phase in count():
            with RepeatedJoin(arcs, *by, "src") as arcs_by_src:
                phase_levels = levels[-1:]
                while _should_continue_bfs(phase_levels, is_first=not phase):
                    levels.append(
                        scratch.store(
                            _expand_frontier(
                                arcs_by_src, phase_levels, len(levels), by
                            ),
                            phase_levels[-1],
                        )
                    )
                    phase_levels.append(levels[-1])
                if not phase_levels[-1].rows:
                    return scratch.keep(
                        replace(
                            union_stored(levels),
                            metrics={"depth": max(len(levels) - 2, 0)},
                        )
                    )
                untraversed_arcs = arcs_by_src.join(
                    union_stored(phase_levels[:-1]).select(*by, "node AS src"),
                    "left_anti",
                )
                visited = union_stored(phase_levels).select(*by, "node AS dst")
                remaining_arcs = scratch.store(
                    join_skewed(
                        untraversed_arcs, visited, [*by, "dst"], "left_anti", arcs
                    ).distinct()
                )
            if remaining_arcs.rows < scratch.limits.task_rows << phase:
                break
            arcs = remaining_arcs.frame
        frontier = levels.pop().select(*by, "node", "hops AS cost", "origin", "parent")
        remaining_levels = relax(
            cut_into_regions(remaining_arcs), frontier, step=1, by=by
        )
        levels.append(
            remaining_levels.select(*by, "node", "cost AS hops", "origin", "parent")
        )
        return scratch.keep(
            replace(
                union_stored(levels),
                metrics={"depth": remaining_levels.metrics["highest"]},
            )
        )


def _should_continue_bfs(phase_levels: Sequence[StoredFrame], is_first: bool) -> bool:
    max_frontier_rows = max(level.rows for level in phase_levels) if is_first else 0
    return (
        len(phase_levels) <= _SINGLE_HOPS
        and phase_levels[-1].rows * _SHRINK_FACTOR > max_frontier_rows
    )


def _expand_frontier(
    arcs_by_src: RepeatedJoin,
    levels: Sequence[StoredFrame],
    hops: int,
    by: Sequence[str],
) -> DataFrame:
    return (
        arcs_by_src.join(levels[-1].select(*by, "node AS src", "origin"))
        .groupBy(*by, expr("dst AS node"))
        .agg(expr("min(origin) AS origin"), expr("min(src) AS parent"))
        .join(union_stored(levels).lookup(*by, "node"), [*by, "node"], "left_anti")
        .selectExpr(*by, "node", f"{hops}L AS hops", "origin", "parent")
    )


def _to_bidirectional_arcs(edges: StoredFrame) -> DataFrame:
    return symmetrize(edges.frame).toDF("src", "dst")


def shortest_path_forest(edges: DataFrame) -> StoredFrame:
    """Return ``(node, component, hops, parent)``: a shortest-path tree rooted at each component's smallest node."""
    with Scratch(edges.sparkSession) as scratch, sized_for(
        edges.sparkSession, 2 * edges.count()
    ):
        # Keep duplicates: the shuffle to remove them would break the locality that lets a scan contract neighbours.
        valid_edges = scratch.store(select_valid_endpoints(edges))
        labels = label_nodes(valid_edges.frame, like=valid_edges)
        reached = scratch.keep(
            search(
                _to_bidirectional_arcs(valid_edges),
                labels.frame.where("node = component"),
                like=labels,
            )
        )
    return reached.select("node", "origin AS component", "hops", "parent")


def find_nearest_seed(edges: DataFrame, seeds: DataFrame) -> DataFrame:
    """Return ``(node, hops, origin)`` for each node connected to a seed. Seeds with no edges are omitted."""
    with Scratch(edges.sparkSession) as scratch, sized_for(
        edges.sparkSession, 2 * edges.count()
    ):
        arcs = _to_bidirectional_arcs(scratch.store(select_valid_endpoints(edges)))
        stored_seeds = scratch.store(seeds)
        connected_seeds = join_skewed(
            arcs.selectExpr("src AS node"), stored_seeds, "node", "left_semi"
        ).distinct()
        return scratch.keep(
            search(arcs, connected_seeds, like=stored_seeds)
        ).frame.drop("parent")


def compute_diameter_bounds(edges: DataFrame) -> DataFrame:
    """Return ``(component, nodes, diameter_low, diameter_high)`` for each component.

    The distance from the root to its farthest node is a lower bound. Twice that distance is an upper
    bound, since any two nodes are connected through the root.
    """
    return (
        shortest_path_forest(edges)
        .frame.groupBy("component")
        .agg(expr("count(1) AS nodes"), expr("max(hops) AS diameter_low"))
        .selectExpr("*", "least(2 * diameter_low, nodes - 1) AS diameter_high")
    )
