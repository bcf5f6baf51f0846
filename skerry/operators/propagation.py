"""Minimum-id label propagation, with four implementations that emit the same rows.

Each iteration symmetrizes the pairs. Every node whose smallest neighbour ``m`` is less than its own id emits a
*link* ``(node, m)``, and a *propagated* pair ``(v, m)`` for each adjacency entry with another neighbour ``v``.
The emitted pairs are deduplicated to form the next iteration's input. The run has converged when an iteration
propagates nothing, at which point every component is a star centred on its smallest id.

Every emitted pair points from a larger id to a smaller one. The ``join`` method therefore stores its pairs as
each node's list of smaller neighbours, so the shuffle that deduplicates them also computes the next minima.

The number of pairs can grow quadratically on long paths with increasing ids. ``contraction`` produces the same
labels without this worst case, so use this module when the iterations themselves are of interest.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass, replace
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, least

from skerry.operators.adjacency import find_min_links, rank_in_window
from skerry.operators.edges import symmetrize
from skerry.plans.frames import create_local_df
from skerry.plans.limits import IterationLimitError, SessionLimits
from skerry.plans.scratch import Scratch, StoredFrame, store
from skerry.plans.sizing import repartition_by_row_count, sized_for
from skerry.plans.skew import find_hot_keys, join_skewed, split_hot_keys

log = logging.getLogger(__name__)

MAX_ITERATIONS = 200
_NEW_PAIRS = "coalesce(sum(copies), 0)"


class IterationStats(NamedTuple):
    """Counts for one iteration: propagated pairs including duplicates, and distinct emitted pairs."""

    iteration: int
    new_pairs: int
    distinct_pairs: int


@dataclass(frozen=True)
class PropagationResult:
    """The result of a converged run. ``labels`` has no row for a component's smallest node."""

    labels: DataFrame
    trace: tuple[IterationStats, ...]

    def trace_frame(self) -> DataFrame:
        schema = "iteration bigint, new_pairs bigint, distinct_pairs bigint"
        return create_local_df(self.labels.sparkSession, self.trace, schema)


def propagate_min_neighbor(adjacency_with_min: DataFrame) -> DataFrame:
    """Propagate each node's smallest neighbour to its other neighbours, given ``(node, nbr, min_nbr)`` entries."""
    return adjacency_with_min.where("nbr <> min_nbr").selectExpr(
        "nbr AS src", "min_nbr AS dst"
    )


def _emit_by_join(adjacency: DataFrame, links: StoredFrame) -> DataFrame:
    propagated = propagate_min_neighbor(
        join_skewed(adjacency, links, "node")
    ).selectExpr("*", "true AS is_propagated")
    return propagated.unionByName(
        links.frame.selectExpr(
            "node AS src", "min_nbr AS dst", "false AS is_propagated"
        )
    )


def _emit_from_lists(
    adjacency: DataFrame, collect_expr: str, min_expr: str
) -> DataFrame:
    return (
        adjacency.groupBy("node")
        .agg(expr(f"{collect_expr} AS nbrs"))
        .selectExpr("node", "nbrs", f"{min_expr} AS dst")
        .where("dst < node")
        .selectExpr(
            "dst",
            "posexplode(array_prepend(array_remove(nbrs, dst), node)) AS (pos, src)",
        )
        .selectExpr("src", "dst", "pos > 0 AS is_propagated")
    )


def _emit_by_grouping(adjacency: DataFrame) -> DataFrame:
    return _emit_from_lists(adjacency, "collect_list(nbr)", "array_min(nbrs)")


def _emit_by_sorted_lists(adjacency: DataFrame) -> DataFrame:
    return _emit_from_lists(adjacency, "sort_array(collect_list(nbr))", "nbrs[0]")


def _emit_by_window(adjacency: DataFrame) -> DataFrame:
    return (
        rank_in_window(adjacency)
        .where("min_nbr < node AND (pos = 1 OR nbr <> min_nbr)")
        .selectExpr(
            "IF(pos = 1, node, nbr) AS src",
            "min_nbr AS dst",
            "pos > 1 AS is_propagated",
        )
    )


# Methods that shuffle all of a node's entries to a single task. Hot keys fall back to the join method.
_GATHERING_METHODS = {
    "vanilla": _emit_by_grouping,
    "sec_sort_naive": _emit_by_sorted_lists,
    "optimised": _emit_by_window,
}
METHODS = (*_GATHERING_METHODS, "join")


def emit_pairs(pairs: DataFrame | StoredFrame, method: str = "join") -> DataFrame:
    """Run one iteration and return all emitted pairs, including duplicates, as ``(src, dst, is_propagated)``.

    ``method`` selects how each node's smallest neighbour is found: ``vanilla`` scans a list of neighbours,
    ``sec_sort_naive`` sorts that list, ``optimised`` reads sorted rows through a window without
    building a list, and ``join`` aggregates the minima and joins them back.
    """
    if method not in METHODS:
        raise ValueError(
            f"Unknown method {method!r}; choose one of {', '.join(METHODS)}"
        )
    stored = pairs if isinstance(pairs, StoredFrame) else None
    adjacency = symmetrize(stored.frame if stored else pairs)
    if method == "join":
        return _emit_by_join(adjacency, store(find_min_links(adjacency), stored))
    non_hub_entries, hub_entries = split_hot_keys(
        adjacency, "node", _max_entries_per_node(stored)
    )
    # Partial aggregation reduces neither lists nor windows, so shuffle the raw entries.
    emitted = _GATHERING_METHODS[method](
        repartition_by_row_count(
            non_hub_entries, _count_adjacency_entries(pairs), "node"
        )
    )
    if hub_entries is None:
        return emitted
    # In late iterations, hubs are the roots of large components. They are local minima and propagate nothing.
    links = store(find_min_links(hub_entries), stored)
    return (
        emitted.unionByName(_emit_by_join(hub_entries, links))
        if links.rows
        else emitted
    )


def _count_adjacency_entries(pairs: DataFrame | StoredFrame) -> int:
    return 2 * (pairs.rows if isinstance(pairs, StoredFrame) else pairs.count())


def _max_entries_per_node(pairs: StoredFrame | None) -> int | None:
    """Return an upper bound on entries per node. Self-loops count twice, but an iteration's output has none."""
    return pairs and pairs.rows * (1 if "new_pairs" in pairs.metrics else 2)


def _deduplicate_pairs(pairs: DataFrame | StoredFrame, method: str) -> StoredFrame:
    """Run one iteration and return its distinct ``(src, dst)`` pairs, with the ``new_pairs`` metric."""
    pair_counts = (
        emit_pairs(pairs, method)
        .groupBy("src", "dst")
        .agg(expr("count_if(is_propagated) AS copies"))
    )
    return store(
        pair_counts,
        pairs if isinstance(pairs, StoredFrame) else None,
        new_pairs=_NEW_PAIRS,
    )


def _deduplicate_as_lists(
    pairs: DataFrame | StoredFrame, is_first: bool, num_entries: int
) -> StoredFrame:
    """Like ``_deduplicate_pairs`` for the ``join`` method, but each pair also has the ``min_nbr`` of its ``src``.

    The pairs are shuffled and stored as one adjacency list per ``src``. A hub's list is salted into buckets
    of bounded size.
    """
    stored = pairs if isinstance(pairs, StoredFrame) else None
    emitted = emit_pairs(pairs, "join") if is_first else _emit_from_minima(pairs)
    num_buckets = -(-num_entries // SessionLimits.of(emitted.sparkSession).hot_key_rows)
    salt_expr = "int(NULL) AS piece"
    if num_buckets > 1:
        # A node receives at most one id per adjacency entry of its own, so only a hub's list can be long.
        hubs = store(
            find_hot_keys(symmetrize(stored.frame if stored else pairs), "node"), stored
        )
        emitted = join_skewed(
            emitted, hubs.select("node AS src", "true AS is_hub"), "src", "left"
        )
        salt_expr = f"IF(is_hub, pmod(hash(dst), {num_buckets}), NULL) AS piece"
    grouped = emitted.groupBy("src", expr(salt_expr)).agg(
        expr("sort_array(collect_set(dst)) AS nbrs"),
        expr("count_if(is_propagated) AS copies"),
    )
    lists = store(
        grouped,
        stored,
        new_pairs=_NEW_PAIRS,
        pairs="coalesce(sum(size(nbrs)), 0)",
        pieces="count(piece)",
    )
    lists_with_min = lists.frame.selectExpr("src", "nbrs", "nbrs[0] AS min_nbr")
    if lists.metrics["pieces"]:
        salted_lists = lists.where("piece IS NOT NULL", lists.metrics["pieces"])
        hub_minima = store(
            salted_lists.frame.groupBy("src").agg(expr("min(nbrs[0]) AS lowest")),
            salted_lists,
        )
        lists_with_min = join_skewed(
            lists_with_min, hub_minima, "src", "left"
        ).withColumn("min_nbr", least("min_nbr", "lowest"))
        lists = replace(lists, paths=lists.paths + hub_minima.paths)
    exploded = lists.view(
        lists_with_min.selectExpr("src", "explode(nbrs) AS dst", "min_nbr"),
        lists.metrics["pairs"],
    )
    return replace(exploded, metrics={**lists.metrics, "lists": lists.rows})


def _emit_from_minima(pairs: StoredFrame) -> DataFrame:
    """Like ``emit_pairs`` for a ``_deduplicate_as_lists`` result, where only the minima of ``dst`` need a join."""
    links = pairs.where("dst = min_nbr", pairs.metrics["lists"]).select(
        "src AS dst", "min_nbr AS onward"
    )
    if not links.is_small:
        # Each ``dst`` was some node's minimum. Unlike the full node set, these soon become few enough to broadcast.
        dst_nodes = store(pairs.frame.select("dst").distinct(), pairs)
        links = store(
            links.frame.join(dst_nodes.lookup(), "dst", "left_semi"), dst_nodes
        )
    stack_args = (
        "IF(dst = min_nbr, src, dst), min_nbr, dst <> min_nbr, src, onward, true"
    )
    return (
        join_skewed(pairs.frame, links, "dst", "left")
        .selectExpr(f"stack(2, {stack_args}) AS (src, dst, is_propagated)")
        .where("dst IS NOT NULL")
    )


def propagate(
    edges: DataFrame | StoredFrame,
    method: str = "join",
    max_iterations: int = MAX_ITERATIONS,
) -> PropagationResult:
    """Run label propagation to convergence, logging the pair counts after each iteration."""
    stored = edges if isinstance(edges, StoredFrame) else None
    spark = (stored.frame if stored else edges).sparkSession
    trace = []
    with Scratch(spark) as scratch:
        for iteration in range(1, max_iterations + 1):
            num_entries = _count_adjacency_entries(stored or edges)
            with Scratch(spark) as iteration_scratch, sized_for(spark, num_entries):
                if method == "join":
                    pairs = iteration_scratch.keep(
                        _deduplicate_as_lists(
                            stored or edges, iteration == 1, num_entries
                        )
                    )
                else:
                    pairs = iteration_scratch.keep(
                        _deduplicate_pairs(stored or edges, method)
                    )
            if stored:
                scratch.drop(stored)
            stored = pairs
            trace.append(
                IterationStats(iteration, pairs.metrics["new_pairs"], pairs.rows)
            )
            log.info(
                "%s, iteration %d: %d new pairs, %d distinct pairs", method, *trace[-1]
            )
            if not trace[-1].new_pairs:
                labels = scratch.keep(pairs).frame.selectExpr(
                    "src AS node", "dst AS component"
                )
                return PropagationResult(labels, tuple(trace))
    raise IterationLimitError(
        f"Labels are still propagating after {max_iterations} iterations"
    )
