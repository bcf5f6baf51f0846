"""Public entry point for connected components, and common operations on component labels."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, desc, expr

from skerry.operators import propagation
from skerry.operators.contraction import MAX_ITERATIONS, label_nodes
from skerry.operators.edges import (
    join_node_attributes,
    drop_null_edges,
    compute_degrees,
    filter_valid_edges,
    simple_edges,
    symmetrize,
)
from skerry.plans.scratch import Scratch, StoredFrame, store
from skerry.plans.skew import join_skewed

log = logging.getLogger(__name__)

METHODS = ("contraction", *propagation.METHODS)


@dataclass(frozen=True)
class Components:
    """The ``(node, component)`` labels of a graph and the number of iterations used to compute them.

    The labels depend only on the graph. The iteration count of ``contraction``, and therefore whether it hits
    the iteration limit, also depends on the input partitioning and the session's size limits.
    """

    labels: DataFrame
    iterations: int


def connected_components(
    edges: DataFrame | StoredFrame,
    src: str = "src",
    dst: str = "dst",
    *,
    method: str = "contraction",
    include_roots: bool = False,
    max_iterations: int = MAX_ITERATIONS,
) -> Components:
    """Label each node with the smallest id in its connected component, ignoring edge direction.

    Args:
        edges: One row per edge. Rows with a null endpoint are dropped; duplicates and self-loops are allowed.
            Passing a ``StoredFrame`` lets the first iteration be planned from its known size.
        src: The source node column, of an integer or string type.
        dst: The destination node column.
        method: One of ``METHODS``. All methods produce the same labels.
        include_roots: Also return a row for each component's root (its smallest node), including nodes
            that have only self-loops.
        max_iterations: The number of iterations after which ``IterationLimitError`` is raised.
    """
    if method not in METHODS:
        raise ValueError(
            f"Unknown method {method!r}; choose one of {', '.join(METHODS)}"
        )
    stored = edges if isinstance(edges, StoredFrame) else None
    pairs = (stored.frame if stored else edges).select(src, dst).toDF("src", "dst")
    if method == "contraction":
        labelled = label_nodes(pairs, like=stored, max_iterations=max_iterations)
        labels = labelled.frame if include_roots else drop_roots(labelled.frame)
        iterations = labelled.metrics["iterations"]
    else:
        result = propagation.propagate(
            stored.view(pairs) if stored else pairs, method, max_iterations
        )
        labels = _with_roots(result.labels, pairs) if include_roots else result.labels
        iterations = len(result.trace)
    log.info(
        "Found the connected components by %s in %d iterations", method, iterations
    )
    return Components(labels, iterations)


def _with_roots(labels: DataFrame, edges: DataFrame) -> DataFrame:
    self_labels = symmetrize(edges).selectExpr("node", "node AS component")
    return (
        labels.unionByName(self_labels)
        .groupBy("node")
        .agg(expr("min(component) AS component"))
    )


def drop_roots(labels: DataFrame) -> DataFrame:
    """Drop the row for each component's root (its smallest node)."""
    return labels.where("node <> component")


def label_with_nodes(
    edges: DataFrame, nodes: DataFrame, like: StoredFrame | None = None
) -> StoredFrame:
    """Run ``label_nodes``, also labelling each ``node`` in ``nodes``. Isolated nodes become singleton components."""
    self_loops = nodes.selectExpr("node AS src", "node AS dst")
    return label_nodes(
        edges.selectExpr("src", "dst").unionByName(self_loops), like=like
    )


def label_bipartite(edges: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Label the components of a bipartite graph, treating ``src`` and ``dst`` as separate id spaces.

    Each ``dst`` is contracted into its smallest ``src`` neighbour, leaving an ordinary graph of ``src`` ids.

    Returns:
        One ``(node, component)`` DataFrame for the ``src`` nodes and one for the ``dst`` nodes. Each
        component is labelled with its smallest ``src``.
    """
    pairs = drop_null_edges(edges)
    anchors = store(pairs.groupBy("dst").agg(expr("min(src) AS anchor")))
    labels = label_nodes(
        join_skewed(pairs, anchors, "dst").selectExpr("src", "anchor AS dst")
    )
    dst_labels = join_skewed(
        anchors.frame, labels.select("node AS anchor", "component"), "anchor"
    )
    return labels.frame, dst_labels.selectExpr("dst AS node", "component")


def count_components(labels: DataFrame) -> DataFrame:
    """Return a single row with the number of distinct components."""
    return labels.selectExpr("count(DISTINCT component) AS components")


def compute_component_sizes(labels: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return ``(*by, component, component_size)``. ``labels`` must include the roots."""
    return labels.groupBy(*by, "component").agg(expr("count(1) AS component_size"))


def with_component_size(labels: StoredFrame) -> DataFrame:
    """Return ``(node, component, component_size)``. ``labels`` must include the roots."""
    sizes = store(compute_component_sizes(labels.frame), labels)
    return join_skewed(labels.frame, sizes, "component").selectExpr(
        "node", "component", "component_size"
    )


def largest(labels: DataFrame, count: int) -> DataFrame:
    """Return the ``count`` components with the most nodes, and their sizes. Ties go to the smaller id."""
    return (
        compute_component_sizes(labels)
        .orderBy(desc("component_size"), "component")
        .limit(count)
    )


def filter_largest_component(edges: DataFrame) -> DataFrame:
    """Return the original rows of the component with the most nodes, including duplicates and self-loops."""
    with Scratch(edges.sparkSession) as scratch:
        labels = label_nodes(filter_valid_edges(edges))
        members = labels.frame.join(
            broadcast(largest(labels.frame, 1)), "component", "left_semi"
        )
        nodes = scratch.keep(scratch.store(members.selectExpr("node AS src"), labels))
    return join_skewed(drop_null_edges(edges), nodes, "src", "left_semi")


def label_without_hubs(edges: DataFrame, max_degree: int) -> DataFrame:
    """Return ``(node, degree, component)`` after removing hubs (nodes with more than ``max_degree`` neighbours).

    Hubs get a null component. ``degree`` is the number of neighbours before hubs are removed.
    """
    with Scratch(edges.sparkSession) as scratch:
        is_hub = f"degree > {max_degree}"
        nodes = scratch.keep(
            scratch.store(
                compute_degrees(simple_edges(edges)), hubs=f"count_if({is_hub})"
            )
        )
        hubs = nodes.where(is_hub, nodes.metrics["hubs"])
        flagged = join_node_attributes(
            filter_valid_edges(edges), hubs, "degree", how="left"
        )
        labels = scratch.keep(
            label_nodes(
                flagged.where("src_degree IS NULL AND dst_degree IS NULL"), like=nodes
            )
        )
    labelled = nodes.frame.join(labels.lookup(), "node", "left")
    return labelled.selectExpr(
        "node", "degree", f"IF({is_hub}, NULL, coalesce(component, node)) AS component"
    )
