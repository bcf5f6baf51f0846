"""Synthetic test graphs. Each edge is computed independently, so generation scales to any number of tasks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from skerry.plans.limits import SessionLimits

_MAX_ROWS_PER_TASK = 5_000_000
_INITIAL_COPY_STEPS = 6
_EXTRA_COPY_STEPS = 120


def path_graph(spark: SparkSession, num_nodes: int) -> DataFrame:
    """Generate the edges ``(i, i + 1)`` over nodes 1 to ``num_nodes``, which gives the largest possible diameter."""
    return _partitioned_range(spark, 1, num_nodes).selectExpr(
        "id AS src", "id + 1 AS dst"
    )


def edges_per_node(num_nodes: int, num_edges: int) -> int:
    """Return how many edges each new node adds so that a scale-free graph has about ``num_edges`` in total."""
    return max(1, num_edges // num_nodes) if num_nodes > 0 else 1


def scale_free_graph(
    spark: SparkSession, num_nodes: int, num_edges: int, seed: int = 0
) -> DataFrame:
    """Generate a connected graph over nodes 0 to ``num_nodes - 1`` by preferential attachment.

    With ``m = edges_per_node(num_nodes, num_edges)``, nodes 0 to ``m`` form a star. Each later node samples ``m``
    earlier nodes in proportion to their degree; duplicate edges are removed. ``src`` is greater than ``dst``.

    The endpoints of edge ``e`` occupy slots ``2e`` and ``2e + 1`` of a virtual array, in which each node appears
    as many times as its degree. Sampling by degree is then equivalent to copying a random earlier slot. That slot
    is chosen by a hash, so any task can follow the chain of copies to a slot whose node is determined by its
    position (Sanders and Schulz, 2016). Each step reaches such a slot with probability at least 1/2.
    """
    m = edges_per_node(num_nodes, num_edges)
    if num_nodes <= m:
        raise ValueError(f"{num_nodes} nodes cannot carry {m} edges per new node")

    is_resolved = f"(slot % 2 = 0 OR slot < {2 * m})"
    copy_fn = f"(slot, step) -> IF({is_resolved}, slot, pmod(xxhash64({seed}L, slot), slot - slot % {2 * m}))"
    # aggregate() cannot exit early, so run a short pass first and a long one only for the few unresolved slots.
    finish_fn = f"slot -> IF({is_resolved}, slot, aggregate(sequence(1, {_EXTRA_COPY_STEPS}), slot, {copy_fn}))"
    slots_df = _partitioned_range(spark, 0, m * (num_nodes - m)).selectExpr(
        "id",
        f"aggregate(sequence(1, {_INITIAL_COPY_STEPS}), 2 * id + 1, {copy_fn}, {finish_fn}) AS slot",
    )

    def build_src_expr(edge_id: str) -> str:
        return f"IF({edge_id} < {m}, {edge_id} + 1, {m} + {edge_id} DIV {m})"

    # The only resolved odd slots belong to the initial star, whose center is node 0.
    dst_expr = f"coalesce(IF(slot % 2 = 0, {build_src_expr('(slot DIV 2)')}, NULL), 0L)"
    return slots_df.selectExpr(
        f"{build_src_expr('id')} AS src", f"{dst_expr} AS dst"
    ).distinct()


def generate_graph(
    spark: SparkSession, kind: str, num_nodes: int, num_edges: int | None
) -> DataFrame:
    """Generate a ``line`` or ``scale_free`` graph. Raises ``ValueError`` for invalid parameters."""
    if kind == "line":
        return path_graph(spark, num_nodes)
    if kind != "scale_free":
        raise ValueError(f"Unknown kind of graph {kind!r}; choose line or scale_free")
    if num_edges is None:
        raise ValueError("A scale-free graph needs a number of edges")
    return scale_free_graph(spark, num_nodes, num_edges)


def graph_file_name(kind: str, num_nodes: int, num_edges: int | None = None) -> str:
    """Return the conventional file name for a synthetic graph's edge list."""
    return (
        f"LineGraph_{num_nodes}.txt"
        if kind == "line"
        else f"SmallWorld_{num_nodes}_{num_edges}.txt"
    )


def _partitioned_range(spark: SparkSession, start: int, end: int) -> DataFrame:
    num_rows = max(end - start, 0)
    min_partitions = min(
        SessionLimits.of(spark).tasks_for(num_rows),
        spark.sparkContext.defaultParallelism,
    )
    return spark.range(
        start,
        start + num_rows,
        numPartitions=max(min_partitions, num_rows // _MAX_ROWS_PER_TASK),
    )
