"""Partition a graph by connected component: sharding, dense id assignment and sampling."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from skerry.operators.contraction import label_nodes
from skerry.operators.edges import (
    join_node_attributes,
    filter_valid_edges,
    simple_edges,
)
from skerry.plans.ordering import add_row_index, add_group_offsets
from skerry.plans.scratch import Scratch, StoredFrame, store
from skerry.plans.skew import join_skewed


def write_shards(edges: DataFrame, path: str, num_shards: int) -> DataFrame:
    """Write each distinct edge with its component under ``<path>/shard=N``, never splitting a component.

    Returns:
        The shard assignments as ``(component, edges, shard)``.
    """
    with Scratch(edges.sparkSession) as scratch:
        labels = label_nodes(filter_valid_edges(edges))
        labelled = join_skewed(
            filter_valid_edges(edges), labels.select("node AS src", "component"), "src"
        )
        distinct_edges = scratch.store(simple_edges(labelled, by=["component"]))
        sizes = scratch.store(
            distinct_edges.frame.groupBy("component").agg(expr("count(1) AS edges")),
            labels,
        )
        assignments = scratch.keep(
            scratch.store(_assign_shards(sizes, distinct_edges.rows, num_shards), sizes)
        )
        sharded = join_skewed(
            distinct_edges.frame, assignments.select("component", "shard"), "component"
        )
        sharded.selectExpr("src", "dst", "component", "shard").write.partitionBy(
            "shard"
        ).parquet(path)
    return assignments.frame


def _assign_shards(sizes: StoredFrame, total_edges: int, num_shards: int) -> DataFrame:
    """Assign each component to a shard by its starting offset in the cumulative edge count, largest first.

    Excluding its last (smallest) component, no shard holds more than ``total_edges / num_shards`` edges.
    """
    # The unpartitioned window has one row per distinct size, so at most sqrt(2 * total_edges) rows.
    size_offsets = (
        sizes.frame.groupBy("edges")
        .agg(expr("sum(edges) AS total"))
        .selectExpr(
            "edges", "sum(total) OVER (ORDER BY edges DESC) - total AS in_larger"
        )
    )
    return (
        add_group_offsets(
            sizes, ["edges"], key="component", weight="edges", name="in_equal"
        )
        .transform(
            join_skewed, store(size_offsets, sizes), "edges", keys_from=sizes.frame
        )
        .selectExpr(
            "component",
            "edges",
            f"int((in_larger + in_equal) * {num_shards} DIV {max(total_edges, 1)}) AS shard",
        )
    )


def assign_dense_ids(edges: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Assign consecutive ids from 0, ordered by component and node, so that each component is a contiguous range.

    Returns:
        The mapping ``(node, component, component_no, dense_id)``, and the distinct edges remapped to the new ids.
    """
    with Scratch(edges.sparkSession) as scratch:
        labels = label_nodes(filter_valid_edges(edges))
        nodes = scratch.keep(
            add_row_index(labels.frame, ["component", "node"], "dense_id", labels)
        )
        roots = labels.frame.where("node = component").drop("node")
        components = scratch.keep(
            add_row_index(roots, ["component"], "component_no", labels)
        )
    mapping = join_skewed(nodes.frame, components, "component")
    remapped_edges = join_node_attributes(filter_valid_edges(edges), nodes, "dense_id")
    return (
        mapping.selectExpr("node", "component", "component_no", "dense_id"),
        simple_edges(
            remapped_edges.selectExpr("src_dense_id AS src", "dst_dense_id AS dst")
        ),
    )


def sample_components(labels: DataFrame, fraction: float, seed: int = 0) -> DataFrame:
    """Sample whole components with probability ``fraction``. Selection depends only on the label and ``seed``."""
    return labels.where(
        f"shiftrightunsigned(xxhash64({seed}, component), 11) < {int(fraction * 2**53)}"
    )
