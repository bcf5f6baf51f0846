"""Per-node views of the ``(node, nbr)`` adjacency entries from ``symmetrize``. Entries are not deduplicated."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from skerry.plans.ordering import add_row_index
from skerry.plans.scratch import store
from skerry.plans.sizing import repartition_by_row_count, sized_for
from skerry.plans.skew import join_skewed, split_hot_keys

MAX_LIST_LENGTH = 1000


def find_min_neighbors(adjacency: DataFrame) -> DataFrame:
    """Return ``(node, min_nbr, is_link)``, where ``is_link`` is true if the node has a smaller neighbour."""
    return (
        adjacency.groupBy("node")
        .agg(expr("min(nbr) AS min_nbr"))
        .selectExpr("*", "min_nbr < node AS is_link")
    )


def find_min_links(adjacency: DataFrame) -> DataFrame:
    """Return ``(node, min_nbr)`` for the nodes that have a smaller neighbour."""
    return (
        adjacency.where("nbr < node").groupBy("node").agg(expr("min(nbr) AS min_nbr"))
    )


def with_min_link(adjacency: DataFrame) -> DataFrame:
    """Return ``(node, nbr, min_nbr)`` for all entries of the nodes that have a smaller neighbour."""
    return join_skewed(adjacency, store(find_min_links(adjacency)), "node")


def _partition_by_node(adjacency: DataFrame) -> tuple[DataFrame, DataFrame | None]:
    """Return non-hub entries, shuffled by node into bounded partitions, and hub (hot key) entries, if any."""
    row_count = adjacency.count()
    non_hubs, hubs = split_hot_keys(adjacency, "node", row_count)
    return repartition_by_row_count(non_hubs, row_count, "node"), hubs


def rank_neighbors(adjacency: DataFrame) -> DataFrame:
    """Return ``(node, pos, nbr, min_nbr)``, numbering each node's entries from 1 in ascending order."""
    non_hubs, hubs = _partition_by_node(adjacency)
    ranked = rank_in_window(non_hubs)
    return (
        ranked
        if hubs is None
        else ranked.unionByName(_rank_hub_neighbors(hubs).drop("degree"))
    )


def rank_in_window(adjacency: DataFrame) -> DataFrame:
    """Compute ``rank_neighbors`` with a window. Assumes no hot keys, as one task sorts all entries of a node."""
    window = "OVER (PARTITION BY node ORDER BY nbr ROWS UNBOUNDED PRECEDING)"
    return adjacency.selectExpr(
        "node",
        f"bigint(row_number() {window}) AS pos",
        "nbr",
        f"min(nbr) {window} AS min_nbr",
    )


def neighbor_lists(adjacency: DataFrame, length: int = MAX_LIST_LENGTH) -> DataFrame:
    """Return ``(node, piece, nbrs, degree, min_nbr)``: each node's sorted neighbours in chunks of ``length``."""
    non_hubs, hubs = _partition_by_node(adjacency)
    chunks = f"transform(sequence(0, (size(nbrs) - 1) DIV {length}), i -> slice(nbrs, int(i) * {length} + 1, {length}))"
    lists = (
        non_hubs.groupBy("node")
        .agg(expr("sort_array(collect_list(nbr)) AS nbrs"))
        .selectExpr(
            "node",
            f"{chunks} AS pieces",
            "bigint(size(nbrs)) AS degree",
            "nbrs[0] AS min_nbr",
        )
        .selectExpr("node", "posexplode(pieces) AS (piece, nbrs)", "degree", "min_nbr")
        .selectExpr("node", "bigint(piece) AS piece", "nbrs", "degree", "min_nbr")
    )
    if hubs is None:
        return lists
    return lists.unionByName(
        _rank_hub_neighbors(hubs)
        .groupBy("node", expr(f"(pos - 1) DIV {length} AS piece"), "degree", "min_nbr")
        .agg(expr("sort_array(collect_list(nbr)) AS nbrs"))
    )


def write_sorted_adjacency(adjacency: DataFrame, path: str) -> DataFrame:
    """Write ``rank_neighbors`` to a new directory, each file sorted by node and neighbour, and read it back."""
    ranked = rank_neighbors(adjacency)
    ranked.sortWithinPartitions("node", "nbr").write.parquet(path)
    return adjacency.sparkSession.read.schema(ranked.schema).parquet(path)


def _rank_hub_neighbors(hubs: DataFrame) -> DataFrame:
    # Break ties by input partition ID, so that even duplicates of one entry are spread across tasks.
    entries = hubs.selectExpr("node", "nbr", "spark_partition_id() AS origin")
    with sized_for(hubs.sparkSession, hubs.count()):
        indexed = add_row_index(entries, ["node", "nbr", "origin"], "serial").frame
    node_stats = store(
        indexed.groupBy("node").agg(
            expr("min(serial) AS start"),
            expr("min(nbr) AS min_nbr"),
            expr("count(1) AS degree"),
        )
    )
    ranked = join_skewed(indexed, node_stats, "node")
    return ranked.selectExpr(
        "node", "serial - start + 1 AS pos", "nbr", "min_nbr", "degree"
    )
