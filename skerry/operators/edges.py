"""Basic transformations of an edge table."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, least

from skerry.plans.scratch import StoredFrame
from skerry.plans.sizing import repartition_by_row_count
from skerry.plans.skew import join_skewed, split_hot_keys

# Maximum hash table entries that a repartitioned edge needs in its task: two for the pair and one per endpoint.
_ENTRIES_PER_EDGE = 4


def drop_null_edges(edges: DataFrame) -> DataFrame:
    """Drop rows with a null endpoint. Duplicates and self-loops are kept."""
    return edges.where("src IS NOT NULL AND dst IS NOT NULL")


def filter_valid_edges(edges: DataFrame) -> DataFrame:
    """Drop self-loops and rows with a null endpoint. Duplicates are kept."""
    return edges.where("src <> dst")


def select_valid_endpoints(edges: DataFrame) -> DataFrame:
    """Select ``(src, dst)`` from ``filter_valid_edges``, coercing both to the wider of their types."""
    return filter_valid_edges(edges).selectExpr(
        "coalesce(src, dst) AS src", "coalesce(dst, src) AS dst"
    )


def deduplicate_edges(edges: DataFrame) -> DataFrame:
    """Return the distinct directed edges; ``(1, 2)`` and ``(2, 1)`` are different edges."""
    return drop_null_edges(edges).selectExpr("src", "dst").distinct()


def simple_edges(edges: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return the distinct undirected edges, with ``src < dst``, for each graph identified by ``by``."""
    return (
        filter_valid_edges(edges)
        .selectExpr(*by, "least(src, dst) AS src", "greatest(src, dst) AS dst")
        .distinct()
    )


def merge_parallel_edges(edges: DataFrame, agg_expr: str) -> DataFrame:
    """Return one row per undirected edge, with ``src < dst`` and the SQL aggregate ``agg_expr`` over its rows."""
    endpoints = expr("least(src, dst) AS src"), expr("greatest(src, dst) AS dst")
    return filter_valid_edges(edges).groupBy(*endpoints).agg(expr(agg_expr))


def count_edge_directions(edges: DataFrame) -> DataFrame:
    """Return one row per undirected edge, with the number of input rows in each direction."""
    return (
        filter_valid_edges(edges)
        .groupBy(
            expr("least(src, dst) AS low_node"), expr("greatest(src, dst) AS high_node")
        )
        .agg(
            expr("count_if(src < dst) AS up_rows"),
            expr("count_if(src > dst) AS down_rows"),
        )
        .selectExpr("*", "up_rows > 0 AND down_rows > 0 AS mutual")
    )


def count_edges(edges: DataFrame) -> DataFrame:
    """Return a single row with the number of rows whose endpoints are both non-null."""
    return drop_null_edges(edges).selectExpr("count(1) AS edges")


def symmetrize(edges: DataFrame, *extra_columns: str) -> DataFrame:
    """Emit each edge in both directions as ``(node, nbr, *extra_columns)``, in one scan. A self-loop yields two rows.

    ``extra_columns`` may include columns of ``edges`` and ``backward``, which flags the reversed row.
    """
    # Exploding a constant array avoids the per-row allocation of an array of two structs.
    exploded = drop_null_edges(edges).selectExpr(
        "*", "explode(array(false, true)) AS backward"
    )
    return exploded.selectExpr(
        "IF(backward, dst, src) AS node",
        "IF(backward, src, dst) AS nbr",
        *extra_columns,
    )


def compute_degrees(edges: DataFrame) -> DataFrame:
    """Return ``(node, degree)``, counting edge endpoints. In a simple graph this is the number of neighbours."""
    return symmetrize(edges).groupBy("node").agg(expr("count(1) AS degree"))


def merge_by_min_endpoint(
    edges: DataFrame, merge_fn: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Apply ``merge_fn``, which groups valid edges by endpoint pair, so that a later count by node shuffles little.

    Edges are partitioned by their smaller endpoint, which partial aggregation then reduces to one row.
    A hub's edges are partitioned by endpoint pair instead, to avoid skew.
    ``edges`` is counted and scanned up to three times, so materialize it first if it is expensive to compute.
    """
    row_count = edges.count()
    min_endpoint = least("src", "dst")
    regular_edges, hub_edges = split_hot_keys(
        filter_valid_edges(edges).select("src", "dst", min_endpoint.alias("low")),
        "low",
        row_count,
    )
    merged = merge_fn(
        repartition_by_row_count(
            regular_edges.drop("low"), _ENTRIES_PER_EDGE * row_count, min_endpoint
        )
    )
    return (
        merged
        if hub_edges is None
        else merged.unionByName(merge_fn(hub_edges.drop("low")))
    )


def compute_directed_degrees(edges: DataFrame) -> DataFrame:
    """Return ``(node, in_degree, out_degree, degree)``, counting distinct incoming, outgoing and all neighbours."""
    # The endpoint order encodes the direction, so no other column needs to be shuffled.
    directions = merge_by_min_endpoint(edges, _flag_edge_directions)
    return (
        directions.selectExpr(
            "stack(2, low, down, up, high, up, down) AS (node, incoming, outgoing)"
        )
        .groupBy("node")
        # Each neighbour contributes to only one of these counts, and zeros compress well in the shuffle.
        .agg(
            expr("count_if(NOT outgoing) AS only_in"),
            expr("count_if(NOT incoming) AS only_out"),
            expr("count_if(incoming AND outgoing) AS mutual"),
        )
        .selectExpr(
            "node",
            "only_in + mutual AS in_degree",
            "only_out + mutual AS out_degree",
            "only_in + only_out + mutual AS degree",
        )
    )


def _flag_edge_directions(links: DataFrame) -> DataFrame:
    """Return ``(low, high, up, down)`` per undirected edge, flagging low-to-high and high-to-low links."""
    return (
        links.selectExpr(
            "least(src, dst) AS low", "greatest(src, dst) AS high", "src < dst AS rises"
        )
        .groupBy("low", "high")
        .agg(expr("bool_or(rises) AS up"), expr("bool_or(NOT rises) AS down"))
    )


def join_node_attributes(
    edges: DataFrame,
    nodes: StoredFrame,
    *columns: str,
    how: str = "inner",
    by: Sequence[str] = (),
) -> DataFrame:
    """Join a table with one row per ``node`` to both endpoints, as ``src_<column>`` and ``dst_<column>``."""
    joined = edges
    for endpoint in ("src", "dst"):
        attributes = nodes.select(
            *by,
            f"node AS {endpoint}",
            *(f"{column} AS {endpoint}_{column}" for column in columns),
        )
        joined = join_skewed(joined, attributes, [*by, endpoint], how, keys_from=edges)
    return joined


def contract_edges(
    edges: DataFrame, labels: StoredFrame, *extra_columns: str, by: Sequence[str] = ()
) -> DataFrame:
    """Replace each endpoint with its ``component``, if it has one, and drop edges within a component."""
    relabelled = join_node_attributes(
        edges, labels, "component", how="left", by=by
    ).selectExpr(
        *by,
        "coalesce(src_component, src) AS src",
        "coalesce(dst_component, dst) AS dst",
        *extra_columns,
    )
    return filter_valid_edges(relabelled)
