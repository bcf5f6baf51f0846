"""Edge and adjacency views of ``web_links``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from skerry.jobs.common import ADJACENCY_CTE, resolve_output_folder
from skerry.operators import adjacency, edges
from skerry.sources.tables import read_table

_LINKS_CTE = f"""{ADJACENCY_CTE},
    links AS (SELECT node, min(nbr) AS min_nbr FROM adjacency GROUP BY node HAVING min(nbr) < node)"""

_RANKED_CTE = f"""{ADJACENCY_CTE},
    ranked AS (
        SELECT node, row_number() OVER (PARTITION BY node ORDER BY nbr) AS pos, nbr,
               min(nbr) OVER (PARTITION BY node) AS min_nbr, count(*) OVER (PARTITION BY node) AS degree
        FROM adjacency)"""


def edge_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the links whose endpoints are both non-null."""
    return edges.count_edges(read_table(spark, data_dir, "web_links"))


EDGE_COUNT_SQL = f"WITH {ADJACENCY_CTE} SELECT count(*) AS edges FROM complete"


def pairs_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the links on (src, dst)."""
    return edges.deduplicate_edges(read_table(spark, data_dir, "web_links"))


PAIRS_DEDUP_SQL = f"WITH {ADJACENCY_CTE} SELECT DISTINCT src, dst FROM complete"


def simple_graph_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the links into undirected edges, with a row count for each direction."""
    return edges.count_edge_directions(read_table(spark, data_dir, "web_links"))


SIMPLE_GRAPH_EDGES_SQL = """
    SELECT least(src, dst) AS low_node, greatest(src, dst) AS high_node,
           count(*) FILTER (src < dst) AS up_rows, count(*) FILTER (src > dst) AS down_rows,
           count(DISTINCT src) = 2 AS mutual
    FROM web_links WHERE src <> dst GROUP BY 1, 2"""


def edges_symmetrize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit every link in both directions, as undirected adjacency rows."""
    return edges.symmetrize(read_table(spark, data_dir, "web_links"))


EDGES_SYMMETRIZE_SQL = f"WITH {ADJACENCY_CTE} SELECT node, nbr FROM adjacency"


def min_neighbor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each page's smallest neighbour and flag whether its id is less than the page's."""
    return adjacency.find_min_neighbors(edges_symmetrize(spark, data_dir))


MIN_NEIGHBOR_SQL = f"""
    WITH {ADJACENCY_CTE} SELECT node, min(nbr) AS min_nbr, min(nbr) < node AS is_link FROM adjacency GROUP BY node"""


def min_neighbor_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Link each page to its smallest neighbour, if that neighbour has a smaller id."""
    return adjacency.find_min_links(edges_symmetrize(spark, data_dir))


MIN_NEIGHBOR_LINKS_SQL = f"WITH {_LINKS_CTE} SELECT node, min_nbr FROM links"


def adjacency_min_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each page's smallest neighbour to its adjacency rows, keeping only pages with a smaller neighbour."""
    return adjacency.with_min_link(edges_symmetrize(spark, data_dir))


ADJACENCY_MIN_JOIN_SQL = f"WITH {_LINKS_CTE} SELECT node, nbr, min_nbr FROM adjacency JOIN links USING (node)"


def first_neighbor_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each page's adjacency rows by neighbour and add the smallest neighbour to every row."""
    return adjacency.rank_neighbors(edges_symmetrize(spark, data_dir))


FIRST_NEIGHBOR_WINDOW_SQL = (
    f"WITH {_RANKED_CTE} SELECT node, pos, nbr, min_nbr FROM ranked"
)


def adjacency_secondary_sort(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the ranked adjacency rows to files sorted by page and neighbour."""
    folder = resolve_output_folder(spark, output, "sorted_adjacency")
    return adjacency.write_sorted_adjacency(
        edges_symmetrize(spark, data_dir), f"{folder}/adjacency"
    )


ADJACENCY_SECONDARY_SORT_SQL = FIRST_NEIGHBOR_WINDOW_SQL


def adjacency_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Collect each page's sorted neighbours, in chunks of 1,000 to bound the row size for high-degree pages."""
    return adjacency.neighbor_lists(edges_symmetrize(spark, data_dir))


ADJACENCY_LISTS_SQL = f"""
    WITH {_RANKED_CTE}
    SELECT node, (pos - 1) // 1000 AS piece, list(nbr ORDER BY nbr) AS nbrs, degree, min_nbr FROM ranked GROUP BY ALL"""


def adjacency_lists_sorted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format the sorted neighbour lists as comma-separated strings, with each page's smallest neighbour."""
    return adjacency_lists(spark, data_dir).selectExpr(
        "node", "piece", "min_nbr", "array_join(nbrs, ',') AS nbrs"
    )


ADJACENCY_LISTS_SORTED_SQL = f"""
    SELECT node, piece, min_nbr, array_to_string(nbrs, ',') AS nbrs FROM ({ADJACENCY_LISTS_SQL})"""
