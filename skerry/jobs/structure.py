"""Structural analysis of the web graph's components: distances, reachability, biconnectivity and communities."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from skerry.jobs.common import (
    LABELLED_GRAPH_CTE,
    SIMPLE_GRAPH_CTE,
    resolve_output_folder,
)
from skerry.models.spam import score_pages
from skerry.operators import biconnectivity, cores, strong, traversal
from skerry.operators.chains import compute_path_positions
from skerry.operators.communities import run_label_propagation
from skerry.operators.components import with_component_size
from skerry.operators.edges import simple_edges
from skerry.plans.scratch import Scratch
from skerry.sources.tables import read_table

CORE_DEGREE = 3
COMMUNITY_VOTES = 10


def _bfs_cte(seeds: str) -> str:
    return f"""
    reached(node, hops, origin) USING KEY (node) AS (
        SELECT node, CAST(0 AS BIGINT), node FROM {seeds}
        UNION ALL
        SELECT nbr, min(hops) + 1, min(origin) FROM reached JOIN neighbors USING (node)
        WHERE nbr NOT IN (SELECT node FROM recurring.reached) GROUP BY nbr)"""


def root_distances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a shortest path from each page to its component's root, the page with the smallest ID."""
    return traversal.shortest_path_forest(
        read_table(spark, data_dir, "web_links")
    ).frame


ROOT_DISTANCES_SQL = f"""
    WITH RECURSIVE {LABELLED_GRAPH_CTE}, {_bfs_cte("labelled WHERE node = component")},
    parents AS (
        SELECT n.node, min(nbr) AS parent
        FROM neighbors n JOIN reached a ON a.node = n.node JOIN reached b ON b.node = n.nbr
        GROUP BY n.node, a.hops, b.hops HAVING max(b.hops) < max(a.hops))
    SELECT node, origin AS component, hops, parent FROM reached LEFT JOIN parents USING (node)"""


def nearest_flagged_node(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find every page that is connected to known spam, with the nearest spam page and its distance."""
    flagged_df = (
        read_table(spark, data_dir, "web_nodes")
        .where("is_spam")
        .selectExpr("node_id AS node")
    )
    nearest_df = traversal.find_nearest_seed(
        read_table(spark, data_dir, "web_links"), flagged_df
    )
    return nearest_df.withColumnRenamed("origin", "flagged_node")


NEAREST_FLAGGED_NODE_SQL = f"""
    WITH RECURSIVE {SIMPLE_GRAPH_CTE}, {_bfs_cte("degrees JOIN web_nodes ON node_id = node WHERE is_spam")}
    SELECT node, hops, origin AS flagged_node FROM reached"""


def component_diameter_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bound each component's diameter within a factor of two."""
    return traversal.compute_diameter_bounds(read_table(spark, data_dir, "web_links"))


def strong_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label the strongly connected components of the directed link graph."""
    return strong.strong_components(read_table(spark, data_dir, "web_links"))


def bow_tie_regions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each page a bow-tie region relative to the largest strongly connected component."""
    return strong.bow_tie(read_table(spark, data_dir, "web_links"))


def core_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label the connected components of the 3-core, in which every page has at least three neighbours."""
    return cores.label_k_core_components(
        read_table(spark, data_dir, "web_links"), CORE_DEGREE
    )


def bridge_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the single edges that hold a component together, and how many pages hang on each."""
    return biconnectivity.find_bridges(read_table(spark, data_dir, "web_links"))


def cut_nodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the articulation points and the number of parts that removing each one splits its component into."""
    return biconnectivity.find_articulation_points(
        read_table(spark, data_dir, "web_links")
    )


def chain_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each node's position along its path in ``chain_links``, for paths of any length."""
    return compute_path_positions(read_table(spark, data_dir, "chain_links"))


def label_vote_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect communities with ten iterations of label propagation."""
    with Scratch(spark) as scratch:
        edges_df = scratch.store(simple_edges(read_table(spark, data_dir, "web_links")))
        labels_df = scratch.keep(run_label_propagation(edges_df, COMMUNITY_VOTES))
    return with_component_size(labels_df).toDF("node", "community", "community_size")


LABEL_VOTE_COMMUNITIES_SQL = f"""
    WITH RECURSIVE {SIMPLE_GRAPH_CTE}, voters AS (FROM neighbors UNION ALL SELECT node, node FROM degrees),
    votes(vote, node, community) AS (
        SELECT 0, node, node FROM degrees
        UNION ALL
        SELECT vote + 1, nbr, community FROM votes JOIN voters USING (node) WHERE vote < {COMMUNITY_VOTES}
        GROUP BY vote, nbr, community
        QUALIFY row_number() OVER (PARTITION BY nbr ORDER BY count(*) DESC, community) = 1)
    SELECT node, community, count(*) OVER (PARTITION BY community) AS community_size
    FROM votes WHERE vote = {COMMUNITY_VOTES}"""


def spam_node_model(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Train a spam classifier on hand-labelled pages, links and components, and write its quality metrics."""
    prediction = score_pages(
        read_table(spark, data_dir, "web_nodes"),
        read_table(spark, data_dir, "web_links"),
    )
    prediction.write_quality(resolve_output_folder(spark, output, "spam_model"))
    return prediction.rows
