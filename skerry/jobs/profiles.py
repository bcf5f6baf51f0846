"""Jobs that profile the crawl's links and components."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from skerry.jobs.common import (
    ADJACENCY_CTE,
    LABELLED_GRAPH_CTE,
    SIMPLE_GRAPH_CTE,
    components_cte,
)
from skerry.operators import hosts, statistics
from skerry.operators.contraction import label_nodes
from skerry.operators.edges import filter_valid_edges
from skerry.operators.robustness import compute_removal_curve
from skerry.sources.tables import read_table

LARGEST_LISTED = 20
REMOVED_PERMILLES = (0, 1, 10, 50, 100, 200)
TAIL_MIN_DEGREES = (5, 10, 20, 50)


def edge_table_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows and data quality issues in ``web_links``, and check referential integrity against ``web_nodes``."""
    pages = read_table(spark, data_dir, "web_nodes").selectExpr("node_id AS node")
    return statistics.audit_edges(read_table(spark, data_dir, "web_links"), pages)


EDGE_TABLE_AUDIT_SQL = f"""
    WITH {ADJACENCY_CTE}, ends AS (SELECT node, bool_and(node = nbr) AS only_loops FROM adjacency GROUP BY node)
    SELECT (SELECT count(*) FROM web_links) AS total_rows,
           (SELECT count(*) FROM web_links WHERE src IS NULL OR dst IS NULL) AS null_rows,
           (SELECT count(DISTINCT (src, dst)) FROM complete) AS distinct_links,
           (SELECT count(*) - count(DISTINCT (src, dst)) FROM complete) AS repeated_rows,
           (SELECT count(*) FROM complete WHERE src = dst) AS self_loop_rows,
           (SELECT count(*) FROM ends) AS nodes,
           (SELECT count(*) FROM ends WHERE only_loops) AS loop_only_nodes,
           (SELECT count(*) FROM ends ANTI JOIN web_nodes ON node = node_id) AS unlisted_nodes,
           (SELECT count(*) FROM web_nodes ANTI JOIN ends ON node = node_id) AS unlinked_nodes"""


def degree_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the in-degree, out-degree and undirected degree distributions to show the crawl's skew."""
    return statistics.compute_degree_histogram(read_table(spark, data_dir, "web_links"))


DEGREE_DISTRIBUTION_SQL = f"""
    WITH {SIMPLE_GRAPH_CTE}, directed AS (SELECT DISTINCT src, dst FROM web_links WHERE src <> dst),
    measured AS (
        SELECT 'any' AS direction, degree FROM degrees
        UNION ALL SELECT 'in', count(src) FROM degrees LEFT JOIN directed ON dst = node GROUP BY node
        UNION ALL SELECT 'out', count(dst) FROM degrees LEFT JOIN directed ON src = node GROUP BY node)
    SELECT direction, degree, count(*) AS nodes,
           sum(count(*)) OVER (PARTITION BY direction ORDER BY degree DESC)
               / (SELECT count(*) FROM degrees) AS share_at_least
    FROM measured GROUP BY direction, degree"""


def degree_power_law_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a power law to the degree distribution to check how well scale-free test graphs model the crawl."""
    return statistics.fit_power_law(
        read_table(spark, data_dir, "web_links"), TAIL_MIN_DEGREES
    )


DEGREE_POWER_LAW_FIT_SQL = f"""
    WITH {SIMPLE_GRAPH_CTE}
    SELECT min_degree, count(degree) AS tail_nodes, 1 + tail_nodes / sum(ln(degree / (min_degree - 0.5))) AS alpha,
           (alpha - 1) / sqrt(tail_nodes) AS std_error
    FROM (SELECT unnest({list(TAIL_MIN_DEGREES)}) AS min_degree) LEFT JOIN degrees ON degree >= min_degree
    GROUP BY min_degree"""


def node_clustering(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each page's triangle count and clustering coefficient to distinguish dense groups from sparse chains."""
    return statistics.compute_clustering_coefficients(
        read_table(spark, data_dir, "web_links")
    )


NODE_CLUSTERING_SQL = f"""
    WITH {SIMPLE_GRAPH_CTE},
    wedges AS MATERIALIZED (SELECT a.src, a.dst AS middle, b.dst FROM simple a JOIN simple b ON b.src = a.dst),
    corners AS (SELECT unnest([src, middle, dst]) AS corner FROM wedges JOIN simple USING (src, dst))
    SELECT node, degree, count(corner) AS triangles,
           if(degree = 1, 0, 2 * triangles / (degree * (degree - 1))) AS clustering
    FROM degrees LEFT JOIN corners ON corner = node GROUP BY node, degree"""


def component_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each component's size, density, independent cycle count and highest-degree page."""
    return statistics.describe_components(read_table(spark, data_dir, "web_links"))


COMPONENT_STATS_SQL = f"""
    WITH RECURSIVE {LABELLED_GRAPH_CTE}
    SELECT component, count(*) AS nodes, CAST(sum(degree) // 2 AS BIGINT) AS edges, edges - nodes + 1 AS cycles,
           2 * edges / (nodes * (nodes - 1)) AS density, max(degree) AS max_degree,
           first(node ORDER BY degree DESC, node) AS top_node
    FROM labelled JOIN degrees USING (node) GROUP BY component"""


def component_size_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the histogram of component sizes and the fraction of pages at each size."""
    return statistics.compute_size_histogram(
        label_nodes(filter_valid_edges(read_table(spark, data_dir, "web_links"))).frame
    )


COMPONENT_SIZE_DISTRIBUTION_SQL = f"""
    WITH RECURSIVE {LABELLED_GRAPH_CTE}
    SELECT component_size, count(*) AS components, sum(component_size) / (SELECT count(*) FROM degrees) AS node_share,
           sum(sum(component_size)) OVER (ORDER BY component_size) / (SELECT count(*) FROM degrees) AS cumulative_share
    FROM (SELECT count(*) AS component_size FROM labelled GROUP BY component) GROUP BY component_size"""


def largest_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the 20 largest components with their total bytes, spam page count and host statistics."""
    links = read_table(spark, data_dir, "web_links")
    pages = read_table(spark, data_dir, "web_nodes")
    return hosts.describe_largest_components(links, pages, LARGEST_LISTED)


LARGEST_COMPONENTS_SQL = f"""
    WITH RECURSIVE {LABELLED_GRAPH_CTE},
    described AS (
        SELECT component, page_bytes, is_spam, lower(host) AS site,
               count(host) OVER (PARTITION BY component, lower(host)) AS site_pages
        FROM labelled LEFT JOIN web_nodes ON node_id = node)
    SELECT component, CAST(row_number() OVER (ORDER BY count(*) DESC, component) AS INT) AS size_rank,
           count(*) AS nodes, CAST(coalesce(sum(page_bytes), 0) AS BIGINT) AS total_bytes,
           count(*) FILTER (is_spam) AS spam_pages, count(DISTINCT site) AS hosts,
           first(site ORDER BY site_pages DESC, site) AS top_host
    FROM described GROUP BY component QUALIFY size_rank <= {LARGEST_LISTED}"""


def hub_removal_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how the crawl graph fragments as increasing fractions of its highest-degree pages are removed."""
    return compute_removal_curve(
        read_table(spark, data_dir, "web_links"), REMOVED_PERMILLES
    )


HUB_REMOVAL_CURVE_SQL = f"""
    WITH RECURSIVE {SIMPLE_GRAPH_CTE},
    ranked AS (SELECT node, row_number() OVER (ORDER BY degree DESC, node) AS place FROM degrees),
    shares AS (
        SELECT graph, total, CAST(ceil(total * graph / 1000) AS BIGINT) AS removed_nodes
        FROM (SELECT unnest({list(REMOVED_PERMILLES)}) AS graph, count(*) AS total FROM degrees)),
    remaining AS (
        SELECT graph, src, dst FROM simple JOIN ranked a ON a.node = src JOIN ranked b ON b.node = dst
        JOIN shares ON least(a.place, b.place) > removed_nodes),
    {components_cte("labelled", "remaining", "graph")},
    sizes AS (SELECT graph, count(*) AS size FROM labelled GROUP BY graph, component)
    SELECT graph AS removed_permille, removed_nodes, count(size) AS components,
           CAST(total - removed_nodes - coalesce(sum(size), 0) AS BIGINT) AS isolated_nodes,
           coalesce(max(size), 0) AS largest_size
    FROM shares LEFT JOIN sizes USING (graph) GROUP BY graph, total, removed_nodes"""
