"""Jobs that read, validate, write and generate edge-list text files."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from skerry.functions.edge_text import has_content
from skerry.jobs.common import (
    ADJACENCY_CTE,
    LINES_CTE,
    VALID_GRAPHS_CTE,
    components_cte,
    resolve_output_folder,
)
from skerry.operators.statistics import summarize_graphs
from skerry.plans.frames import create_local_df
from skerry.plans.scratch import Scratch
from skerry.sources import edge_lists, generators, line_tables
from skerry.sources.catalog import export_catalog, label_catalog
from skerry.sources.tables import read_table

log = logging.getLogger(__name__)


def edge_lines_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter out blank and comment lines from ``edge_lines``."""
    return read_table(spark, data_dir, "edge_lines").where(
        has_content(col("line_text"))
    )


EDGE_LINES_FILTER_SQL = f"""
    WITH {LINES_CTE} SELECT line_id, file_path, line_text FROM lines WHERE kind NOT IN ('blank', 'comment')"""


def edge_lines_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each edge line into two integer endpoints, logging a warning if malformed lines are dropped."""
    lines = read_table(spark, data_dir, "edge_lines")
    malformed_count, first_malformed_id = (
        line_tables.find_malformed_lines(lines)
        .selectExpr("count(1)", "min(line_id)")
        .first()
    )
    if malformed_count:
        log.warning(
            "Left out %d malformed lines; the first has line_id %d",
            malformed_count,
            first_malformed_id,
        )
    return line_tables.parse_edges(lines)


EDGE_LINES_PARSE_SQL = f"WITH {LINES_CTE} SELECT line_id, file_path, src, dst FROM lines WHERE kind = 'edge'"


def edge_lines_quarantine(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Load edge lists without failing on malformed lines, and return the quarantined lines with rejection reasons."""
    folder = resolve_output_folder(spark, output, "quarantine")
    return line_tables.load_with_quarantine(
        read_table(spark, data_dir, "edge_lines"), folder
    )


EDGE_LINES_QUARANTINE_SQL = f"""
    WITH {LINES_CTE} SELECT line_id, file_path, line_text, kind AS reason FROM lines WHERE is_malformed"""


def edge_file_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the files before a long run: which exist, which are in the catalog, and their line counts by type."""
    catalog = read_table(spark, data_dir, "graph_catalog")
    return line_tables.profile_files(read_table(spark, data_dir, "edge_lines"), catalog)


EDGE_FILE_PROFILE_SQL = f"""
    WITH {LINES_CTE}, paths AS (SELECT file_path FROM lines UNION SELECT file_path FROM graph_catalog)
    SELECT file_path, file_path IN (SELECT file_path FROM graph_catalog) AS catalogued,
           count(*) FILTER (kind = 'blank') AS blank_lines, count(*) FILTER (kind = 'comment') AS comment_lines,
           count(*) FILTER (is_malformed) AS malformed_lines, count(*) FILTER (kind = 'edge') AS edges,
           min(line_id) FILTER (is_malformed) AS first_malformed_id
    FROM paths LEFT JOIN lines USING (file_path) GROUP BY file_path"""


def edge_list_read(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the catalog's graphs from text files, skipping any file that is missing or has a malformed line."""
    with Scratch(spark) as scratch:
        return scratch.keep(
            edge_lists.load_graphs(spark, export_catalog(spark, data_dir)).edges
        ).frame


EDGE_LIST_READ_SQL = f"WITH {VALID_GRAPHS_CTE} FROM sound_edges"


def edge_files_to_components(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Compute and write a table of component labels for each edge-list file in the catalog."""
    with Scratch(spark):
        return label_catalog(
            spark,
            export_catalog(spark, data_dir),
            resolve_output_folder(spark, output, "catalog_labels"),
        )


EDGE_FILES_TO_COMPONENTS_SQL = f"""
    WITH RECURSIVE {VALID_GRAPHS_CTE}, {components_cte("labelled", "sound_edges", "graph_name")}
    SELECT graph AS graph_name, node, component FROM labelled WHERE component < node"""


def catalog_connectivity_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each graph in the catalog: node, edge and component counts, and largest component size."""
    catalog = read_table(spark, data_dir, "graph_catalog")
    edges = line_tables.parse_edges(read_table(spark, data_dir, "edge_lines"))
    return summarize_graphs(
        edges.join(catalog, "file_path"), catalog.select("graph_name")
    )


CATALOG_CONNECTIVITY_SUMMARY_SQL = f"""
    WITH RECURSIVE {LINES_CTE},
    simple AS (
        SELECT DISTINCT graph_name, least(src, dst) AS src, greatest(src, dst) AS dst
        FROM graph_catalog JOIN lines USING (file_path) WHERE kind = 'edge' AND src <> dst),
    {components_cte("labelled", "simple", "graph_name")},
    parts AS (
        SELECT graph AS graph_name, component, count(DISTINCT node) AS size, count(dst) AS links
        FROM labelled LEFT JOIN simple ON graph = graph_name AND node = src GROUP BY graph, component)
    SELECT graph_name, CAST(coalesce(sum(size), 0) AS BIGINT) AS nodes,
           CAST(coalesce(sum(links), 0) AS BIGINT) AS edges, count(component) AS components,
           coalesce(max(size), 0) AS largest_nodes,
           coalesce(first(links ORDER BY size DESC, component), 0) AS largest_edges,
           max(size) / sum(size) AS largest_share
    FROM graph_catalog LEFT JOIN parts USING (graph_name) GROUP BY graph_name"""


def edge_list_write(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Export ``web_links`` as edge-list text and return the lines read back from the output."""
    path = f"{resolve_output_folder(spark, output, 'edge_list')}/web_links.txt"
    edge_lists.write_edge_list(read_table(spark, data_dir, "web_links"), path)
    return edge_lists.read_lines(spark, path)


EDGE_LIST_WRITE_SQL = (
    f"WITH {ADJACENCY_CTE} SELECT concat(src, chr(9), dst) AS line_text FROM complete"
)


def gen_path_graph(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write and return a path graph (the worst case for diameter) with as many nodes as ``web_nodes``."""
    num_nodes = read_table(spark, data_dir, "web_nodes").count()
    edges = generators.path_graph(spark, num_nodes)
    folder = resolve_output_folder(spark, output, "graphs")
    edge_lists.write_edge_list(
        edges, f"{folder}/{generators.graph_file_name('line', num_nodes)}"
    )
    return edges


GEN_PATH_GRAPH_SQL = "SELECT src, src + 1 AS dst FROM (SELECT unnest(range(1, count(*))) AS src FROM web_nodes)"


def gen_scale_free_graph(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write and return a random scale-free graph of about the crawl's size, or an empty graph if nodes are too few."""
    num_nodes = read_table(spark, data_dir, "web_nodes").count()
    num_edges = read_table(spark, data_dir, "web_links").count()
    if num_nodes > generators.edges_per_node(num_nodes, num_edges):
        edges = generators.scale_free_graph(spark, num_nodes, num_edges)
    else:
        edges = create_local_df(spark, [], "src bigint, dst bigint")
    path = f"{resolve_output_folder(spark, output, 'graphs')}/{generators.graph_file_name('scale_free', num_nodes, num_edges)}"
    edge_lists.write_edge_list(edges, path)
    return edge_lists.read_edge_list(spark, path)
