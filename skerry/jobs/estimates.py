"""Jobs that compute approximate graph statistics before a long run."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from skerry.operators import estimates
from skerry.sources.line_tables import parse_edges
from skerry.sources.tables import read_table

HUB_SHARE = 0.002
COUNT_ERROR = 0.1
MAX_HOPS = 10


def approx_graph_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct nodes and edges in each edge-list file."""
    return estimates.estimate_sizes(
        parse_edges(read_table(spark, data_dir, "edge_lines")), by=["file_path"]
    )


def approx_hub_nodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the pages that account for at least 0.2% of all link endpoints and will therefore cause data skew."""
    return estimates.estimate_hubs(read_table(spark, data_dir, "web_links"), HUB_SHARE)


def approx_component_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the component count to within 10% without computing labels."""
    return estimates.estimate_component_count(
        read_table(spark, data_dir, "web_links"), COUNT_ERROR
    )


def approx_hop_plot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of page pairs reachable within one to ten hops, which gives the effective diameter."""
    return estimates.estimate_hop_plot(
        read_table(spark, data_dir, "web_links"), MAX_HOPS
    )
