"""Host-level web graph analysis. Pages are ``(node_id, host, page_bytes, is_spam)``; hosts are case-insensitive."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr

from skerry.operators.components import largest
from skerry.operators.contraction import label_nodes
from skerry.operators.edges import (
    join_node_attributes,
    compute_degrees,
    filter_valid_edges,
    simple_edges,
)
from skerry.plans.scratch import Scratch, StoredFrame, store
from skerry.plans.skew import join_skewed


def _build_host_mappings(pages: DataFrame) -> tuple[StoredFrame, StoredFrame]:
    """Return the mappings ``(host, home)`` and ``(node, home)``, where ``home`` is the host's smallest page id.

    Links are joined to this surrogate key because it is much narrower than the hostname.
    """
    page_hosts = pages.where("host IS NOT NULL").selectExpr(
        "node_id AS node", "lower(host) AS host"
    )
    hosts = store(page_hosts.groupBy("host").agg(expr("min(node) AS home")))
    return hosts, store(join_skewed(page_hosts, hosts, "host").drop("host"))


def count_components_per_host(links: DataFrame, pages: DataFrame) -> DataFrame:
    """Return ``(host, pages, components, largest_size)`` for the subgraph induced by each host's pages.

    Each page has one host, so all subgraphs are labelled together and very large hosts need no special handling.
    """
    hosts, page_hosts = _build_host_mappings(pages)
    intra_host_links = join_node_attributes(
        filter_valid_edges(links), page_hosts, "home"
    ).where("src_home = dst_home")
    return (
        page_hosts.frame.join(
            label_nodes(intra_host_links, like=page_hosts).lookup(), "node", "left"
        )
        .groupBy("home", expr("coalesce(component, node) AS component"))
        .agg(expr("count(1) AS size"))
        .groupBy("home")
        .agg(
            expr("sum(size) AS pages"),
            expr("count(1) AS components"),
            expr("max(size) AS largest_size"),
        )
        .join(hosts.lookup(), "home")
        .selectExpr("host", "pages", "components", "largest_size")
    )


def label_host_graph(links: DataFrame, pages: DataFrame) -> DataFrame:
    """Return ``(host, neighbor_hosts, component, component_size)`` for the graph whose nodes are hosts."""
    with Scratch(links.sparkSession) as scratch:
        hosts, page_hosts = _build_host_mappings(pages)
        host_links = join_node_attributes(links, page_hosts, "home").selectExpr(
            "src_home AS src", "dst_home AS dst"
        )
        edges = scratch.store(simple_edges(host_links), page_hosts)
        host_stats = (
            hosts.frame.withColumnRenamed("home", "node")
            .join(label_nodes(edges.frame, like=hosts).lookup(), "node", "left")
            .join(compute_degrees(edges.frame), "node", "left")
            .selectExpr(
                "host",
                "coalesce(degree, 0) AS neighbor_hosts",
                "coalesce(component, node) AS first_home",
            )
        )
        labelled = scratch.keep(scratch.store(host_stats, hosts)).frame
    components = labelled.groupBy("first_home").agg(
        expr("min(host) AS component"), expr("count(1) AS component_size")
    )
    return join_skewed(labelled, store(components, hosts), "first_home").drop(
        "first_home"
    )


def describe_largest_components(
    links: DataFrame, pages: DataFrame, top_n: int
) -> DataFrame:
    """Summarise the page bytes, spam pages and hosts of the ``top_n`` largest components."""
    labels = label_nodes(filter_valid_edges(links))
    rank_expr = (
        "row_number() OVER (ORDER BY component_size DESC, component) AS size_rank"
    )
    top_components = largest(labels.frame, top_n).selectExpr(
        "component", rank_expr, "component_size AS nodes"
    )
    group_cols = ["component", "size_rank", "nodes"]
    return (
        labels.frame.join(broadcast(top_components), "component")
        .join(pages.withColumnRenamed("node_id", "node"), "node", "left")
        .groupBy(*group_cols, expr("lower(host) AS host"))
        .agg(
            expr("count(1) AS pages"),
            expr("sum(page_bytes) AS bytes"),
            expr("count_if(is_spam) AS spam"),
        )
        .groupBy(*group_cols)
        .agg(
            expr("coalesce(sum(bytes), 0) AS total_bytes"),
            expr("sum(spam) AS spam_pages"),
            expr("count(host) AS hosts"),
            expr(
                "min_by(host, struct(-pages, host)) FILTER (WHERE host IS NOT NULL) AS top_host"
            ),
        )
    )
