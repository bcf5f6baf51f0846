"""Jobs that compute the connected components of the stored graphs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from skerry.jobs.common import (
    LABELLED_GRAPH_CTE,
    SIMPLE_GRAPH_CTE,
    components_cte,
    resolve_output_folder,
)
from skerry.operators import components, hosts
from skerry.operators.contraction import label_nodes
from skerry.operators.edges import join_node_attributes
from skerry.operators.resumable import label_with_checkpoints
from skerry.sources.tables import read_table

BULK_QUANTITY = 48
HUB_DEGREE = 100

_HOSTED_CTE = """
    hosted AS (SELECT node_id AS node, lower(host) AS host FROM web_nodes WHERE host IS NOT NULL),
    hosted_links AS (
        SELECT src, dst, a.host AS src_host, b.host AS dst_host
        FROM web_links JOIN hosted a ON a.node = src JOIN hosted b ON b.node = dst)"""


def connected_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each page with the minimum id in its component; the page with that id is omitted."""
    return components.connected_components(
        read_table(spark, data_dir, "web_links")
    ).labels


CONNECTED_COMPONENTS_SQL = f"""
    WITH RECURSIVE {LABELLED_GRAPH_CTE} SELECT node, component FROM labelled WHERE component < node"""


def component_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the components with at least two pages."""
    return components.count_components(connected_components(spark, data_dir))


COMPONENT_COUNT_SQL = (
    f"SELECT count(DISTINCT component) AS components FROM ({CONNECTED_COMPONENTS_SQL})"
)


def components_resume(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Label the pages in two runs: stop after one iteration, then resume using only the checkpoint."""
    folder = resolve_output_folder(spark, output, "resumable_labelling")
    label_with_checkpoints(
        spark, folder, read_table(spark, data_dir, "web_links"), stop_after=1
    )
    return label_with_checkpoints(spark, folder)


COMPONENTS_RESUME_SQL = CONNECTED_COMPONENTS_SQL


def components_all_nodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the component and component size of every known page, including minimum-id and isolated pages."""
    # Convert links with one null endpoint to self-loops so that the non-null endpoint is still labelled.
    endpoint_exprs = "coalesce(src, dst) AS src", "coalesce(dst, src) AS dst"
    links = read_table(spark, data_dir, "web_links").selectExpr(*endpoint_exprs)
    pages = read_table(spark, data_dir, "web_nodes").selectExpr("node_id AS node")
    return components.with_component_size(components.label_with_nodes(links, pages))


COMPONENTS_ALL_NODES_SQL = f"""
    WITH RECURSIVE {LABELLED_GRAPH_CTE},
    known AS (SELECT node_id AS node FROM web_nodes UNION SELECT unnest([src, dst]) FROM web_links)
    SELECT node, coalesce(component, node) AS component,
           count(*) OVER (PARTITION BY coalesce(component, node)) AS component_size
    FROM known LEFT JOIN labelled USING (node) WHERE node IS NOT NULL"""


def components_string_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label the records in ``record_matches``, whose keys are strings ordered by code point."""
    matches = read_table(spark, data_dir, "record_matches")
    return components.connected_components(matches, "left_key", "right_key").labels


COMPONENTS_STRING_KEYS_SQL = f"""
    WITH RECURSIVE keyed AS (SELECT left_key AS src, right_key AS dst FROM record_matches WHERE left_key <> right_key),
    {components_cte("labelled", "keyed")}
    SELECT node, component FROM labelled WHERE component < node"""


def components_long_chains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label the components of ``chain_links``, which contains very long paths and cycles."""
    return components.connected_components(
        read_table(spark, data_dir, "chain_links")
    ).labels


COMPONENTS_LONG_CHAINS_SQL = f"""
    WITH RECURSIVE chained AS (FROM chain_links WHERE src <> dst), {components_cte("labelled", "chained")}
    SELECT node, component FROM labelled WHERE component < node"""


def bulk_order_part_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label the bipartite order-part graph of bulk purchases with each component's minimum order key."""
    bulk_items = read_table(spark, data_dir, "lineitem").where(
        f"l_quantity >= {BULK_QUANTITY} AND NOT isnan(l_quantity)"
    )
    orders, parts = components.label_bipartite(
        bulk_items.selectExpr("l_orderkey AS src", "l_partkey AS dst")
    )
    return orders.selectExpr("'order' AS kind", "*").unionByName(
        parts.selectExpr("'part' AS kind", "*")
    )


BULK_ORDER_PART_COMPONENTS_SQL = f"""
    WITH RECURSIVE bulk AS (
        SELECT {{kind: 'order', id: l_orderkey}} AS src, {{kind: 'part', id: l_partkey}} AS dst FROM lineitem
        WHERE l_quantity >= {BULK_QUANTITY} AND NOT isnan(l_quantity) AND l_partkey IS NOT NULL),
    {components_cte("labelled", "bulk")}
    SELECT l.node.kind AS kind, l.node.id AS node, l.component.id AS component FROM labelled l"""


def components_without_hubs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label the pages after removing hubs (degree above 100), which would otherwise merge unrelated groups."""
    return components.label_without_hubs(
        read_table(spark, data_dir, "web_links"), HUB_DEGREE
    )


COMPONENTS_WITHOUT_HUBS_SQL = f"""
    WITH RECURSIVE {SIMPLE_GRAPH_CTE},
    hubs AS (SELECT node FROM degrees WHERE degree > {HUB_DEGREE}),
    remaining AS (FROM simple WHERE src NOT IN (FROM hubs) AND dst NOT IN (FROM hubs)),
    {components_cte("labelled", "remaining")}
    SELECT node, degree, if(degree > {HUB_DEGREE}, NULL, coalesce(component, node)) AS component
    FROM degrees LEFT JOIN labelled USING (node)"""


def pair_connectivity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether the two pages in each row of ``pair_probes`` are in the same component."""
    probes = read_table(spark, data_dir, "pair_probes").toDF("probe_id", "src", "dst")
    return (
        join_node_attributes(
            probes,
            label_nodes(read_table(spark, data_dir, "web_links")),
            "component",
            how="left",
        )
        .selectExpr(
            "probe_id",
            "coalesce(src_component, src) AS component_a",
            "coalesce(dst_component, dst) AS component_b",
        )
        .selectExpr("*", "component_a = component_b AS connected")
    )


PAIR_CONNECTIVITY_SQL = f"""
    WITH RECURSIVE {LABELLED_GRAPH_CTE}
    SELECT probe_id, coalesce(a.component, node_a) AS component_a, coalesce(b.component, node_b) AS component_b,
           component_a = component_b AS connected
    FROM pair_probes LEFT JOIN labelled a ON a.node = node_a LEFT JOIN labelled b ON b.node = node_b"""


def components_per_host(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the components in the subgraph induced by each host's pages."""
    return hosts.count_components_per_host(
        read_table(spark, data_dir, "web_links"),
        read_table(spark, data_dir, "web_nodes"),
    )


COMPONENTS_PER_HOST_SQL = f"""
    WITH RECURSIVE {_HOSTED_CTE}, internal AS (FROM hosted_links WHERE src_host = dst_host),
    {components_cte("labelled", "internal")},
    pieces AS (
        SELECT host, count(*) AS size FROM hosted LEFT JOIN labelled USING (node)
        GROUP BY host, coalesce(component, node))
    SELECT host, CAST(sum(size) AS BIGINT) AS pages, count(*) AS components, max(size) AS largest_size
    FROM pieces GROUP BY host"""


def host_graph_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Contract the pages by host and label the components of the resulting host graph."""
    return hosts.label_host_graph(
        read_table(spark, data_dir, "web_links"),
        read_table(spark, data_dir, "web_nodes"),
    )


HOST_GRAPH_COMPONENTS_SQL = f"""
    WITH RECURSIVE {_HOSTED_CTE},
    host_links AS (SELECT src_host AS src, dst_host AS dst FROM hosted_links UNION SELECT host, host FROM hosted),
    {components_cte("labelled", "host_links")},
    neighbors AS (SELECT node, count(*) - 1 AS neighbor_hosts FROM labelled_arcs GROUP BY node)
    SELECT node AS host, neighbor_hosts, component, count(*) OVER (PARTITION BY component) AS component_size
    FROM labelled JOIN neighbors USING (node)"""
