"""Jobs that apply the ``link_events`` change feed to the web graph and track changes to its components."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from skerry.jobs.common import (
    EVENTS_CTE,
    LABELLED_GRAPH_CTE,
    SIMPLE_GRAPH_CTE,
    components_cte,
    resolve_output_folder,
)
from skerry.operators import events, incremental
from skerry.operators.contraction import label_nodes
from skerry.operators.edges import filter_valid_edges
from skerry.plans.scratch import Scratch, store
from skerry.sources.keyed_table import KeyedTable
from skerry.sources.tables import read_table

_MERGED_CTE = f"""{EVENTS_CTE},
    deciding AS (
        FROM counted QUALIFY row_number() OVER (PARTITION BY src, dst ORDER BY event_ts DESC, event_id DESC) = 1),
    merged AS (
        SELECT src, dst, event_ts AS changed_at FROM deciding WHERE op = 'add'
        UNION
        SELECT src, dst, NULL FROM web_links ANTI JOIN deciding USING (src, dst)
        WHERE src IS NOT NULL AND dst IS NOT NULL)"""

_RELABELLED_CTE = f"""{_MERGED_CTE},
    changed AS (FROM merged WHERE src <> dst), {components_cte("relabelled", "changed")}"""


def _read_links_and_events(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, data_dir, "web_links"), read_table(
        spark, data_dir, "link_events"
    )


def _get_or_create_label_table(links: DataFrame, output: str | None) -> KeyedTable:
    """Return the label table in ``output``, initialising a new table with the component labels of ``links``."""
    spark = links.sparkSession
    table = KeyedTable(
        spark,
        f"{resolve_output_folder(spark, output, 'labels')}/labels",
        incremental.LABEL_SCHEMA,
        ["node"],
    )
    if table.version < 0:
        with Scratch(spark):
            table.merge(label_nodes(filter_valid_edges(links)).frame)
    return table


def _compute_labels_before_and_after(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    links, link_events = _read_links_and_events(spark, data_dir)
    updated_links = events.apply_latest_events(
        links, store(events.get_latest_events(link_events))
    )
    return (
        label_nodes(filter_valid_edges(links)).frame,
        label_nodes(filter_valid_edges(updated_links)).frame,
    )


def edge_table_merge(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Upsert the add and remove events into a stored link table and return the current links."""
    links, link_events = _read_links_and_events(spark, data_dir)
    table = KeyedTable(
        spark,
        f"{resolve_output_folder(spark, output, 'links')}/links",
        incremental.LINK_SCHEMA,
        ["src", "dst"],
    )
    if table.version < 0:
        table.merge(incremental.build_initial_links(links))
    table.merge(incremental.compute_link_upserts(table.read(), link_events))
    return table.read().where("is_present").selectExpr("src", "dst", "changed_at")


EDGE_TABLE_MERGE_SQL = f"WITH {_MERGED_CTE} FROM merged"


def components_incremental_add(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Incrementally update the stored labels using only the added links, and return the changed labels."""
    links, link_events = _read_links_and_events(spark, data_dir)
    table = _get_or_create_label_table(links, output)
    with Scratch(spark) as scratch:
        labels = table.read()
        relabelled_edges = incremental.relabel_endpoints(
            labels,
            scratch.store(
                events.filter_added_links(link_events).selectExpr("src", "dst")
            ),
        )
        changed_labels = scratch.keep(
            scratch.store(incremental.find_changed_labels(labels, relabelled_edges))
        )
    table.merge(changed_labels.frame)
    return changed_labels.frame


COMPONENTS_INCREMENTAL_ADD_SQL = f"""
    WITH RECURSIVE {LABELLED_GRAPH_CTE}, {EVENTS_CTE},
    grown AS (FROM simple UNION ALL SELECT src, dst FROM adds), {components_cte("relabelled", "grown")}
    SELECT node, labelled.component AS old_component, relabelled.component
    FROM relabelled LEFT JOIN labelled USING (node) WHERE labelled.component IS DISTINCT FROM relabelled.component"""


def components_after_changes(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Recompute the stored labels affected by add and remove events, which can split or merge components."""
    links, link_events = _read_links_and_events(spark, data_dir)
    table = _get_or_create_label_table(links, output)
    with Scratch(spark):
        table.merge(
            incremental.recompute_affected_labels(table.read(), links, link_events)
        )
    return table.read()


COMPONENTS_AFTER_CHANGES_SQL = (
    f"WITH RECURSIVE {_RELABELLED_CTE} SELECT node, component FROM relabelled"
)


def component_lineage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which components were split, merged, created or removed by the link events."""
    return incremental.compute_component_lineage(
        *_compute_labels_before_and_after(spark, data_dir)
    )


COMPONENT_LINEAGE_SQL = f"""
    WITH RECURSIVE {LABELLED_GRAPH_CTE}, {_RELABELLED_CTE},
    flows AS (
        SELECT labelled.component AS old_component, relabelled.component AS new_component, count(*) AS nodes
        FROM labelled FULL JOIN relabelled USING (node) GROUP BY ALL)
    SELECT *, old_component IS NOT NULL AND count(new_component) OVER (PARTITION BY old_component) > 1 AS was_split,
           new_component IS NOT NULL AND count(old_component) OVER (PARTITION BY new_component) > 1 AS was_merged
    FROM flows"""


def component_successors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each component after the link events to its predecessor, so that downstream keys can stay stable."""
    return incremental.match_component_predecessors(
        *_compute_labels_before_and_after(spark, data_dir)
    )


COMPONENT_SUCCESSORS_SQL = f"""
    WITH lineage AS MATERIALIZED (FROM ({COMPONENT_LINEAGE_SQL}) WHERE new_component IS NOT NULL),
    nominated AS (
        FROM lineage WHERE old_component IS NOT NULL
        QUALIFY row_number() OVER (PARTITION BY old_component ORDER BY nodes DESC, new_component) = 1),
    accepted AS (
        SELECT new_component, old_component AS predecessor, nodes AS shared FROM nominated
        QUALIFY row_number() OVER (PARTITION BY new_component ORDER BY nodes DESC, old_component) = 1)
    SELECT new_component AS component, CAST(sum(nodes) AS BIGINT) AS nodes, predecessor,
           coalesce(shared, 0) AS shared_nodes
    FROM lineage LEFT JOIN accepted USING (new_component) GROUP BY new_component, predecessor, shared"""


def component_growth_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the daily page count, component count and largest component size as links are added."""
    return events.compute_daily_growth(*_read_links_and_events(spark, data_dir))


COMPONENT_GROWTH_DAILY_SQL = f"""
    WITH RECURSIVE {SIMPLE_GRAPH_CTE}, {EVENTS_CTE},
    dated AS (SELECT src, dst, DATE '-infinity' AS event_day FROM simple UNION SELECT src, dst, event_day FROM adds),
    daily AS (FROM (SELECT DISTINCT event_day AS today FROM adds) JOIN dated ON event_day <= today),
    {components_cte("labelled", "daily", "today")},
    sizes AS (SELECT graph, count(*) AS size FROM labelled GROUP BY graph, component)
    SELECT graph AS event_day, CAST(sum(size) AS BIGINT) AS nodes, count(*) AS components, max(size) AS largest_size
    FROM sizes GROUP BY graph"""


def component_label_history(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write an SCD Type 2 history of each page's component in the graph of added links."""
    path = f"{resolve_output_folder(spark, output, 'label_history')}/history"
    with Scratch(spark):
        history = events.compute_daily_labels(
            read_table(spark, data_dir, "link_events")
        )
        history.write.parquet(path)
    return spark.read.schema(history.schema).parquet(path)


COMPONENT_LABEL_HISTORY_SQL = f"""
    WITH RECURSIVE {EVENTS_CTE},
    daily AS (FROM (SELECT DISTINCT event_day AS today FROM adds) JOIN adds ON event_day <= today),
    {components_cte("labelled", "daily", "today")}
    SELECT node, min(graph) AS valid_from, lead(min(graph)) OVER (PARTITION BY node ORDER BY min(graph)) AS valid_to,
           component
    FROM labelled GROUP BY node, component"""


def pair_first_connected(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the time at which the two pages of each probe first became connected."""
    probes = read_table(spark, data_dir, "pair_probes").toDF("pair_id", "src", "dst")
    connection_times = events.find_first_connection_times(
        *_read_links_and_events(spark, data_dir), probes
    )
    return connection_times.withColumnRenamed("pair_id", "probe_id")
