"""Streaming jobs, each of which replays its full archived feed with intermediate stops and restarts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from skerry.jobs.common import (
    EVENTS_CTE,
    LABELLED_GRAPH_CTE,
    components_cte,
    resolve_output_folder,
)
from skerry.jobs.edge_files import EDGE_LINES_PARSE_SQL
from skerry.sources.tables import read_table
from skerry.streaming.base import StreamJob
from skerry.streaming.components import DailyComponents, LiveComponents, MergeAlerts
from skerry.streaming.links import EdgeIngest, HubAlerts, LinkState, NeighborState
from skerry.streaming.replay import replay


def _replay_events(job: StreamJob, data_dir: str) -> DataFrame:
    return replay(read_table(job.spark, data_dir, "link_events"), "event_id", job)


def stream_edge_ingest(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Parse a stream of edge-list lines, appending each exactly once to the edge table or the quarantine table."""
    job = EdgeIngest(spark, resolve_output_folder(spark, output, "edge_ingest"))
    return replay(read_table(spark, data_dir, "edge_lines"), "line_id", job)


STREAM_EDGE_INGEST_SQL = EDGE_LINES_PARSE_SQL


def stream_edge_state(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Maintain the latest state of each changed link, handling duplicate and out-of-order events."""
    return _replay_events(
        LinkState(spark, resolve_output_folder(spark, output, "link_state")), data_dir
    )


STREAM_EDGE_STATE_SQL = f"""
    WITH {EVENTS_CTE}
    SELECT src, dst, last(op ORDER BY event_ts, event_id) = 'add' AS is_present,
           min(event_ts) AS first_ts, max(event_ts) AS last_ts, count(*) AS event_count
    FROM counted GROUP BY src, dst"""


def stream_min_neighbor(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Incrementally update each page's minimum neighbour and degree as links are added."""
    return _replay_events(
        NeighborState(spark, resolve_output_folder(spark, output, "neighbor_state")),
        data_dir,
    )


STREAM_MIN_NEIGHBOR_SQL = f"""
    WITH {EVENTS_CTE}
    SELECT node, min(nbr) AS min_nbr, count(DISTINCT nbr) AS degree
    FROM (SELECT unnest([src, dst]) AS node, unnest([dst, src]) AS nbr FROM adds) GROUP BY node"""


def stream_hub_alerts(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Detect pages linked from at least ten distinct sources in a one-hour window that slides every 15 minutes."""
    return _replay_events(
        HubAlerts(spark, resolve_output_folder(spark, output, "hub_alerts")), data_dir
    )


STREAM_HUB_ALERTS_SQL = f"""
    WITH {EVENTS_CTE}
    SELECT to_timestamp((floor(epoch(event_ts) / 900) - back) * 900) AS window_start, dst AS node,
           count(DISTINCT src) AS sources
    FROM (SELECT *, unnest(range(4)) AS back FROM adds) GROUP BY ALL HAVING sources >= 10"""


def stream_components(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Incrementally update a table of component labels as links are added."""
    return _replay_events(
        LiveComponents(spark, resolve_output_folder(spark, output, "live_components")),
        data_dir,
    )


STREAM_COMPONENTS_SQL = f"""
    WITH RECURSIVE {EVENTS_CTE}, {components_cte("labelled", "adds")} SELECT node, component FROM labelled"""


def stream_window_components(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Compute the components formed by each day's added links, updating a day's results when late events arrive."""
    return _replay_events(
        DailyComponents(
            spark, resolve_output_folder(spark, output, "daily_components")
        ),
        data_dir,
    )


STREAM_WINDOW_COMPONENTS_SQL = f"""
    WITH RECURSIVE {EVENTS_CTE}, {components_cte("labelled", "adds", "event_day")}
    SELECT graph AS event_day, component, count(DISTINCT node) AS nodes, count(event_id) AS add_events
    FROM labelled LEFT JOIN adds ON adds.event_day = graph AND src = node GROUP BY graph, component"""


def stream_merge_alerts(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Raise an alert for every added link that joins two components of the crawl."""
    job = MergeAlerts(
        spark,
        resolve_output_folder(spark, output, "merge_alerts"),
        read_table(spark, data_dir, "web_links"),
    )
    return _replay_events(job, data_dir)


STREAM_MERGE_ALERTS_SQL = f"""
    WITH RECURSIVE {LABELLED_GRAPH_CTE}, {EVENTS_CTE},
    sized AS (SELECT *, count(*) OVER (PARTITION BY component) AS size FROM labelled)
    SELECT event_id, a.component AS src_component, b.component AS dst_component, least(a.size, b.size) AS smaller_size
    FROM adds JOIN sized a ON a.node = src JOIN sized b ON b.node = dst WHERE a.component <> b.component"""
