"""Apply a change feed of link events ``(event_id, event_ts, op, src, dst)`` and track the graph over time.

Events may arrive late or more than once. Rows with the same ``event_id`` are duplicates.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from skerry.operators.contraction import label_nodes
from skerry.operators.edges import (
    join_node_attributes,
    contract_edges,
    filter_valid_edges,
)
from skerry.operators.history import compute_growth_stats, compute_label_history
from skerry.operators.spanning import find_bottleneck_weights
from skerry.plans.scratch import StoredFrame, store
from skerry.plans.skew import join_skewed

# The UTC date of an event, regardless of the session time zone.
EVENT_DAY = (
    "date_from_unix_date(int(floor(unix_seconds(event_ts) / 86400))) AS event_day"
)


def filter_valid_events(events: DataFrame) -> DataFrame:
    """Return the add and remove events that have no null in a required column."""
    return events.where("op IN ('add', 'remove')").dropna(
        subset=["event_id", "event_ts", "src", "dst"]
    )


def filter_added_links(events: DataFrame) -> DataFrame:
    """Return the valid add events, excluding self-loops."""
    return filter_valid_edges(filter_valid_events(events).where("op = 'add'"))


def get_latest_events(events: DataFrame) -> DataFrame:
    """Return each link's latest event, by timestamp then id, as ``(src, dst, is_present, changed_at, event_id)``."""
    latest = expr("max(struct(event_ts, event_id, op = 'add' AS is_present)) AS latest")
    return (
        filter_valid_events(events)
        .groupBy("src", "dst")
        .agg(latest)
        .selectExpr(
            "src",
            "dst",
            "latest.is_present",
            "latest.event_ts AS changed_at",
            "latest.event_id",
        )
    )


def apply_latest_events(links: DataFrame, latest_events: StoredFrame) -> DataFrame:
    """Upsert or delete links using the output of ``get_latest_events``. Unchanged links keep their duplicates."""
    unchanged = join_skewed(
        links.selectExpr("src", "dst"),
        latest_events.select("src", "dst"),
        ["src", "dst"],
        "left_anti",
    )
    return unchanged.unionByName(
        latest_events.frame.where("is_present").selectExpr("src", "dst")
    )


def compute_daily_growth(links: DataFrame, events: DataFrame) -> DataFrame:
    """Return ``(event_day, nodes, components, largest_size)`` as of the end of each day with add events."""
    days, added_links = _assign_daily_stages(events)
    history = compute_label_history(
        added_links.unionByName(links.selectExpr("src", "dst", "0 AS stage")), days.rows
    )
    daily_stats = compute_growth_stats(history.frame, days.rows).join(
        days.lookup(), "stage"
    )
    return daily_stats.selectExpr("event_day", "nodes", "components", "largest_size")


def compute_daily_labels(events: DataFrame) -> DataFrame:
    """Return the label history ``(node, valid_from, valid_to, component)``, replaying adds on an empty graph."""
    days, added_links = _assign_daily_stages(events)
    daily_labels = join_skewed(
        compute_label_history(added_links, days.rows).frame, days, "stage"
    )
    valid_to = "lead(event_day) OVER (PARTITION BY node ORDER BY event_day) AS valid_to"
    return daily_labels.selectExpr(
        "node", "event_day AS valid_from", valid_to, "component"
    )


def _assign_daily_stages(events: DataFrame) -> tuple[StoredFrame, DataFrame]:
    """Return the days with add events, numbered from 1 as ``stage``, and the added links as ``(src, dst, stage)``."""
    added_links = filter_added_links(events).selectExpr("src", "dst", EVENT_DAY)
    distinct_days = added_links.selectExpr("event_day").distinct()
    days = store(
        distinct_days.selectExpr(
            "event_day", "row_number() OVER (ORDER BY event_day) AS stage"
        )
    )
    return days, join_skewed(added_links, days, "event_day").drop("event_day")


def find_first_connection_times(
    links: DataFrame, events: DataFrame, pairs: DataFrame
) -> DataFrame:
    """Find when each ``(pair_id, src, dst)`` first becomes connected as add events are applied to ``links``.

    Returns ``(pair_id, status, connected_at)``, where ``status`` is ``invalid`` (a null node), ``already``,
    ``later`` or ``never``.
    """
    labels = label_nodes(links)
    component_pairs = store(
        join_node_attributes(pairs, labels, "component", how="left").selectExpr(
            "pair_id",
            "coalesce(src_component, src) AS src",
            "coalesce(dst_component, dst) AS dst",
        )
    ).frame
    connection_times = find_bottleneck_weights(
        contract_edges(filter_added_links(events), labels, "event_ts AS weight"),
        component_pairs,
    )
    status = """CASE WHEN src IS NULL OR dst IS NULL THEN 'invalid'
                     WHEN src = dst THEN 'already'
                     WHEN weight IS NOT NULL THEN 'later'
                     ELSE 'never' END AS status"""
    return component_pairs.join(connection_times, "pair_id", "left").selectExpr(
        "pair_id", status, "weight AS connected_at"
    )
