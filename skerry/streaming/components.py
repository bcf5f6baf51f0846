"""Streaming jobs for connected components.

Each job materializes its micro-batch first, so that joins are planned from the batch's measured size and hot keys.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, date_from_unix_date, expr, lit

from skerry.operators.components import with_component_size
from skerry.operators.contraction import label_nodes
from skerry.operators.edges import join_node_attributes, filter_valid_edges
from skerry.operators.events import EVENT_DAY, filter_added_links
from skerry.operators.incremental import (
    LABEL_SCHEMA,
    find_changed_labels,
    relabel_endpoints,
    lookup_endpoint_rows,
)
from skerry.plans.frames import union_all
from skerry.plans.journal import Journal
from skerry.plans.scratch import Scratch, StoredFrame
from skerry.plans.skew import join_skewed
from skerry.sources.keyed_table import KeyedTable
from skerry.streaming.base import UpsertJob


class LiveComponents(UpsertJob):
    """Maintain each node's component label over all links added so far."""

    schema = LABEL_SCHEMA
    key = ("node",)

    def transform(self, feed: DataFrame) -> DataFrame:
        return filter_added_links(feed).selectExpr("src", "dst")

    def apply(self, batch: DataFrame, version: int) -> None:
        with Scratch(self.spark) as scratch:
            labels = self.table.read()
            self.table.merge(
                find_changed_labels(
                    labels, relabel_endpoints(labels, scratch.store(batch))
                ),
                version,
            )


class DailyComponents(UpsertJob):
    """Maintain connected components separately for the links added on each UTC day.

    The job's table holds each day's node labels. The result is a summary table with one row per day and
    component. A batch upserts only the summary rows that it changes, which may span several days.
    """

    schema = f"event_day date, {LABEL_SCHEMA}"
    key = ("event_day", "node")

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        schema = "event_day date, component bigint, nodes bigint, add_events bigint"
        self.summary = KeyedTable(
            spark, f"{folder}/summary", schema, ("event_day", "component")
        )

    def transform(self, feed: DataFrame) -> DataFrame:
        return (
            filter_added_links(feed)
            .dropDuplicates(["event_id"])
            .selectExpr(EVENT_DAY, "src", "dst")
        )

    def apply(self, batch: DataFrame, version: int) -> None:
        with Scratch(self.spark) as scratch:
            added_links = scratch.store(batch, first_day="min(unix_date(event_day))")
            # Parquet statistics let the scans skip the days before the batch's earliest event.
            day_filter = col("event_day") >= date_from_unix_date(
                lit(added_links.metrics["first_day"])
            )
            labels = self.table.read().where(day_filter)
            endpoints = relabel_endpoints(labels, added_links, by=["event_day"])
            if self.summary.version < version:
                self.summary.merge(
                    _compute_summary_changes(
                        self.summary.read().where(day_filter), added_links, endpoints
                    ),
                    version,
                )
            self.table.merge(
                find_changed_labels(labels, endpoints, by=["event_day"]), version
            )

    def result(self) -> DataFrame:
        return self.summary.read()


def _compute_summary_changes(
    summary: DataFrame, added_links: StoredFrame, endpoints: StoredFrame
) -> DataFrame:
    component_mapping = endpoints.view(endpoints.frame.drop("node").distinct())
    # Move each affected component's counts to its new label (possibly unchanged) and emit zeros for the old one.
    transferred_counts = (
        summary.withColumnRenamed("component", "old_component")
        .join(component_mapping.lookup(), ["event_day", "old_component"])
        .selectExpr(
            "event_day",
            "stack(2, component, nodes, add_events, old_component, 0L, 0L) AS (component, nodes, add_events)",
        )
    )
    new_nodes = endpoints.frame.where("old_component IS NULL")
    new_events = join_skewed(
        added_links.frame,
        endpoints.select("event_day", "node AS src", "component"),
        ["event_day", "src"],
    )
    partial_counts = [
        transferred_counts,
        new_nodes.selectExpr(
            "event_day", "component", "1L AS nodes", "0L AS add_events"
        ),
        new_events.selectExpr(
            "event_day", "component", "0L AS nodes", "1L AS add_events"
        ),
    ]
    return (
        union_all(partial_counts)
        .groupBy("event_day", "component")
        .agg(expr("sum(nodes) AS nodes"), expr("sum(add_events) AS add_events"))
        .selectExpr("*", "nodes = 0 AS deleted")
    )


class MergeAlerts(UpsertJob):
    """Emit one alert for each added link between two different components of a static graph.

    ``links`` is labelled once, when the job's folder is first used. The stream is stateless: redelivered
    events are deduplicated against the stored alerts.
    """

    schema = "event_id bigint, src_component bigint, dst_component bigint, smaller_size bigint"
    key = ("event_id",)

    def __init__(self, spark: SparkSession, folder: str, links: DataFrame):
        super().__init__(spark, folder)
        journal = Journal(spark, f"{folder}/labels")
        if not journal.numbers:
            with Scratch(spark):
                journal.commit(
                    0, with_component_size(label_nodes(filter_valid_edges(links)))
                )
        self.labels = journal.load(0)

    def transform(self, feed: DataFrame) -> DataFrame:
        return filter_added_links(feed).selectExpr("event_id", "src", "dst")

    def apply(self, batch: DataFrame, version: int) -> None:
        with Scratch(self.spark) as scratch:
            added_links = scratch.store(batch.distinct())
            existing_alerts = self.table.read().join(
                added_links.lookup("event_id"), "event_id", "left_semi"
            )
            labels = (
                self.labels
                if self.labels.is_small
                else lookup_endpoint_rows(self.labels.frame, added_links)
            )
            alerts = (
                join_node_attributes(
                    added_links.frame, labels, "component", "component_size"
                )
                .where("src_component <> dst_component")
                .join(
                    added_links.view(existing_alerts).lookup("event_id"),
                    "event_id",
                    "left_anti",
                )
                .selectExpr(
                    "*", "least(src_component_size, dst_component_size) AS smaller_size"
                )
            )
            self.table.merge(alerts, version)
