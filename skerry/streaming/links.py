"""Streaming jobs for edge ingestion and per-link and per-node aggregates."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, window
from pyspark.sql.streaming import DataStreamWriter

from skerry.operators.edges import symmetrize
from skerry.operators.events import filter_added_links, filter_valid_events
from skerry.sources.line_tables import find_malformed_lines, parse_edges
from skerry.streaming.base import StreamJob, UpsertJob


class EdgeIngest(StreamJob):
    """Append parsed edges to ``<folder>/edges`` and malformed lines to ``<folder>/quarantine``, exactly once."""

    def writers(self, feed: DataFrame) -> dict[str, DataStreamWriter]:
        outputs = {"edges": parse_edges(feed), "quarantine": find_malformed_lines(feed)}
        return {
            name: df.writeStream.format("parquet").option(
                "path", f"{self.folder}/{name}"
            )
            for name, df in outputs.items()
        }

    def result(self) -> DataFrame:
        schema = "line_id bigint, file_path string, src bigint, dst bigint"
        return self.spark.read.schema(schema).parquet(f"{self.folder}/edges")


class LinkState(UpsertJob):
    """Maintain the current state of every link that appears in a valid event."""

    schema = "src bigint, dst bigint, is_present boolean, first_ts timestamp, last_ts timestamp, event_count bigint"
    key = ("src", "dst")

    def transform(self, feed: DataFrame) -> DataFrame:
        return (
            filter_valid_events(feed)
            .dropDuplicates(["event_id"])
            .groupBy(*self.key)
            .agg(
                expr(
                    "max(struct(event_ts, event_id, op = 'add' AS is_add)).is_add AS is_present"
                ),
                expr("min(event_ts) AS first_ts"),
                expr("max(event_ts) AS last_ts"),
                expr("count(1) AS event_count"),
            )
        )


class NeighborState(UpsertJob):
    """Maintain each node's minimum neighbour id and distinct neighbour count."""

    schema = "node bigint, min_nbr bigint, degree bigint"
    key = ("node",)

    def transform(self, feed: DataFrame) -> DataFrame:
        # Deduplication state is keyed by both endpoints, so a hub's neighbours are spread across state store partitions.
        edges = (
            filter_added_links(feed)
            .selectExpr("least(src, dst) AS src", "greatest(src, dst) AS dst")
            .dropDuplicates()
        )
        return (
            symmetrize(edges)
            .groupBy("node")
            .agg(expr("min(nbr) AS min_nbr"), expr("count(1) AS degree"))
        )


class HubAlerts(UpsertJob):
    """Report nodes that at least ``min_sources`` distinct nodes link to within one sliding window."""

    schema = "window_start timestamp, node bigint, sources bigint"
    key = ("window_start", "node")

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        min_sources: int = 10,
        length: str = "1 hour",
        slide: str = "15 minutes",
    ):
        super().__init__(spark, folder)
        self.min_sources = min_sources
        self.length = length
        self.slide = slide

    def transform(self, feed: DataFrame) -> DataFrame:
        return (
            filter_added_links(feed)
            .select(window("event_ts", self.length, self.slide), "src", "dst")
            .selectExpr("window.start AS window_start", "dst AS node", "src")
            .dropDuplicates()
            .groupBy(*self.key)
            .agg(expr("count(1) AS sources"))
            .where(f"sources >= {self.min_sources}")
        )
