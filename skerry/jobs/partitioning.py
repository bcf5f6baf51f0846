"""Jobs that partition the crawl graph for independent processing."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from skerry.jobs.common import LABELLED_GRAPH_CTE, resolve_output_folder
from skerry.operators import partitioning
from skerry.operators.balanced_cut import balanced_cut
from skerry.operators.components import filter_largest_component
from skerry.operators.contraction import label_nodes
from skerry.operators.edges import filter_valid_edges
from skerry.plans.scratch import Scratch
from skerry.sources.edge_lists import write_edge_list
from skerry.sources.tables import read_table

SHARDS = 16
GIANT_PIECES = 8
SAMPLE_FRACTION = 0.25


def giant_component_extract(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the links of the largest component, unchanged, to a separate edge list."""
    edges = filter_largest_component(read_table(spark, data_dir, "web_links"))
    write_edge_list(
        edges,
        f"{resolve_output_folder(spark, output, 'giant_component')}/giant_component.txt",
    )
    return edges


GIANT_COMPONENT_EXTRACT_SQL = f"""
    WITH RECURSIVE {LABELLED_GRAPH_CTE},
    giant AS (SELECT component FROM labelled GROUP BY component ORDER BY count(*) DESC, component LIMIT 1),
    inside AS (SELECT node FROM labelled JOIN giant USING (component))
    SELECT src, dst FROM web_links WHERE src IN (FROM inside) AND dst IN (FROM inside)"""


def giant_component_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the largest component into eight equal-sized partitions with a small edge cut."""
    return balanced_cut(
        filter_largest_component(read_table(spark, data_dir, "web_links")), GIANT_PIECES
    )


def component_shards(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the edges to 16 balanced shards without splitting any component, and return the shard assignment."""
    path = f"{resolve_output_folder(spark, output, 'shards')}/edges"
    return partitioning.write_shards(
        read_table(spark, data_dir, "web_links"), path, SHARDS
    )


def dense_renumbering(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Assign consecutive page ids ordered by component, and write the id mapping and the renumbered edges."""
    folder = resolve_output_folder(spark, output, "renumbered")
    with Scratch(spark):
        mapping, edges = partitioning.assign_dense_ids(
            read_table(spark, data_dir, "web_links")
        )
        edges.write.parquet(f"{folder}/edges")
        mapping.write.parquet(f"{folder}/mapping")
    return spark.read.schema(mapping.schema).parquet(f"{folder}/mapping")


DENSE_RENUMBERING_SQL = f"""
    WITH RECURSIVE {LABELLED_GRAPH_CTE}
    SELECT node, component, dense_rank() OVER (ORDER BY component) - 1 AS component_no,
           row_number() OVER (ORDER BY component, node) - 1 AS dense_id
    FROM labelled"""


def component_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample 25% of the components, keeping all nodes of each sampled component."""
    labels = label_nodes(filter_valid_edges(read_table(spark, data_dir, "web_links")))
    return partitioning.sample_components(labels.frame, SAMPLE_FRACTION)
