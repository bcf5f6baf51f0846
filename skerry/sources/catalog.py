"""Export and label graph catalogs. A catalog lists the graphs to process as ``{graph name: edge list path}``."""

from __future__ import annotations

import json
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from skerry.operators.components import drop_roots
from skerry.operators.contraction import label_nodes
from skerry.plans import files
from skerry.plans.scratch import Scratch, new_scratch_path
from skerry.sources.edge_lists import load_graphs
from skerry.sources.line_tables import export_files
from skerry.sources.tables import read_table


def export_catalog(spark: SparkSession, data_dir: str) -> dict[str, str]:
    """Export ``edge_lines`` as text files and map each graph in ``graph_catalog`` to its exported path.

    The files are owned by the enclosing ``Scratch``, which should exit as soon as they are loaded.
    """
    catalog = dict(read_table(spark, data_dir, "graph_catalog").collect())
    lines_df = read_table(spark, data_dir, "edge_lines")
    exported_paths = export_files(
        lines_df, catalog.values(), new_scratch_path(spark, "edge_lists")
    )
    return {name: exported_paths[file_path] for name, file_path in catalog.items()}


def label_catalog(
    spark: SparkSession, catalog: Mapping[str, str], output_dir: str
) -> DataFrame:
    """Label the components of all valid graphs in one job and return the saved ``(graph_name, node, component)``.

    The labels overwrite ``<output_dir>/labels``, partitioned by graph and excluding root nodes.
    ``<output_dir>/refused.json`` records why each invalid graph was rejected.
    """
    with Scratch(spark):
        graphs = load_graphs(spark, catalog)
        labels_df = drop_roots(label_nodes(graphs.edges.frame, by=["graph_name"]).frame)
        writer = labels_df.write.mode("overwrite").option(
            "partitionOverwriteMode", "static"
        )
        writer.partitionBy("graph_name").parquet(f"{output_dir}/labels")
    files.write_text(
        spark,
        f"{output_dir}/refused.json",
        json.dumps(graphs.refused, indent=2, sort_keys=True),
    )
    stored_df = spark.read.schema(labels_df.schema).parquet(f"{output_dir}/labels")
    # Spark reads an empty-string partition value back as null.
    return stored_df.selectExpr(
        "coalesce(graph_name, '') AS graph_name", "node", "component"
    )
