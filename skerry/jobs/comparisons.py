"""Benchmark jobs for the connected-components labelling methods."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from skerry import comparison
from skerry.jobs.common import (
    ADJACENCY_CTE,
    VALID_GRAPHS_CTE,
    components_cte,
    resolve_output_folder,
    trace_cte,
)
from skerry.jobs.components import COMPONENT_COUNT_SQL
from skerry.plans.frames import create_local_df
from skerry.plans.scratch import Scratch, store
from skerry.sources.catalog import export_catalog
from skerry.sources.tables import read_table

_OUTCOMES_CTE = f"""{VALID_GRAPHS_CTE}, {components_cte("labelled", "sound_edges", "graph_name")},
    outcomes AS (
        SELECT graph_name AS graph, unnest({list(comparison.COMPARED_METHODS)}) AS method,
               if(graph_name IN (SELECT graph_name FROM sound), 'Success', 'Failed') AS status,
               if(graph_name IN (SELECT graph_name FROM sound),
                  (SELECT count(DISTINCT component) FROM labelled l WHERE l.graph = graph_name AND component < node),
                  NULL) AS components
        FROM graph_catalog)"""


def component_run_summary(
    spark: SparkSession, data_dir: str, method: str = "optimised"
) -> DataFrame:
    """Label ``web_links`` with one method and report status, elapsed seconds, and iteration and component counts."""
    graph_name, records = "web_links", []
    comparison.run_methods_on_graph(
        spark,
        graph_name,
        lambda: store(read_table(spark, data_dir, graph_name)),
        [method],
        records.append,
    )
    return create_local_df(spark, records, comparison.RECORD_SCHEMA)


# Omits the timing column.
COMPONENT_RUN_SUMMARY_SQL = f"""
    WITH RECURSIVE {ADJACENCY_CTE}, {trace_cte("complete")}
    SELECT 'web_links' AS graph, 'optimised' AS method, 'Success' AS status,
           (SELECT coalesce(max(iteration), 1) FROM trace) AS iterations, components
    FROM ({COMPONENT_COUNT_SQL})"""


def method_comparison(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Benchmark each propagation method on each edge list in the catalog and write the results as CSV."""
    folder = resolve_output_folder(spark, output, "comparison")
    with Scratch(spark):
        graph_loaders = comparison.build_edge_list_loaders(
            spark, export_catalog(spark, data_dir)
        )
        return comparison.compare_methods(spark, graph_loaders, folder)


# Omits the timing column.
METHOD_COMPARISON_SQL = f"""
    WITH RECURSIVE {_OUTCOMES_CTE}, {trace_cte("sound_edges", "graph_name")},
    lengths AS (SELECT graph, max(iteration) AS last_iteration FROM trace GROUP BY graph)
    SELECT graph, method, status, if(status = 'Success', coalesce(last_iteration, 1), NULL) AS iterations, components
    FROM outcomes LEFT JOIN lengths USING (graph)"""


def method_comparison_resume(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Benchmark the methods in two attempts: stop after half of the graphs, then resume to completion."""
    folder = resolve_output_folder(spark, output, "resumable_comparison")
    with Scratch(spark):
        graph_loaders = comparison.build_edge_list_loaders(
            spark, export_catalog(spark, data_dir)
        )
        comparison.resume_comparison(
            spark, graph_loaders, folder, max_graphs=len(graph_loaders) // 2
        )
        records = comparison.resume_comparison(spark, graph_loaders, folder)
    return records.selectExpr("graph", "method", "attempt", "status", "components")


METHOD_COMPARISON_RESUME_SQL = f"""
    WITH RECURSIVE {_OUTCOMES_CTE}
    SELECT graph, method,
           if(dense_rank() OVER (ORDER BY graph) <= (SELECT count(*) // 2 FROM graph_catalog), 1, 2) AS attempt,
           status, components
    FROM outcomes"""


def synthetic_graph_sweep(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Generate the graphs in ``graph_specs``, write them as edge lists and benchmark the methods on them."""
    folder = resolve_output_folder(spark, output, "sweep")
    specs = [
        comparison.GraphRequest(*row)
        for row in read_table(spark, data_dir, "graph_specs").collect()
    ]
    return comparison.compare_methods(
        spark, comparison.build_synthetic_loaders(spark, specs, folder), folder
    )
