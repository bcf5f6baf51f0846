"""Entity resolution jobs on ``record_matches``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from skerry.jobs.common import components_cte, resolve_output_folder
from skerry.models.matches import cluster_predicted_matches
from skerry.operators import matching
from skerry.sources.tables import read_table

THRESHOLD_PERCENTAGES = (50, 60, 70, 80, 90)

_USABLE_CTE = """
    usable AS (
        SELECT *, left_key AS src, right_key AS dst FROM record_matches
        WHERE left_key NOT IN ('', 'unknown') AND right_key NOT IN ('', 'unknown'))"""

_CLUSTERS_CTE = f"""{_USABLE_CTE},
    accepted AS (FROM usable WHERE verdict OR (verdict IS NULL AND score >= 0.8 AND NOT isnan(score))),
    {components_cte("labelled", "accepted")},
    clusters AS (
        SELECT node AS record_key, coalesce(component, node) AS cluster_key,
               count(*) OVER (PARTITION BY coalesce(component, node)) AS cluster_size
        FROM (SELECT DISTINCT unnest([src, dst]) AS node FROM usable) LEFT JOIN labelled USING (node))"""


def match_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each record to a cluster using the transitive closure of the accepted matches."""
    return matching.resolve_entities(read_table(spark, data_dir, "record_matches"))


MATCH_CLUSTERS_SQL = f"WITH RECURSIVE {_CLUSTERS_CTE} FROM clusters"


def match_cluster_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find manually rejected pairs that other matches transitively place in the same cluster."""
    return matching.find_conflicts(read_table(spark, data_dir, "record_matches"))


MATCH_CLUSTER_CONFLICTS_SQL = f"""
    WITH RECURSIVE {_CLUSTERS_CTE}
    SELECT match_id, left_key, right_key, a.cluster_key, a.cluster_size
    FROM usable JOIN clusters a ON a.record_key = left_key JOIN clusters b ON b.record_key = right_key
    WHERE NOT verdict AND left_key <> right_key AND a.cluster_key = b.cluster_key"""


def match_conflict_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the highest score threshold at which other matches still connect each manually rejected pair."""
    return matching.score_conflicts(read_table(spark, data_dir, "record_matches"))


def match_threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report cluster statistics and agreement with the manual verdicts at each score threshold."""
    return matching.sweep_thresholds(
        read_table(spark, data_dir, "record_matches"), THRESHOLD_PERCENTAGES
    )


MATCH_THRESHOLD_SWEEP_SQL = f"""
    WITH RECURSIVE {_USABLE_CTE}, thresholds AS (SELECT unnest({list(THRESHOLD_PERCENTAGES)}) AS graph),
    linked AS (FROM thresholds JOIN usable ON score >= graph / 100 WHERE src <> dst AND NOT isnan(score)),
    {components_cte("labelled", "linked", "graph")},
    sizes AS (SELECT graph, count(*) AS size FROM labelled GROUP BY graph, component),
    joined AS (
        SELECT a.graph, verdict FROM usable JOIN labelled a ON a.node = src JOIN labelled b ON b.node = dst
        WHERE src <> dst AND a.graph = b.graph AND a.component = b.component)
    SELECT t.graph AS threshold_pct, count(size) AS clusters, CAST(coalesce(sum(size), 0) AS BIGINT) AS clustered_keys,
           coalesce(max(size), 0) AS largest_size,
           (SELECT count(*) FROM joined j WHERE j.graph = t.graph AND verdict) AS true_joined,
           (SELECT count(*) FROM joined j WHERE j.graph = t.graph AND NOT verdict) AS false_joined
    FROM thresholds t LEFT JOIN sizes USING (graph) GROUP BY t.graph"""


def match_spanning_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the maximum spanning forest of the matches, which preserves the clusters at every score threshold."""
    return matching.find_strongest_matches(
        read_table(spark, data_dir, "record_matches")
    )


def match_model_clusters(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Train a match classifier on the verdicts, cluster the predicted matches and write the model's quality metrics."""
    prediction = cluster_predicted_matches(
        read_table(spark, data_dir, "record_matches")
    )
    prediction.write_quality(resolve_output_folder(spark, output, "match_model"))
    return prediction.rows
