"""Entity resolution over scored record pairs ``(match_id, left_key, right_key, score, verdict)``.

``verdict`` is the manual review decision for a pair, or null if the pair has not been reviewed.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from skerry.operators.components import label_with_nodes, with_component_size
from skerry.operators.contraction import label_nodes
from skerry.operators.edges import join_node_attributes, filter_valid_edges, symmetrize
from skerry.operators.history import (
    find_first_connected_stage,
    compute_growth_stats,
    compute_label_history,
)
from skerry.operators.spanning import find_bottleneck_weights, minimum_spanning_forest
from skerry.plans.scratch import store

# Sentinel keys that mean "no record" and would otherwise link unrelated records.
PLACEHOLDER_KEYS = ("", "unknown")
MIN_SCORE = 0.8

# Spark sorts NaN above every number, so it must be excluded explicitly.
_HAS_SCORE = "score IS NOT NULL AND NOT isnan(score)"


def usable_matches(matches: DataFrame) -> DataFrame:
    """Drop rows with a null or placeholder key, and copy the keys to ``src`` and ``dst``."""
    has_valid_keys = ~col("left_key").isin(*PLACEHOLDER_KEYS) & ~col("right_key").isin(
        *PLACEHOLDER_KEYS
    )
    return matches.where(has_valid_keys).selectExpr(
        "*", "left_key AS src", "right_key AS dst"
    )


def _is_accepted_expr(min_score: float) -> str:
    return f"coalesce(verdict, {_HAS_SCORE} AND score >= {min_score}D)"


def resolve_entities(matches: DataFrame, min_score: float = MIN_SCORE) -> DataFrame:
    """Return ``(record_key, cluster_key, cluster_size)`` for every record. A verdict overrides the score."""
    valid_matches = usable_matches(matches)
    unaccepted_endpoints = symmetrize(
        valid_matches.where(f"NOT {_is_accepted_expr(min_score)}")
    )
    labels = label_with_nodes(
        valid_matches.where(_is_accepted_expr(min_score)), unaccepted_endpoints
    )
    return with_component_size(labels).toDF("record_key", "cluster_key", "cluster_size")


def find_conflicts(matches: DataFrame, min_score: float = MIN_SCORE) -> DataFrame:
    """Return the rejected pairs whose records still share a cluster, with that cluster's key and size."""
    valid_matches = filter_valid_edges(usable_matches(matches))
    labels = label_nodes(valid_matches.where(_is_accepted_expr(min_score)))
    clusters = store(with_component_size(labels), labels)
    return (
        join_node_attributes(
            valid_matches.where("NOT verdict"), clusters, "component", "component_size"
        )
        .where("src_component = dst_component")
        .selectExpr(
            "match_id",
            "left_key",
            "right_key",
            "src_component AS cluster_key",
            "src_component_size AS cluster_size",
        )
    )


def score_conflicts(matches: DataFrame) -> DataFrame:
    """Return ``(match_id, left_key, right_key, joined_at)`` for rejected pairs that are transitively connected.

    ``joined_at`` is the bottleneck score: the highest minimum score over all paths of non-rejected matches
    between the two records. Only a threshold above it keeps them in separate clusters.
    """
    valid_matches = usable_matches(matches)
    rejected = valid_matches.where("NOT verdict").withColumn("pair_id", col("match_id"))
    weighted_edges = valid_matches.where(
        f"{_HAS_SCORE} AND NOT verdict <=> false"
    ).selectExpr("src", "dst", "0 - score AS weight")
    conflicts = rejected.join(
        find_bottleneck_weights(
            weighted_edges, rejected.selectExpr("pair_id", "src", "dst")
        ),
        "pair_id",
    )
    return conflicts.selectExpr(
        "match_id", "left_key", "right_key", "0 - weight AS joined_at"
    )


def sweep_thresholds(matches: DataFrame, percentages: Sequence[int]) -> DataFrame:
    """Return cluster statistics and the number of connected accepted and rejected pairs for each score threshold.

    Lowering the threshold only adds edges, so all thresholds are labelled as stages of one growing graph.
    """
    valid_matches = filter_valid_edges(usable_matches(matches))
    thresholds = sorted(set(percentages), reverse=True)
    last_stage = len(thresholds) - 1
    stage_expr = " + ".join(
        f"int(score < {percentage / 100}D)" for percentage in thresholds
    )
    history = compute_label_history(
        valid_matches.where(_HAS_SCORE).selectExpr(
            "src", "dst", f"{stage_expr} AS stage"
        ),
        last_stage,
    )

    reviewed = valid_matches.where("verdict IS NOT NULL").selectExpr(
        "struct(match_id, verdict) AS pair_id", "src", "dst"
    )
    connected_counts = (
        find_first_connected_stage(history, reviewed)
        .groupBy("stage")
        .agg(
            expr("count_if(pair_id.verdict) AS accepted"),
            expr("count_if(NOT pair_id.verdict) AS rejected"),
        )
    )
    return (
        compute_growth_stats(history.frame, last_stage)
        .join(connected_counts, "stage", "left")
        .selectExpr(
            f"array({', '.join(map(str, thresholds))})[stage] AS threshold_pct",
            "components AS clusters",
            "nodes AS clustered_keys",
            "largest_size",
            "coalesce(sum(accepted) OVER (ORDER BY stage), 0) AS true_joined",
            "coalesce(sum(rejected) OVER (ORDER BY stage), 0) AS false_joined",
        )
    )


def find_strongest_matches(matches: DataFrame) -> DataFrame:
    """Return the maximum spanning forest by score, breaking ties by the smaller ``match_id``."""
    scored = usable_matches(matches).where(_HAS_SCORE)
    forest = minimum_spanning_forest(
        scored.selectExpr("src", "dst", "struct(0 - score AS cost, match_id) AS weight")
    )
    forest_matches = scored.join(
        forest.lookup("weight.match_id"), "match_id", "left_semi"
    )
    return forest_matches.selectExpr("match_id", "left_key", "right_key", "score")
