"""Train a match classifier on labelled record pairs and cluster records by the predicted matches."""

from __future__ import annotations

from pyspark.sql import DataFrame

from skerry.models.classifier import (
    PredictionResult,
    fit_and_score,
    train_test_split_exprs,
)
from skerry.operators.contraction import label_nodes
from skerry.operators.matching import usable_matches
from skerry.plans.skew import join_skewed

_FEATURE_COLUMNS = ("score", "name_sim", "place_sim", "same_contact")
_IS_MATCH = "probability >= 0.5"


def cluster_predicted_matches(matches: DataFrame) -> PredictionResult:
    """Return ``(match_id, probability, cluster_key)``. ``cluster_key`` is null for predicted non-matches."""
    features = {}
    for col_name in _FEATURE_COLUMNS:
        # Add a missing-value indicator with its own weight instead of imputing a value.
        value = f"nanvl(double({col_name}), NULL)"
        features[f"{col_name}_value"] = f"least(greatest({value}, 0), 1)"
        features[f"{col_name}_missing"] = f"{value} IS NULL"
    labelled = usable_matches(matches).selectExpr(
        "*", *train_test_split_exprs("match_id", "verdict")
    )
    scored = fit_and_score(labelled, features, "match_id", "src", "dst")

    clusters = label_nodes(scored.rows.where(_IS_MATCH))
    clustered = join_skewed(
        scored.rows, clusters.select("node AS src", "component"), "src", "left"
    )
    cluster_key = f"IF({_IS_MATCH}, component, NULL) AS cluster_key"
    return PredictionResult(
        clustered.selectExpr("match_id", "probability", cluster_key), scored.quality
    )
