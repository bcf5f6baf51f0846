"""Train a spam classifier on hand-labelled pages, using link, host and connected component features."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from skerry.models.classifier import (
    PredictionResult,
    fit_and_score,
    train_test_split_exprs,
)
from skerry.operators.components import label_with_nodes
from skerry.operators.edges import deduplicate_edges, filter_valid_edges, symmetrize
from skerry.plans.scratch import StoredFrame, store
from skerry.plans.skew import join_skewed

# Pseudo-count used to smooth a group's spam rate towards the global rate.
_PRIOR_WEIGHT = 2

# Expressions summed over the pages of a host, a component, or a node's in- or out-neighbours.
_TOTAL_EXPRS = {"size": "1", "spam": "spam", "known": "known"}


def score_pages(pages: DataFrame, links: DataFrame) -> PredictionResult:
    """Return ``(node_id, component_size, probability)`` for every page.

    To avoid target leakage, a page's features use only the training labels of other pages (leave-one-out),
    so they are the same whether or not the page itself is labelled.
    """
    page_nodes = pages.selectExpr(
        "node_id AS node",
        "lower(host) AS host",
        "page_bytes",
        "true AS is_listed",
        *train_test_split_exprs("node_id", "is_spam"),
    )
    components = label_with_nodes(filter_valid_edges(links), page_nodes)
    nodes = store(
        components.frame.join(page_nodes, "node", "left").selectExpr(
            "*",
            "int(training_label <=> true) AS spam",
            "int(training_label IS NOT NULL) AS known",
        ),
        spam="count_if(training_label)",
        known="count(training_label)",
    )
    enriched = (
        join_skewed(
            nodes.frame.where("is_listed"),
            _aggregate_by_group(nodes, "component"),
            "component",
        )
        .transform(
            join_skewed,
            _aggregate_by_group(nodes, "host"),
            "host",
            "left",
            keys_from=nodes.frame,
        )
        .join(_aggregate_neighbors(nodes, links), "node", "left")
    )
    spam_rate = (nodes.metrics["spam"] + 1) / (nodes.metrics["known"] + 2)
    prediction = fit_and_score(
        enriched, _feature_exprs(spam_rate), "node", "component_size"
    )
    return PredictionResult(
        prediction.rows.withColumnRenamed("node", "node_id"), prediction.quality
    )


def _feature_exprs(spam_rate: float) -> dict[str, str]:
    def log_odds(spam_count: str, label_count: str) -> str:
        prior_spam = _PRIOR_WEIGHT * spam_rate
        prior_ham = _PRIOR_WEIGHT * (1 - spam_rate)
        return f"ln((coalesce({spam_count}, 0) + {prior_spam}D) / (coalesce(({label_count}) - ({spam_count}), 0) + {prior_ham}D))"

    return {
        "host_odds": log_odds("host_spam - spam", "host_known - known"),
        "component_odds": log_odds("component_spam - spam", "component_known - known"),
        "in_odds": log_odds("in_spam", "in_known"),
        "out_odds": log_odds("out_spam", "out_known"),
        "log_in_degree": "log1p(coalesce(in_size, 0))",
        "log_out_degree": "log1p(coalesce(out_size, 0))",
        "log_component_size": "ln(component_size)",
        "log_host_size": "ln(coalesce(host_size, 1))",
        "log_bytes": "log1p(greatest(page_bytes, 0))",
        "bytes_missing": "coalesce(page_bytes <= 0, true)",
    }


def _aggregate_by_group(nodes: StoredFrame, group_col: str) -> StoredFrame:
    agg_exprs = [
        expr(f"sum({value}) AS {group_col}_{name}")
        for name, value in _TOTAL_EXPRS.items()
    ]
    return store(nodes.frame.groupBy(group_col).agg(*agg_exprs), nodes)


def _aggregate_neighbors(nodes: StoredFrame, links: DataFrame) -> DataFrame:
    agg_exprs = [
        expr(f"sum(IF(side = '{direction}', {value}, 0)) AS {direction}_{name}")
        for direction in ("in", "out")
        for name, value in _TOTAL_EXPRS.items()
    ]
    labelled = nodes.where("known = 1", nodes.metrics["known"]).select(
        "node AS nbr", "spam", "known"
    )
    return (
        deduplicate_edges(filter_valid_edges(links))
        .selectExpr("stack(2, src, dst, 'out', dst, src, 'in') AS (node, nbr, side)")
        .transform(join_skewed, labelled, "nbr", "left", keys_from=symmetrize(links))
        .groupBy("node")
        .agg(*agg_exprs)
    )
