"""Community detection using label propagation."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from skerry.operators.edges import symmetrize
from skerry.plans.scratch import Scratch, StoredFrame
from skerry.plans.skew import RepeatedJoin


def run_label_propagation(
    edges: StoredFrame, iterations: int, *, has_hubs: bool = True
) -> StoredFrame:
    """Return ``(node, component)`` after ``iterations`` (at least one) rounds on the output of ``simple_edges``.

    Each node starts with its own id as its label. In each round, all nodes synchronously adopt the most
    frequent label among themselves and their neighbours, with ties going to the smallest. Votes are counted
    by partial aggregation, so a hub's neighbours are never shuffled to a single task. If ``has_hubs`` is
    false, votes are repartitioned by node instead, which saves a shuffle.
    """
    if iterations < 1:
        raise ValueError("At least one vote is needed")
    adjacency = symmetrize(edges.frame)
    with Scratch(edges.frame.sparkSession) as scratch, RepeatedJoin(
        adjacency, "nbr"
    ) as adjacency_join:
        # All labels are distinct in the first round, so the smallest wins.
        initial_labels = adjacency.groupBy("node").agg(
            expr("least(node, min(nbr)) AS component")
        )
        labels = scratch.store(initial_labels, edges)
        for _ in range(iterations - 1):
            labels = scratch.advance(
                labels, _update_labels_by_vote(adjacency_join, labels, has_hubs)
            )
        return scratch.keep(labels)


def _update_labels_by_vote(
    adjacency_join: RepeatedJoin, labels: StoredFrame, has_hubs: bool
) -> DataFrame:
    votes = (
        adjacency_join.join(labels.select("node AS nbr", "component"))
        .drop("nbr")
        .unionByName(labels.frame)
    )
    return (
        (votes if has_hubs else votes.repartition("node"))
        .groupBy("node", "component")
        .agg(expr("count(1) AS votes"))
        .groupBy("node")
        .agg(expr("min(struct(-votes, component)).component AS component"))
    )
