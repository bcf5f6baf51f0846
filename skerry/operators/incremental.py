"""Compute incremental updates to stored edge and label tables without a full rebuild."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from skerry.operators.contraction import label_nodes
from skerry.operators.edges import (
    contract_edges,
    deduplicate_edges,
    filter_valid_edges,
    symmetrize,
)
from skerry.operators.events import apply_latest_events, get_latest_events
from skerry.plans.scratch import Scratch, StoredFrame, store
from skerry.plans.skew import join_skewed

LABEL_SCHEMA = "node bigint, component bigint"

# Removed links are kept as tombstones, so that an older, late-arriving add event cannot restore them.
LINK_SCHEMA = (
    "src bigint, dst bigint, is_present boolean, changed_at timestamp, event_id bigint"
)


def build_initial_links(edges: DataFrame) -> DataFrame:
    """Return the deduplicated edges as ``LINK_SCHEMA`` rows with no event applied."""
    default_exprs = (
        "true AS is_present",
        "timestamp(NULL) AS changed_at",
        "bigint(NULL) AS event_id",
    )
    return deduplicate_edges(edges).selectExpr("*", *default_exprs)


def compute_link_upserts(links: DataFrame, events: DataFrame) -> DataFrame:
    """Return the upserts for a ``LINK_SCHEMA`` table: each link's latest event, if newer than the stored one."""
    stored = links.where("event_id IS NOT NULL").selectExpr(
        "src", "dst", "struct(changed_at, event_id) AS applied"
    )
    candidates = get_latest_events(events).join(stored, ["src", "dst"], "left")
    return candidates.where(
        "applied IS NULL OR struct(changed_at, event_id) > applied"
    ).drop("applied")


def _distinct_endpoints(edges: StoredFrame, by: Sequence[str] = ()) -> StoredFrame:
    return edges.view(
        symmetrize(edges.frame, *by).selectExpr(*by, "node").distinct(), 2 * edges.rows
    )


def lookup_endpoint_rows(
    nodes: DataFrame, edges: StoredFrame, by: Sequence[str] = ()
) -> StoredFrame:
    """Filter a large per-node table to the endpoints of ``edges``. It is shuffled only if there are many edges."""
    return store(
        nodes.join(_distinct_endpoints(edges, by).lookup(), [*by, "node"], "left_semi"),
        edges,
    )


def relabel_endpoints(
    labels: DataFrame, new_edges: StoredFrame, by: Sequence[str] = ()
) -> StoredFrame:
    """Return ``(*by, node, old_component, component)`` for the endpoints of new edges between different nodes.

    Only the contracted graph of the affected components is labelled. ``old_component`` is null for a new node.
    """
    with Scratch(labels.sparkSession) as scratch:
        key_cols = [*by, "node"]
        old_labels = lookup_endpoint_rows(labels, new_edges, by)
        merged_labels = label_nodes(
            contract_edges(new_edges.frame, old_labels, by=by), by, like=new_edges
        )
        relabelled = (
            _distinct_endpoints(new_edges, by)
            .frame.join(
                old_labels.lookup(*key_cols, "component AS old_component"),
                key_cols,
                "left",
            )
            .selectExpr("*", "coalesce(old_component, node) AS unit")
            .transform(
                join_skewed,
                merged_labels.select(*by, "node AS unit", "component"),
                [*by, "unit"],
                "left",
            )
            .selectExpr(
                *key_cols, "old_component", "coalesce(component, unit) AS component"
            )
        )
        return scratch.keep(scratch.store(relabelled, new_edges))


def find_changed_labels(
    labels: DataFrame, endpoints: StoredFrame, by: Sequence[str] = ()
) -> DataFrame:
    """Expand a ``relabel_endpoints`` result to exactly the nodes that are new or whose label changes."""
    merges = endpoints.frame.where("old_component <> component").drop("node").distinct()
    mapping = endpoints.view(merges) if endpoints.is_small else store(merges)
    relabelled = join_skewed(
        labels.withColumnRenamed("component", "old_component"),
        mapping,
        [*by, "old_component"],
    )
    return endpoints.frame.where("old_component IS NULL").unionByName(relabelled)


def recompute_affected_labels(
    labels: DataFrame, links: DataFrame, events: DataFrame
) -> DataFrame:
    """Return the changes ``(node, component, deleted)`` that add and remove events make to the ``labels`` of ``links``.

    Only components that lose an edge are recomputed. Added edges are then applied incrementally, which
    affects only the components they connect.
    """
    with Scratch(labels.sparkSession) as scratch:
        latest_events = scratch.store(get_latest_events(filter_valid_edges(events)))
        removed = _find_removed_edges(links, latest_events)
        affected = scratch.store(
            lookup_endpoint_rows(labels, removed).frame.select("component").distinct(),
            removed,
        )
        split_labels, current_labels = labels.limit(0), labels
        if affected.rows:
            old_labels = scratch.store(
                join_skewed(labels, affected, "component", "left_semi")
            )
            affected_edges = join_skewed(
                _to_undirected(links),
                old_labels.select("node AS src"),
                "src",
                "left_semi",
            )
            new_labels = label_nodes(
                join_skewed(
                    affected_edges,
                    removed,
                    ["src", "dst"],
                    "left_anti",
                    keys_from=_to_undirected(links),
                )
            )
            split_labels = old_labels.frame.select("node").join(
                new_labels.lookup(), "node", "left"
            )
            current_labels = join_skewed(
                labels, affected, "component", "left_anti"
            ).unionByName(new_labels.frame)
        merged_labels = find_changed_labels(
            current_labels,
            relabel_endpoints(
                current_labels, latest_events.where("is_present").select("src", "dst")
            ),
        )
        final_labels = (
            split_labels.unionByName(merged_labels.drop("old_component"))
            .groupBy("node")
            .agg(expr("min(component) AS new"))
        )
        changes = scratch.keep(
            scratch.store(
                final_labels.join(labels, "node", "left").where("NOT new <=> component")
            )
        )
    return changes.frame.selectExpr(
        "node", "new AS component", "new IS NULL AS deleted"
    )


def _find_removed_edges(links: DataFrame, latest_events: StoredFrame) -> StoredFrame:
    """Return the undirected edges of ``links`` (``src < dst``) that exist in neither direction after the events."""
    event_pairs = latest_events.view(
        symmetrize(latest_events.frame).toDF("src", "dst").distinct(),
        2 * latest_events.rows,
    )
    existing = store(
        join_skewed(links, event_pairs, ["src", "dst"], "left_semi")
        .select("src", "dst")
        .distinct(),
        latest_events,
    )
    remaining = apply_latest_events(existing.frame, latest_events)
    return store(
        _to_undirected(existing.frame).subtract(_to_undirected(remaining)), existing
    )


def _to_undirected(links: DataFrame) -> DataFrame:
    return filter_valid_edges(links).selectExpr(
        "least(src, dst) AS src", "greatest(src, dst) AS dst"
    )


def compare_labels(old_labels: DataFrame, new_labels: DataFrame) -> DataFrame:
    """Return ``(node, old_component, new_component)``, with null on the side where a node is absent."""
    renamed = new_labels.selectExpr("node", "component AS new_component")
    return old_labels.selectExpr("node", "component AS old_component").join(
        renamed, "node", "full"
    )


def compute_component_lineage(
    old_labels: DataFrame, new_labels: DataFrame
) -> DataFrame:
    """Return ``(old_component, new_component, nodes, was_split, was_merged)`` between two labellings."""
    transitions = _count_label_transitions(old_labels, new_labels)
    split_or_merged = store(
        transitions.frame.dropna()
        .selectExpr(
            "stack(2, true, old_component, false, new_component) AS (is_old, component)"
        )
        .groupBy("is_old", "component")
        .count()
        .where("count > 1"),
        transitions,
    )
    splits = split_or_merged.where("is_old").select(
        "component AS old_component", "true AS split"
    )
    merges = split_or_merged.where("NOT is_old").select(
        "component AS new_component", "true AS merged"
    )
    return (
        join_skewed(transitions.frame, splits, "old_component", "left")
        .transform(
            join_skewed, merges, "new_component", "left", keys_from=transitions.frame
        )
        .selectExpr(
            *transitions.frame.columns,
            "split IS NOT NULL AS was_split",
            "merged IS NOT NULL AS was_merged",
        )
    )


def match_component_predecessors(
    old_labels: DataFrame, new_labels: DataFrame
) -> DataFrame:
    """Match each new component to an old one, returning ``(component, nodes, predecessor, shared_nodes)``.

    A component's label changes whenever its smallest node does, so keys derived from labels need this mapping.
    Each old component is a candidate for the new component it overlaps most, and the candidate with the largest
    overlap becomes the predecessor. Ties go to the smaller label. A component with no candidate has no predecessor.
    """
    transitions = _count_label_transitions(old_labels, new_labels).frame.where(
        "new_component IS NOT NULL"
    )
    predecessors = (
        transitions.where("old_component IS NOT NULL")
        .groupBy("old_component")
        .agg(
            expr("min_by(new_component, struct(-nodes, new_component)) AS component"),
            expr("max(nodes) AS nodes"),
        )
        .groupBy("component")
        .agg(
            expr("min_by(old_component, struct(-nodes, old_component)) AS predecessor"),
            expr("max(nodes) AS shared_nodes"),
        )
    )
    sizes = transitions.groupBy(expr("new_component AS component")).agg(
        expr("sum(nodes) AS nodes")
    )
    return sizes.join(predecessors, "component", "left").fillna(0, ["shared_nodes"])


def _count_label_transitions(
    old_labels: DataFrame, new_labels: DataFrame
) -> StoredFrame:
    return store(
        compare_labels(old_labels, new_labels)
        .groupBy("old_component", "new_component")
        .agg(expr("count(1) AS nodes"))
    )
