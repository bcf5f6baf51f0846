"""Tests for edge audits and degree statistics: results on dirty data and shuffle row counts."""

from __future__ import annotations

import math
from collections import Counter

import pytest

from skerry.operators import statistics
from skerry.operators.edges import compute_directed_degrees
from tests.helpers import row_counts, rows_by_key, rows, settings, edge_case_graph

ID_TYPES = [("bigint", int), ("string", str)]


def convert_ids(records, to_id):
    return [
        tuple(None if value is None else to_id(value) for value in row)
        for row in records
    ]


def cliques(spark):
    """Return 20 ten-node cliques with edges in both directions and self-loops. Each clique's rows are contiguous."""
    return spark.range(0, 2000, numPartitions=4).selectExpr(
        "id DIV 10 AS src", "id DIV 100 * 10 + id % 10 AS dst"
    )


def star_graphs(spark):
    """Return 100 disjoint stars, each with edges from its center to 20 leaves with larger ids."""
    return spark.range(0, 2000, numPartitions=4).selectExpr(
        "id DIV 20 AS src", "id + 100 AS dst"
    )


def with_hot_keys(edges):
    """Add a hub with the smallest id and 500 leaves, plus 500 duplicates of another edge."""
    ids_df = edges.sparkSession.range(0, 500, numPartitions=1)
    return edges.union(ids_df.selectExpr("-3L", "id + 5000")).union(
        ids_df.selectExpr("-1L", "-2L")
    )


def distinct_valid_edges(edges) -> set:
    return {(src, dst) for src, dst in edges if None not in (src, dst) and src != dst}


def count_shuffle_rows(df) -> Counter:
    """Execute ``df`` and return the shuffle rows written, keyed by each exchange's first column name."""
    with settings(df.sparkSession, {"spark.sql.adaptive.enabled": "false"}):
        executed_df = df.select("*")
        executed_df.collect()
    counts = Counter()
    plan_nodes = [executed_df._jdf.queryExecution().executedPlan()]
    while plan_nodes:
        plan_node = plan_nodes.pop()
        plan_nodes += map(
            plan_node.children().apply, range(plan_node.children().size())
        )
        if plan_node.nodeName() == "Exchange":
            counts[plan_node.output().head().name()] += (
                plan_node.metrics().apply("shuffleRecordsWritten").value()
            )
    return counts


@pytest.mark.parametrize(("id_type", "to_id"), ID_TYPES)
@pytest.mark.parametrize(
    ("edges", "listed", "expected"),
    [
        ([], [], (0, 0, 0, 0, 0, 0, 0, 0, 0)),
        (
            [(1, None), (1, None), (None, 2), (None, None)],
            [1],
            (4, 4, 0, 0, 0, 0, 0, 0, 1),
        ),
        (
            [(1, 2), (1, 2), (2, 1), (2, 2), (3, 3), (3, 3), (3, None)],
            [],
            (7, 1, 4, 2, 3, 3, 1, 3, 0),
        ),
        ([(1, 2), (None, 4)], [1, 1, 4, 4, None, None], (2, 1, 1, 0, 0, 2, 0, 1, 2)),
    ],
    ids=["empty", "null ends", "repeats and loops", "repeated and null ids"],
)
def test_audit_counts_nulls_duplicates_and_self_loops(
    spark, graph, id_type, to_id, edges, listed, expected
):
    nodes = spark.createDataFrame(convert_ids(zip(listed), to_id), f"node {id_type}")
    assert rows(
        statistics.audit_edges(graph(convert_ids(edges, to_id), id_type), nodes)
    ) == [expected]


def test_audit_preaggregates_endpoints_by_node_before_shuffle(
    spark, scratch, monkeypatch
):
    shuffle_counts = Counter()

    def store_spy(df):
        shuffle_counts.update(count_shuffle_rows(df))
        return scratch.store(df)

    monkeypatch.setattr(statistics, "store", store_spy)
    audit = statistics.audit_edges(cliques(spark), spark.range(190, 205).toDF("node"))
    assert rows(audit) == [(2000, 0, 2000, 0, 200, 200, 0, 190, 5)]
    assert shuffle_counts["node"] == 200 + 15


@pytest.mark.parametrize(("id_type", "to_id"), ID_TYPES)
def test_directed_degrees_count_distinct_neighbors_in_dirty_data(
    graph, at_any_size, id_type, to_id
):
    edges = convert_ids(edge_case_graph() + [(1, 2)] * 70 + [(2, 1)], to_id)
    valid_edges = distinct_valid_edges(edges)
    in_degrees = Counter(dst for _, dst in valid_edges)
    out_degrees = Counter(src for src, _ in valid_edges)
    undirected_degrees = Counter(
        node for edge in set(map(frozenset, valid_edges)) for node in edge
    )
    expected = {
        node: (in_degrees[node], out_degrees[node], degree)
        for node, degree in undirected_degrees.items()
    }
    assert rows_by_key(compute_directed_degrees(graph(edges, id_type))) == expected


@pytest.mark.parametrize(
    "edges",
    [[], [(1, 1), (1, None), (None, 2), (None, None)] * 70],
    ids=["empty", "faulty"],
)
def test_degree_statistics_are_empty_without_valid_edges(graph, at_any_size, edges):
    assert rows(statistics.compute_degree_histogram(graph(edges))) == []
    assert rows_by_key(statistics.fit_power_law(graph(edges), [1, 5])) == {
        1: (0, None, None),
        5: (0, None, None),
    }


def test_degree_histogram_shuffles_one_count_per_lower_endpoint(spark):
    histogram = statistics.compute_degree_histogram(star_graphs(spark))
    assert row_counts(histogram.drop("share_at_least")) == Counter(
        [
            ("in", 0, 100),
            ("in", 1, 2000),
            ("out", 0, 2000),
            ("out", 20, 100),
            ("any", 1, 2000),
            ("any", 20, 100),
        ]
    )
    shuffle_counts = count_shuffle_rows(histogram)
    assert (shuffle_counts["src"] + shuffle_counts["low"], shuffle_counts["node"]) == (
        2000,
        100 + 2000,
    )


def test_directed_degrees_avoid_shuffle_skew_on_hot_keys(spark, as_if_large):
    degrees_df = compute_directed_degrees(with_hot_keys(star_graphs(spark)))
    assert rows_by_key(degrees_df.where("node < 0")) == {
        -3: (0, 500, 500),
        -2: (1, 0, 1),
        -1: (0, 1, 1),
    }
    shuffle_counts = count_shuffle_rows(degrees_df)
    assert (shuffle_counts["src"], shuffle_counts["low"]) == (2000, 500 + 1)


def test_directed_degrees_handle_many_hot_keys(spark, graph):
    edges = [(hub, hub + leaf) for hub in range(0, 450, 3) for leaf in (1, 2, 2)] + [
        (901, 900)
    ]
    with settings(spark, {"spark.skerry.hotKeyRows": "4"}):
        degree_counts = row_counts(compute_directed_degrees(graph(edges)).drop("node"))
    assert degree_counts == {(0, 2, 2): 150, (1, 0, 1): 301, (0, 1, 1): 1}


@pytest.mark.parametrize(("id_type", "to_id"), ID_TYPES)
def test_power_law_fit_uses_distinct_neighbors_in_dirty_data(
    graph, at_any_size, id_type, to_id
):
    edges = convert_ids(edge_case_graph() + [(1, 2)] * 70 + [(2, 1)], to_id)
    undirected_degrees = Counter(
        node
        for edge in set(map(frozenset, distinct_valid_edges(edges)))
        for node in edge
    )
    log_ratios = [
        math.log(degree / 2.5) for degree in undirected_degrees.values() if degree >= 3
    ]
    slope = len(log_ratios) / sum(log_ratios)
    assert rows_by_key(statistics.fit_power_law(graph(edges, id_type), [3, 1000])) == {
        3: pytest.approx(
            (len(log_ratios), 1 + slope, slope / math.sqrt(len(log_ratios)))
        ),
        1000: (0, None, None),
    }


def test_power_law_fit_shuffles_one_count_per_lower_endpoint(spark):
    fit = statistics.fit_power_law(star_graphs(spark), [20])
    assert rows(fit.select("tail_nodes")) == [(100,)]
    assert count_shuffle_rows(fit)["node"] == 100 + 2000


def test_power_law_fit_deduplicates_hot_edge_before_shuffle(spark, as_if_large):
    fit = statistics.fit_power_law(with_hot_keys(star_graphs(spark)), [20, 500])
    assert rows(fit.select("tail_nodes")) == [(101,), (1,)]
    assert count_shuffle_rows(fit)["src"] == 2000 + 500 + 1
