from __future__ import annotations

from collections import Counter

import pytest

from skerry.jobs import estimates as jobs
from skerry.operators import estimates
from tests import brute
from tests.helpers import (
    rows_by_key,
    path,
    random_edges,
    rows,
    shuffled,
    edge_case_graph,
)


def test_approximate_jobs_are_exact_on_small_tables(spark, tables):
    # The malformed lines are synthetic.
    lines = [
        (1, "a", "1 2"),
        (2, "a", "2\t1"),
        (3, "a", "3 3"),
        (4, "a", "oops"),
        (5, "b", "oops"),
        (6, "a", "#4 5"),
    ]
    input_dir = tables(
        web_links=[(1, 2), (1, 2), (2, 3), (7, 7), (8, 9), (4, None)], edge_lines=lines
    )
    assert rows(jobs.approx_graph_sizes(spark, input_dir)) == [("a", 3, 3, 2)]
    assert rows_by_key(jobs.approx_hub_nodes(spark, input_dir)) == {
        1: 2,
        2: 3,
        3: 1,
        7: 2,
        8: 1,
        9: 1,
    }
    assert rows(jobs.approx_component_count(spark, input_dir)) == [(5, 2)]
    assert rows_by_key(jobs.approx_hop_plot(spark, input_dir)) == dict.fromkeys(
        range(2, 11), 13
    ) | {1: 11}


def test_size_estimates_count_distinct_nodes_and_undirected_edges(spark):
    large_df = spark.range(90_000).selectExpr(
        "'large' AS file", "id % 30000 AS src", "id % 30000 + 10000 AS dst"
    )
    small_df = spark.createDataFrame(
        [("small", 1, 2), ("small", 2, 1), ("small", 3, 3)], large_df.schema
    )
    sizes = rows_by_key(estimates.estimate_sizes(large_df.union(small_df), by=["file"]))
    assert sizes["small"] == (3, 3, 2)
    assert sizes["large"] == (
        90_000,
        pytest.approx(40_000, rel=0.03),
        pytest.approx(30_000, rel=0.03),
    )


def test_hubs_are_detected_when_node_count_exceeds_sketch_capacity(spark):
    # Nodes -1, -2 and -3 account for 1/6, exactly 0.2% and just under 0.1% of the 400,000 edge endpoints.
    dst_expr = "CASE WHEN id % 3 = 0 THEN -1 WHEN id < 1200 THEN -2 WHEN id < 1798 THEN -3 ELSE id + 1 END AS dst"
    hubs = rows_by_key(
        estimates.estimate_hubs(
            spark.range(200_000).selectExpr("id AS src", dst_expr), share=0.002
        )
    )
    assert hubs == {-1: pytest.approx(66_667, abs=200), -2: pytest.approx(800, abs=200)}


@pytest.mark.parametrize("error", [0.0, 0.2])
def test_component_count_is_within_error_bound(graph, as_if_large, error):
    edges = shuffled(
        edge_case_graph()
        + [
            edge
            for start in range(1000, 2500, 10)
            for edge in path(range(start, start + 3))
        ]
    )
    labels = brute.components(edges)
    [(num_nodes, num_components)] = rows(
        estimates.estimate_component_count(graph(edges), error)
    )
    assert num_nodes == len(labels)
    assert abs(num_components - len(set(labels.values()))) <= error * len(
        set(labels.values())
    )


@pytest.mark.parametrize(
    ("edges", "tolerance"),
    [
        (edge_case_graph(), 0),
        (
            random_edges(range(1200), 1100, seed=1)
            + [(node, 5) for node in range(100, 250)]
            + [(node, node + 1) for node in range(10_000, 30_000, 2)],
            0.1,
        ),
    ],
    ids=[
        "exact when all nodes are sources",
        "a hub and a small giant among many pairs",
    ],
)
def test_hop_plot_counts_pairs_within_each_distance(spark, tables, edges, tolerance):
    neighbors = brute.neighbors(edges)
    pair_counts = Counter(
        hops
        for node in neighbors
        for hops in brute.bfs_distances(neighbors, node).values()
    )
    expected = {
        max_hops: sum(pair_counts[hops] for hops in range(max_hops + 1))
        for max_hops in range(1, 11)
    }
    assert rows_by_key(
        jobs.approx_hop_plot(spark, tables(web_links=edges))
    ) == pytest.approx(expected, rel=tolerance)
