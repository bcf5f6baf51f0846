"""Check traversal, strong components, biconnectivity, k-cores, paths and spanning forests against brute force."""

from __future__ import annotations

import math
import random
from collections import Counter

import pytest

from skerry.jobs import matching, structure
from skerry.operators import spanning, traversal
from skerry.operators.trees import Forest
from tests import brute
from tests.helpers import (
    rows_by_key,
    path,
    random_edges,
    rows,
    settings,
    shuffled,
    read_table_rows,
    edge_case_graph,
)


class TestSearch:
    def test_shortest_path_forest(self, graph, at_any_size):
        edges = edge_case_graph()
        neighbors = brute.neighbors(edges)
        labels = brute.components(edges)
        hops = {
            node: brute.bfs_distances(neighbors, root)[node]
            for node, root in labels.items()
        }
        forest = traversal.shortest_path_forest(graph(edges))
        assert rows_by_key(forest.frame) == {
            node: (
                root,
                hops[node],
                min(
                    (nbr for nbr in neighbors[node] if hops[nbr] < hops[node]),
                    default=None,
                ),
            )
            for node, root in labels.items()
        }
        assert (forest.rows, forest.metrics["depth"]) == (len(hops), max(hops.values()))

    def test_nearest_seed_search_covers_entire_long_path(self, spark, graph):
        nodes = shuffled(range(3001))
        seeds = spark.createDataFrame([(nodes[0],), (nodes[-1],), (-5,)], "node bigint")
        assert rows_by_key(traversal.find_nearest_seed(graph(path(nodes)), seeds)) == {
            node: min((position, nodes[0]), (3000 - position, nodes[-1]))
            for position, node in enumerate(nodes)
        }

    def test_component_diameters_are_within_bounds(self, spark, tables):
        edges = edge_case_graph(1)
        neighbors = brute.neighbors(edges)
        labels = brute.components(edges)
        bounds = rows_by_key(
            structure.component_diameter_bounds(spark, tables(web_links=edges))
        )
        assert {
            component: node_count for component, (node_count, _, _) in bounds.items()
        } == Counter(labels.values())
        for component, (node_count, low, high) in bounds.items():
            diameter = max(
                max(brute.bfs_distances(neighbors, node).values())
                for node in labels
                if labels[node] == component
            )
            assert low <= diameter <= high <= min(2 * low, node_count - 1)


def directed_graph() -> list[tuple]:
    """Return a graph with a hub in a small strong component, a long cycle and a chain of two-node cycles."""
    edges = random_edges(range(60), 75, seed=3) + [(1, None), (2, 2)]
    edges += [(leaf, 100) for leaf in range(101, 110)] + [
        (100, leaf) for leaf in range(109, 118)
    ]
    cycle_nodes = shuffled(range(200, 270))
    edges += path([*cycle_nodes, cycle_nodes[0]]) + [(290, 200), (210, 291), (292, 291)]
    for node in range(300, 340, 2):
        edges += [(node, node + 1), (node + 1, node), (node, node + 2)]
    return shuffled(edges + edges[:10])


class TestDirection:
    def test_strong_components(self, spark, tables, at_any_size):
        labels = brute.strong_components(directed_graph())
        sizes = Counter(labels.values())
        actual = rows_by_key(
            structure.strong_components(spark, tables(web_links=directed_graph()))
        )
        assert actual == {node: (label, sizes[label]) for node, label in labels.items()}

    @pytest.mark.parametrize(
        "edges",
        [
            directed_graph(),
            random_edges(range(80), 170, seed=1) + [(90, 91)],
            [(5, 3), (3, 4), (1, 4), (7, 8)],
        ],
        ids=["busiest node outside the core", "giant core", "no cycle"],
    )
    def test_bow_tie(self, spark, tables, edges):
        assert rows_by_key(
            structure.bow_tie_regions(spark, tables(web_links=edges))
        ) == brute.bow_tie(edges)

    def test_bow_tie_with_adaptive_execution_disabled(self, spark, tables):
        edges = path([1, 2, 3, 4, 1, 5])
        with settings(spark, {"spark.sql.adaptive.enabled": "false"}):
            assert rows_by_key(
                structure.bow_tie_regions(spark, tables(web_links=edges))
            ) == brute.bow_tie(edges)


class TestWeakPoints:
    @staticmethod
    def edges() -> list[tuple]:
        cycle_chain = [
            edge
            for start in range(800, 860, 3)
            for edge in path([start, start + 1, start + 3, start + 2, start])
        ]
        random_graphs = [
            random_edges(range(1000 * seed, 1000 * seed + 25), 20 + seed, seed)
            for seed in range(1, 15)
        ]
        return (
            edge_case_graph(2)
            + cycle_chain
            + [edge for edges in random_graphs for edge in edges]
        )

    def test_bridges(self, spark, tables):
        bridges_df = structure.bridge_edges(spark, tables(web_links=self.edges()))
        assert sorted(rows(bridges_df)) == sorted(brute.bridges(self.edges()))

    def test_articulation_points(self, spark, tables):
        assert rows_by_key(
            structure.cut_nodes(spark, tables(web_links=self.edges()))
        ) == brute.articulation_points(self.edges())

    def test_subtrees_are_contiguous_preorder_ranges(self, spark, scratch, as_if_large):
        parents = (
            {0: None}
            | {node: node - 1 for node in range(1, 9)}
            | {node: node % 3 for node in range(9, 250)}
        )
        nodes = scratch.store(
            spark.createDataFrame(list(parents.items()), "node bigint, parent bigint")
        )
        preorder = rows_by_key(
            Forest(nodes, depth=8).preorder().frame.select("node", "pre", "size")
        )
        children = brute.neighbors(
            [(parent, node) for node, parent in parents.items()], directed=True
        )
        for node, (pre, size) in preorder.items():
            assert sorted(
                preorder[descendant][0]
                for descendant in brute.bfs_distances(children, node)
            ) == list(range(pre, pre + size))


def test_k_core_components(spark, tables, at_any_size):
    edges = (
        edge_case_graph()
        + random_edges(range(1000, 1040), 90, seed=4)
        + random_edges(range(2000, 2010), 40, seed=5)
    )
    expected = brute.k_core(edges, 3)
    assert len({component for _, component in expected.values()}) == 2
    assert (
        rows_by_key(structure.core_components(spark, tables(web_links=edges)))
        == expected
    )


def test_k_core_peels_long_chain_until_stable(spark, tables):
    # Each node links to the next two, so peeling removes one node at a time from the low-degree end of the chain.
    chain_edges = [(node, node + step) for node in range(3000) for step in (1, 2)]
    edges = chain_edges + [(2900, 2903), (2998, 3001), (3000, 3001)]
    core = rows_by_key(structure.core_components(spark, tables(web_links=edges)))
    assert core == brute.k_core([edge for edge in edges if edge[0] >= 2800], 3)
    assert min(core) == 2900


def test_assigns_positions_only_to_path_components(spark, tables, at_any_size):
    paths = (
        path(shuffled(range(70)))
        + path(range(100, 117))
        + [(201, 200), (200, 201), (100, 100), (None, 116)]
    )
    for length in (3, 7, 8, 9, 10, 63, 64, 65, 66):
        paths += path(shuffled(range(1000 * length, 1001 * length)))
    cycles = path([*range(300, 316), 300]) + path([320, 321, 322, 320])
    branching_edges = (
        path(range(400, 440)) + [(420, 450)] + path([*range(500, 520), 510])
    )
    edges = shuffled(
        paths
        + cycles
        + branching_edges
        + random_edges(range(-2000, -1000), 450, seed=9)
    )
    assert rows_by_key(
        structure.chain_positions(spark, tables(chain_links=edges))
    ) == brute.path_positions(edges)


@pytest.mark.parametrize("length", [8, 9, 10])
def test_positions_cover_longest_path_regardless_of_length(spark, tables, length):
    edges = path(shuffled(range(length)))
    assert rows_by_key(
        structure.chain_positions(spark, tables(chain_links=edges))
    ) == brute.path_positions(edges)


class TestSpanning:
    @staticmethod
    def weighted(count: int, weights) -> list[tuple]:
        edges = random_edges(range(count // 2), count, seed=6)
        return [
            (src, dst, weight)
            for (src, dst), weight in zip(edges, weights, strict=True)
        ]

    def test_minimum_spanning_forest_over_multiple_phases(
        self, spark, scratch, as_if_large
    ):
        edges = self.weighted(500, shuffled(range(500)))
        forest = spanning.minimum_spanning_forest(
            spark.createDataFrame(edges, "src int, dst int, weight int")
        )
        expected = brute.spanning_forest(sorted(edges, key=lambda edge: edge[2]))
        assert sorted(rows(forest.frame)) == [(weight,) for _, _, weight in expected]

    @staticmethod
    def usable_matches(data_dir) -> list[tuple]:
        return [
            (
                left,
                right,
                match_id,
                None if score is None or math.isnan(score) else score,
                verdict,
            )
            for match_id, left, right, score, *_, verdict in read_table_rows(
                data_dir, "record_matches"
            )
            if not {left, right} & {None, "", "unknown"}
        ]

    def test_match_spanning_forest_keeps_highest_scoring_matches(
        self, spark, scratch, data_dir
    ):
        scored_matches = [
            row for row in self.usable_matches(data_dir) if row[3] is not None
        ]
        expected = brute.spanning_forest(
            sorted(scored_matches, key=lambda row: (-row[3], row[2]))
        )
        actual = rows_by_key(matching.match_spanning_forest(spark, data_dir))
        assert actual == {
            match_id: (left, right, score)
            for left, right, match_id, score, _ in expected
        }

    def test_conflict_score_is_threshold_that_connects_rejected_pair(
        self, spark, scratch, data_dir
    ):
        matches = self.usable_matches(data_dir)
        weighted_edges = [
            (a, b, -score)
            for a, b, _, score, verdict in matches
            if score is not None and verdict is not False
        ]
        expected = brute.bottlenecks(
            weighted_edges,
            [
                (match_id, a, b)
                for a, b, match_id, _, verdict in matches
                if verdict is False
            ],
        )
        actual = rows_by_key(
            matching.match_conflict_scores(spark, data_dir).select(
                "match_id", "joined_at"
            )
        )
        assert actual and actual == {
            match_id: -cost for match_id, cost in expected.items()
        }

    def test_bottlenecks_with_tied_weights(self, spark, scratch):
        edges = self.weighted(240, random.Random(7).choices(range(25), k=240)) + [
            (500, 501, 3)
        ]
        pairs = [
            (pair_id, *pair)
            for pair_id, pair in enumerate(
                random_edges([*range(120), 500, 501, 999], 400, seed=8)
            )
        ]
        bottlenecks_df = spanning.find_bottleneck_weights(
            spark.createDataFrame(edges, "src int, dst int, weight int"),
            spark.createDataFrame(pairs, "pair_id int, src int, dst int"),
        )
        assert rows_by_key(bottlenecks_df) == brute.bottlenecks(edges, pairs)
