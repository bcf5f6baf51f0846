from __future__ import annotations

import logging
import math
from collections import Counter, defaultdict

from skerry.jobs import partitioning
from skerry.operators.balanced_cut import balanced_cut
from skerry.operators.partitioning import assign_dense_ids
from tests import brute
from tests.helpers import (
    rows_by_key,
    path,
    random_edges,
    rows,
    shuffled,
    edge_case_graph,
)


def simple_edge_list(edges) -> list[tuple]:
    return sorted(
        (node, nbr)
        for node, nbrs in brute.neighbors(edges).items()
        for nbr in nbrs
        if node < nbr
    )


def test_shards_are_balanced_and_do_not_split_components(
    spark, tables, at_any_size, tmp_path
):
    edges = edge_case_graph() + [
        edge
        for start in range(1000, 2500, 10)
        for edge in path(range(start, start + 2 + start % 7))
    ]
    labels = brute.components(edges)
    assignments = rows_by_key(
        partitioning.component_shards(spark, tables(web_links=edges), str(tmp_path))
    )

    assert {component: size for component, (size, _) in assignments.items()} == Counter(
        labels[src] for src, _ in simple_edge_list(edges)
    )
    sizes_by_shard = defaultdict(list)
    for size, shard in assignments.values():
        sizes_by_shard[shard].append(size)
    assert set(sizes_by_shard) <= set(range(16))
    assert all(
        sum(sizes) - min(sizes) <= len(simple_edge_list(edges)) / 16
        for sizes in sizes_by_shard.values()
    )
    written_rows = sorted(rows(spark.read.parquet(str(tmp_path / "edges"))))
    assert written_rows == [
        (src, dst, labels[src], assignments[labels[src]][1])
        for src, dst in simple_edge_list(edges)
    ]


def test_renumbered_edges_match_dense_id_mapping(graph, as_if_large):
    labels = brute.components(edge_case_graph())
    mapping, edges = assign_dense_ids(graph(edge_case_graph()))
    dense_ids = {
        node: index
        for index, node in enumerate(
            sorted(labels, key=lambda node: (labels[node], node))
        )
    }
    component_ids = sorted(set(labels.values()))
    assert rows_by_key(mapping) == {
        node: (label, component_ids.index(label), dense_ids[node])
        for node, label in labels.items()
    }
    assert sorted(rows(edges)) == sorted(
        (dense_ids[src], dense_ids[dst])
        for src, dst in simple_edge_list(edge_case_graph())
    )


def test_sample_selects_quarter_of_components_intact_regardless_of_row_order(
    spark, tables
):
    edges = [
        edge for start in range(0, 12_000, 3) for edge in path(range(start, start + 3))
    ] + [(-1, -1), (None, 1)]
    sample = rows_by_key(partitioning.component_sample(spark, tables(web_links=edges)))
    sizes = Counter(sample.values())
    assert set(sizes.values()) == {3}
    assert abs(len(sizes) - 1000) <= 2 * math.sqrt(4000)
    equivalent_edges = shuffled([(dst, src) for src, dst in edges] * 2)
    assert (
        rows_by_key(
            partitioning.component_sample(spark, tables(web_links=equivalent_edges))
        )
        == sample
    )


def test_only_giant_component_is_split_into_equal_partitions(spark, tables):
    labels = brute.components(edge_case_graph())
    [(giant_id, size)] = Counter(labels.values()).most_common(1)
    partition_by_node = rows_by_key(
        partitioning.giant_component_split(
            spark, tables(web_links=edge_case_graph())
        ).select("node", "piece")
    )
    assert set(partition_by_node) == {
        node for node in labels if labels[node] == giant_id
    }
    assert Counter(partition_by_node.values()) == Counter(
        index * 8 // size for index in range(size)
    )


def test_balanced_cut_recovers_planted_clusters_and_swaps_until_no_gain(graph, caplog):
    ids = shuffled(range(800))
    clusters = [ids[start : start + 20] for start in range(0, 800, 20)]
    intra_cluster_edges = [
        edge
        for seed, nodes in enumerate(clusters)
        for edge in path(nodes) + random_edges(nodes, 70, seed)
    ]
    edges = (
        intra_cluster_edges
        + random_edges(ids, 100, seed=1)
        + [(node, 999) for node in ids[::4]]
    )

    with caplog.at_level(logging.INFO, "skerry"):
        assignments = rows_by_key(balanced_cut(graph(edges), pieces=4))

    *gains, last_gain = [
        record.args[0] - record.args[1]
        for record in caplog.records
        if record.msg.startswith("Trading")
    ]
    assert all(gain > 0 for gain in gains) and last_gain <= 0
    neighbors = brute.neighbors(edges)
    partition_by_node = {node: values[0] for node, values in assignments.items()}
    assert assignments == {
        node: (
            partition_by_node[node],
            len(nbrs),
            sum(partition_by_node[nbr] != partition_by_node[node] for nbr in nbrs),
        )
        for node, nbrs in neighbors.items()
    }
    assert sorted(Counter(partition_by_node.values()).values()) == [200, 200, 200, 201]
    # A random assignment would cut 75% of the edges; partitioning along the planted clusters cuts about 8%.
    assert sum(
        partition_by_node[src] != partition_by_node[dst]
        for src, dst in simple_edge_list(edges)
    ) < 0.15 * len(simple_edge_list(edges))
