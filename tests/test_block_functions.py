"""Tests for the executor-side block functions, run on random blocks without Spark."""

from __future__ import annotations

from itertools import chain, combinations

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from skerry.functions import block_walks
from skerry.functions.block_labels import cluster_edges, dense_ranks, merge_clusters
from skerry.functions.block_walks import (
    essential_edges,
    peeled_edges,
    relax_labels,
    strong_groups,
)
from skerry.plans.blocks import split_into_blocks
from tests import brute
from tests.helpers import LARGEST_ID, SMALLEST_ID, rows_by_key, rows

no_deadline = settings(deadline=None, database=None)

NUMBERS = st.one_of(st.integers(-5, 25), st.sampled_from([SMALLEST_ID, LARGEST_ID]))
TEXTS = st.text("a9Z \uffff\U0001f600", max_size=2)


def edge_lists(ids=NUMBERS):
    return st.lists(st.tuples(ids, ids), min_size=1, max_size=60)


def make_block(records, *columns):
    return pa.table(dict(zip(columns, zip(*records, strict=True), strict=True)))


def groups(labels: dict) -> set:
    return {
        frozenset(node for node in labels if labels[node] == label)
        for label in labels.values()
    }


@no_deadline
@given(st.one_of(edge_lists(), edge_lists(TEXTS)))
def test_cluster_edges_labels_components_by_min_node_id(edges):
    assert rows_by_key(
        cluster_edges(make_block(edges, "src", "dst"), by=())
    ) == brute.components_with_self_loops(edges)


@no_deadline
@given(st.lists(edge_lists(), min_size=1, max_size=4))
def test_graphs_in_one_block_are_labelled_independently(graphs):
    records = [
        (graph_id % 2, str(graph_id // 2), *edge)
        for graph_id, edges in enumerate(graphs)
        for edge in edges
    ]
    labels = rows(
        cluster_edges(make_block(records, "a", "b", "src", "dst"), by=("a", "b"))
    )
    assert sorted(labels) == sorted(
        (graph_id % 2, str(graph_id // 2), *label)
        for graph_id, edges in enumerate(graphs)
        for label in brute.components_with_self_loops(edges).items()
    )


@no_deadline
@given(edge_lists())
def test_merged_clusters_take_the_label_with_the_lowest_priority(memberships):
    records = [(node, cluster, -cluster // 2) for node, cluster in memberships]
    merged = rows_by_key(
        merge_clusters(make_block(records, "node", "component", "priority"), by=())
    )
    clusters = {cluster for _, cluster in memberships}
    for component in groups(brute.components_with_self_loops(memberships)):
        expected_label = min(
            component & clusters, key=lambda cluster: (-cluster // 2, cluster)
        )
        for node in component:
            is_member = any(node == member for member, _ in memberships)
            assert merged[node][:3] == (
                expected_label,
                is_member,
                node in clusters and len(component & clusters) > 1,
            )
    assert sum(starts_block for *_, starts_block in merged.values()) == 1


@no_deadline
@given(edge_lists())
def test_strongly_connected_components_match_brute_force(edges):
    non_loop_edges = [(src, dst) for src, dst in edges if src != dst] or [(1, 2)]
    assert groups(
        rows_by_key(strong_groups(make_block(non_loop_edges, "src", "dst")))
    ) == groups(brute.strong_components(non_loop_edges))


@no_deadline
@given(st.lists(edge_lists(st.integers(0, 11)), min_size=1, max_size=3))
def test_essential_edges_preserve_components_after_removing_any_edge_or_node(
    partitions,
):
    edges = {tuple(sorted(edge)) for edge in chain(*partitions) if edge[0] != edge[1]}
    retained_edges = {
        edge
        for partition in partitions
        for edge in rows(essential_edges(make_block(partition, "src", "dst")))
    }
    self_loops = [(node, node) for node in chain(*edges)]

    def get_components_without(graph, removed):
        return brute.components_with_self_loops(
            [edge for edge in graph if removed != edge and removed not in edge]
            + self_loops
        )

    assert retained_edges <= edges
    assert all(
        get_components_without(retained_edges, removed)
        == get_components_without(edges, removed)
        for removed in [*edges, *range(12)]
    )


@no_deadline
@given(edge_lists(), st.integers(1, 4))
def test_peeling_full_graph_leaves_k_core(edges, min_degree):
    graph = brute.neighbors([*edges, (1, 2)])
    records = [
        (src, dst, len(graph[src]), len(graph[dst]))
        for src in graph
        for dst in graph[src]
        if src < dst
    ]
    peeled = rows(
        peeled_edges(
            make_block(records, "src", "dst", "src_degree", "dst_degree"), min_degree
        )
    )
    core = brute.k_core([*edges, (1, 2)], min_degree)
    assert peeled == [
        (src, dst) for src, dst, *_ in records if src not in core or dst not in core
    ]


@no_deadline
@given(edge_lists(st.integers(0, 20)))
def test_relax_labels_converges_and_breaks_ties_by_min_origin_and_parent(edges):
    seeds = (0, 1, 2)
    arcs = [(src, dst) for src, dst in edges if dst not in seeds and src != dst] or [
        (0, 5)
    ]
    # The (0, 0) self-loop gives every column a non-null value, so Arrow can infer its type.
    labels = {seed: (7, 100 - seed) for seed in seeds}
    records = [
        (a, b, *labels.get(a, (None, None)), *labels.get(b, (None, None)))
        for a, b in [*arcs, (0, 0)]
    ]
    columns = ("src", "dst", "src_cost", "src_origin", "dst_cost", "dst_origin")
    actual = rows_by_key(relax_labels(make_block(records, *columns), by=(), step=1))

    distances = {
        seed: brute.bfs_distances(brute.neighbors(arcs, directed=True), seed)
        for seed in seeds
    }
    nearest = {
        node: min(
            (7 + distances[seed][node], 100 - seed)
            for seed in seeds
            if node in distances[seed]
        )
        for node in chain(*distances.values())
    }
    assert actual == {
        node: (
            hops,
            origin,
            min(
                src
                for src, dst in arcs
                if dst == node and nearest.get(src, (0,))[0] == hops - 1
            ),
        )
        for node, (hops, origin) in nearest.items()
        if node not in seeds
    }


@no_deadline
@given(st.lists(st.integers(0, 12), max_size=80), st.integers(1, 7), st.integers(1, 20))
def test_blocks_are_bounded_and_never_split_a_key(keys, batch_rows, block_rows):
    batches = pa.table({"key": pa.array(sorted(keys), pa.int64())}).to_batches(
        batch_rows
    )
    blocks = [
        block["key"].to_pylist()
        for block in split_into_blocks(batches, ["key"], block_rows)
    ]
    assert list(chain(*blocks)) == sorted(keys)
    assert sum(len(set(block)) for block in blocks) == len(set(keys))
    assert all(
        len(block) < block_rows + batch_rows + block.count(block[-1])
        for block in blocks
    )


def test_relax_labels_stores_one_label_per_node_not_per_arc(monkeypatch):
    rank_input_sizes = []
    monkeypatch.setattr(
        block_walks,
        "dense_ranks",
        lambda origins: rank_input_sizes.append(len(origins)) or dense_ranks(origins),
    )
    arcs = [
        (src, dst, 5 * src, src, 5 * dst, dst)
        for src, dst in combinations(range(40), 2)
    ]
    result = relax_labels(
        make_block(
            arcs, "src", "dst", "src_cost", "src_origin", "dst_cost", "dst_origin"
        ),
        (),
        step=1,
    )
    assert rows_by_key(result) == dict.fromkeys(range(1, 40), (1, 0, 0))
    assert rank_input_sizes == [40]


def test_peeling_uses_16_bytes_per_undirected_edge_regardless_of_id_size(monkeypatch):
    byte_sizes = []
    original_arcs_cls = block_walks._Arcs

    def arcs_spy(src, dst, nodes):
        byte_sizes.append(src.nbytes + dst.nbytes)
        return original_arcs_cls(src, dst, nodes)

    monkeypatch.setattr(block_walks, "_Arcs", arcs_spy)
    edges = [(LARGEST_ID - i, LARGEST_ID - i - 1, 2 if i else 1, 2) for i in range(100)]
    peeled = peeled_edges(
        make_block(edges, "src", "dst", "src_degree", "dst_degree"), min_degree=2
    )
    assert rows(peeled) == [edge[:2] for edge in edges]
    assert byte_sizes == [16 * 100]
