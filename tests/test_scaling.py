"""Tests that run time, disk use and memory use scale with graph size."""

from __future__ import annotations

from collections import Counter
from itertools import combinations

import pyarrow as pa
import pytest

from skerry.operators import (
    adjacency,
    balanced_cut,
    biconnectivity,
    contraction,
    estimates,
    propagation,
    statistics,
    strong,
    traversal,
)
from skerry.operators.edges import symmetrize
from skerry.operators.propagation import METHODS, propagate
from skerry.plans.blocks import map_blocks
from skerry.plans.sizing import sized_for, sized_for_both_ends
from tests import brute
from tests.helpers import (
    rows_by_key,
    path,
    random_edges,
    rows,
    settings,
    edge_case_graph,
)

SHUFFLE_PARTITIONS_KEY = "spark.sql.shuffle.partitions"
MAX_PARTITION_BYTES_KEY = "spark.sql.files.maxPartitionBytes"


@pytest.fixture
def watch(monkeypatch):
    """Spy on a module's function, recording ``get_metric`` of the first argument of each call."""

    def install_spy(module, name, get_metric):
        recorded, original = [], getattr(module, name)

        def spy(first_arg, *args, **kwargs):
            recorded.append(get_metric(first_arg))
            return original(first_arg, *args, **kwargs)

        monkeypatch.setattr(module, name, spy)
        return recorded

    return install_spy


@pytest.fixture
def widest_stage(spark, scratch, request):
    """Yield a function that returns the highest task count of any stage so far.

    The session is configured with one shuffle partition and a capacity of 400 rows per task.
    """
    context = spark.sparkContext
    tracker = spark.sparkContext.statusTracker()

    def get_max_task_count():
        jobs = map(tracker.getJobInfo, tracker.getJobIdsForGroup(request.node.name))
        stages = (tracker.getStageInfo(stage) for job in jobs for stage in job.stageIds)
        return max(stage.numTasks for stage in stages if stage)

    overrides = {
        SHUFFLE_PARTITIONS_KEY: "1",
        "spark.skerry.taskRows": "100",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    context.setLocalProperty("spark.jobGroup.id", request.node.name)
    with settings(spark, overrides):
        yield get_max_task_count
    context.setLocalProperty("spark.jobGroup.id", None)


def test_search_skips_region_partitioning_for_large_shallow_graph(spark, graph, watch):
    partitioned_arc_counts = watch(
        traversal, "cut_into_regions", lambda arcs: arcs.rows
    )
    arcs = [(node, node + 50) for node in range(600)] + [
        (node + 50, node) for node in range(600)
    ]
    with settings(spark, {"spark.skerry.taskRows": "100"}):
        result = traversal.search(graph(arcs), spark.range(50).toDF("node"))
    assert rows_by_key(result.frame) == {
        node: (node // 50, node % 50, node - 50 if node >= 50 else None)
        for node in range(650)
    }
    assert (result.metrics["depth"], partitioned_arc_counts) == (12, [])


def test_strong_components_finds_cycles_spanning_blocks(spark, graph):
    edges = edge_case_graph()
    labels = brute.strong_components(edges)
    sizes = Counter(labels.values())
    result_df = strong.strong_components(graph(edges).repartition(5))
    assert rows_by_key(result_df) == {
        node: (label, sizes[label]) for node, label in labels.items()
    }


def test_sized_for_scales_partitions_and_restores_config_after_error(spark):
    original_conf = spark.conf.getAll
    with settings(spark, {MAX_PARTITION_BYTES_KEY: "1m"}):
        with pytest.raises(ZeroDivisionError), sized_for(spark, 10**9):
            assert (
                spark.conf.get(SHUFFLE_PARTITIONS_KEY),
                spark.conf.get(MAX_PARTITION_BYTES_KEY),
            ) == ("1000", str(1 << 20))
            raise ZeroDivisionError
        assert spark.conf.get(MAX_PARTITION_BYTES_KEY) == "1m"
    assert spark.conf.getAll == original_conf


@pytest.mark.parametrize(("ends", "split_bytes"), [(10, "1m"), (10**9, str(1 << 19))])
def test_large_scan_of_both_endpoints_halves_split_size(spark, ends, split_bytes):
    with settings(spark, {MAX_PARTITION_BYTES_KEY: "1m"}):
        with sized_for_both_ends(spark, ends):
            assert spark.conf.get(MAX_PARTITION_BYTES_KEY) == split_bytes
        assert spark.conf.get(MAX_PARTITION_BYTES_KEY) == "1m"


@pytest.mark.parametrize("operator", [strong.strong_components, strong.bow_tie])
def test_cycles_within_block_are_contracted_before_search(graph, watch, operator):
    searched_arc_counts = watch(strong, "search", lambda arcs: arcs.count())
    cycle_edges = [
        edge
        for start in (0, 100, 200)
        for edge in path([*range(start, start + 100), start])
    ]
    actual = rows_by_key(
        operator(graph([*cycle_edges, (7, 107), (207, 7)]).coalesce(1))
    )
    expected_by_cycle = (
        ["core", "out", "in"]
        if operator is strong.bow_tie
        else [(0, 100), (100, 100), (200, 100)]
    )
    assert actual == {node: expected_by_cycle[node // 100] for node in range(300)}
    assert max(searched_arc_counts) <= 4


def test_bow_tie_labels_only_cycle_nodes_before_search(graph, watch):
    membership_counts = watch(contraction, "merge_level", lambda table: table.rows)
    edges = (
        path([3, 1, 2, 3])
        + [(1, leaf) for leaf in range(100, 300)]
        + [(4, 2), (4, 5), (6, 7)]
    )
    actual = rows_by_key(strong.bow_tie(graph(edges).coalesce(1)))
    other_regions = {4: "in", 5: "attached", 6: "disconnected", 7: "disconnected"}
    assert (
        actual
        == dict.fromkeys((1, 2, 3), "core")
        | dict.fromkeys(range(100, 300), "out")
        | other_regions
    )
    assert membership_counts[0] == 3


def test_map_blocks_bounds_block_size_for_large_partition(spark):
    edges = spark.range(0, 1_500_000, numPartitions=1).selectExpr(
        "id AS src", "id + 1 AS dst"
    )
    blocks = map_blocks(
        edges,
        lambda block: pa.table({"n": [len(block)], "size": [block.nbytes]}),
        "n long, size long",
    )
    lengths, byte_sizes = zip(*rows(blocks))
    assert sum(lengths) == 1_500_000
    assert max(byte_sizes) < 9 << 20


def test_articulation_points_use_only_sparse_subgraph_and_internal_nodes(graph, watch):
    searched_edge_counts = watch(
        biconnectivity, "shortest_path_forest", lambda edges: edges.count()
    )
    forest_node_counts = watch(biconnectivity, "Forest", lambda nodes: nodes.rows)
    edges = [*combinations(range(30), 2), *combinations(range(29, 60), 2), (59, 60)]
    assert rows_by_key(
        biconnectivity.find_articulation_points(graph(edges).coalesce(1))
    ) == {29: (0, 2), 59: (0, 2)}
    assert searched_edge_counts[0] <= 2 * 60
    assert forest_node_counts == [3]


def cliques(spark):
    """Return the edges of 20 ten-node cliques, with each clique's rows contiguous."""
    return spark.range(0, 2000, numPartitions=4).selectExpr(
        "id DIV 10 AS src", "id DIV 100 * 10 + id % 10 AS dst"
    )


def test_hop_plot_labels_edges_before_shuffle(spark, scratch, watch):
    membership_counts = watch(contraction, "merge_level", lambda table: table.rows)
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        assert rows_by_key(estimates.estimate_hop_plot(cliques(spark), 2)) == {
            1: 2000,
            2: 2000,
        }
    assert membership_counts == [200]


def test_shortest_path_forest_finds_roots_before_shuffle(spark, scratch, watch):
    membership_counts = watch(contraction, "merge_level", lambda table: table.rows)
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        forest = rows_by_key(traversal.shortest_path_forest(cliques(spark)).frame)
    assert forest == {
        node: (node - node % 10, 1, node - node % 10) if node % 10 else (node, 0, None)
        for node in range(200)
    }
    assert membership_counts == [200]


def test_balanced_cut_recounts_only_edges_of_moved_nodes(graph, monkeypatch):
    joined_node_counts = []

    class RecordingJoin(balanced_cut.RepeatedJoin):
        def join(self, table, how="inner"):
            joined_node_counts.append(table.frame.select("nbr").distinct().count())
            return super().join(table, how)

    monkeypatch.setattr(balanced_cut, "RepeatedJoin", RecordingJoin)
    edges = path(range(200)) + random_edges(range(200), 400, seed=2)
    assignments = rows_by_key(balanced_cut.balanced_cut(graph(edges), pieces=4))
    for node, nbrs in brute.neighbors(edges).items():
        assert assignments[node][1:] == (
            len(nbrs),
            sum(assignments[nbr][0] != assignments[node][0] for nbr in nbrs),
        )
    assert joined_node_counts[0] == 200
    assert 0 < max(joined_node_counts[1:]) < 100


def disjoint_edges(spark):
    """Return 2,000 edges with no shared endpoints."""
    return spark.range(0, 2000, numPartitions=2).selectExpr(
        "2 * id AS src", "2 * id + 1 AS dst"
    )


def test_audit_task_count_scales_with_edge_count(spark, widest_stage):
    audit = statistics.audit_edges(
        disjoint_edges(spark), spark.range(-1, 3, numPartitions=1).toDF("node")
    )
    assert rows(audit) == [(2000, 0, 2000, 0, 0, 4000, 0, 3997, 1)]
    assert widest_stage() >= 10


def test_degree_histogram_task_count_scales_with_edge_count(spark, widest_stage):
    histogram = rows(statistics.compute_degree_histogram(disjoint_edges(spark)))
    assert ("any", 1, 4000, 1.0) in histogram
    assert widest_stage() >= 10


def test_power_law_fit_task_count_scales_with_edge_count(spark, widest_stage):
    assert rows(
        statistics.fit_power_law(disjoint_edges(spark), [1]).select("tail_nodes")
    ) == [(4000,)]
    assert widest_stage() >= 10


@pytest.mark.parametrize(
    "operator", [adjacency.rank_neighbors, adjacency.neighbor_lists]
)
def test_neighbor_sort_task_count_scales_with_edge_count(spark, widest_stage, operator):
    min_neighbors = rows_by_key(
        operator(symmetrize(disjoint_edges(spark))).select("node", "min_nbr")
    )
    assert min_neighbors == {node: node ^ 1 for node in range(4000)}
    assert widest_stage() >= 10


@pytest.mark.parametrize("method", METHODS)
def test_propagation_task_count_scales_with_pair_count(spark, widest_stage, method):
    assert propagate(disjoint_edges(spark), method).trace == ((1, 0, 2000),)
    assert widest_stage() >= 10


def brute_force_trace(edges):
    trace = []
    while not trace or trace[-1][1]:
        emitted = brute.propagation_step(edges)
        edges = {(src, dst) for src, dst, _ in emitted}
        trace.append(
            (
                len(trace) + 1,
                sum(count for pair, count in emitted.items() if pair[2]),
                len(edges),
            )
        )
    return tuple(trace)


def test_later_iterations_join_only_minima_of_previous_minima(
    spark, graph, monkeypatch
):
    shuffled_table_sizes = []
    original_join = propagation.join_skewed

    def join_spy(df, table, *args):
        shuffled_table_sizes.extend([] if table.is_small else [table.rows])
        return original_join(df, table, *args)

    monkeypatch.setattr(propagation, "join_skewed", join_spy)
    edges = path(range(4)) + [(leaf, 3) for leaf in range(100, 300)]
    with settings(spark, {"spark.skerry.broadcastBytes": "1000"}):
        assert propagate(graph(edges)).trace == brute_force_trace(edges)
    assert shuffled_table_sizes == [203]


@pytest.mark.parametrize(
    ("id_type", "to_id"), [("bigint", int), ("string", "{:03}".format)]
)
def test_propagation_splits_hub_with_largest_id(
    graph, as_if_large, watch, id_type, to_id
):
    split_counts = watch(
        propagation, "_emit_from_minima", lambda pairs: pairs.metrics["pieces"]
    )
    spokes = [edge for node in range(100) for edge in path([node, node + 100, 999])]
    edges = [
        (to_id(src), to_id(dst))
        for src, dst in [*spokes, *spokes[:9], (999, 999), (500, 500)]
    ]
    result = propagate(graph([*edges, (None, to_id(7))], id_type))
    assert result.trace == brute_force_trace(edges)
    assert rows_by_key(result.labels) == brute.drop_roots(brute.components(edges))
    assert split_counts[0] > 1
