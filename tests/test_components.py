from __future__ import annotations

import logging
from collections import Counter
from itertools import cycle

import pytest
from pyspark import TaskContext

from skerry import METHODS, IterationLimitError, connected_components, path_graph
from skerry.operators import propagation
from skerry.operators.components import label_bipartite, filter_largest_component
from skerry.operators.contraction import label_nodes
from skerry.operators.resumable import label_with_checkpoints
from tests import brute
from tests.helpers import (
    row_counts,
    rows_by_key,
    path,
    random_edges,
    rows,
    shuffled,
    edge_case_graph,
)

# Case name -> (input edges, expected number of new pairs per iteration).
KNOWN_TRACES = {
    "empty": ([], [0]),
    "one edge": ([(1, 2)], [0]),
    "path": ([(1, 2), (2, 3)], [1, 2, 0]),
    "triangle": ([(1, 2), (2, 3), (3, 1)], [2, 0]),
    "two components": ([(1, 2), (2, 3), (2, 4), (4, 5), (6, 7), (7, 8)], [4, 9, 4, 0]),
    "star around its smallest": ([(1, 2), (1, 3), (1, 4)], [0]),
    "star around its largest": ([(9, 1), (9, 2), (9, 3)], [2, 0]),
    "only a self-loop": ([(5, 5)], [0]),
    "mixed self-loops": ([(1, 2), (2, 2), (5, 5)], [2, 0]),
    "repeats": ([(1, 2), (2, 1), (2, 3), (2, 3)], [2, 2, 0]),
    "negative ids": ([(-3, 0), (0, 7), (10, 9)], [1, 2, 0]),
}


@pytest.mark.parametrize(
    ("case", "method"), list(zip(KNOWN_TRACES, cycle(propagation.METHODS)))
)
def test_propagation_matches_known_traces(graph, case, method):
    edges, expected_new_pairs = KNOWN_TRACES[case]
    result = propagation.propagate(graph(edges), method)
    assert [step.new_pairs for step in result.trace] == expected_new_pairs
    assert rows_by_key(result.labels) == brute.drop_roots(brute.components(edges))


def test_1000_node_path_converges_in_12_iterations(spark, scratch, caplog):
    with caplog.at_level(logging.INFO, "skerry"):
        result = propagation.propagate(path_graph(spark, 1000), "vanilla")
    expected_new_pairs = [
        998,
        2993,
        6975,
        14905,
        30625,
        61497,
        120953,
        230681,
        413337,
        631321,
        478838,
        0,
    ]
    assert [step.new_pairs for step in result.trace] == expected_new_pairs
    assert "iteration 10: 631321 new pairs" in caplog.text


@pytest.mark.parametrize("method", propagation.METHODS)
def test_all_methods_emit_same_multiset_of_pairs(graph, at_any_size, method):
    edges = edge_case_graph() + [(700, 701)] * 90 + [(701, 702)] * 90
    assert row_counts(
        propagation.emit_pairs(graph(edges), method)
    ) == brute.propagation_step(edges)


@pytest.mark.parametrize("method", METHODS)
def test_string_ids_sort_by_code_point_with_roots_included(graph, method):
    edges = [
        ("9", "10"),
        ("9", "a"),
        ("\U0001f600", "\uffff"),
        ("", "A"),
        ("loop", "loop"),
        (None, "x"),
    ]
    result = connected_components(
        graph(edges, "string").toDF("a", "b"),
        "a",
        "b",
        method=method,
        include_roots=True,
    )
    assert rows_by_key(result.labels) == brute.components_with_self_loops(edges)


def test_labelling_is_idempotent(graph, at_any_size):
    edges = edge_case_graph()
    labels = connected_components(graph(edges)).labels
    assert rows_by_key(labels) == brute.drop_roots(brute.components(edges))
    assert rows_by_key(
        connected_components(labels, "component", "node").labels
    ) == rows_by_key(labels)


def test_mixed_integer_endpoint_types_are_widened(spark, scratch):
    edges = spark.createDataFrame([(1, 2**40), (2, 2**40)], "src int, dst bigint")
    assert rows_by_key(connected_components(edges).labels) == {2: 1, 2**40: 1}


def test_grouped_random_graphs_are_labelled_independently(spark, scratch, as_if_large):
    graphs = {
        f"g{seed}": random_edges(map(str, range(5 + 2 * seed)), 3 * seed, seed)
        for seed in range(1, 16)
    }
    records = [(name, *edge) for name, edges in graphs.items() for edge in edges]
    labels = label_nodes(
        spark.createDataFrame(shuffled(records), "name string, src string, dst string"),
        by=["name"],
    )
    expected = [
        (name, *label)
        for name, edges in graphs.items()
        for label in brute.components_with_self_loops(edges).items()
    ]
    assert sorted(rows(labels.frame)) == sorted(expected)
    assert labels.rows == len(expected)


def test_long_paths_converge_in_few_iterations_regardless_of_id_order(
    graph, as_if_large
):
    edges = shuffled(path(range(300)) + path(shuffled(range(1000, 1300))))
    result = connected_components(graph(edges))
    assert rows_by_key(result.labels) == brute.drop_roots(brute.components(edges))
    assert 3 <= result.iterations <= 16


@pytest.mark.parametrize("method", ["contraction", "optimised"])
def test_iteration_limit_raises_instead_of_returning_partial_labels(
    graph, as_if_large, method
):
    with pytest.raises(IterationLimitError):
        connected_components(
            graph(shuffled(path(range(200)))), method=method, max_iterations=1
        )


def test_task_retries_do_not_affect_labels_or_row_counts(graph):
    def fail_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("a made-up loss of the executor")

    edges = graph(edge_case_graph())
    labels = label_nodes(edges.mapInArrow(fail_first_attempt, edges.schema))
    expected = brute.components_with_self_loops(edge_case_graph())
    assert (rows_by_key(labels.frame), labels.rows) == (expected, len(expected))


def test_unknown_method_raises_value_error(graph):
    with pytest.raises(ValueError, match="Unknown method 'fastest'"):
        connected_components(graph([(1, 2)]), method="fastest")


def test_bipartite_sides_have_separate_id_spaces(graph):
    left, right = label_bipartite(graph([(5, 1), (6, 1), (1, 5), (1, 6), (7, None)]))
    assert rows_by_key(left) == {5: 5, 6: 5, 1: 1}
    assert rows_by_key(right) == {1: 5, 5: 1, 6: 1}


def test_largest_component_breaks_ties_by_smallest_id(graph):
    expected = [(2, 1), (2, 1), (2, 2), (2, 9)]
    assert row_counts(
        filter_largest_component(graph([*expected, (3, 4), (4, 5), (0, 0), (2, None)]))
    ) == Counter(expected)


class TestResuming:
    def test_resuming_after_every_iteration_produces_same_labels(
        self, spark, graph, as_if_large, tmp_path
    ):
        edges = shuffled(path(shuffled(range(150))) + [(500, 501), (7, 7)])
        assert (
            label_with_checkpoints(spark, str(tmp_path), graph(edges), stop_after=1)
            is None
        )
        num_stops = 1
        while (
            labels := label_with_checkpoints(spark, str(tmp_path), stop_after=1)
        ) is None:
            assert not (tmp_path / "labels").exists()
            num_stops += 1
        assert rows_by_key(labels) == brute.drop_roots(brute.components(edges))
        assert num_stops == len(list((tmp_path / "iterations").glob("table-*"))) > 1

    def test_partial_writes_are_ignored_and_completed_run_is_not_modified(
        self, spark, graph, tmp_path
    ):
        # Simulate partial files left by a process that crashed mid-write.
        for partial_file in (
            "iterations/table-1-dead/part-0.parquet",
            "iterations/commits/_draft-dead",
            "_labels-dead/x",
        ):
            (tmp_path / partial_file).parent.mkdir(parents=True)
            (tmp_path / partial_file).write_text("cut off")
        assert rows_by_key(
            label_with_checkpoints(spark, str(tmp_path), graph([(2, 1), (3, 2)]))
        ) == {2: 1, 3: 1}

        mtimes_before = {file: file.stat().st_mtime_ns for file in tmp_path.rglob("*")}
        assert rows_by_key(
            label_with_checkpoints(spark, str(tmp_path), graph([(8, 9)]))
        ) == {2: 1, 3: 1}
        assert {
            file: file.stat().st_mtime_ns for file in tmp_path.rglob("*")
        } == mtimes_before

    def test_empty_checkpoint_dir_requires_edges(self, spark, tmp_path):
        with pytest.raises(ValueError, match="edges are needed"):
            label_with_checkpoints(spark, str(tmp_path))
