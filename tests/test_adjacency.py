from __future__ import annotations

from collections import Counter, defaultdict

import pyarrow.parquet as pq

from skerry.operators.adjacency import neighbor_lists, write_sorted_adjacency
from skerry.operators.edges import symmetrize
from tests.helpers import row_counts, rows, edge_case_graph

# Skewed input: in addition to a regular hub node, one duplicated edge accounts for a third of the rows.
EDGES = edge_case_graph() + [(700, 701)] * 150


def expected_adjacency_lists() -> dict:
    adjacency = defaultdict(list)
    for src, dst in EDGES:
        if None not in (src, dst):
            adjacency[src].append(dst)
            adjacency[dst].append(src)
    return {node: sorted(nbrs) for node, nbrs in adjacency.items()}


def test_chunks_concatenate_to_sorted_neighbor_lists(graph, at_any_size):
    assert row_counts(neighbor_lists(symmetrize(graph(EDGES)), length=3)) == Counter(
        (node, start // 3, tuple(nbrs[start : start + 3]), len(nbrs), nbrs[0])
        for node, nbrs in expected_adjacency_lists().items()
        for start in range(0, len(nbrs), 3)
    )


def test_entries_are_numbered_and_each_file_is_sorted(graph, at_any_size, tmp_path):
    adjacency_df = write_sorted_adjacency(
        symmetrize(graph(EDGES)), str(tmp_path / "adjacency")
    )
    assert row_counts(adjacency_df) == Counter(
        (node, pos, nbr, nbrs[0])
        for node, nbrs in expected_adjacency_lists().items()
        for pos, nbr in enumerate(nbrs, start=1)
    )
    for file in (tmp_path / "adjacency").glob("*.parquet"):
        entries = rows(pq.read_table(file, columns=["node", "nbr"]))
        assert entries == sorted(entries)
