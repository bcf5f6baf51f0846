"""Vectorised component labelling of a bounded block of edges: the task-local step of graph contraction."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def cluster_edges(block: pa.Table, by: Sequence[str]) -> pa.Table:
    """Return ``(*by, node, component)``, labelling each endpoint with the smallest id connected to it in the block."""
    src, dst, vertices = encode_endpoints(block, by, "src", "dst")
    return vertices.append_column(
        "component",
        _decode_ids(vertices, compute_component_labels(src, dst, len(vertices))),
    )


def merge_clusters(block: pa.Table, by: Sequence[str]) -> pa.Table:
    """Merge the clusters that share a node, given ``(*by, node, component)`` memberships.

    Each merged cluster takes the label of one of its input clusters: the one with the lowest ``priority``
    if the block has that column, otherwise the smallest label. Returns one row per id with its new label.
    ``is_member`` flags ids that appeared as nodes, ``is_merged`` flags the labels of clusters that were
    merged with another, and ``starts_block`` is true for exactly one row per block.
    """
    node, cluster, vertices = encode_endpoints(block, by, "node", "component")
    num_nodes = len(vertices)
    labels = compute_component_labels(node, cluster, num_nodes)
    is_member = np.bincount(node, minlength=num_nodes) > 0
    is_cluster = np.bincount(cluster, minlength=num_nodes) > 0

    candidates = np.flatnonzero(is_cluster)
    if "priority" in block.column_names:
        priority = np.zeros(num_nodes, np.int64)
        priority[cluster] = block["priority"].to_numpy()
        candidates = candidates[np.argsort(priority[candidates], kind="stable")]
    unique_labels, first_idx, cluster_counts = np.unique(
        labels[candidates], return_index=True, return_counts=True
    )
    label_idx = np.searchsorted(unique_labels, labels)

    new_columns = {
        "component": _decode_ids(vertices, candidates[first_idx][label_idx]),
        "is_member": is_member,
        "is_merged": is_cluster & (cluster_counts[label_idx] > 1),
        "starts_block": np.arange(num_nodes) == 0,
    }
    return pa.table(
        {name: vertices[name] for name in vertices.column_names} | new_columns
    )


def encode_endpoints(
    block: pa.Table, by: Sequence[str], left_col: str, right_col: str
) -> tuple[np.ndarray, np.ndarray, pa.Table]:
    """Encode two id columns as dense 0-based codes, ascending within each graph; also return the vertices by code."""
    num_rows = len(block)
    ids = pa.concat_arrays(block[left_col].chunks + block[right_col].chunks)
    codes = dense_ranks(ids)
    for name in by:
        graph_codes = np.tile(dense_ranks(block[name].combine_chunks()), 2)
        codes = dense_ranks(pa.array(graph_codes * len(ids) + codes))
    source_idx = np.empty(codes.max() + 1, np.int64)
    source_idx[codes] = np.arange(len(ids))
    vertices = {name: block[name].take(source_idx % num_rows) for name in by} | {
        "node": ids.take(source_idx)
    }
    return codes[:num_rows], codes[num_rows:], pa.table(vertices)


def _decode_ids(vertices: pa.Table, codes: np.ndarray) -> pa.DictionaryArray:
    return pa.DictionaryArray.from_arrays(codes, vertices["node"].combine_chunks())


def dense_ranks(values: pa.Array) -> np.ndarray:
    if pa.types.is_integer(values.type):
        # Sorting integers is faster and uses less memory than hashing them.
        return np.unique(values.to_numpy(), return_inverse=True)[1]
    encoded = values.dictionary_encode()
    ranks = np.empty(len(encoded.dictionary), np.int64)
    ranks[pc.sort_indices(encoded.dictionary).to_numpy()] = np.arange(len(ranks))
    return ranks[encoded.indices.to_numpy()]


def compute_component_labels(
    src: np.ndarray, dst: np.ndarray, num_nodes: int
) -> np.ndarray:
    """Return the smallest node in each node's connected component, given the edges ``(src, dst)``.

    Vectorised union-find: hook each tree onto its smallest neighbour and compress paths by pointer
    jumping, until no edge connects two different trees.
    """
    parent = np.arange(num_nodes)
    while (is_cross_edge := src != dst).any():
        src, dst = src[is_cross_edge], dst[is_cross_edge]
        np.minimum.at(parent, np.maximum(src, dst), np.minimum(src, dst))
        while not np.array_equal(grandparent := parent[parent], parent):
            parent = grandparent
        src, dst = parent[src], parent[dst]
    return parent
