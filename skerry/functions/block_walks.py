"""Vectorised traversals of a bounded block of edges, each run to a fixpoint: the task-local step on graph regions."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa

from skerry.functions.block_labels import (
    dense_ranks,
    encode_endpoints,
    compute_component_labels,
)

_UNREACHED = 1 << 62

# Fraction of nodes used as colouring pivots in the first pass over a block, and its growth factor per pass.
_FIRST_COLOURING_SHARE = 1 / 4096
_COLOURING_GROWTH = 16


def relax_labels(block: pa.Table, by: Sequence[str], step: int) -> pa.Table:
    """Propagate the minimum ``(cost, origin)`` along directed edges, adding ``step`` (0 or 1) to the cost per hop.

    Each edge holds its endpoints' current labels in ``src_cost``, ``src_origin`` and so on. Returns
    ``(*by, node, cost, origin, parent)`` for each node that an edge in the block reaches at its final
    cost; ``parent`` is the smallest source node among those edges.
    """
    src, dst, vertices = encode_endpoints(block, by, "src", "dst")
    labels, origins = _pack_labels(
        *(_gather_node_values(block, name, src, dst) for name in ("cost", "origin"))
    )
    width = max(len(origins), 1)
    _Arcs(src, dst, len(vertices)).lower(labels, step * width)
    is_reached, parents = _find_min_parents(src, dst, labels, width, step)
    cost, origin_rank = np.divmod(labels[is_reached], width)
    columns = [
        *vertices.filter(is_reached).columns,
        cost,
        origins.take(origin_rank),
        vertices["node"].take(parents),
    ]
    return pa.table(columns, [*by, "node", "cost", "origin", "parent"])


def _pack_labels(costs: pa.Array, origins: pa.Array) -> tuple[np.ndarray, pa.Array]:
    """Pack each label as ``cost * number of origins + origin rank``; also return the sorted distinct origins."""
    has_label = costs.is_valid().to_numpy(zero_copy_only=False)
    origins = origins.drop_null()
    ranks = dense_ranks(origins)
    source_idx = np.empty(ranks.max(initial=-1) + 1, np.int32)
    source_idx[ranks] = np.arange(len(ranks), dtype=np.int32)
    labels = np.full(len(costs), _UNREACHED)
    labels[has_label] = costs.drop_null().to_numpy() * len(source_idx) + ranks
    return labels, origins.take(source_idx)


def _find_min_parents(
    src: np.ndarray, dst: np.ndarray, labels: np.ndarray, width: int, step: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return a mask of the nodes that an edge reaches at their final cost, and each one's smallest such predecessor."""
    costs = labels // width
    is_tight = (labels < _UNREACHED)[src] & (costs[src] + step == costs[dst])
    parents = np.full(len(labels), len(labels))
    np.minimum.at(parents, dst[is_tight], src[is_tight])
    is_reached = parents < len(labels)
    return is_reached, parents[is_reached]


def strong_groups(block: pa.Table) -> pa.Table:
    """Return ``(node, leader)`` with one leader per SCC, using the randomised colouring of ``operators.strong``."""
    src, dst, vertices = encode_endpoints(block, (), "src", "dst")
    return vertices.append_column(
        "leader", vertices["node"].take(_compute_scc_labels(src, dst, len(vertices)))
    )


def contract_cycles(block: pa.Table) -> pa.Table:
    """Contract the block's strongly connected components (SCCs) and return ``(src, dst, is_link)``.

    Rows with ``is_link`` false map each node on a cycle to the smallest id in its SCC. The other rows are
    the edges of the condensation graph, in which a node that is not on a cycle keeps its own id.
    """
    src, dst, vertices = encode_endpoints(block, (), "src", "dst")
    ids, num_nodes = vertices["node"], len(vertices)
    scc_labels = _compute_scc_labels(src, dst, num_nodes)
    cycle_nodes = np.flatnonzero(np.bincount(scc_labels)[scc_labels] > 1)
    src, dst = _deduplicate_edges(scc_labels[src], scc_labels[dst], num_nodes)
    src = np.append(cycle_nodes, src)
    dst = np.append(scc_labels[cycle_nodes], dst)
    return pa.table(
        {
            "src": ids.take(src),
            "dst": ids.take(dst),
            "is_link": np.arange(len(src)) >= len(cycle_nodes),
        }
    )


def essential_edges(block: pa.Table) -> pa.Table:
    """Return a sparse certificate that preserves bridges and articulation points: at most two ``(src, dst)`` per node.

    It is the union of a BFS forest and a second BFS forest over the remaining edges. The endpoints of every
    dropped edge stay connected by two disjoint paths (Cheriyan, Kao and Thurimella, 1993), so removing a
    single edge or node cannot disconnect them.
    """
    src, dst, vertices = encode_endpoints(block, (), "src", "dst")
    ids, num_nodes = vertices["node"], len(vertices)
    src, dst = _deduplicate_edges(np.minimum(src, dst), np.maximum(src, dst), num_nodes)
    is_redundant = ~_bfs_forest_mask(src, dst, num_nodes)
    if is_redundant.any():
        is_redundant[np.flatnonzero(is_redundant)] = ~_bfs_forest_mask(
            src[is_redundant], dst[is_redundant], num_nodes
        )
    return pa.table(
        {"src": ids.take(src[~is_redundant]), "dst": ids.take(dst[~is_redundant])}
    )


def _bfs_forest_mask(src: np.ndarray, dst: np.ndarray, num_nodes: int) -> np.ndarray:
    """Return a mask of the edges in a BFS spanning forest of a simple undirected graph."""
    depths = np.where(
        compute_component_labels(src, dst, num_nodes) == np.arange(num_nodes),
        0,
        _UNREACHED,
    )
    sym_src = np.append(src, dst)
    sym_dst = np.append(dst, src)
    _Arcs(sym_src, sym_dst, num_nodes).lower(depths, 1)
    is_forward = depths[sym_src] < depths[sym_dst]
    parents = np.full(num_nodes, num_nodes)
    np.minimum.at(parents, sym_dst[is_forward], sym_src[is_forward])
    return (parents[src] == dst) | (parents[dst] == src)


def _deduplicate_edges(
    src: np.ndarray, dst: np.ndarray, num_nodes: int
) -> tuple[np.ndarray, np.ndarray]:
    """Drop duplicate edges and self-loops. Node codes must be less than ``num_nodes``."""
    edge_keys = np.sort((src * num_nodes + dst)[src != dst])
    return np.divmod(edge_keys[np.diff(edge_keys, prepend=-1) > 0], num_nodes)


def _compute_scc_labels(src: np.ndarray, dst: np.ndarray, num_nodes: int) -> np.ndarray:
    """Return the smallest node in each node's strongly connected component.

    Early passes use only a few nodes as colouring pivots. These resolve the large components, whose nodes
    would otherwise be recoloured many times.
    """
    labels = np.arange(num_nodes)
    nodes = np.arange(num_nodes)
    rng = np.random.default_rng(0)
    pivot_fraction = _FIRST_COLOURING_SHARE
    src, dst = _deduplicate_edges(src, dst, num_nodes)
    while len(src):
        has_in_and_out = (np.bincount(src, minlength=len(nodes)) > 0) & (
            np.bincount(dst, minlength=len(nodes)) > 0
        )
        new_codes = has_in_and_out.cumsum() - 1
        edge_mask = has_in_and_out[src] & has_in_and_out[dst]
        nodes = nodes[has_in_and_out]
        src = new_codes[src[edge_mask]]
        dst = new_codes[dst[edge_mask]]
        priorities = rng.permutation(len(nodes))
        fwd_colour = np.where(
            priorities < pivot_fraction * len(nodes), priorities, _UNREACHED
        )
        bwd_colour = fwd_colour.copy()
        _Arcs(src, dst, len(nodes)).lower(fwd_colour, 0)
        _Arcs(dst, src, len(nodes)).lower(bwd_colour, 0)
        is_resolved = (fwd_colour == bwd_colour) & (fwd_colour < _UNREACHED)
        _, first_idx, colour_idx = np.unique(
            fwd_colour[is_resolved], return_index=True, return_inverse=True
        )
        labels[nodes[is_resolved]] = nodes[is_resolved][first_idx][colour_idx]
        is_active = (
            (fwd_colour[src] == fwd_colour[dst])
            & (bwd_colour[src] == bwd_colour[dst])
            & ~is_resolved[src]
        )
        src = src[is_active]
        dst = dst[is_active]
        pivot_fraction = min(1, pivot_fraction * _COLOURING_GROWTH)
    return labels


def peeled_edges(block: pa.Table, min_degree: int) -> pa.Table:
    """Return the ``(src, dst)`` removed by k-core peeling: repeatedly dropping the block's nodes below ``min_degree``.

    The edges must form a simple graph and include their endpoints' degrees in the full graph.
    """
    src, dst, vertices = encode_endpoints(block, (), "src", "dst")
    src = src.astype(np.int32)
    dst = dst.astype(np.int32)
    degrees = _gather_node_values(block, "degree", src, dst).to_numpy().astype(np.int64)
    adjacency = _Arcs(np.append(src, dst), np.append(dst, src), len(vertices))
    is_removed = degrees < min_degree
    frontier = np.flatnonzero(is_removed)
    while len(frontier):
        neighbors = adjacency.leaving(frontier)[1]
        np.subtract.at(degrees, neighbors, 1)
        frontier = adjacency.distinct(
            neighbors[(degrees[neighbors] < min_degree) & ~is_removed[neighbors]]
        )
        is_removed[frontier] = True
    return block.select(["src", "dst"]).filter(is_removed[src] | is_removed[dst])


class _Arcs:
    """CSR-style adjacency index of directed edges between integer-encoded nodes, sorted by source."""

    def __init__(self, src: np.ndarray, dst: np.ndarray, nodes: int):
        order = np.argsort(src)
        self._src = src[order]
        self._dst = dst[order]
        self._counts = np.bincount(src, minlength=nodes)
        self._ends = self._counts.cumsum()
        self._marks = np.zeros(nodes, np.int64)

    def leaving(self, nodes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return ``(src, dst)`` for the outgoing edges of ``nodes``, which must not be empty."""
        out_degrees = self._counts[nodes]
        end_offsets = out_degrees.cumsum()
        edge_idx = (self._ends[nodes] - end_offsets).repeat(out_degrees) + np.arange(
            end_offsets[-1]
        )
        return self._src[edge_idx], self._dst[edge_idx]

    def distinct(self, nodes: np.ndarray) -> np.ndarray:
        self._marks[nodes] = positions = np.arange(len(nodes))
        return nodes[self._marks[nodes] == positions]

    def lower(self, labels: np.ndarray, increment: int) -> None:
        """Relax each label in place to a predecessor's label plus ``increment``, frontier by frontier, to a fixpoint.

        With a nonzero increment, each source is added when the frontier reaches its level, so each node is
        settled only once.
        """
        sources = self.distinct(
            self._src[labels[self._src] + increment < labels[self._dst]]
        )
        sources = sources[np.argsort(labels[sources])]
        levels, level_offsets = np.unique(
            labels[sources] // (increment or _UNREACHED), return_index=True
        )
        frontier = sources[:0]
        for level_sources, steps_left in zip(
            np.split(sources, level_offsets[1:]), np.diff(levels, append=_UNREACHED)
        ):
            frontier = self.distinct(np.append(frontier, level_sources))
            while len(frontier) and steps_left:
                src, dst = self.leaving(frontier)
                old_labels = labels[dst]
                np.minimum.at(labels, dst, labels[src] + increment)
                frontier = self.distinct(dst[labels[dst] < old_labels])
                steps_left = steps_left - 1


def _gather_node_values(
    block: pa.Table, name: str, src: np.ndarray, dst: np.ndarray
) -> pa.Array:
    """Return one value per encoded node, taken from the ``src_<name>`` or ``dst_<name>`` column of its edges."""
    source_idx = np.empty(max(src.max(), dst.max()) + 1, np.int32)
    source_idx[src], source_idx[dst] = np.arange(
        2 * len(block), dtype=np.int32
    ).reshape(2, -1)
    values = pa.concat_arrays(
        block[f"src_{name}"].chunks + block[f"dst_{name}"].chunks
    ).take(source_idx)
    # Arrow's memory pool would otherwise retain the concatenated columns' memory, so NumPy could not reuse it.
    pa.default_memory_pool().release_unused()
    return values
