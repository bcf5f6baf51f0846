"""Brute-force reference implementations of the graph operators, for small inputs."""

from __future__ import annotations

from collections import Counter, defaultdict


def neighbors(edges, directed: bool = False) -> dict:
    """Return each node's distinct neighbours, ignoring self-loops and edges with a null endpoint."""
    adjacency = {}
    for src, dst in edges:
        if None not in (src, dst) and src != dst:
            adjacency.setdefault(src, set()).add(dst)
            adjacency.setdefault(dst, set()).update(() if directed else (src,))
    return adjacency


def bfs_distances(graph: dict, start, without=None) -> dict:
    distances, queue = {start: 0}, [start]
    for node in queue:
        for nbr in graph.get(node, ()):
            if nbr not in distances and without not in (nbr, {node, nbr}):
                distances[nbr] = distances[node] + 1
                queue.append(nbr)
    return distances


def components(edges) -> dict:
    """Label every node that has a neighbour with the minimum id in its connected component."""
    graph, labels = neighbors(edges), {}
    for node in sorted(graph):
        if node not in labels:
            labels |= dict.fromkeys(bfs_distances(graph, node), node)
    return labels


def drop_roots(labels: dict) -> dict:
    return {node: label for node, label in labels.items() if node != label}


def components_with_self_loops(edges) -> dict:
    return {
        src: src for src, dst in edges if src is not None and src == dst
    } | components(edges)


def propagation_step(edges) -> Counter:
    """Return the multiset of ``(src, dst, is_propagated)`` rows that one iteration emits."""
    adjacency = defaultdict(list)
    for src, dst in edges:
        if None not in (src, dst):
            adjacency[src].append(dst)
            adjacency[dst].append(src)
    min_nbrs = {node: min(nbrs) for node, nbrs in adjacency.items() if min(nbrs) < node}
    links = Counter((node, min_nbr, False) for node, min_nbr in min_nbrs.items())
    return links + Counter(
        (nbr, min_nbr, True)
        for node, min_nbr in min_nbrs.items()
        for nbr in adjacency[node]
        if nbr != min_nbr
    )


def strong_components(edges) -> dict:
    graph = neighbors(edges, directed=True)
    reachable = {node: bfs_distances(graph, node) for node in graph}
    return {
        node: min(other for other in reachable[node] if node in reachable[other])
        for node in graph
    }


def bow_tie(edges) -> dict:
    sizes = Counter(strong_components(edges).values())
    core = min(sizes, key=lambda label: (-sizes[label], label))
    descendants = bfs_distances(neighbors(edges, directed=True), core)
    ancestors = bfs_distances(
        neighbors([(dst, src) for src, dst in edges], directed=True), core
    )
    regions = dict.fromkeys(neighbors(edges), "disconnected")
    regions |= dict.fromkeys(bfs_distances(neighbors(edges), core), "attached")
    regions |= dict.fromkeys(descendants, "out") | dict.fromkeys(ancestors, "in")
    return regions | dict.fromkeys(descendants.keys() & ancestors.keys(), "core")


def bridges(edges) -> set:
    graph = neighbors(edges)
    labels = components(edges)
    bridge_rows = set()
    sizes = Counter(labels.values())
    for src in graph:
        for dst in graph[src]:
            if src < dst and dst not in (
                reachable := bfs_distances(graph, src, without={src, dst})
            ):
                bridge_rows.add(
                    (
                        src,
                        dst,
                        labels[src],
                        min(len(reachable), sizes[labels[src]] - len(reachable)),
                    )
                )
    return bridge_rows


def articulation_points(edges) -> dict:
    graph = neighbors(edges)
    labels = components(edges)
    labels_after_removal = {
        node: {min(bfs_distances(graph, nbr, without=node)) for nbr in graph[node]}
        for node in graph
    }
    return {
        node: (labels[node], len(nbr_labels))
        for node, nbr_labels in labels_after_removal.items()
        if len(nbr_labels) > 1
    }


def k_core(edges, min_degree: int) -> dict:
    graph = neighbors(edges)
    while low_degree_nodes := {
        node for node, nbrs in graph.items() if len(nbrs) < min_degree
    }:
        graph = {
            node: nbrs - low_degree_nodes
            for node, nbrs in graph.items()
            if node not in low_degree_nodes
        }
    labels = components((node, nbr) for node in graph for nbr in graph[node])
    return {node: (len(graph[node]), labels[node]) for node in graph}


def path_positions(edges) -> dict:
    graph, positions = neighbors(edges), {}
    for head in sorted(node for node in graph if len(graph[node]) == 1):
        distances = bfs_distances(graph, head)
        if head not in positions and all(len(graph[node]) <= 2 for node in distances):
            positions |= {
                node: (head, pos, len(distances)) for node, pos in distances.items()
            }
    return positions


def spanning_forest(ranked_edges) -> list:
    """Return the ``(src, dst, ...)`` rows whose endpoints are not connected by earlier rows (Kruskal's algorithm)."""
    graph, forest_edges = defaultdict(set), []
    for row in ranked_edges:
        src, dst = row[:2]
        if dst not in bfs_distances(graph, src):
            graph[src].add(dst)
            graph[dst].add(src)
            forest_edges.append(row)
    return forest_edges


def bottlenecks(weighted_edges, pairs) -> dict:
    """Return the minimax path weight of each connected ``(pair_id, src, dst)``, keyed by pair id."""
    minimax_weights = {}
    for threshold in sorted({weight for _, _, weight in weighted_edges}, reverse=True):
        labels = components(
            (src, dst) for src, dst, weight in weighted_edges if weight <= threshold
        )
        minimax_weights |= {
            pair_id: threshold
            for pair_id, a, b in pairs
            if a != b and a in labels and labels[a] == labels.get(b)
        }
    return minimax_weights
