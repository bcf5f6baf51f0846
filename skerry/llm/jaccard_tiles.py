"""Executor-side steps of the Jaccard join, which run on blocks of complete tiles.

A tile is a bounded set of documents. Each document has a ``node`` id and a component ``label``, which it
shares with the documents it is already known to be connected to.
"""

from __future__ import annotations

from fractions import Fraction

import numpy as np
import pyarrow as pa

from skerry.functions.block_labels import compute_component_labels
from skerry.llm.arrays import (
    matrix_to_binary_array,
    flatten_bytes,
    to_list_array,
    splitmix64,
)
from skerry.llm.count_tree import CountTree, meets_threshold
from skerry.llm.shingles import POINT_GROUPS, ShingleSets

SKETCH_SCHEMA = (
    "n_shingles bigint, fingerprint binary, point binary, routes array<bigint>"
)
SURVIVOR_SCHEMA = "tile bigint, node bigint, label bigint"
LINK_SCHEMA = "src bigint, dst bigint, similarity double"


def sketch(texts: pa.Array, width: int, threshold: Fraction) -> list:
    """Compute the ``SKETCH_SCHEMA`` columns for each text."""
    shingle_sets = ShingleSets.of(texts, width)
    routing_keys = to_list_array(*shingle_sets.routing_keys(threshold))
    return [
        shingle_sets.sizes,
        matrix_to_binary_array(shingle_sets.fingerprints()),
        matrix_to_binary_array(shingle_sets.points()),
        routing_keys,
    ]


def surviving_groups(block: pa.Table, threshold: Fraction) -> pa.Table:
    """Find candidate pairs between each tile's ``probing`` and ``indexed`` points, and group them into new tiles.

    Each connected component of candidates becomes a tile. Its id is a hash of its members, so a component
    found in several tiles is verified only once.
    """
    points = (
        flatten_bytes(block["point"].combine_chunks())[0]
        .view(np.int32)
        .reshape(-1, POINT_GROUPS)
    )
    nodes = block["node"].to_numpy()
    labels = block["label"].to_numpy()
    groups = np.arange(len(block))
    indexed = block["indexed"].to_numpy()
    probing = block["probing"].to_numpy()

    def should_compare(probe: np.ndarray, point: np.ndarray) -> np.ndarray:
        is_canonical_pair = (probe < point) | ~indexed[probe]
        return (
            is_canonical_pair
            & (labels[probe] != labels[point])
            & (groups[probe] != groups[point])
        )

    tree = CountTree(points, block["tile"].to_numpy(), np.flatnonzero(indexed))
    for probes, matches in tree.search(
        np.flatnonzero(probing), threshold, should_compare
    ):
        groups[:] = compute_component_labels(
            groups[probes], groups[matches], len(block)
        )[groups]
    tile_ids = np.zeros(len(block), np.uint64)
    np.add.at(tile_ids, groups, splitmix64(~nodes.view(np.uint64)))
    has_candidate = np.bincount(groups)[groups] > 1
    return pa.table(
        {"tile": tile_ids.view(np.int64)[groups], "node": nodes, "label": labels}
    ).filter(has_candidate)


def verified_links(
    block: pa.Table, width: int, threshold: Fraction, spanning: bool
) -> pa.Table:
    """Verify the R-tree's candidate pairs by intersecting their shingle sets, and return those meeting ``threshold``.

    With ``spanning``, pairs that other links already connect are skipped, so a tile yields fewer links than it
    has documents while preserving its connected components.
    """
    shingle_sets = ShingleSets.of(block["text"].combine_chunks(), width)
    tiles = block["tile"].to_numpy()
    nodes = block["node"].to_numpy()
    sizes = shingle_sets.sizes
    labels = np.unique([tiles, block["label"].to_numpy()], axis=1, return_inverse=True)[
        1
    ].ravel()
    links = [(nodes[:0], nodes[:0], np.zeros(0))]

    def should_compare(probe: np.ndarray, point: np.ndarray) -> np.ndarray:
        return (probe < point) & (labels[probe] != labels[point])

    def verify_candidates(probe: int, candidates: np.ndarray) -> None:
        overlaps = shingle_sets.overlaps(probe, candidates)
        hits = np.flatnonzero(
            meets_threshold(overlaps, sizes[probe], sizes[candidates], threshold)
        )
        if not len(hits):
            return
        linked_labels, first_indices = np.unique(
            labels[candidates[hits]], return_index=True
        )
        candidates = candidates[hits[first_indices]]
        overlaps = overlaps[hits[first_indices]]
        similarities = overlaps / (sizes[probe] + sizes[candidates] - overlaps)
        links.append(
            (np.full(len(candidates), nodes[probe]), nodes[candidates], similarities)
        )
        if spanning:
            tile_labels = labels[
                np.searchsorted(tiles, tiles[probe]) : np.searchsorted(
                    tiles, tiles[probe], "right"
                )
            ]
            tile_labels[np.isin(tile_labels, linked_labels)] = labels[probe]

    all_rows = np.arange(len(block))
    for probes, matches in CountTree(shingle_sets.points(), tiles, all_rows).search(
        all_rows, threshold, should_compare
    ):
        probes, starts = np.unique(probes, return_index=True)
        for probe, candidates in zip(probes, np.split(matches, starts[1:])):
            # Start with a small batch: one link to a component is enough, so later candidates can often be skipped.
            batch_size = 8
            while len(candidates := candidates[labels[candidates] != labels[probe]]):
                verify_candidates(probe, candidates[:batch_size])
                candidates, batch_size = candidates[batch_size:], 4 * batch_size
    return pa.table(
        [np.concatenate(column) for column in zip(*links)], ["src", "dst", "similarity"]
    )
