"""An R-tree over count vectors that generates candidate pairs for a Jaccard similarity threshold.

The intersection size of two sets is at most the sum of the element-wise minima of their count vectors. The
same sum against a bounding box's upper corner bounds the overlap with every set in the box, so whole
subtrees can be pruned (Zhang et al., 2017).
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from fractions import Fraction
from typing import NamedTuple

import numpy as np

from skerry.llm.arrays import concat_ranges

_FANOUT = 8
_PAIRS_PER_BATCH = 2048


class _TreeLevel(NamedTuple):
    """The bounding boxes of one tree level: maximum counts, set size range and tile id range."""

    upper: np.ndarray
    smallest: np.ndarray
    largest: np.ndarray
    first_tile: np.ndarray
    last_tile: np.ndarray

    def parents(self) -> _TreeLevel:
        starts = np.arange(0, len(self.upper), _FANOUT)
        reducers = (np.maximum, np.minimum, np.maximum, np.minimum, np.maximum)
        return _TreeLevel(
            *(
                reducer.reduceat(values, starts)
                for reducer, values in zip(reducers, self, strict=True)
            )
        )


class CountTree:
    """A packed R-tree over the ``indexed_rows`` of ``points``. Only points in the same tile are paired."""

    def __init__(self, points: np.ndarray, tiles: np.ndarray, indexed_rows: np.ndarray):
        self._points = points
        self._tiles = tiles
        self._sizes = points.sum(axis=1)
        self._leaves = self._packing_order(indexed_rows)
        sizes = self._sizes[self._leaves]
        tiles = tiles[self._leaves]
        self._levels = [_TreeLevel(points[self._leaves], sizes, sizes, tiles, tiles)]
        while len(self._levels[-1].upper) > _FANOUT:
            self._levels.append(self._levels[-1].parents())

    def search(
        self,
        probes: np.ndarray,
        threshold: Fraction,
        pair_filter: Callable[[np.ndarray, np.ndarray], np.ndarray],
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield all ``(probe, point)`` pairs that pass ``pair_filter`` and may meet ``threshold``.

        Batches are bounded in size and ordered by probe. ``pair_filter`` is evaluated as late as possible, so
        it can use state that the caller updated from earlier batches.
        """
        stack = [(len(self._levels) - 1, probes, np.zeros_like(probes))]
        while stack:
            level, probes, parents = stack.pop()
            if len(probes) > _PAIRS_PER_BATCH:
                stack.append(
                    (level, probes[_PAIRS_PER_BATCH:], parents[_PAIRS_PER_BATCH:])
                )
            child_starts = parents[:_PAIRS_PER_BATCH] * _FANOUT
            child_counts = np.minimum(
                _FANOUT, len(self._levels[level].upper) - child_starts
            )
            probes = np.repeat(probes[:_PAIRS_PER_BATCH], child_counts)
            nodes = concat_ranges(child_starts, child_counts)
            if not level:
                mask = pair_filter(probes, self._leaves[nodes])
                probes, nodes = probes[mask], nodes[mask]
            probes, nodes = self._reaching(
                self._levels[level], probes, nodes, threshold
            )
            if len(probes) and level:
                stack.append((level - 1, probes, nodes))
            elif len(probes):
                yield probes, self._leaves[nodes]

    def _reaching(
        self,
        boxes: _TreeLevel,
        probes: np.ndarray,
        nodes: np.ndarray,
        threshold: Fraction,
    ) -> tuple[np.ndarray, np.ndarray]:
        tiles = self._tiles[probes]
        sizes = self._sizes[probes]
        min_sizes = boxes.smallest[nodes]
        max_overlaps = np.minimum(sizes, boxes.largest[nodes])
        in_tile = (boxes.first_tile[nodes] <= tiles) & (tiles <= boxes.last_tile[nodes])
        candidates = np.flatnonzero(
            in_tile
            & meets_threshold(
                max_overlaps, sizes, np.maximum(min_sizes, max_overlaps), threshold
            )
        )
        max_overlaps = np.minimum(
            self._points[probes[candidates]], boxes.upper[nodes[candidates]]
        ).sum(axis=1)
        candidates = candidates[
            meets_threshold(
                max_overlaps,
                sizes[candidates],
                np.maximum(min_sizes[candidates], max_overlaps),
                threshold,
            )
        ]
        return probes[candidates], nodes[candidates]

    def _packing_order(self, rows: np.ndarray) -> np.ndarray:
        """Return ``rows`` in sort-tile-recursive order: by tile and size, then by one axis per ever smaller slab."""
        rows = rows[np.lexsort((self._sizes[rows], self._tiles[rows]))]
        for axis, slab_size in enumerate((8 * _FANOUT, 4 * _FANOUT, 2 * _FANOUT)):
            rows = rows[
                np.lexsort(
                    (
                        self._points[rows, axis],
                        self._tiles[rows],
                        np.arange(len(rows)) // slab_size,
                    )
                )
            ]
        return rows


def meets_threshold(
    overlaps: np.ndarray,
    sizes: np.ndarray,
    other_sizes: np.ndarray,
    threshold: Fraction,
) -> np.ndarray:
    """Return a mask of the pairs whose Jaccard similarity is at least ``threshold``, using exact arithmetic."""
    return (
        overlaps * threshold.denominator
        >= (sizes + other_sizes - overlaps) * threshold.numerator
    )
