"""An impact-ordered inverted index of integer vectors for score-at-a-time maximum inner product search.

A posting records a vector's value in one dimension, and its *impact* is that value quantised. Postings with
the same dimension and impact form a segment. A search accumulates segments in descending order of absolute
impact, for a batch of queries at once (Anh and Moffat, 2006).

Unprocessed postings and quantisation errors form a residual vector per candidate, whose norm bounds the
remaining score error. The search terminates early only when these bounds prove that few candidates can
still be in the top k. All of those candidates are then rescored exactly.
"""

from __future__ import annotations

from itertools import pairwise
from typing import NamedTuple

import numpy as np

from skerry.llm.arrays import lengths_to_offsets, concat_ranges

_IMPACT_LEVELS = 127

# Check for early termination when the remaining impacts fall to these fractions of the maximum impact.
_CHECKPOINT_FRACTIONS = (1 / 12, 1 / 24, 0)

# The search stops once the remaining candidates outnumber the requested results by at most this factor.
_EXTRA_CANDIDATES = 8

_PAIRS_PER_BATCH = 1 << 13
_ROUNDING_MARGIN = 1e-9


class _Tier(NamedTuple):
    """Segments ``(dimension, weight, candidates)`` by descending impact, and the residual norms after them."""

    segments: list[tuple[int, int, np.ndarray]]
    residual_norms: np.ndarray


class TopKResult(NamedTuple):
    """The top-k matches for a query batch, as query and candidate indices, and the number of segments read."""

    queries: np.ndarray
    candidates: np.ndarray
    scores: np.ndarray
    segments_read: int


class ImpactIndex:
    """An inverted index over the rows of ``vectors``. ``ids`` must be in ascending order."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        self.ids, self.vectors = ids, vectors
        self._longest = max(_norms(vectors).max(), 1)
        step = max(1, -(-int(np.abs(vectors).max(initial=0)) // _IMPACT_LEVELS))
        impacts = np.sign(vectors) * (np.abs(vectors) // step)
        candidates, dimensions = np.nonzero(impacts)
        values = impacts[candidates, dimensions]
        order = np.lexsort((values, dimensions, -np.abs(values)))
        candidates, dimensions, values = (
            candidates[order],
            dimensions[order],
            values[order],
        )
        starts = np.flatnonzero(
            np.diff(dimensions, prepend=-1) | np.diff(values, prepend=0)
        )
        segments = [
            (dimensions[start], int(values[start]) * step, candidates[start:end])
            for start, end in pairwise([*starts, len(order)])
        ]

        self.tiers, tier_start = [], 0
        for cutoff in sorted(
            {
                int(np.abs(values).max(initial=0) * fraction)
                for fraction in _CHECKPOINT_FRACTIONS
            },
            reverse=True,
        ):
            tier_end = np.count_nonzero(np.abs(values[starts]) > cutoff)
            residuals = vectors - np.where(np.abs(impacts) > cutoff, impacts * step, 0)
            self.tiers.append(_Tier(segments[tier_start:tier_end], _norms(residuals)))
            tier_start = tier_end

    def search(self, query_ids: np.ndarray, queries: np.ndarray, k: int) -> TopKResult:
        """Return the top ``k`` candidates for each query, excluding its own id. Ties go to the smaller id."""
        norms = _norms(queries)
        max_score = max(norms.max(), 1) * self._longest
        dtype = next(
            (
                dtype
                for dtype in (np.int16, np.int32)
                if max_score < np.iinfo(dtype).max
            ),
            np.int64,
        )
        weights = queries.T.astype(dtype, order="C")
        partial_scores = np.zeros((len(self.ids), len(queries)), dtype)
        is_self_match = query_ids[:, None] == self.ids
        segments_read = 0
        for tier in self.tiers:
            for dimension, weight, candidates in tier.segments:
                partial_scores[candidates] += weight * weights[dimension]
            segments_read += len(tier.segments)
            error_bounds = np.outer(
                norms, tier.residual_norms + self._longest * _ROUNDING_MARGIN
            )
            candidate_mask = _top_k_candidate_mask(
                partial_scores.T.astype(float, order="C"),
                error_bounds,
                is_self_match,
                k,
            )
            if np.count_nonzero(candidate_mask) <= _EXTRA_CANDIDATES * k * len(queries):
                break

        query_indices, candidates = np.divmod(
            np.flatnonzero(candidate_mask), len(self.ids)
        )
        scores = np.zeros(len(query_indices), np.int64)
        for start in range(0, len(query_indices), _PAIRS_PER_BATCH):
            batch = slice(start, start + _PAIRS_PER_BATCH)
            scores[batch] = np.einsum(
                "ij,ij->i",
                queries[query_indices[batch]],
                self.vectors[candidates[batch]],
            )
        candidate_counts = np.bincount(query_indices)
        top_k = np.lexsort((-scores, query_indices))[
            concat_ranges(
                lengths_to_offsets(candidate_counts)[:-1],
                np.minimum(candidate_counts, k),
            )
        ]
        return TopKResult(
            query_indices[top_k], candidates[top_k], scores[top_k], segments_read
        )


def _top_k_candidate_mask(
    scores: np.ndarray, error_bounds: np.ndarray, is_self_match: np.ndarray, k: int
) -> np.ndarray:
    """Return a mask of the candidates whose score upper bound is at least the query's k-th largest lower bound."""
    if scores.shape[1] <= k:
        return ~is_self_match
    scores[is_self_match] = -np.inf
    lower_bounds = scores - error_bounds
    lower_bounds.partition(-k, axis=1)
    scores += error_bounds
    return (scores >= lower_bounds[:, -k, None]) & ~is_self_match


def _norms(vectors: np.ndarray) -> np.ndarray:
    return np.linalg.norm(vectors.astype(float), axis=1)
