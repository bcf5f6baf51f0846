"""Represent documents as sets of hashed word shingles, and compute the signatures used in similarity joins."""

from __future__ import annotations

from dataclasses import dataclass
from fractions import Fraction
from itertools import pairwise

import numpy as np
import pyarrow as pa

from skerry.llm.arrays import (
    lengths_to_offsets,
    iter_byte_slices,
    segment_ids,
    concat_ranges,
    splitmix64,
    segment_sums,
)
from skerry.llm.words import hash_strings, split_words

POINT_GROUPS = 64


@dataclass(frozen=True)
class ShingleSets:
    """A ragged array of each text's distinct 64-bit shingle hashes, in ascending order."""

    hashes: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, width: int) -> ShingleSets:
        """Build sets of ``width``-word shingles. A shorter text with at least one word yields one shingle."""
        hashes, sizes = zip(
            *(
                _hash_distinct_shingles(texts[rows], width)
                for rows in iter_byte_slices(texts)
            )
        )
        return cls(np.concatenate(hashes), lengths_to_offsets(np.concatenate(sizes)))

    @property
    def sizes(self) -> np.ndarray:
        return np.diff(self.bounds)

    def fingerprints(self) -> np.ndarray:
        """Return a 128-bit fingerprint per set. Equal sets have equal fingerprints."""
        return np.column_stack(
            [
                segment_sums(self.hashes, self.bounds),
                segment_sums(splitmix64(self.hashes), self.bounds),
            ]
        )

    def points(self) -> np.ndarray:
        """Return a count vector per set: the number of shingles in each of ``POINT_GROUPS`` hash buckets."""
        bucket_ids = (
            segment_ids(self.bounds) * POINT_GROUPS
            + (self.hashes >> 32).view(np.int64) % POINT_GROUPS
        )
        return (
            np.bincount(bucket_ids, minlength=len(self.sizes) * POINT_GROUPS)
            .astype(np.int32)
            .reshape(-1, POINT_GROUPS)
        )

    def overlaps(self, row: int, other_rows: np.ndarray) -> np.ndarray:
        """Return the intersection size of set ``row`` with each of ``other_rows``. All must be non-empty."""
        row_hashes = self.hashes[self.bounds[row] : self.bounds[row + 1]]
        sizes = self.bounds[other_rows + 1] - self.bounds[other_rows]
        other_hashes = self.hashes[concat_ranges(self.bounds[other_rows], sizes)]
        return segment_sums(
            row_hashes.take(np.searchsorted(row_hashes, other_hashes), mode="clip")
            == other_hashes,
            lengths_to_offsets(sizes),
        )

    def routing_keys(self, threshold: Fraction) -> tuple[np.ndarray, np.ndarray]:
        """Return blocking keys and their offsets. Sets with Jaccard similarity >= ``threshold`` always share a key.

        If two sets differ in ``d`` shingles and are hashed into the same buckets, at most ``d`` buckets differ.
        They therefore agree on one of the ``d + 1`` largest buckets of each, whose content hashes are the keys.
        The bucket count depends on the larger set's size class, a power of two, so each set emits keys for
        every size class that a matching pair could have.
        """
        sizes = self.sizes
        max_diff_ratio = float((1 - threshold) / (1 + threshold)) + 1e-12
        max_match_sizes = sizes * threshold.denominator // threshold.numerator
        min_class, max_class = (
            np.frexp(size - 1)[1].astype(np.int64) for size in (sizes, max_match_sizes)
        )
        keys, rows = [], []
        for step in range(1 + (max_class - min_class).max()):
            active_rows = np.flatnonzero((min_class + step <= max_class) & (sizes > 0))
            size_limits = 1 << min_class[active_rows] + step
            max_diffs = (
                (
                    sizes[active_rows]
                    + np.minimum(size_limits, max_match_sizes[active_rows])
                )
                * max_diff_ratio
            ).astype(np.int64)
            # Use 25% more buckets than the class needs, so each set can skip its smallest, least selective ones.
            keys.append(
                self._fullest_cells(
                    active_rows,
                    (2.5 * size_limits * max_diff_ratio).astype(np.int64) + 1,
                    max_diffs + 1,
                )
            )
            rows.append(np.repeat(active_rows, max_diffs + 1))
        rows = np.concatenate(rows)
        keys = np.concatenate(keys)[np.argsort(rows, kind="stable")]
        return keys.view(np.int64), lengths_to_offsets(
            np.bincount(rows, minlength=len(sizes))
        )

    def _fullest_cells(
        self, rows: np.ndarray, num_buckets: np.ndarray, num_keys: np.ndarray
    ) -> np.ndarray:
        sizes = self.sizes[rows]
        bucket_offsets = lengths_to_offsets(num_buckets)
        hashes = self.hashes[concat_ranges(self.bounds[rows], sizes)]
        local_bucket_ids = (hashes & 0xFFFFFFFF).view(np.int64) * np.repeat(
            num_buckets, sizes
        ) >> 32
        bucket_ids = np.repeat(bucket_offsets[:-1], sizes) + local_bucket_ids
        bucket_hashes = splitmix64(
            concat_ranges(num_buckets << 32, num_buckets).view(np.uint64)
        )
        np.add.at(bucket_hashes, bucket_ids, hashes)
        order = np.argsort(
            (segment_ids(bucket_offsets) << 32)
            - np.bincount(bucket_ids, minlength=len(bucket_hashes)),
            kind="stable",
        )
        return bucket_hashes[order[concat_ranges(bucket_offsets[:-1], num_keys)]]


def _hash_distinct_shingles(
    texts: pa.Array, width: int
) -> tuple[np.ndarray, np.ndarray]:
    words, word_offsets = split_words(texts)
    lengths = np.diff(word_offsets)
    # Zero-pad each text so that one shorter than ``width`` still forms a full shingle.
    padded_offsets = lengths_to_offsets(lengths + width)
    padded = np.zeros(padded_offsets[-1], np.uint64)
    padded[concat_ranges(padded_offsets[:-1], lengths)] = hash_strings(words)
    hashes = splitmix64(padded)
    for shift in range(1, width):
        hashes = splitmix64(hashes[:-1] + padded[shift:])

    counts = np.maximum(lengths - width + 1, lengths > 0)
    hashes = hashes[concat_ranges(padded_offsets[:-1], counts)]
    offsets = lengths_to_offsets(counts)
    for start, end in pairwise(offsets.tolist()):
        hashes[start:end].sort()
    is_first = np.ones(len(hashes) + 1, bool)
    is_first[1:-1] = hashes[1:] != hashes[:-1]
    is_first[offsets] = True
    return hashes[is_first[:-1]], segment_sums(is_first[:-1], offsets)
