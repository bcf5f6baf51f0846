"""An incremental text index of tiered suffix arrays, using the logarithmic method (Bentley and Saxe, 1980).

Each new batch gets a suffix array, which is merge-scanned against the existing levels for long matches.
Unmatched suffixes form a new level, and levels of similar size are merged to keep their number logarithmic.
Suffixes are sorted by their first ``depth`` bytes, the minimum match length. Most comparisons only need the
eight-byte prefix read as an integer (``heads``); all ``depth`` bytes are compared only to break ties.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa

from skerry.llm.arrays import (
    lengths_to_offsets,
    flatten_bytes,
    sliding_window_view,
    segment_ids,
    concat_ranges,
)

# Number of suffixes that a scan materializes from each array at a time.
_PAGE = 1 << 14


class SuffixArray(NamedTuple):
    """Positions in ``text``, sorted by the ``depth`` bytes starting at each position."""

    text: np.ndarray
    suffixes: np.ndarray
    depth: int

    def heads(self) -> np.ndarray:
        return sliding_window_view(self.text, ">u8")[self.suffixes].astype(np.uint64)

    def take(self, ranks: np.ndarray) -> SuffixArray:
        return self._replace(suffixes=self.suffixes[ranks])

    def page(self, number: int) -> np.ndarray:
        return sliding_window_view(self.text, f"S{self.depth}")[
            self.suffixes[number * _PAGE : (number + 1) * _PAGE]
        ]

    def scan(self, other: SuffixArray) -> tuple[np.ndarray, np.ndarray]:
        """For each suffix of ``other``, return its insertion rank in this array and whether it has a match."""
        prefixes = self.heads()
        other_prefixes = other.heads()
        ranks = np.searchsorted(prefixes, other_prefixes)
        matches = np.zeros(len(other_prefixes), bool)
        tied_idx = np.flatnonzero(prefixes.take(ranks, mode="clip") == other_prefixes)
        group_starts = ranks[tied_idx][np.diff(ranks[tied_idx], prepend=-1) > 0]
        candidates = concat_ranges(
            group_starts,
            np.searchsorted(prefixes, prefixes[group_starts], "right") - group_starts,
        )
        candidate_ranks, matches[tied_idx] = self.take(candidates).scan_bytes(
            other.take(tied_idx)
        )
        ranks[tied_idx] += candidate_ranks - np.searchsorted(
            candidates, ranks[tied_idx]
        )
        return ranks, matches

    def scan_bytes(self, other: SuffixArray) -> tuple[np.ndarray, np.ndarray]:
        """Like ``scan``, but compare all ``depth`` bytes. Reads both arrays once, sequentially, page by page."""
        ranks = np.full(len(other.suffixes), len(self.suffixes))
        matches = np.zeros(len(other.suffixes), bool)
        offset = 0
        page_number = 0
        page = self.page(0)
        other_page = other.page(0)
        while len(page) and len(other_page):
            count = np.searchsorted(other_page, page[-1:], "right")[0]
            page_ranks = np.searchsorted(page, other_page[:count])
            ranks[offset : offset + count] = page_number * _PAGE + page_ranks
            matches[offset : offset + count] = page[page_ranks] == other_page[:count]
            offset += count
            if count == len(other_page):
                other_page = other.page(-(-offset // _PAGE))
            else:
                page_number, page, other_page = (
                    page_number + 1,
                    self.page(page_number + 1),
                    other_page[count:],
                )
        return ranks, matches

    def merge(self, other: SuffixArray) -> SuffixArray:
        suffixes = np.insert(
            self.suffixes, self.scan(other)[0], other.suffixes + len(self.text)
        )
        return SuffixArray(
            np.concatenate([self.text, other.text]), suffixes, self.depth
        )


class SuffixLevels:
    """An index of the distinct ``depth``-byte substrings in all batches added so far.

    ``depth`` must be at least eight. Duplicates take no extra space.
    """

    def __init__(self, depth: int):
        self.depth = depth
        self.levels: list[SuffixArray] = []

    def add(self, pieces: pa.Array) -> np.ndarray:
        """Index a batch of byte strings, each at least ``depth`` long, and return a mask of duplicate windows."""
        levels = self.levels
        # Merge lazily when the next batch arrives, to avoid an unnecessary merge after the last one.
        while len(levels) > 1 and len(levels[-2].suffixes) < 1.5 * len(
            levels[-1].suffixes
        ):
            levels[-2:] = [levels[-2].merge(levels[-1])]

        text, offsets = flatten_bytes(pieces)
        window_counts = np.diff(offsets) - self.depth + 1
        positions = concat_ranges(offsets[:-1], window_counts)
        new_idx = _argsort_distinct(text, positions, self.depth)
        for level in levels:
            new_idx = new_idx[
                ~level.scan(SuffixArray(text, positions[new_idx], self.depth))[1]
            ]

        if len(new_idx):
            source_rows = segment_ids(lengths_to_offsets(window_counts))[new_idx]
            has_new_window = np.bincount(source_rows, minlength=len(pieces)) > 0
            skipped_bytes = lengths_to_offsets(np.diff(offsets) * ~has_new_window)
            retained_text = flatten_bytes(pieces.filter(has_new_window))[0]
            levels.append(
                SuffixArray(
                    retained_text,
                    positions[new_idx] - skipped_bytes[source_rows],
                    self.depth,
                )
            )
        is_duplicate = np.ones(len(positions), bool)
        is_duplicate[new_idx] = False
        return is_duplicate


def _argsort_distinct(
    text: np.ndarray, positions: np.ndarray, depth: int
) -> np.ndarray:
    """Return the first index in ``positions`` of each distinct ``depth``-byte substring, sorted by substring."""
    prefixes = SuffixArray(text, positions, depth).heads()
    # Pack the index into the low bits of each prefix, because sorting values is much faster than ``argsort``.
    index_bits = len(positions).bit_length()
    keys = np.sort(
        prefixes >> index_bits << index_bits
        | np.arange(len(positions), dtype=np.uint64)
    )
    order = (keys & (1 << index_bits) - 1).view(np.int64)
    is_tie = np.pad(np.diff(keys >> index_bits) == 0, 1)
    tied_idx = np.flatnonzero(is_tie[:-1] | is_tie[1:])

    substrings = sliding_window_view(text, f"S{depth}")[positions[order[tied_idx]]]
    _, first_idx, counts = np.unique(substrings, return_index=True, return_counts=True)
    distinct_idx = order[tied_idx[first_idx]]
    order[tied_idx] = -1
    order[tied_idx[lengths_to_offsets(counts)[:-1]]] = distinct_idx
    return order[order >= 0]
