"""Compute a content-defined fingerprint (minimizer) for every fixed-length window of a text.

The fingerprint is the minimum hash of the k-grams inside the window, as in winnowing (Schleimer,
Wilkerson and Aiken, 2003). Identical windows have the same fingerprint, so it can serve as a partition key.
Adjacent windows usually share a fingerprint, so they are grouped and shuffled together as one *run*.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

from skerry.llm.arrays import (
    spans_to_mask,
    sliding_window_view,
    concat_ranges,
    find_true_runs,
)

MIN_WINDOW_BYTES = 8

_MAX_RUN_LENGTH = 2048
_WINDOWS_PER_BATCH = 1 << 15
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


class FingerprintRuns(NamedTuple):
    """Runs of consecutive windows that share a fingerprint. Together they cover every window of every text.

    Attributes:
        starts: The position of each run's first window.
        windows: The number of windows in each run.
        fingerprints: The fingerprint of each run.
        may_repeat: False if the run cannot contain duplicate windows.
        bounds: The offsets that delimit each text's runs.
    """

    starts: np.ndarray
    windows: np.ndarray
    fingerprints: np.ndarray
    may_repeat: np.ndarray
    bounds: np.ndarray


def find_fingerprint_runs(
    data: np.ndarray, offsets: np.ndarray, window_size: int
) -> FingerprintRuns:
    """Group the windows of ``window_size`` bytes into runs. A text's runs do not depend on adjacent texts."""
    text_starts = offsets[:-1]
    window_counts = np.maximum(np.diff(offsets) - window_size + 1, 0)
    is_window = spans_to_mask(text_starts, text_starts + window_counts, len(data))
    is_run_start, has_repeated_min = np.zeros((2, len(data)), bool)
    n_chunks = -(-window_counts // _MAX_RUN_LENGTH)
    is_run_start[
        np.repeat(text_starts, n_chunks)
        + _MAX_RUN_LENGTH * concat_ranges(np.zeros_like(n_chunks), n_chunks)
    ] = True

    fingerprints = [np.zeros(0, np.uint64)]
    for start in range(0, len(data) - window_size + 1, _WINDOWS_PER_BATCH):
        first_hashes, min_hashes = _hash_windows(
            data[start : start + _WINDOWS_PER_BATCH + window_size], window_size
        )
        min_changed = min_hashes[1:] != min_hashes[:-1]
        is_run_start[start + 1 : start + len(min_hashes)] |= min_changed
        # Duplicate windows in a run require a repeated minimum: its k-gram slides out, but the minimum is unchanged.
        has_repeated_min[start : start + len(min_changed)] = (
            first_hashes[:-1] == min_hashes[:-1]
        ) & ~min_changed
        batch_slice = slice(start, start + min(len(min_hashes), _WINDOWS_PER_BATCH))
        fingerprints.append(
            min_hashes[
                np.flatnonzero(is_run_start[batch_slice] & is_window[batch_slice])
            ]
        )

    starts, ends = find_true_runs(is_window, np.flatnonzero(is_run_start))
    may_repeat = np.zeros(len(starts), bool)
    may_repeat[
        np.searchsorted(starts, np.flatnonzero(has_repeated_min & is_window), "right")
        - 1
    ] = True
    fingerprints = np.concatenate(fingerprints).view(np.int64)
    return FingerprintRuns(
        starts,
        ends - starts,
        fingerprints,
        may_repeat,
        np.searchsorted(starts, offsets),
    )


def _hash_windows(data: np.ndarray, window_size: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the first and the minimum k-gram hash of each window. Both are computed by doubling."""
    hashes = sliding_window_view(data, "<u8") * _HASH_MULTIPLIER
    kgram_size = MIN_WINDOW_BYTES
    while 6 * kgram_size <= window_size:
        left = hashes[:-kgram_size]
        hashes = (left ^ left >> 29) * _HASH_MULTIPLIER + hashes[kgram_size:]
        kgram_size = 2 * kgram_size
    min_hashes = hashes
    n_covered = 1
    n_kgrams = window_size - kgram_size + 1
    while step := min(n_covered, n_kgrams - n_covered):
        min_hashes = np.minimum(min_hashes[:-step], min_hashes[step:])
        n_covered = n_covered + step
    return hashes[: len(min_hashes)], min_hashes
