"""A generalised suffix automaton over the words of benchmark items, with vectorised matching across texts."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from skerry.llm.arrays import segment_ids, concat_ranges, find_true_runs

_ROOT = 0


@dataclass(frozen=True)
class SuffixAutomaton:
    """Recognises every word n-gram of every indexed item.

    A *window* is an n-gram of ``window`` words from an item, or the entire item if it is shorter. Its ID is
    ``state * (window + 1) + length``, which is unique because a state represents at most one n-gram of each length.

    Attributes:
        window: The number of words in a full window.
        vocabulary: The distinct words of the items; a word's symbol is its index in this array.
        moves: The sorted transition keys, ``state * len(vocabulary) + symbol``, followed by a max-value sentinel.
        targets: The target state of each transition in ``moves``.
        links: The suffix link of each state.
        depths: The length of each state's longest n-gram.
        full_window: The state that represents the last ``window`` words of each state's n-grams.
        short_item: The nearest state on each state's suffix link path that ends a short item, or the root.
        window_names: The sorted IDs of all windows of all items.
        window_items: The index of the source item for each entry of ``window_names``.
    """

    window: int
    vocabulary: pa.Array
    moves: np.ndarray
    targets: np.ndarray
    links: np.ndarray
    depths: np.ndarray
    full_window: np.ndarray
    short_item: np.ndarray
    window_names: np.ndarray
    window_items: np.ndarray

    @classmethod
    def build(
        cls, words: pa.Array, offsets: np.ndarray, window: int
    ) -> SuffixAutomaton:
        """Build the automaton from a flat array of words, delimited into items by ``offsets``."""
        encoded = words.dictionary_encode()
        symbols, builder, prefix_states = (
            encoded.indices.to_pylist(),
            _AutomatonBuilder(),
            [],
        )
        for start, end in pairwise(offsets):
            state = _ROOT
            for symbol in symbols[start:end]:
                prefix_states.append(state := builder.extend(state, symbol))
        prefix_states, links, depths = (
            np.array(values, np.int64)
            for values in (prefix_states, builder.links, builder.depths)
        )
        vocab_size = len(encoded.dictionary)
        transition_keys = np.array(
            [
                state * vocab_size + symbol
                for state, row in enumerate(builder.rows)
                for symbol in row
            ],
            np.int64,
        )
        targets = np.array(
            [target for row in builder.rows for target in row.values()], np.int32
        )
        order = np.argsort(transition_keys)

        lengths = np.diff(offsets)
        short_items = np.flatnonzero((lengths > 0) & (lengths < window))
        short_states = prefix_states[offsets[short_items + 1] - 1]
        full_window = _find_nearest_marked(links, depths[links] < window)
        full_window_ends = np.flatnonzero(depths[prefix_states] >= window)
        full_window_ids = (
            full_window[prefix_states[full_window_ends]] * (window + 1) + window
        )
        window_ids = np.append(
            full_window_ids, short_states * (window + 1) + lengths[short_items]
        )
        window_ids, items = np.unique(
            [
                window_ids,
                np.append(segment_ids(offsets)[full_window_ends], short_items),
            ],
            axis=1,
        )
        return cls(
            window=window,
            vocabulary=encoded.dictionary,
            moves=np.append(transition_keys[order], np.iinfo(np.int64).max),
            targets=targets[order],
            links=links,
            depths=depths,
            full_window=full_window,
            short_item=_find_nearest_marked(
                links, np.bincount(short_states, minlength=len(links)) > 0
            ),
            window_names=np.ascontiguousarray(window_ids),
            window_items=np.ascontiguousarray(items),
        )

    def find_windows(
        self, words: pa.Array, offsets: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield every window match in the texts, in batches of (last word index, length, window ID)."""
        states, lengths = self.longest_matches(words, offsets)
        ends = np.flatnonzero(lengths >= self.window)
        yield ends, np.full(len(ends), self.window), self.full_window[states[ends]] * (
            self.window + 1
        ) + self.window

        ends = np.flatnonzero(self.short_item[states])
        candidates = self.short_item[states[ends]]
        while len(ends):
            depths = self.depths[candidates]
            is_match = depths <= lengths[ends]
            yield ends[is_match], depths[is_match], candidates[is_match] * (
                self.window + 1
            ) + depths[is_match]
            candidates = self.short_item[self.links[candidates]]
            ends = ends[candidates != _ROOT]
            candidates = candidates[candidates != _ROOT]

    def items_of(self, window_ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the number of items containing each window, and those item indices concatenated in window order."""
        starts = np.searchsorted(self.window_names, window_ids)
        counts = np.searchsorted(self.window_names, window_ids, "right") - starts
        return counts, self.window_items[concat_ranges(starts, counts)]

    def longest_matches(
        self, words: pa.Array, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the state and length of the longest matching n-gram that ends at each word.

        Lengths are exact up to ``window``; longer matches report a length of at least ``window``.
        """
        symbols = pc.index_in(words, self.vocabulary).fill_null(-1).to_numpy()
        states, lengths = np.zeros((2, len(symbols)), np.int64)
        positions, starts, ends = self._lanes(symbols >= 0, offsets)
        state, length = np.zeros((2, len(positions)), np.int64)
        while len(positions):
            self._advance(state, length, symbols[positions])
            in_lane = positions >= starts
            states[positions[in_lane]], lengths[positions[in_lane]] = (
                state[in_lane],
                length[in_lane],
            )
            active = np.flatnonzero(positions + 1 < ends)
            positions = positions[active] + 1
            starts = starts[active]
            ends = ends[active]
            state = state[active]
            length = length[active]
        return states, lengths

    def _lanes(
        self, in_vocabulary: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Split runs of in-vocabulary words into short lanes that are scanned in lockstep.

        Returns each lane's warm-up start (for left context), start and end.
        """
        starts, ends = find_true_runs(in_vocabulary, offsets)
        lane_size = 8 * self.window
        lane_counts = -((starts - ends) // lane_size)
        starts = np.repeat(starts, lane_counts)
        ends = np.repeat(ends, lane_counts)
        lane_starts = starts + lane_size * concat_ranges(
            np.zeros_like(lane_counts), lane_counts
        )
        return (
            np.maximum(starts, lane_starts - self.window + 1),
            lane_starts,
            np.minimum(ends, lane_starts + lane_size),
        )

    def _advance(
        self, state: np.ndarray, length: np.ndarray, symbols: np.ndarray
    ) -> None:
        """Advance each lane by one symbol in place, following suffix links until a transition exists."""
        pending = np.arange(len(state))
        while len(pending):
            keys = state[pending] * len(self.vocabulary) + symbols[pending]
            indices = np.searchsorted(self.moves, keys)
            has_transition = self.moves[indices] == keys
            state[pending[has_transition]] = self.targets[indices[has_transition]]
            pending = pending[~has_transition]
            state[pending] = self.links[state[pending]]
            length[pending] = self.depths[state[pending]]
        length += 1


class _AutomatonBuilder:
    """The online construction of Blumer et al. (1985), restarted at the root for each item."""

    def __init__(self):
        self.rows: list[dict[int, int]] = [{}]
        self.links = [_ROOT]
        self.depths = [0]

    def extend(self, state: int, symbol: int) -> int:
        """Append ``symbol`` to the item prefix represented by ``state`` and return the resulting state."""
        if symbol in self.rows[state]:
            return self._exact_target(state, symbol)
        new_state = self._add({}, _ROOT, self.depths[state] + 1)
        while symbol not in self.rows[state]:
            self.rows[state][symbol] = new_state
            if state == _ROOT:
                return new_state
            state = self.links[state]
        self.links[new_state] = self._exact_target(state, symbol)
        return new_state

    def _exact_target(self, state: int, symbol: int) -> int:
        """Return the target of a transition, cloning it first if it also represents longer n-grams."""
        target = self.rows[state][symbol]
        if self.depths[target] == self.depths[state] + 1:
            return target
        clone = self._add(
            dict(self.rows[target]), self.links[target], self.depths[state] + 1
        )
        self.links[target] = clone
        while self.rows[state].get(symbol) == target:
            self.rows[state][symbol] = clone
            state = self.links[state]
        return clone

    def _add(self, transitions: dict[int, int], link: int, depth: int) -> int:
        self.rows.append(transitions)
        self.links.append(link)
        self.depths.append(depth)
        return len(self.rows) - 1


def _find_nearest_marked(links: np.ndarray, is_marked: np.ndarray) -> np.ndarray:
    """Return the first marked state on each state's suffix link path, including itself, or the root if none."""
    nearest = np.where(is_marked, np.arange(len(links)), links)
    while not np.array_equal(next_nearest := nearest[nearest], nearest):
        nearest = next_nearest
    return nearest
